"""Validate batches of shapes. Edges are compared only when their bounding boxes intersect."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from ampatlas.geometry.boxtree import BoxTree, Pairs
from ampatlas.geometry.predicates import edges_cross, intersect_ray, on_edge
from ampatlas.geometry.wkb import Shape, stack_rings, vertex_count

# Offset between shapes along a third axis, so that a single tree can index many shapes.
_SHAPE_SPACING = 1e9

# Validate in chunks of about this many vertices, so task memory does not grow with the input batch size.
_BATCH_VERTICES = 16_000


class RingBatch:
    """The rings of a batch of shapes, with an edge index for the shapes whose rings are all well formed."""

    def __init__(self, shapes: Sequence[Shape]):
        polygons = [
            (shape_id, rings)
            for shape_id, shape in enumerate(shapes)
            for rings in shape
        ]
        rings = [ring for _, polygon in polygons for ring in polygon]
        ring_counts = np.array([len(polygon) for _, polygon in polygons], np.int64)
        self.shape_of = np.array(
            [shape_id for shape_id, _ in polygons], np.int64
        ).repeat(ring_counts)
        self.shell_of = (ring_counts.cumsum() - ring_counts).repeat(ring_counts)

        points = stack_rings(rings)
        ring_ids = np.arange(len(rings)).repeat(
            np.array([len(vertices) for vertices in rings], np.int64)
        )
        starts = np.flatnonzero(
            (ring_ids[:-1] == ring_ids[1:]) & (points[:-1] != points[1:]).any(axis=1)
        )
        self.is_bad = np.bincount(ring_ids[starts], minlength=len(rings)) < 3
        self.is_bad[ring_ids[~np.isfinite(points).all(axis=1)]] = True
        ring_starts = np.flatnonzero(np.diff(ring_ids, prepend=-1))
        ring_ends = np.flatnonzero(np.diff(ring_ids, append=-1))
        self.is_bad[
            ring_ids[
                ring_starts[(points[ring_starts] != points[ring_ends]).any(axis=1)]
            ]
        ] = True

        starts = starts[
            ~np.isin(self.shape_of, self.shape_of[self.is_bad])[ring_ids[starts]]
        ]
        self.start = points[starts]
        self.end = points[starts + 1]
        self.ring = ring_ids[starts]
        z_offsets = self.shape_of[self.ring] * _SHAPE_SPACING
        self._low = np.vstack([np.minimum(self.start, self.end).T, z_offsets])
        self._high = np.vstack([np.maximum(self.start, self.end).T, z_offsets])
        self._tree = BoxTree(self._low, self._high)

    def neighbouring_edges(self) -> Iterator[Pairs]:
        """Yield batches of edge pairs (i < j) from the same shape whose bounding boxes intersect."""
        for i, j in self._tree.overlapping(self._low, self._high):
            yield i[i < j], j[i < j]

    def starts_near_other_shell(self) -> np.ndarray:
        """Test whether each edge starts in the bounding box of one of its shape's shells, excluding its own ring."""
        rings, offsets = np.unique(self.ring, return_index=True)
        low = np.minimum.reduceat(self._low, offsets, axis=1)
        high = np.maximum.reduceat(self._high, offsets, axis=1)
        is_shell = self.shell_of[rings] == rings
        shells = rings[is_shell]
        tree = BoxTree(low[:, is_shell], high[:, is_shell])
        edges = np.flatnonzero(np.bincount(self.shape_of)[self.shape_of[self.ring]] > 1)
        starts = np.vstack([self.start[edges].T, self._low[2, edges]])
        in_shell_box = np.zeros(len(self.ring), bool)
        for start, shell in tree.overlapping(starts, starts):
            in_shell_box[edges[start[shells[shell] != self.ring[edges[start]]]]] = True
        return in_shell_box

    def rings_around(
        self, points: np.ndarray, shape_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point, ring, on_boundary) arrays for every ring of a point's shape that contains or touches it."""
        low = np.vstack([points.T, shape_ids * _SHAPE_SPACING])
        high = np.vstack([np.full(len(points), np.inf), low[1:]])
        ring_count = max(len(self.shape_of), 1)
        crossed_keys = [np.empty(0, np.int64)]
        touched_keys = [np.empty(0, np.int64)]
        for point_ids, edge_ids in self._tree.overlapping(low, high):
            crosses, touches = intersect_ray(
                self.start[edge_ids], self.end[edge_ids], points[point_ids]
            )
            pair_keys = point_ids * ring_count + self.ring[edge_ids]
            unique_keys, crossings = np.unique(pair_keys[crosses], return_counts=True)
            crossed_keys.append(unique_keys[crossings % 2 == 1])
            touched_keys.append(pair_keys[touches])
        unique_keys, crossings = np.unique(
            np.concatenate(crossed_keys), return_counts=True
        )
        boundary_keys = np.concatenate(touched_keys)
        unique_keys = np.union1d(unique_keys[crossings % 2 == 1], boundary_keys)
        return (
            unique_keys // ring_count,
            unique_keys % ring_count,
            np.isin(unique_keys, boundary_keys),
        )


def _find_intersection_errors(batch: RingBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the rings that self-intersect and the rings that cross another ring."""
    self_intersects, crosses_other = np.zeros((2, len(batch.shape_of)), bool)
    edge_counts = np.bincount(batch.ring)
    for i, j in batch.neighbouring_edges():
        a = batch.start[i]
        b = batch.end[i]
        c = batch.start[j]
        d = batch.end[j]
        ring_ids = batch.ring[i]
        crosses = edges_cross(a, b, c, d)
        # Consecutive edges may share b and c, and a ring's first and last edge may share a and d.
        touches_at_bc = (on_edge(c, d, b) | on_edge(a, b, c)) & (j - i != 1)
        touches_at_ad = (on_edge(c, d, a) | on_edge(a, b, d)) & (
            j - i != edge_counts[ring_ids] - 1
        )
        same_ring = ring_ids == batch.ring[j]
        self_intersects[
            ring_ids[same_ring & (crosses | touches_at_bc | touches_at_ad)]
        ] = True
        crosses_other[ring_ids[~same_ring & crosses]] = True
    return self_intersects, crosses_other


def _find_nesting_errors(batch: RingBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the ring IDs of holes with a vertex outside their shell, and of shells with one inside another polygon."""
    vertex_rings = batch.ring
    candidates = np.flatnonzero(batch.starts_near_other_shell())
    point_ids, ring_ids, on_ring = batch.rings_around(
        batch.start[candidates], batch.shape_of[vertex_rings[candidates]]
    )
    vertex_ids = candidates[point_ids]
    shell_ids = batch.shell_of[ring_ids]
    keys = vertex_ids * len(batch.shape_of) + shell_ids

    in_own_shell, in_other_polygon = np.zeros((2, len(vertex_rings)), bool)
    in_own_shell[vertex_ids[ring_ids == batch.shell_of[vertex_rings[vertex_ids]]]] = (
        True
    )
    in_other_polygon[
        vertex_ids[
            (ring_ids == shell_ids)
            & ~on_ring
            & ~np.isin(keys, keys[ring_ids != shell_ids])
        ]
    ] = True
    is_hole = batch.shell_of[vertex_rings] != vertex_rings
    return (
        vertex_rings[is_hole & ~in_own_shell],
        vertex_rings[~is_hole & in_other_polygon],
    )


def _validate_batch(shapes: Sequence[Shape]) -> list[str]:
    batch = RingBatch(shapes)
    self_intersects, crosses_other = _find_intersection_errors(batch)
    holes_outside_shell, nested_shells = _find_nesting_errors(batch)
    rings_by_error = {
        "bad_ring": batch.is_bad,
        "self_intersection": self_intersects,
        "rings_cross": crosses_other,
        "hole_outside": holes_outside_shell,
        "nested_shell": nested_shells,
    }
    statuses = np.full(len(shapes), "empty", object)
    statuses[batch.shape_of] = "valid"
    for error, rings in reversed(rings_by_error.items()):
        statuses[batch.shape_of[rings]] = error
    return statuses.tolist()


def validate_shapes(shapes: Sequence[Shape]) -> list[str]:
    """Return each shape's first error, or 'valid'. Consecutive duplicate vertices and winding order are ignored."""
    chunk_ids = np.cumsum([vertex_count(shape) for shape in shapes]) // _BATCH_VERTICES
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(shapes)]
    return [
        status
        for start, end in pairwise(offsets)
        for status in _validate_batch(shapes[start:end])
    ]
