"""Assemble unordered edges into rings, and rings into polygons."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from ampatlas.geometry.predicates import ring_encloses, signed_area
from ampatlas.geometry.wkb import Ring, Shape

Point = tuple[float, float]


def assemble_polygons(shells: Sequence[Ring], holes: Sequence[Ring]) -> Shape:
    """Assign each hole to its smallest enclosing shell. A hole outside every shell becomes a separate polygon."""
    polygons = [[shell] for shell in shells]
    if not holes:
        return polygons
    area_order = np.argsort(
        [abs(signed_area(shell)) for shell in shells], kind="stable"
    )
    low = np.array([shells[i].min(axis=0) for i in area_order]).reshape(-1, 2)
    high = np.array([shells[i].max(axis=0) for i in area_order]).reshape(-1, 2)
    for hole in holes:
        candidates = area_order[((low <= hole[0]) & (hole[0] <= high)).all(axis=1)]
        shell_index = next(
            (i for i in candidates if ring_encloses(shells[i], hole)), None
        )
        if shell_index is None:
            polygons.append([hole])
        else:
            polygons[shell_index].append(hole)
    return polygons


def _trace_rings(edges: np.ndarray) -> Iterator[Ring]:
    """Traverse directed edges, taking the leftmost turn at junctions, and yield a ring when a vertex is revisited."""
    outgoing: dict[Point, list[Point]] = defaultdict(list)
    for start, end in edges.tolist():
        outgoing[tuple(start)].append(tuple(end))

    def bearing(origin: Point, target: Point) -> float:
        return math.atan2(target[1] - origin[1], target[0] - origin[0])

    for origin in list(outgoing):
        path, path_indices, current, back_bearing = [origin], {origin: 0}, origin, 0.0
        while outgoing[current]:
            turn_angles = [
                (back_bearing - bearing(current, target)) % math.tau
                for target in outgoing[current]
            ]
            next_vertex = outgoing[current].pop(turn_angles.index(min(turn_angles)))
            current, back_bearing = next_vertex, bearing(next_vertex, current)
            if current in path_indices:
                yield np.array([*path[path_indices[current] :], current])
                while path[-1] != current:
                    del path_indices[path.pop()]
            else:
                path_indices[current] = len(path)
                path.append(current)


def polygonise(edges: np.ndarray) -> Shape:
    """Build the polygons to the left of directed edges. Edges have shape (n, 2, 2) and may meet only at endpoints."""
    rings = list(_trace_rings(edges))
    return assemble_polygons(
        [r for r in rings if signed_area(r) > 0],
        [r for r in rings if signed_area(r) < 0],
    )
