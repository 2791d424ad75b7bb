"""A bounding-box tree for vectorised spatial queries."""

from collections.abc import Callable, Iterator

import numpy as np

# Maximum number of (query, node) pairs examined per step. Limits memory use without affecting the result.
_PAIRS_PER_BATCH = 1 << 15

Pairs = tuple[np.ndarray, np.ndarray]


def squared_box_distance(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to its box. All inputs have shape (axes, n)."""
    return (np.maximum(np.maximum(low - points, points - high), 0) ** 2).sum(axis=0)


def _as_row_major(array: np.ndarray) -> np.ndarray:
    """Return a C-contiguous array. With any other layout, each `take` would first copy the whole array."""
    return np.ascontiguousarray(array)


class BoxTree:
    """Spatial index that recursively splits boxes along the widest axis. Corner arrays have shape (axes, n).

    The tree is complete: node i has children 2i and 2i + 1, and leaves are padded with NaN boxes that never match.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        axis_count, box_count = low.shape
        self.depth = max(box_count - 1, 1).bit_length()
        padding = np.full((axis_count, (1 << self.depth) - box_count), np.nan)
        low = _as_row_major(np.hstack([low, padding]))
        high = _as_row_major(np.hstack([high, padding]))
        centres = low / 2 + high / 2
        order = np.arange(1 << self.depth)
        for level in range(self.depth - 1):
            nodes = order.reshape(1 << level, -1)
            node_centres = centres.take(nodes, axis=1)
            extents = np.fmax.reduce(node_centres, axis=2) - np.fmin.reduce(
                node_centres, axis=2
            )
            split_coords = node_centres[
                np.nan_to_num(extents).argmax(axis=0), np.arange(len(nodes))
            ]
            order = np.take_along_axis(
                nodes, split_coords.argpartition(nodes.shape[1] // 2, axis=1), 1
            ).ravel()
        self.items = np.sort(order.reshape(-1, 2)).ravel()
        self._levels = [(low.take(self.items, axis=1), high.take(self.items, axis=1))]
        for _ in range(self.depth):
            low, high = self._levels[0]
            self._levels.insert(
                0,
                (
                    np.fmin(low[:, ::2], low[:, 1::2]),
                    np.fmax(high[:, ::2], high[:, 1::2]),
                ),
            )

    def boxes(self, level: int, nodes: np.ndarray) -> Pairs:
        """Return the lower and upper corners of the given nodes at `level`."""
        low, high = self._levels[level]
        return low.take(nodes, axis=1), high.take(nodes, axis=1)

    def first_item(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the first item under each node. It is a real item unless the node holds only padding."""
        return self.items[nodes << (self.depth - level)]

    def descend(
        self, count: int, predicate: Callable[[np.ndarray, int, np.ndarray], np.ndarray]
    ) -> Iterator[Pairs]:
        """Yield batches of (query, item) pairs for `count` queries, pruning nodes that fail `predicate`."""
        stack = [(0, np.arange(count), np.zeros(count, np.int64))]
        while stack:
            level, queries, nodes = stack.pop()
            matched = np.flatnonzero(predicate(queries, level, nodes))
            queries, nodes = queries[matched], nodes[matched]
            if level == self.depth:
                yield queries, self.items[nodes]
                continue
            queries = queries.repeat(2)
            nodes = (2 * nodes).repeat(2)
            nodes[1::2] += 1
            for start in range(0, len(nodes), _PAIRS_PER_BATCH):
                stack.append(
                    (
                        level + 1,
                        queries[start : start + _PAIRS_PER_BATCH],
                        nodes[start : start + _PAIRS_PER_BATCH],
                    )
                )

    def overlapping(self, low: np.ndarray, high: np.ndarray) -> Iterator[Pairs]:
        """Yield batches of (query, item) pairs whose boxes overlap or touch."""
        low, high = _as_row_major(low), _as_row_major(high)

        def intersects(
            queries: np.ndarray, level: int, nodes: np.ndarray
        ) -> np.ndarray:
            node_low, node_high = self.boxes(level, nodes)
            return (
                (low.take(queries, axis=1) <= node_high)
                & (node_low <= high.take(queries, axis=1))
            ).all(axis=0)

        return self.descend(low.shape[1], intersects)

    def within(self, points: np.ndarray, radii: np.ndarray) -> Iterator[Pairs]:
        """Yield batches of (point, item) pairs where the distance to the item's box is at most the point's radius."""
        points = _as_row_major(points)

        def is_within_radius(
            queries: np.ndarray, level: int, nodes: np.ndarray
        ) -> np.ndarray:
            return (
                squared_box_distance(
                    points.take(queries, axis=1), *self.boxes(level, nodes)
                )
                <= radii[queries] ** 2
            )

        return self.descend(points.shape[1], is_within_radius)

    def nearby_item(self, points: np.ndarray) -> np.ndarray:
        """Find an approximate nearest neighbour for each point by greedily descending into the closer child."""
        nodes = np.zeros(points.shape[1], np.int64)
        for level in range(1, self.depth + 1):
            left, right = (
                squared_box_distance(points, *self.boxes(level, 2 * nodes + child))
                for child in (0, 1)
            )
            nodes = 2 * nodes + (right < left)
        return self.items[nodes]


def concat_pairs(batches: Iterator[Pairs]) -> Pairs:
    """Concatenate batches of query results into one pair of index arrays."""
    queries, items = np.hstack([np.empty((2, 0), np.int64), *batches])
    return queries, items
