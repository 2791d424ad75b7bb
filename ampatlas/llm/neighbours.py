"""Approximate nearest neighbour search by inner product, using a kd-tree over low-dimensional stable projections.

Based on Sun, Wang, Qin, Zhang and Lin, "SRS: solving c-approximate nearest neighbor queries in high dimensional
Euclidean space with a tiny index" (2014). An extra coordinate maps all vectors onto a sphere, where a larger inner
product means a smaller distance. A Gaussian projection to m dimensions multiplies each squared distance by a
chi-square variable with m degrees of freedom. A query scans candidates in order of projected distance and scores
each on the original vectors. It terminates early once a point as close as its k-th best would have been scanned with
the requested probability, so each true neighbour is found with at least that probability.

The top levels of the tree are fitted on a bounded sample and partition all rows into regions. Each region is
hash-partitioned into cells according to its row count, so duplicate vectors cannot overload a task, and each cell has
its own subtree. A query probes one cell of its own region first, then only the cells that the early-termination test
cannot prune.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, explode

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.llm.arrays import segment_indices, list_array, run_starts
from ampatlas.llm.corpus import materialise_and_clean_shuffles
from ampatlas.operators.joins import measure

CELL_BYTES = 8 * 2**20
LEAF_POINTS = 64
# Target number of queries that one task runs against one cell.
TASK_QUERIES = 1024
# Maximum number of projected rows sampled to fit the top levels of the tree.
SAMPLE_ROWS = 65_536

_MAX_TOP_DEPTH = 12
_SLAB_POINTS = 512
_TOLERANCE = 1e-9
_SQUARED_NORM = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile at `probability`, computed by bisection on the CDF."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(1000))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to a float64 matrix, zero-padding or truncating each row to `width`."""
    rows, columns = segment_indices(pc.list_value_length(lists).to_numpy())
    matrix = np.zeros((len(lists), max(width, columns.max(initial=0) + 1)))
    matrix[rows, columns] = pc.list_flatten(lists).to_numpy()
    return matrix[:, :width]


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _box_distances(
    point: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    return _squared_norms(np.clip(point, lows, highs) - point)


def _build_kd_tree(
    points: np.ndarray, depth: int
) -> tuple[list[int], list[float], list[np.ndarray]]:
    """Build a median-split kd-tree. Return the split axes and values in level order, and each leaf's row indices."""
    nodes = deque([np.arange(len(points))])
    axes = []
    split_values = []
    for _ in range(2 ** min(depth, max(len(points).bit_length() - 1, 0)) - 1):
        rows = nodes.popleft()
        axes.append(int(points[rows].var(axis=0).argmax()))
        rows, middle = (
            rows[np.argsort(points[rows, axes[-1]], kind="stable")],
            len(rows) // 2,
        )
        split_values.append(points[rows[middle], axes[-1]])
        nodes += [rows[:middle], rows[middle:]]
    return axes, split_values, list(nodes)


@dataclass(frozen=True)
class _ProjectedSpace:
    """The projection matrix, the maximum norm of the indexed vectors, and the top levels of the kd-tree."""

    projection: np.ndarray
    radius: float
    axes: np.ndarray
    cuts: np.ndarray

    @property
    def width(self) -> int:
        return len(self.projection) - 1

    def points(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _to_matrix(rows["point"], self.projection.shape[1])

    def place(
        self, as_queries: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add each vector's projected `point` and its `region`."""
        for batch in batches:
            norms = batch["length"].to_numpy()
            scales = norms if as_queries else np.full(len(batch), self.radius)
            augmented = [
                _to_matrix(batch["vector"], self.width) / scales[:, None],
                np.sqrt(1 - (norms / scales) ** 2),
            ]
            points = np.einsum("ij,jk->ik", np.column_stack(augmented), self.projection)
            nodes = np.zeros(len(batch), np.int64)
            for _ in range(len(self.axes).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (
                        points[np.arange(len(batch)), self.axes[nodes]]
                        >= self.cuts[nodes]
                    )
                )
            point_col = list_array(points.ravel(), np.full(len(batch), points.shape[1]))
            yield batch.append_column("point", point_col).append_column(
                "region", pa.array(nodes - len(self.axes))
            )

    def reach(self, min_score: float, norm: float, quantile: float) -> float:
        """Return the squared projected distance at which a search can stop, given the k-th best score `min_score`."""
        return quantile * (2 - 2 * min_score / (norm * self.radius)) + _TOLERANCE


class _Cell:
    """The rows of one cell sorted by leaf, with each leaf's bounding box."""

    def __init__(self, rows: pa.Table, space: _ProjectedSpace):
        rows = rows.sort_by([("leaf", "ascending"), ("id", "ascending")])
        self.ids = rows["id"].to_numpy()
        self.vectors = _to_matrix(rows["vector"], space.width)
        self._points = space.points(rows)
        self._starts = run_starts(rows["leaf"].to_numpy())
        self._sizes = np.diff(self._starts, append=len(rows))
        self._box = np.minimum.reduceat(
            self._points, self._starts
        ), np.maximum.reduceat(self._points, self._starts)

    def outwards(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield batches of row indices by ascending squared projected distance, with a lower bound for later rows."""
        leaf_distances = _box_distances(point, *self._box)
        order = np.argsort(leaf_distances)
        lower_bounds = np.append(leaf_distances[order], np.inf)
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        n_visited = 0
        while n_visited < len(order):
            yield rows[:0], lower_bounds[n_visited]
            leaves = order[n_visited : 4 * n_visited + 4]
            n_visited += len(leaves)
            leaf, offset = segment_indices(self._sizes[leaves])
            new_rows = self._starts[leaves][leaf] + offset
            rows = np.append(rows, new_rows)
            distances = np.append(
                distances, _squared_norms(self._points.take(new_rows, 0) - point)
            )
            ranked = np.argsort(distances)
            rows, distances = rows[ranked], distances[ranked]
            n_ready = np.searchsorted(distances, lower_bounds[n_visited], "right")
            for start in range(0, n_ready, _SLAB_POINTS):
                stop = min(start + _SLAB_POINTS, n_ready)
                yield rows[start:stop], distances[stop - 1]
            rows = rows[n_ready:]
            distances = distances[n_ready:]


def _search_cell(
    space: _ProjectedSpace, k: int, quantile: float, rows: pa.Table, probes: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    cell = _Cell(rows, space)
    query_columns = [probes[name].to_pylist() for name in ("id", "length", "floor")]
    for query_id, norm, min_score, vector, point in zip(
        *query_columns,
        _to_matrix(probes["vector"], space.width),
        space.points(probes),
        strict=True,
    ):
        ids, scores = results[0][1:]
        for batch, lower_bound in cell.outwards(point):
            exact_scores = np.einsum("ij,j->i", cell.vectors.take(batch, 0), vector)
            candidates = np.flatnonzero(
                (exact_scores >= min_score) & (cell.ids[batch] != query_id)
            )
            if len(candidates):
                ids = np.append(ids, cell.ids[batch[candidates]])
                scores = np.append(scores, exact_scores[candidates])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(top_k) == k else min_score
            if lower_bound > space.reach(min_score, norm, quantile):
                break
        results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the `id`, `vector` and `length` (L2 norm) of the valid rows, deduplicated by id."""
    rows = with_columns(
        vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector"),
        length=f"sqrt({_SQUARED_NORM})",
    )
    valid_rows = rows.filter(
        "id IS NOT NULL AND length > 0 AND length < double('infinity')"
    )
    return (
        valid_rows.groupBy("id")
        .agg(*aliased_columns(chosen="min(struct(vector, length))"))
        .select("id", "chosen.*")
    )


def _assign_cells(
    vectors: DataFrame, space: _ProjectedSpace, as_queries: bool = False
) -> DataFrame:
    schema = (
        f"{vectors.schema.toNullable().toDDL()}, point array<double>, region bigint"
    )
    return vectors.mapInArrow(partial(space.place, as_queries), schema)


class ProjectionIndex:
    """An approximate nearest neighbour index over every valid `embedding` in a table, keyed by `vec_id`.

    A row is excluded, both as a query and as a neighbour, if its id is null or its vector is null, empty or zero, or
    has a null or non-finite component. Valid rows are deduplicated by id, keeping the lexicographically smallest
    vector. Shorter vectors are zero-padded. Other columns are ignored.
    """

    def __init__(self, vectors: DataFrame, projections: int = 8, seed: int = 0):
        valid_vectors = materialise_and_clean_shuffles(_filter_valid_vectors(vectors))
        count, width, radius = valid_vectors.selectExpr(
            "count(*)", "ifnull(max(size(vector)), 1)", "max(length)"
        ).first()
        projection = np.random.default_rng(seed).standard_normal(
            (width + 1, projections)
        )
        space = _ProjectedSpace(
            projection, radius or 1.0, np.empty(0, np.int64), np.empty(0)
        )
        rows_per_cell = max(CELL_BYTES // (8 * width), 1)
        if count > rows_per_cell:
            sampled_vectors = valid_vectors.filter(
                f"pmod(xxhash64(id), {count // SAMPLE_ROWS + 1}) = 0"
            )
            sample = (
                _assign_cells(sampled_vectors, space)
                .select("id", "point")
                .orderBy("id")
                .limit(SAMPLE_ROWS)
                .toArrow()
            )
            axes, split_values, _ = _build_kd_tree(
                space.points(sample),
                min((count // rows_per_cell).bit_length(), _MAX_TOP_DEPTH),
            )
            space = replace(
                space, axes=np.array(axes, np.int64), cuts=np.array(split_values)
            )

        projected = _assign_cells(valid_vectors, space)
        box_exprs = {
            corner: f"array({', '.join(f'{agg_func}(point[{axis}])' for axis in range(projections))})"
            for corner, agg_func in (("low", "min"), ("high", "max"))
        }
        # At most 2 ** _MAX_TOP_DEPTH rows.
        self._regions = materialise_and_clean_shuffles(
            projected.groupBy("region").agg(
                *aliased_columns(parts=f"ceil(count(*) / {rows_per_cell})", **box_exprs)
            )
        )
        self._space = space

        def build_subtree(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("id")
            leaves = _build_kd_tree(
                space.points(rows), ((len(rows) - 1) // LEAF_POINTS).bit_length()
            )[2]
            leaf_ids = np.repeat(np.arange(len(leaves)), [len(leaf) for leaf in leaves])
            return rows.take(np.concatenate(leaves)).append_column(
                "leaf", pa.array(leaf_ids)
            )

        partitioned = self._in_cells(projected, "pmod(xxhash64(id), parts)").drop(
            "length"
        )
        schema = f"{partitioned.schema.toNullable().toDDL()}, leaf bigint"
        self.rows = materialise_and_clean_shuffles(
            partitioned.groupBy("region", "part").applyInArrow(build_subtree, schema)
        )

    def _in_cells(self, projected: DataFrame, part_expr: str) -> DataFrame:
        with_part_counts = projected.join(
            broadcast(self._regions.select("region", "parts")), "region"
        )
        return with_columns(with_part_counts, part=part_expr).drop("parts")

    def _visit(self, probes: DataFrame, k: int, quantile: float) -> DataFrame:
        """Return each probe's top `k` neighbours within its cell. Hot cells are salted and replicated across tasks."""
        space, cell_keys, probes = (
            self._space,
            ["region", "part"],
            materialise_and_clean_shuffles(probes),
        )
        salt_counts = measure(
            probes.groupBy(*cell_keys).agg(
                *aliased_columns(lanes=f"ceil(count(*) / {TASK_QUERIES})")
            )
        ).for_join()
        rows = with_columns(
            self.rows.join(salt_counts, cell_keys),
            lane="explode(sequence(0L, lanes - 1))",
        )
        queries = with_columns(
            probes.join(salt_counts, cell_keys), lane="pmod(xxhash64(id, part), lanes)"
        )

        def search_cell(rows: pa.Table, probes: pa.Table) -> pa.Table:
            return _search_cell(space, k, quantile, rows, probes)

        return (
            rows.groupBy(*cell_keys, "lane")
            .cogroup(queries.groupBy(*cell_keys, "lane"))
            .applyInArrow(search_cell, _NEIGHBOUR_SCHEMA)
        )

    def _regions_in_reach(self, queries: DataFrame, quantile: float) -> DataFrame:
        space = self._space
        regions = self._regions.toArrow()
        region_ids = regions["region"].to_numpy()
        boxes = [
            _to_matrix(regions[corner], space.projection.shape[1])
            for corner in ("low", "high")
        ]

        def find_candidate_regions(
            points: pa.Array, min_scores: pa.Array, norms: pa.Array
        ) -> pa.Array:
            max_distances = space.reach(
                min_scores.to_numpy(), norms.to_numpy(), quantile
            )
            pairs = zip(
                _to_matrix(points, space.projection.shape[1]),
                max_distances,
                strict=True,
            )
            candidates = [
                region_ids[_box_distances(point, *boxes) <= max_distance]
                for point, max_distance in pairs
            ]
            return pa.array(candidates, pa.list_(pa.int64()))

        return with_columns(
            queries,
            region=explode(
                arrow_udf(find_candidate_regions, "array<bigint>")(
                    "point", "floor", "length"
                )
            ),
        )

    def search(
        self, queries: DataFrame, k: int = 20, confidence: float = 0.97
    ) -> DataFrame:
        """Find the approximate top `k` indexed rows by inner product for each query, excluding the query's own id.

        `queries` has the same columns as the indexed table. Each true neighbour is found with probability at least
        `confidence`. Returns `query_id`, a 1-based `rank`, `vec_id`, and `score`: the inner product of the original
        vectors in double precision. Ties go to the smaller id. A query with fewer than `k` candidates returns them
        all. The result is empty if there are no queries or the index is empty.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive, and confidence between 0 and 1")
        quantile = chi_square_quantile(confidence, self._space.projection.shape[1])
        projected = materialise_and_clean_shuffles(
            _assign_cells(_filter_valid_vectors(queries), self._space, as_queries=True)
        )
        initial_probes = self._in_cells(
            with_columns(projected, floor="double('-infinity')"),
            "pmod(xxhash64(id), parts)",
        )
        initial_neighbours = materialise_and_clean_shuffles(
            self._visit(initial_probes, k, quantile)
        )

        min_scores = initial_neighbours.groupBy(*aliased_columns(id="query_id")).agg(
            *aliased_columns(floor=f"if(count(*) = {k}, min(score), NULL)")
        )
        bounded_queries = with_columns(
            projected.join(min_scores, "id", "left"),
            floor="ifnull(floor, double('-infinity'))",
            home="region",
        )
        unvisited_parts = "filter(sequence(0L, parts - 1), part -> region != home OR part != pmod(xxhash64(id), parts))"
        remaining_probes = self._in_cells(
            self._regions_in_reach(bounded_queries, quantile),
            f"explode({unvisited_parts})",
        )

        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        candidates = initial_neighbours.union(
            self._visit(remaining_probes, k, quantile)
        )
        return candidates.selectExpr("query_id", rank, "vec_id", "score").filter(
            f"rank <= {k}"
        )
