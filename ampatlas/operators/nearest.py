"""Exact nearest-neighbour join without a distance limit.

Targets are range-partitioned into tiles of bounded size. Each point is first searched in one nearby tile to get
an upper bound on its distance, and then only in the other tiles within that bound. Hot tiles are replicated and
their points salted to limit the work per task. Small target tables are broadcast instead.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ampatlas.functions.expressions import with_columns, double, aliased_columns
from ampatlas.functions.numbers import round_to_millimetres
from ampatlas.geometry.boxtree import BoxTree, concat_pairs, squared_box_distance
from ampatlas.operators.crs import project_points
from ampatlas.operators.joins import SizedTable, measure
from ampatlas.operators.regions import (
    TIE_TOLERANCE_M,
    RegionIndex,
    find_unmatched_locations,
)
from ampatlas.session import checkpoint

MAX_BROADCAST_TARGETS = 100_000
TILE_TARGETS = 16_000
TASK_POINTS = 64_000

# Only the tiles' bounding boxes are broadcast. Past this limit, tile size grows instead of tile count.
MAX_TILES = 1_000_000

_BATCH_POINTS = 8192

# Added to every search radius, so that rounding never prunes the nearest target.
_ROUNDING_TOLERANCE_M = 1e-6

_NEAR_TYPE = "array<struct<distance:double,label:string>>"
_NEAR_FIELD = f"near {_NEAR_TYPE}"


def _stack_coordinates(table: pa.Table | pa.RecordBatch, *columns: str) -> np.ndarray:
    return np.vstack([table[column].to_numpy() for column in columns])


def _build_list_array(
    row_indices: np.ndarray, num_rows: int, values: pa.Array
) -> pa.Array:
    """Group `values` into one list per row. The values must already be sorted by `row_indices`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


class _TileIndex:
    """Spatial index over one tile's targets for batched nearest-neighbour queries."""

    def __init__(self, targets: pa.Table):
        self._start = _stack_coordinates(targets, "x1", "y1")
        end = _stack_coordinates(targets, "x2", "y2")
        self._step = end - self._start
        self._labels = targets["label"].combine_chunks().dictionary_encode()
        self._tree = BoxTree(np.minimum(self._start, end), np.maximum(self._start, end))

    def _distance(self, points: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
        offset = points - self._start.take(target_idx, axis=1)
        direction = self._step.take(target_idx, axis=1)
        squared_length = (direction * direction).sum(axis=0)
        fraction = np.clip(
            (offset * direction).sum(axis=0)
            / np.where(squared_length > 0, squared_length, 1),
            0,
            1,
        )
        return np.hypot(*(offset - fraction * direction))

    def search(
        self, points: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each point's minimum distance and the (distance, label) entries within `tolerance` of it."""
        min_distance = self._distance(points, self._tree.nearby_item(points))

        def should_descend(
            query_idx: np.ndarray, level: int, nodes: np.ndarray
        ) -> np.ndarray:
            origins = points.take(query_idx, axis=1)
            radii = min_distance[query_idx] + tolerance + _ROUNDING_TOLERANCE_M
            in_range = (
                squared_box_distance(origins, *self._tree.boxes(level, nodes))
                <= radii**2
            )
            # Any target in a node gives an upper bound on the distance, so the radius shrinks during the descent.
            starts = self._start.take(
                self._tree.first_item(level, nodes), axis=1, mode="clip"
            )
            np.minimum.at(
                min_distance,
                query_idx,
                np.sqrt(((origins - starts) ** 2).sum(axis=0)) + _ROUNDING_TOLERANCE_M,
            )
            return in_range

        point_idx, target_idx = concat_pairs(
            self._tree.descend(points.shape[1], should_descend)
        )
        distance = self._distance(points.take(point_idx, axis=1), target_idx)
        np.minimum.at(min_distance, point_idx, distance)
        # Deduplicate the matches within tolerance by (point, label), keeping the closest.
        matches = np.flatnonzero(distance - min_distance[point_idx] <= tolerance)
        matches = matches[distance[matches].argsort()]
        label_idx = self._labels.indices.to_numpy()[target_idx[matches]]
        _, first_idx = np.unique(
            point_idx[matches] * len(self._labels.dictionary) + label_idx,
            return_index=True,
        )
        entries = [
            pa.array(distance[matches[first_idx]]),
            self._labels.dictionary.take(label_idx[first_idx]),
        ]
        return min_distance, _build_list_array(
            point_idx[matches[first_idx]],
            len(min_distance),
            pa.StructArray.from_arrays(entries, ["distance", "label"]),
        )


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)])


def _search_broadcast(
    points: DataFrame, targets: DataFrame, tolerance: float
) -> DataFrame:
    broadcast_targets = points.sparkSession.sparkContext.broadcast(targets.toArrow())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_index = _TileIndex(broadcast_targets.value)
        for batch in batches:
            yield batch.append_column(
                "near",
                tile_index.search(_stack_coordinates(batch, "x_m", "y_m"), tolerance)[
                    1
                ],
            )

    return points.mapInArrow(search_batches, _extend_schema(points, _NEAR_FIELD))


def _partition_into_tiles(targets: SizedTable) -> DataFrame:
    """Add a `tile` ID by range-partitioning into equal-sized strips by x, then splitting each strip by y."""
    num_tiles = min(MAX_TILES, math.ceil(targets.rows / TILE_TARGETS))
    strips = targets.frame.repartitionByRange(math.isqrt(num_tiles), "x1", "y1")
    partitioned = with_columns(strips, strip="spark_partition_id()").repartitionByRange(
        num_tiles, "strip", "y1", "x1"
    )
    # Both IDs are non-decreasing in sort order, so their sum uniquely identifies the (strip, partition) pair.
    return checkpoint(
        with_columns(partitioned, tile="strip + spark_partition_id()").drop("strip")
    )


def _cogroup_by_tile(
    points: DataFrame,
    tiles: DataFrame,
    process_batch: Callable[[_TileIndex, pa.RecordBatch], pa.RecordBatch],
    added_fields: str,
) -> DataFrame:
    """Cogroup points and targets by `tile` and apply `process_batch`, salting to about `TASK_POINTS` per group at most."""
    salt_counts = broadcast(
        points.groupBy("tile").agg(
            *aliased_columns(copies=f"ceil(count(*) / {TASK_POINTS})")
        )
    )
    salted_points = with_columns(
        points.join(salt_counts, "tile"), copy=pmod(xxhash64(*points.columns), "copies")
    ).drop("copies")
    replicated_tiles = with_columns(
        tiles.join(salt_counts, "tile"), copy="explode(sequence(0L, copies - 1))"
    ).drop("copies")
    schema = _extend_schema(salted_points, added_fields)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table, targets: pa.Table) -> pa.Table:
        if not group.num_rows:
            return arrow_schema.empty_table()
        tile_index = _TileIndex(targets)
        return pa.Table.from_batches(
            process_batch(tile_index, batch)
            for batch in group.to_batches(_BATCH_POINTS)
        ).cast(arrow_schema)

    groups = salted_points.groupBy("tile", "copy").cogroup(
        replicated_tiles.groupBy("tile", "copy")
    )
    return groups.applyInArrow(process_group, schema).drop("tile", "copy")


def _search_tiled(
    points: DataFrame, targets: SizedTable, tolerance: float
) -> DataFrame:
    tiles = _partition_into_tiles(targets)
    bounds_aggs = aliased_columns(
        x1="min(least(x1, x2))",
        y1="min(least(y1, y2))",
        x2="max(greatest(x1, x2))",
        y2="max(greatest(y1, y2))",
    )
    tile_bounds = tiles.groupBy("tile").agg(*bounds_aggs).toArrow()
    broadcast_bounds = points.sparkSession.sparkContext.broadcast(tile_bounds)

    def build_tile_tree() -> tuple[BoxTree, np.ndarray]:
        table = broadcast_bounds.value
        return (
            BoxTree(
                _stack_coordinates(table, "x1", "y1"),
                _stack_coordinates(table, "x2", "y2"),
            ),
            table["tile"].to_numpy(),
        )

    def assign_initial_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree, tile_ids = build_tile_tree()
        for batch in batches:
            yield batch.append_column(
                "tile",
                pa.array(
                    tile_ids[tree.nearby_item(_stack_coordinates(batch, "x_m", "y_m"))]
                ),
            )

    def search_tile(tile_index: _TileIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
        min_distance, neighbours = tile_index.search(
            _stack_coordinates(batch, "x_m", "y_m"), tolerance
        )
        radii = pa.array(min_distance + tolerance + _ROUNDING_TOLERANCE_M)
        return (
            batch.append_column("near", neighbours)
            .append_column("reach", radii)
            .append_column("visited", batch["tile"])
        )

    def find_remaining_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree, tile_ids = build_tile_tree()
        for batch in batches:
            point_idx, box_idx = concat_pairs(
                tree.within(
                    _stack_coordinates(batch, "x_m", "y_m"), batch["reach"].to_numpy()
                )
            )
            unvisited = np.flatnonzero(
                tile_ids[box_idx] != batch["visited"].to_numpy()[point_idx]
            )
            unvisited = unvisited[point_idx[unvisited].argsort()]
            yield batch.append_column(
                "others",
                _build_list_array(
                    point_idx[unvisited],
                    batch.num_rows,
                    pa.array(tile_ids[box_idx[unvisited]]),
                ),
            )

    result_fields = f"{_NEAR_FIELD}, reach double, visited int"
    assigned_points = checkpoint(
        points.mapInArrow(assign_initial_tile, _extend_schema(points, "tile int"))
    )
    first_pass = _cogroup_by_tile(assigned_points, tiles, search_tile, result_fields)
    first_pass = checkpoint(
        first_pass.mapInArrow(
            find_remaining_tiles, _extend_schema(first_pass, "others array<int>")
        )
    )
    second_pass = _cogroup_by_tile(
        first_pass.selectExpr(*points.columns, "explode(others) AS tile"),
        tiles,
        search_tile,
        result_fields,
    )
    merged = (
        first_pass.where("size(others) > 0")
        .drop("others")
        .unionByName(second_pass)
        .groupBy(*points.columns)
        .agg(*aliased_columns(near="flatten(collect_list(near))"))
    )
    return first_pass.where("size(others) = 0").select(*merged.columns).union(merged)


def join_nearest(
    points: DataFrame, targets: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Add `near`: (distance, label) entries covering every label within `tolerance` of the point's minimum distance.

    Args:
        points: Distinct rows with the coordinates `x_m` and `y_m`.
        targets: Segments from (x1, y1) to (x2, y2), each with a non-null string `label`. May be zero-length.
        tolerance: Maximum distance beyond the nearest target at which a label is still included.
    """
    sized_targets = measure(targets.select("label", "x1", "y1", "x2", "y2"))
    if not sized_targets.rows:
        return with_columns(points, near=f"cast(array() AS {_NEAR_TYPE})")
    if sized_targets.rows <= MAX_BROADCAST_TARGETS and sized_targets.is_small:
        return _search_broadcast(points, sized_targets.frame, tolerance)
    return _search_tiled(points, sized_targets, tolerance)


def find_nearest_regions(locations: DataFrame, index: RegionIndex) -> DataFrame:
    """Return the nearest region, at any distance, and the tie count for each record outside all regions."""
    unmatched = project_points(find_unmatched_locations(locations, index)).select(
        "record_id", "x_m", "y_m", "nearby"
    )
    nearest = join_nearest(
        unmatched,
        index.projected_edges.withColumnRenamed("shape", "label"),
        TIE_TOLERANCE_M,
    )
    # The index adds the regions whose projected shape contains the point, at distance 0.
    candidates = with_columns(
        nearest, near=f"concat(near, cast(ifnull(nearby, array()) AS {_NEAR_TYPE}))"
    )
    with_min_distance = with_columns(candidates, least="array_min(near.distance)")
    with_ties = with_columns(
        with_min_distance,
        tied=f"array_distinct(filter(near, entry -> entry.distance - least <= {double(TIE_TOLERANCE_M)}).label)",
    )
    return with_ties.selectExpr(
        "record_id",
        "array_min(tied) AS sa4_code",
        "round(least, 3) AS distance_m",
        "bigint(size(tied)) AS tied_regions",
    )


def add_nearest_distance(
    locations: DataFrame, origins: str, destinations: str
) -> DataFrame:
    """Return rows matching the SQL predicate `origins`, with `distance_m` to the nearest row matching `destinations`."""
    projected = checkpoint(
        project_points(locations.where(f"({origins}) OR ({destinations})"))
    )
    targets = projected.where(destinations).select("x_m", "y_m").distinct()
    nearest = join_nearest(
        projected.where(origins),
        targets.selectExpr(
            "'' AS label", "x_m AS x1", "y_m AS y1", "x_m AS x2", "y_m AS y2"
        ),
    )
    return nearest.selectExpr(
        *locations.columns,
        f"{round_to_millimetres('array_min(near.distance)')} AS distance_m",
    )
