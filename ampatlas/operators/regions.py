"""Spatially join points to their containing regions, with a nearest-region fallback."""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from ampatlas.functions.expressions import (
    constant_rows,
    with_columns,
    double,
    let_binding,
    aliased_columns,
)
from ampatlas.functions.numbers import all_finite, array_sum
from ampatlas.functions.projection import METRES_PER_DEGREE, albers
from ampatlas.operators import grid
from ampatlas.operators.checks import CheckFailed
from ampatlas.operators.crs import align_crs, get_epsg, make_points, project_edges
from ampatlas.operators.joins import (
    RECORD_ID,
    SizedTable,
    fits_broadcast,
    skew_safe_left_join,
    measure,
)
from ampatlas.schemas import REGION_FIELDS
from ampatlas.session import checkpoint
from ampatlas.settings import DEFAULT_STUDY

MATCH_WITHIN = "within"
MATCH_FALLBACK = "nearest_fallback"

# Two regions are tied if their distances differ by no more than this.
TIE_TOLERANCE_M = 0.001

# Upper bounds on index memory per cell and vertex. If this estimate fits a broadcast, the size is not measured.
_CELL_BYTES = 100
_VERTEX_BYTES = 800

# Finer cells cost more to build but let more points skip the edge tests, so the cell count scales with cluster size.
_MAX_EXTRA_CELLS = 1_000_000


def filter_regions_with_geometry(
    boundaries: DataFrame, state: str | None = None
) -> DataFrame:
    """Return the boundary features with a non-empty geometry, optionally filtered to one state."""
    with_geometry = boundaries.filter("size(flatten(array_compact(geometry))) > 0")
    return (
        with_geometry
        if state is None
        else with_geometry.filter(col("ste_code26") == state)
    )


def _round_to_power_of_two(size: float) -> float:
    return 2.0 ** round(math.log2(size))


def fallback_outcome_expr(tolerance: str) -> str:
    """Return SQL for the fallback reject reason (null if matched) from the columns of `RegionIndex.measure_misses`."""
    return f"CASE WHEN nearest_m IS NULL OR nearest_m > {tolerance} THEN 'too_far' WHEN is_tied THEN 'tie' END"


class RegionIndex:
    """A spatial grid index of regions, in degrees for containment tests and in metres for distances.

    Cell size is derived from the vertex count and is at least the mean edge length, so the vertex count bounds
    the index size. A small index is broadcast, so points are neither shuffled nor grouped, however many share a
    position. For a larger index, each lookup table is measured and shuffled only if it is too large to broadcast.
    In that case only skewed cells are salted, and only unmatched points are shuffled a second time. The joins
    also support streaming DataFrames.

    Args:
        regions: Features with the boundary attributes and a `geometry` with a declared CRS.
        tolerance_m: The maximum distance at which a point outside all regions is still matched.
        keep: Build the index once and checkpoint it, for callers that join with it repeatedly.
        row_id: Columns that uniquely identify a point. Used to salt skewed cells if the index cannot be broadcast.
    """

    def __init__(
        self,
        regions: DataFrame,
        tolerance_m: float = DEFAULT_STUDY.tolerance_m,
        keep: bool = False,
        row_id: Sequence[str] = RECORD_ID,
    ):
        if not 0 <= tolerance_m < math.inf:
            raise ValueError(
                f"The tolerance must be a distance in metres, not {tolerance_m}"
            )
        self.epsg = get_epsg(regions, "geometry")
        self.tolerance_m = tolerance_m
        self._regions = regions
        self._keep = keep
        self._row_id = row_id
        self._cores = regions.sparkSession.sparkContext.defaultParallelism
        self._rings = grid.explode_rings(
            regions.selectExpr("sa4_code26 AS shape", "geometry")
        )
        vertex_count, cell_degrees = self._measure()
        self._is_small = fits_broadcast(
            self._cells(vertex_count) * _CELL_BYTES + vertex_count * _VERTEX_BYTES
        )
        self._margin_m = tolerance_m + 2 * TIE_TOLERANCE_M
        self._cell_degrees = _round_to_power_of_two(cell_degrees)
        self._cell_metres = _round_to_power_of_two(
            2 * max(cell_degrees * METRES_PER_DEGREE, self._margin_m)
        )

    @property
    def keeps_order(self) -> bool:
        """Whether all joins are guaranteed to preserve the input row order."""
        return self._is_small

    def build(self) -> Self:
        """Eagerly build all lookup tables of a `keep=True` index, instead of on first use."""
        for attr_name in ("_tiles_in_degrees", "_tiles_in_metres", "_attributes"):
            getattr(self, attr_name)
        return self

    def _cells(self, vertex_count: int) -> int:
        return vertex_count + min(vertex_count * self._cores // 2, _MAX_EXTRA_CELLS)

    def _measure(self) -> tuple[int, float]:
        """Return the vertex count and a suitable cell size in degrees."""
        edge_length = "abs(v.x - ring[greatest(i - 1, 0)].x) + abs(v.y - ring[greatest(i - 1, 0)].y)"
        ring_length = array_sum(f"transform(ring, (v, i) -> {edge_length})")
        vertex_count, bbox_area, total_length = (
            self._rings.selectExpr(
                f"filter(ring, v -> {all_finite('v.x', 'v.y')}) AS ring"
            )
            .selectExpr(
                "sum(size(ring))",
                "sum((array_max(ring.x) - array_min(ring.x)) * (array_max(ring.y) - array_min(ring.y)))",
                f"sum({ring_length})",
            )
            .first()
        )
        if not total_length:
            return 0, 1.0
        return vertex_count, max(
            math.sqrt(bbox_area / self._cells(vertex_count)),
            total_length / vertex_count,
        )

    @cached_property
    def _edges(self) -> DataFrame:
        return grid.explode_edges(self._rings)

    @cached_property
    def projected_edges(self) -> DataFrame:
        """The edges of all regions in metres; `shape` is the region's code."""
        return project_edges(self._edges)

    @cached_property
    def _tiles_in_degrees(self) -> DataFrame | SizedTable:
        return self._ready(
            grid.resolve_interior_cells(self._cut(self._edges, self._cell_degrees)),
            grid.CELL_KEY,
        )

    @cached_property
    def _tiles_in_metres(self) -> DataFrame | SizedTable:
        return self._ready(
            self._cut(self.projected_edges, self._cell_metres, self._margin_m),
            grid.CELL_KEY,
        )

    @cached_property
    def _attributes(self) -> DataFrame | SizedTable:
        return self._ready(
            self._regions.select(*aliased_columns(**REGION_FIELDS)), ["sa4_code"]
        )

    def _cut(
        self, edges: DataFrame, cell_size: float, margin: float = 0.0
    ) -> DataFrame:
        with_cell_size = with_columns(edges, cell_size=double(cell_size))
        return grid.tile_edges(
            with_cell_size, margin=margin, tasks=self._cores if self._is_small else None
        )

    def _ready(
        self, table: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame | SizedTable:
        if self._is_small:
            return checkpoint(table) if self._keep else table
        return measure(
            table.withColumn("lookup_key", struct(*join_keys)).drop(*join_keys)
        )

    def _look_up(
        self,
        points: DataFrame,
        table: DataFrame | SizedTable,
        join_keys: Sequence[str],
        row_id: Sequence[str],
    ) -> DataFrame:
        if self._is_small:
            return points.join(broadcast(table), list(join_keys), "left")
        return skew_safe_left_join(
            points,
            f"if({join_keys[0]} IS NULL, NULL, struct({', '.join(join_keys)}))",
            table,
            row_id,
        )

    def _join_cells(
        self,
        points: DataFrame,
        x: str,
        y: str,
        tiles: DataFrame | SizedTable,
        cell_size: float,
    ) -> DataFrame:
        """Add the position (_x, _y) and its cell key, then left join the index entry for that cell."""
        size_expr = double(cell_size)
        keyed = points.selectExpr(
            "*",
            f"{x} AS _x",
            f"{y} AS _y",
            f"floor(_x / {size_expr}) AS cell_x",
            f"floor(_y / {size_expr}) AS cell_y",
        )
        return self._look_up(keyed, tiles, grid.CELL_KEY, self._row_id)

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the codes of the regions that strictly contain `point` (`containing`) or touch it (`bordering`)."""
        if (epsg := get_epsg(points, "point")) != self.epsg:
            raise CheckFailed(
                "crs_mismatch",
                f"points are in EPSG:{epsg} and regions in EPSG:{self.epsg}",
            )
        point_in_polygon = let_binding(
            "hits",
            grid.ring_hits_expr("tiles", "_x", "_y"),
            f"struct({grid.containing_shapes_expr('hits')}, {grid.touching_shapes_expr('hits')})",
        )
        matches = f"if(tiles IS NULL, struct(ifnull(covering, array()), array()), {point_in_polygon})"
        joined = self._join_cells(
            points, "point.x", "point.y", self._tiles_in_degrees, self._cell_degrees
        )
        located = joined.selectExpr(
            "*", f"inline(array({matches})) AS (containing, bordering)"
        )
        return located.drop(*grid.CELL_KEY, "tiles", "covering", "_x", "_y")

    def measure_misses(self, located: DataFrame) -> DataFrame:
        """For points that no region contains, add `nearest_code`, `nearest_m`, `is_tied` and all `nearby` regions.

        These columns are null if no region is within the tolerance. Projection distorts long edges, so a point
        can be outside a region in degrees but inside it in metres; its distance is then 0.
        """
        if self._is_small or self._tiles_in_metres.is_small:
            return self._with_distances(located)
        unmatched = self._with_distances(located.filter("size(containing) = 0"))
        return unmatched.unionByName(
            located.filter("size(containing) > 0"), allowMissingColumns=True
        )

    def _with_distances(self, located: DataFrame) -> DataFrame:
        x, y = (
            f"if(size(containing) = 0, {coordinate}, NULL)"
            for coordinate in albers("point.x", "point.y")
        )
        containing_codes = let_binding(
            "hits",
            grid.ring_hits_expr("tiles", "_x", "_y"),
            grid.containing_shapes_expr("hits"),
        )
        nearby = f"""sort_array(concat(
            transform({containing_codes}, code -> named_struct('distance', 0D, 'shape', code)),
            {grid.ring_distances_expr("tiles", "_x", "_y", self._margin_m)}))"""
        tie_condition = f"other.shape != best.shape AND other.distance - best.distance <= {double(TIE_TOLERANCE_M)}"
        match_struct = f"struct(best.shape, best.distance, exists(nearby, other -> {tie_condition}), nearby)"
        nearest = let_binding(
            "nearby", nearby, f"transform(slice(nearby, 1, 1), best -> {match_struct})"
        )
        with_distances = self._join_cells(
            located, x, y, self._tiles_in_metres, self._cell_metres
        ).selectExpr(
            "*",
            f"inline_outer(if(tiles IS NULL, NULL, {nearest})) AS (nearest_code, nearest_m, is_tied, nearby)",
        )
        return with_distances.drop(*grid.CELL_KEY, "tiles", "_x", "_y")

    def points_of(self, locations: DataFrame) -> DataFrame:
        """Add a `point` column in the regions' CRS to rows with typed coordinates."""
        return align_crs(make_points(locations), "point", self.epsg)

    def assign(self, locations: DataFrame) -> DataFrame:
        """Assign a region or a reject reason to every row with typed coordinates.

        Adds `sa4_code`, `sa4_match_method`, `sa4_match_distance_m` and `reject_reason`. Ambiguous matches are
        rejected: points inside multiple regions, and points whose nearest regions are tied.
        """
        with_distances = self.measure_misses(self.locate(self.points_of(locations)))
        classified = with_columns(
            with_distances,
            reject_reason=f"""CASE
                WHEN point IS NULL THEN 'invalid_coordinates'
                WHEN size(containing) > 1 THEN 'overlap'
                WHEN size(containing) = 0 THEN {fallback_outcome_expr(double(self.tolerance_m))} END""",
        )
        return classified.selectExpr(
            *locations.columns,
            "if(reject_reason IS NULL, ifnull(nearest_code, get(containing, 0)), NULL) AS sa4_code",
            f"if(reject_reason IS NULL, if(nearest_code IS NULL, '{MATCH_WITHIN}', '{MATCH_FALLBACK}'), NULL) AS sa4_match_method",
            "if(reject_reason IS NULL, round(nearest_m, 3), NULL) AS sa4_match_distance_m",
            "reject_reason",
        )

    def describe(self, assigned: DataFrame, row_id: Sequence[str] = ()) -> DataFrame:
        """Join the region's name, parent area and area on `sa4_code`. Pass `row_id` for rows other than points."""
        return self._look_up(
            assigned, self._attributes, ["sa4_code"], row_id or self._row_id
        )


def join_within(points: DataFrame, index: RegionIndex) -> DataFrame:
    """Add `match_count`, the number of regions that strictly contain the point, and `sa4_code` for unique matches."""
    return index.locate(points).selectExpr(
        *points.columns,
        "bigint(size(containing)) AS match_count",
        "if(size(containing) = 1, containing[0], NULL) AS sa4_code",
    )


def join_intersects(points: DataFrame, index: RegionIndex) -> DataFrame:
    """Left join each point to every region that contains or touches it. Unmatched points get null region columns."""
    matches = index.locate(points).selectExpr(
        "*", "posexplode_outer(concat(containing, bordering)) AS (place, sa4_code)"
    )
    return matches.selectExpr(
        *points.columns, "sa4_code", "place >= size(containing) AS on_boundary"
    )


def find_unmatched_locations(locations: DataFrame, index: RegionIndex) -> DataFrame:
    """Return the rows with valid coordinates that no region contains, with the columns of `measure_misses`."""
    located = index.locate(index.points_of(locations.filter("NOT coordinate_invalid")))
    return index.measure_misses(located.filter("size(containing) = 0"))


def profile_matches(assigned: DataFrame) -> DataFrame:
    """Count rows by match method or reject reason."""
    outcomes = assigned.groupBy(
        *aliased_columns(
            outcome="ifnull(sa4_match_method, reject_reason)",
            matched="reject_reason IS NULL",
        )
    ).agg(
        *aliased_columns(
            location_count="count(*)", max_distance_m="max(sa4_match_distance_m)"
        )
    )
    # There are at most six outcomes, so it is safe to collect them into one row with their total.
    with_total = outcomes.selectExpr(
        "sum(location_count) AS total", "collect_list(struct(*)) AS outcomes"
    )
    return with_total.selectExpr("total", "inline(outcomes)").selectExpr(
        "outcome",
        "matched",
        "location_count",
        "location_count / total AS share",
        "max_distance_m",
    )


def sweep_tolerances(
    locations: DataFrame, regions: DataFrame, tolerances_cm: Sequence[int]
) -> DataFrame:
    """Count the fallback outcomes at each tolerance. Distances are computed once, at the largest tolerance."""
    tolerances_expr = f"explode(array({', '.join(str(int(tolerance)) for tolerance in sorted(set(tolerances_cm)))})) AS tolerance_cm"
    unmatched = find_unmatched_locations(
        locations, RegionIndex(regions, max(tolerances_cm) / 100)
    )
    outcomes = unmatched.selectExpr("*", tolerances_expr).selectExpr(
        "tolerance_cm",
        "nearest_code",
        f"ifnull({fallback_outcome_expr('tolerance_cm / 100')}, 'recovered') AS outcome",
    )
    all_tolerances = constant_rows(locations.sparkSession, tolerances_expr)
    return (
        outcomes.unionByName(all_tolerances, allowMissingColumns=True)
        .groupBy("tolerance_cm")
        .agg(
            *aliased_columns(
                recovered="count_if(outcome = 'recovered')",
                tied="count_if(outcome = 'tie')",
                too_far="count_if(outcome = 'too_far')",
                regions_gaining="count(DISTINCT if(outcome = 'recovered', nearest_code, NULL))",
            )
        )
    )
