"""Find regions that touch or overlap.

Two regions overlap if their boundaries cross, if a ring of one lies inside the other, or if their interiors share
an angular sector at a touch point. The last test distinguishes adjacent regions from coincident ones without
constructing new points, which rounding could place on either side of a boundary.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    aliased_columns,
)
from ampatlas.functions.numbers import array_sum
from ampatlas.functions.planar import edges_cross, on_edge
from ampatlas.operators import grid
from ampatlas.operators.crs import with_epsg
from ampatlas.operators.regions import RegionIndex
from ampatlas.session import checkpoint

_PAIR_KEY = ("code_a", "code_b")


def _orient_edges(rings: DataFrame) -> DataFrame:
    """Explode rings into edges, oriented with the region's interior on the left."""
    shoelace_term = "(v.x - ring[0].x) * (ring[(i + 1) % size(ring)].y - ring[pmod(i - 1, size(ring))].y)"
    signed_area = array_sum(f"transform(ring, (v, i) -> {shoelace_term})")
    edges = grid.explode_edges(
        with_columns_no_pushdown(rings, forward=f"({signed_area} > 0) = (ring_no = 0)")
    )
    oriented_edge = "if(forward, struct(x1, y1, x2, y2), struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2))"
    return edges.selectExpr("shape", "x1", "y1", "x2", "y2", f"{oriented_edge} AS edge")


def _find_candidate_edge_pairs(edges: DataFrame) -> DataFrame:
    """Return pairs of edges `a` and `b` from different regions that pass through the same grid cell.

    Each edge is indexed at the grid level whose cell size is about its length, and probes that level and all coarser
    ones. Pairs therefore join at the longer edge's level. Few edges fit in a cell of their own length, limiting fan-out.
    """
    sized_edges = with_columns(
        edges, cell_size=grid.quantise_cell_size("hypot(x2 - x1, y2 - y1)")
    )
    edges_by_level = sized_edges.withColumnRenamed("cell_size", "home_size").selectExpr(
        "*", f"explode({grid.distinct_cell_sizes_expr(sized_edges)}) AS cell_size"
    )
    join_keys = ["cell_size", *grid.CELL_KEY]
    indexed_edges = grid.explode_edges_to_cells(sized_edges).selectExpr(
        *join_keys, "struct(shape, edge) AS host"
    )
    probe_edges = grid.explode_edges_to_cells(
        edges_by_level.filter("cell_size >= home_size")
    ).selectExpr(*join_keys, "home_size", "struct(shape, edge) AS guest")
    pairs = probe_edges.join(indexed_edges.hint("merge"), join_keys).filter(
        "guest.shape < host.shape OR guest.shape > host.shape AND home_size < cell_size"
    )
    ordered_pairs = pairs.selectExpr(
        "least(guest, host) AS first", "greatest(guest, host) AS second"
    )
    return ordered_pairs.selectExpr(
        "first.shape AS code_a",
        "second.shape AS code_b",
        "first.edge AS a",
        "second.edge AS b",
    )


def _find_intersecting_edges(edges: DataFrame) -> DataFrame:
    """Return pairs of edges `a` and `b` from different regions that cross, or touch at the points in `contacts`."""

    def touch_point_expr(edge: str, endpoint: int, other_edge: str) -> str:
        x = f"{edge}.x{endpoint}"
        y = f"{edge}.y{endpoint}"
        return f"if({on_edge(other_edge, x, y)}, struct({x} AS x, {y} AS y), NULL)"

    touch_points = ", ".join(
        touch_point_expr(edge, endpoint, other_edge)
        for edge, other_edge in ("ab", "ba")
        for endpoint in (1, 2)
    )
    candidates = with_columns_no_pushdown(
        _find_candidate_edge_pairs(edges),
        crosses=edges_cross("a", "b"),
        contacts=f"array({touch_points})",
    )
    return candidates.filter(
        "crosses OR coalesce(contacts[0], contacts[1], contacts[2], contacts[3]) IS NOT NULL"
    )


def _check_overlap_at_contacts(intersections: DataFrame) -> DataFrame:
    """Check whether the two regions' interiors share an angular sector at each touch point.

    A counter-clockwise sweep around the point enters a region at an outgoing edge and exits at an incoming edge.
    """

    def ray_expr(edge: str, endpoint: int) -> str:
        depth_delta = 1 if endpoint == 2 else -1
        delta_fields = f"{depth_delta * (edge == 'a')} AS step_a, {depth_delta * (edge == 'b')} AS step_b"
        return f"struct({edge}.x{endpoint} - x AS dx, {edge}.y{endpoint} - y AS dy, {delta_fields})"

    point_key = (*_PAIR_KEY, "x", "y")
    rays = (
        intersections.selectExpr(*_PAIR_KEY, "a", "b", "inline(contacts)")
        .selectExpr(
            *point_key,
            f"inline(array({', '.join(ray_expr(edge, endpoint) for edge in 'ab' for endpoint in (1, 2))}))",
        )
        .filter("dx != 0 OR dy != 0")
        .repartition(*point_key)
        .distinct()
    )
    # Sorting by half-plane and slope is equivalent to sorting by angle, but collinear rays compare exactly equal.
    directions = rays.groupBy(
        *point_key,
        *aliased_columns(
            western="dx < 0 OR dx = 0 AND dy < 0",
            slope="if(dx = 0, double('inf'), dy / dx)",
        ),
    ).agg(*aliased_columns(step_a="sum(step_a)", step_b="sum(step_b)"))
    sweep_window = f"PARTITION BY {', '.join(point_key)} ORDER BY western, slope"
    depths = with_columns(
        directions,
        in_a=f"sum(step_a) OVER ({sweep_window})",
        in_b=f"sum(step_b) OVER ({sweep_window})",
    )
    return depths.groupBy(*point_key).agg(
        *aliased_columns(overlaps="max(in_a + in_b) - min(in_a) - min(in_b) > 1")
    )


def _find_enclosed_rings(regions: DataFrame, rings: DataFrame) -> DataFrame:
    """Return region pairs where a ring of one has its first vertex strictly inside the other."""
    index = RegionIndex(regions, row_id=grid.RING_KEY)
    first_vertices = with_epsg(
        rings.selectExpr(*grid.RING_KEY, "ring[0] AS point"), "point", index.epsg
    )
    containing_regions = (
        index.locate(first_vertices)
        .selectExpr("shape", "explode(containing) AS host")
        .filter("shape != host")
    )
    return containing_regions.selectExpr(
        "least(shape, host) AS code_a",
        "greatest(shape, host) AS code_b",
        "true AS overlaps",
    )


def find_overlaps(regions: DataFrame) -> DataFrame:
    """Return one row per pair of regions that share a point, with `interiors_overlap` and `same_state` flags."""
    rings = grid.explode_rings(regions.selectExpr("sa4_code26 AS shape", "geometry"))
    intersections = checkpoint(_find_intersecting_edges(_orient_edges(rings)))
    pairs = (
        intersections.selectExpr(*_PAIR_KEY, "crosses AS overlaps")
        .union(_check_overlap_at_contacts(intersections).select(*_PAIR_KEY, "overlaps"))
        .union(_find_enclosed_rings(regions, rings))
        .groupBy(*_PAIR_KEY)
        .agg(*aliased_columns(interiors_overlap="bool_or(overlaps)"))
    )
    for side in "ab":
        states = regions.selectExpr(
            f"sa4_code26 AS code_{side}", f"ste_code26 AS state_{side}"
        )
        pairs = pairs.join(states, f"code_{side}")
    return pairs.selectExpr(
        *_PAIR_KEY, "interiors_overlap", "state_a = state_b AS same_state"
    )
