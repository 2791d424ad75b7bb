"""Rebuild invalid polygons: clean their rings, remove self-intersections, and dissolve overlaps.

The operators take and return a `shape` identifier and its `geometry` as nested arrays. Edges are paired by an
equi-join on grid cells sized to the shape's mean edge length, which distributes each shape across many tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ampatlas.functions.expressions import (
    with_columns,
    double,
    let_binding,
    aliased_columns,
)
from ampatlas.functions.numbers import all_finite
from ampatlas.functions.planar import edges_cross, on_edge, orientation
from ampatlas.geometry import wkb
from ampatlas.geometry.rings import polygonise
from ampatlas.operators import grid
from ampatlas.schemas import GEOMETRY_TYPE
from ampatlas.session import checkpoint

# Each pass removes all self-intersections that are not nested inside another.
MAX_UNCROSS_PASSES = 3

# Offset of the probe points on either side of an edge: about 0.01 mm.
_PROBE_DEGREES = 1e-10


def _close_rings(shapes: DataFrame) -> DataFrame:
    """Close open rings, dropping degenerate rings and any polygon whose shell is degenerate."""
    closed_rings = "transform(filter(polygon, ring -> size(ring) > 2), ring -> concat(ring, slice(ring, 1, 1)))"
    polygons_with_shell = "filter(geometry, polygon -> array_size(get(polygon, 0)) > 2)"
    return with_columns(
        shapes, geometry=f"transform({polygons_with_shell}, polygon -> {closed_rings})"
    )


def clean_rings(shapes: DataFrame) -> DataFrame:
    """Drop non-finite and consecutive duplicate vertices, then close the rings."""
    finite_vertices = f"filter(ring, v -> {all_finite('v.x', 'v.y')})"
    cleaned_ring = let_binding(
        "points",
        finite_vertices,
        "filter(points, (v, i) -> v != points[(i + 1) % size(points)])",
    )
    return _close_rings(
        with_columns(
            shapes,
            geometry=f"transform(geometry, rings -> transform(rings, ring -> {cleaned_ring}))",
        )
    )


def _index_edges_by_cell(rings: DataFrame) -> DataFrame:
    """Explode open rings into one row per `edge` and grid cell it crosses. `place` is the edge's index in its ring."""
    endpoints = (
        "arrays_zip(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)))"
    )
    vertex_pairs = rings.selectExpr(
        *grid.RING_KEY, f"posexplode({endpoints}) AS (place, ends)"
    )
    edges = vertex_pairs.selectExpr(
        *grid.RING_KEY, "place", "ends.ring.*", "ends.`1`.*"
    ).toDF(*grid.RING_KEY, "place", "x1", "y1", "x2", "y2")
    # Set a minimum cell size so that cell indices stay within the precision of the coordinates.
    cell_size_template = "greatest(avg(hypot(x2 - x1, y2 - y1)) OVER {0}, 1e-9 * max(abs(x1) + abs(y1)) OVER {0})"
    edge_cells = grid.explode_edges_to_cells(
        with_columns(edges, cell_size=cell_size_template.format("(PARTITION BY shape)"))
    )
    return with_columns(
        edge_cells, edge="struct(polygon_no, ring_no, place, x1, y1, x2, y2)"
    )


def _find_candidate_edge_pairs(edge_cells: DataFrame) -> DataFrame:
    """Self-join edges on shape and cell, returning the pairs `a`, `b` with `a < b`."""
    left, right = (
        edge_cells.selectExpr("shape", *grid.CELL_KEY, f"edge AS {alias}")
        for alias in "ab"
    )
    return left.join(right.hint("merge"), ["shape", *grid.CELL_KEY]).filter("a < b")


def _explode_open_rings(shapes: DataFrame) -> DataFrame:
    return with_columns(
        grid.explode_rings(shapes.select("shape", "geometry")),
        ring="slice(ring, 1, size(ring) - 1)",
    )


def _deduplicate_vertices(rings: DataFrame) -> DataFrame:
    """Deduplicate each ring's vertices, keeping the occurrence that adds the least path length."""
    prev_vertex = "ring[pmod(i - 1, size(ring))]"
    next_vertex = "ring[(i + 1) % size(ring)]"
    lengths = [
        f"hypot({p}.x - {q}.x, {p}.y - {q}.y)"
        for p, q in ((prev_vertex, "v"), ("v", next_vertex), (prev_vertex, next_vertex))
    ]
    occurrences = f"sort_array(transform(ring, (v, i) -> struct(v AS v, {lengths[0]} + {lengths[1]} - {lengths[2]}, i AS i)))"
    indices = let_binding(
        "visits",
        occurrences,
        "filter(visits, (visit, k) -> NOT visit.v <=> get(visits, k - 1).v).i",
    )
    return with_columns(
        rings, ring=f"transform(sort_array({indices}), place -> ring[place])"
    )


def uncross_edges(shapes: DataFrame) -> DataFrame:
    """Remove self-intersections from cleaned rings by reversing the vertices between crossing edges (2-opt).

    This assumes that the vertices are out of order. Crossings nested deeper than `MAX_UNCROSS_PASSES` are left
    for `dissolve` to split into separate polygons.
    """
    rings = checkpoint(_deduplicate_vertices(_explode_open_rings(shapes)))
    reversed_slice = "reverse(slice(ring, pair.first + 2, pair.last - pair.first))"
    extended_prefix = f"concat(done, slice(ring, size(done) + 1, pair.first + 1 - size(done)), {reversed_slice})"
    reordered_ring = f"""aggregate(
        crossings,
        slice(ring, 1, 0),
        (done, pair) -> if(pair.first >= size(done), {extended_prefix}, done),
        done -> concat(done, slice(ring, size(done) + 1, size(ring))))"""
    same_ring = "a.polygon_no = b.polygon_no AND a.ring_no = b.ring_no"
    pending_rings = rings
    for _ in range(MAX_UNCROSS_PASSES):
        crossings = (
            _find_candidate_edge_pairs(_index_edges_by_cell(pending_rings))
            .filter(f"{same_ring} AND {edges_cross('a', 'b')}")
            .groupBy(
                "shape", "a.polygon_no", "a.ring_no", *aliased_columns(first="a.place")
            )
            .agg(*aliased_columns(last="min(b.place)"))
            .groupBy(*grid.RING_KEY)
            .agg(
                *aliased_columns(
                    crossings="sort_array(collect_list(struct(first, last)))"
                )
            )
        )
        joined = rings.drop("crossings").join(crossings, list(grid.RING_KEY), "left")
        rings = checkpoint(with_columns(joined, ring=f"ifnull({reordered_ring}, ring)"))
        if (pending_rings := rings.filter("crossings IS NOT NULL")).isEmpty():
            break
    polygons = rings.groupBy("shape", "polygon_no").agg(
        *aliased_columns(rings="sort_array(collect_list(struct(ring_no, ring))).ring")
    )
    return _close_rings(
        polygons.groupBy("shape").agg(
            *aliased_columns(
                geometry="sort_array(collect_list(struct(polygon_no, rings))).rings"
            )
        )
    )


def _pieces(edge_cells: DataFrame) -> DataFrame:
    """Split edges at every intersection (noding) and return the distinct segments as `piece`."""
    fraction = f"try_divide({orientation('b', 'a.x1', 'a.y1')}, {orientation('b', 'a.x1', 'a.y1')} - {orientation('b', 'a.x2', 'a.y2')})"

    def coordinate_expr(axis: str) -> str:
        """Clamp an intersection coordinate to both edges' bounding boxes, so it is exact on axis-aligned edges."""
        lower_bounds, upper_bounds = (
            ", ".join(f"{func}({e}.{axis}1, {e}.{axis}2)" for e in "ab")
            for func in ("least", "greatest")
        )
        return f"least({upper_bounds}, greatest({lower_bounds}, a.{axis}1 + {fraction} * (a.{axis}2 - a.{axis}1))) AS {axis}"

    def split_point_expr(edge: str, other: str) -> str:
        start = f"struct({other}.x1 AS x, {other}.y1 AS y)"
        return f"{edge}, if({on_edge(edge, f'{other}.x1', f'{other}.y1')}, {start}, crossing)"

    crossing = f"if({edges_cross('a', 'b')}, struct({coordinate_expr('x')}, {coordinate_expr('y')}), NULL)"
    split_points = with_columns(
        _find_candidate_edge_pairs(edge_cells), crossing=crossing
    ).selectExpr(
        "shape",
        f"stack(2, {split_point_expr('a', 'b')}, {split_point_expr('b', 'a')}) AS (edge, point)",
    )
    endpoints = edge_cells.filter("cell_x = first_x").selectExpr(
        "shape",
        "edge",
        "explode(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y))) AS point",
        "cell_size",
    )
    position_along_edge = "(point.x - edge.x1) * (edge.x2 - edge.x1) + (point.y - edge.y1) * (edge.y2 - edge.y1)"
    points_by_edge = endpoints.unionByName(
        split_points.filter("point IS NOT NULL"), allowMissingColumns=True
    ).groupBy("shape", "edge")
    ordered_points = points_by_edge.agg(
        *aliased_columns(
            points=f"sort_array(collect_set(struct({position_along_edge}, point))).point",
            cell_size="max(cell_size)",
        )
    )
    segments = ordered_points.selectExpr(
        "shape",
        "cell_size",
        "inline(arrays_zip(points, slice(points, 2, size(points)))) AS (p, q)",
    )
    canonical_segment = "struct(least(p, q).x AS x1, least(p, q).y AS y1, greatest(p, q).x AS x2, greatest(p, q).y AS y2)"
    return (
        segments.filter("p != q")
        .select("shape", "cell_size", *aliased_columns(piece=canonical_segment))
        .distinct()
    )


def _extract_boundary_segments(segments: DataFrame, edge_cells: DataFrame) -> DataFrame:
    """Return the segments with the shape's interior on exactly one side. `hand` is 1 for left and -1 for right."""
    dx = "(piece.x2 - piece.x1)"
    dy = "(piece.y2 - piece.y1)"
    offset_scale = f"hand * {double(_PROBE_DEGREES)} / hypot({dx}, {dy})"
    probes = with_columns(
        with_columns(segments, hand="explode(array(1, -1))"),
        x=f"(piece.x1 + piece.x2) / 2 - {dy} * {offset_scale}",
        y=f"(piece.y1 + piece.y2) / 2 + {dx} * {offset_scale}",
    )
    edges_by_grid_row = (
        edge_cells.filter("cell_x = first_x")
        .select("shape", "cell_y", "edge")
        .hint("merge")
    )
    crosses_east_ray = f"(edge.y1 > y) != (edge.y2 > y) AND {orientation('edge', 'x', 'y')} * sign(edge.y2 - edge.y1) > 0"
    ray_crossings = (
        with_columns(probes, cell_y="floor(y / cell_size)")
        .join(edges_by_grid_row, ["shape", "cell_y"])
        .filter(crosses_east_ray)
    )
    probe_key = ("shape", "piece", "hand")
    in_rings = (
        ray_crossings.groupBy(*probe_key, "edge.polygon_no", "edge.ring_no")
        .count()
        .filter("count % 2 = 1")
    )
    in_polygons = (
        in_rings.repartition("shape", "piece")
        .groupBy(*probe_key, "polygon_no")
        .agg(*aliased_columns(ring="max(ring_no)"))
    )
    interior_sides = (
        in_polygons.filter("ring = 0")
        .groupBy("shape", "piece")
        .agg(*aliased_columns(hand="sign(min(hand) + max(hand))"))
    )
    return interior_sides.filter("hand != 0")


def _polygonise(outlines: pa.Array) -> pa.Array:
    return wkb.to_arrow(
        [polygonise(np.reshape(edges, (-1, 2, 2))) for edges in outlines.to_pylist()]
    )


def dissolve(shapes: DataFrame) -> DataFrame:
    """Rebuild the area enclosed by cleaned rings, merging overlapping shells and clipping each hole to its shell.

    Shapes with no area are dropped. Only the final step, polygonising the boundary edges, runs in Python.
    """
    edge_cells = checkpoint(_index_edges_by_cell(_explode_open_rings(shapes)))
    endpoints = "piece.x1, piece.y1", "piece.x2, piece.y2"
    directed_edge = f"if(hand > 0, array({endpoints[0]}, {endpoints[1]}), array({endpoints[1]}, {endpoints[0]}))"
    segments_by_shape = _extract_boundary_segments(
        _pieces(edge_cells), edge_cells
    ).groupBy("shape")
    outlines = segments_by_shape.agg(
        *aliased_columns(edges=f"sort_array(collect_list({directed_edge}))")
    )
    return outlines.select(
        "shape",
        *aliased_columns(geometry=arrow_udf(_polygonise, GEOMETRY_TYPE)("edges")),
    )
