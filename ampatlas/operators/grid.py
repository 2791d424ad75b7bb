"""Tile polygons into grid cells, so that a spatial join becomes an equi-join on the cell.

Point-in-polygon tests use ray casting: a point is inside a ring if an eastward ray crosses an odd number of edges.
Within a cell, the crossing count has three components, which together form the ring's *tile* for that cell:

* `edges`: the edges that intersect the cell, which are tested individually;
* `parity`: the parity of crossings of the row's top boundary east of the cell, constant for all points in the cell;
* `turns`: the y-coordinates at which one of those edges ends east of the cell, flipping the parity.

The test is exact and uses only local edges. A cell in a ring's interior has no edges.

Shapes have the columns `shape` (an identifier), `geometry` and `cell_size`, which must be a power of two so
that dividing by it is exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import (
    with_columns,
    double,
    let_binding,
    aliased_columns,
)
from ampatlas.functions.numbers import all_finite
from ampatlas.functions.planar import edge_distance, orientation

CELL_KEY = ("cell_x", "cell_y")
RING_KEY = ("shape", "polygon_no", "ring_no")

# Edges are buffered by this fraction of a cell, which far exceeds the rounding error from clipping.
_EPSILON = 1e-6

# 4**-12 degrees is less than a centimetre.
_MIN_GRID_LEVEL = -12


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Explode `geometry` into one row per `ring`, with its `polygon_no` and `ring_no`. Ring 0 is the shell."""
    passthrough_cols = [name for name in shapes.columns if name != "geometry"]
    polygons = shapes.selectExpr(
        *passthrough_cols, "posexplode(geometry) AS (polygon_no, polygon)"
    )
    return polygons.selectExpr(
        *passthrough_cols, "polygon_no", "posexplode(polygon) AS (ring_no, ring)"
    ).filter("size(ring) > 0")


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode `ring` into one row per edge from (x1, y1) to (x2, y2), closing any open ring."""
    passthrough_cols = [name for name in rings.columns if name != "ring"]
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    pairs = rings.selectExpr(
        *passthrough_cols, f"inline(arrays_zip(ring, {next_vertices})) AS (a, b)"
    )
    return pairs.selectExpr(
        *passthrough_cols, "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2"
    ).filter(f"(x1 != x2 OR y1 != y2) AND {all_finite('x1', 'y1', 'x2', 'y2')}")


def quantise_cell_size(length: str) -> str:
    """Return SQL that rounds a length in degrees to a power of four, limiting the number of distinct cell sizes."""
    return f"pow(4, greatest(rint(log(4, {length})), {_MIN_GRID_LEVEL}))"


def distinct_cell_sizes_expr(df: DataFrame) -> str:
    """Collect the distinct quantised `cell_size` values and return them as a SQL array literal."""
    sizes = sorted(row.cell_size for row in df.select("cell_size").distinct().collect())
    return f"cast(array({', '.join(map(double, sizes))}) AS array<double>)"


def explode_edges_to_cells(edges: DataFrame, margin: float = 0.0) -> DataFrame:
    """Return one row per edge and cell within `margin` of it; `first_x` is the grid row's westernmost such cell.

    Each edge is first clipped to each grid row, so the output scales with its length rather than its bounding box.
    """
    buffer = f"({double(margin)} + {double(_EPSILON)} * cell_size)"

    def cell_range_expr(low: str, high: str) -> str:
        return f"sequence(floor(({low} - {buffer}) / cell_size), floor(({high} + {buffer}) / cell_size))"

    def interpolate_x(y: str, x_if_horizontal: str) -> str:
        return f"if(y1 = y2, {x_if_horizontal}, x1 + (x2 - x1) * least(1, greatest(0, ({y} - y1) / (y2 - y1))))"

    grid_rows = edges.selectExpr(
        "*",
        f"explode({cell_range_expr('least(y1, y2)', 'greatest(y1, y2)')}) AS cell_y",
    )
    x_bounds = f"{interpolate_x(f'cell_y * cell_size - {buffer}', 'x1')}, {interpolate_x(f'(cell_y + 1) * cell_size + {buffer}', 'x2')}"
    edge_cells = grid_rows.selectExpr(
        "*",
        f"posexplode({cell_range_expr(f'least({x_bounds})', f'greatest({x_bounds})')}) AS (step, cell_x)",
    )
    return with_columns(edge_cells, first_x="cell_x - step").drop("step")


def _build_boundary_tiles(edge_cells: DataFrame) -> DataFrame:
    """Group edges by ring and cell. `rises` counts each top-boundary crossing once, in the edge's first cell."""

    def parity_flips_expr(x: str, y: str) -> str:
        return f"collect_list(if(floor({y} / cell_size) = cell_y AND floor({x} / cell_size) > cell_x, {y}, NULL))"

    # Orient every edge northward so that adjacent polygons classify points on a shared boundary consistently.
    northward_edge = "if(y1 <= y2, struct(x1, y1, x2, y2), struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2))"
    crosses_top = "(floor(y1 / cell_size) > cell_y) != (floor(y2 / cell_size) > cell_y)"
    return edge_cells.groupBy(*RING_KEY, "cell_size", "cell_y", "cell_x").agg(
        *aliased_columns(
            edges=f"collect_list({northward_edge})",
            turns=f"concat({parity_flips_expr('x1', 'y1')}, {parity_flips_expr('x2', 'y2')})",
            rises=f"count_if(cell_x = first_x AND {crosses_top})",
        )
    )


def tile_edges(
    edges: DataFrame,
    by: Sequence[str] = (),
    margin: float = 0.0,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per `by` group and cell, with the `tiles` of all rings covering it or within `margin` of it.

    The work is partitioned by grid row and needs a single shuffle. Set `tasks` to fix the partition count when a
    few edges fan out into many cells, since Spark would otherwise size the shuffle by the edges' size in bytes.
    """
    edge_cells = explode_edges_to_cells(edges, margin)
    edge_cells = (
        edge_cells.repartition(tasks, *by, "cell_y")
        if tasks
        else edge_cells.repartition(*by, "cell_y")
    )
    westward_window = (
        f"PARTITION BY {', '.join(RING_KEY)}, cell_size, cell_y ORDER BY cell_x DESC"
    )
    boundary_tiles = _build_boundary_tiles(edge_cells).selectExpr(
        "*",
        f"sum(rises) OVER ({westward_window} ROWS UNBOUNDED PRECEDING) AS crossed",
        f"lead(cell_x) OVER ({westward_window}) AS next_x",
    )
    # Scanline fill: after an odd number of crossings, the cells up to the next boundary cell are interior.
    filled = boundary_tiles.selectExpr(
        "*",
        "explode(sequence(if(crossed % 2 = 1, ifnull(next_x + 1, cell_x), cell_x), cell_x)) AS filled_x",
    )
    tile = """struct(
        shape,
        polygon_no,
        ring_no > 0 AS is_hole,
        int(if(filled_x = cell_x, crossed - rises, crossed) % 2) AS parity,
        if(filled_x = cell_x, turns, array()) AS turns,
        if(filled_x = cell_x, edges, array()) AS edges)"""
    return filled.groupBy(*by, "cell_y", *aliased_columns(cell_x="filled_x")).agg(
        *aliased_columns(tiles=f"collect_list({tile})")
    )


def _inside_ring_expr(tile: str, x: str, y: str) -> str:
    """Return SQL that is true for a point inside the tile's ring, false outside it and null on its boundary."""
    crossing = f"""CASE
        WHEN {y} < e.y1 OR {y} > e.y2 THEN 0
        WHEN {orientation("e", x, y)} > 0 THEN int({y} < e.y2)
        WHEN {orientation("e", x, y)} < 0 OR ({x} - e.x1) * ({x} - e.x2) > 0 THEN 0 END"""
    east_crossings = (
        f"{tile}.parity + size(filter({tile}.turns, height -> height > {y}))"
    )
    return f"aggregate({tile}.edges, {east_crossings}, (total, e) -> total + {crossing}) % 2 = 1"


def ring_hits_expr(tiles: str, x: str, y: str) -> str:
    """Return SQL for the rings that contain or touch a point. Each has an `inside` flag, null on the boundary."""
    ring_results = f"""transform({tiles}, t -> named_struct(
        'shape', t.shape, 'polygon_no', t.polygon_no, 'is_hole', t.is_hole, 'inside', {_inside_ring_expr("t", x, y)}))"""
    return f"ifnull(filter({ring_results}, hit -> hit.inside IS NOT false), array())"


def containing_shapes_expr(hits: str) -> str:
    """Return SQL for the shapes that strictly contain a point: inside a shell, outside its holes and on no boundary."""
    in_hole = "other.is_hole AND other.polygon_no = hit.polygon_no"
    excluded = f"other.shape = hit.shape AND (other.inside IS NULL OR {in_hole})"
    return f"array_distinct(filter({hits}, hit -> NOT exists({hits}, other -> {excluded})).shape)"


def touching_shapes_expr(hits: str) -> str:
    """Return SQL for the shapes whose boundary the point lies on."""
    return f"array_distinct(filter({hits}, hit -> hit.inside IS NULL).shape)"


def resolve_interior_cells(cells: DataFrame) -> DataFrame:
    """Precompute containment for cells without edges: set `tiles` to null and list the shapes in `covering`."""
    is_interior = "size(flatten(tiles.edges)) = 0"
    covering = let_binding(
        "hits", ring_hits_expr("tiles", "0D", "0D"), containing_shapes_expr("hits")
    )
    return with_columns(
        cells,
        covering=f"if({is_interior}, {covering}, NULL)",
        tiles=f"if({is_interior}, NULL, tiles)",
    )


def ring_distances_expr(tiles: str, x: str, y: str, margin: float) -> str:
    """Return SQL for the (distance, shape) of each ring within `margin`, which must match the tiling margin."""
    max_distance = double(margin)
    in_buffered_bbox = (
        f"e.y1 - {y} <= {max_distance} AND {y} - e.y2 <= {max_distance}"
        f" AND least(e.x1, e.x2) - {x} <= {max_distance} AND {x} - greatest(e.x1, e.x2) <= {max_distance}"
    )
    distance = f"array_min(transform(filter(t.edges, e -> {in_buffered_bbox}), e -> {edge_distance('e', x, y)}))"
    ring_distances = f"transform({tiles}, t -> named_struct('distance', {distance}, 'shape', t.shape))"
    return f"ifnull(filter({ring_distances}, ring -> ring.distance <= {max_distance}), array())"
