"""Cluster nearby records of the same operator into physical sites.

Positions are binned into cells whose diagonal is shorter than the linking distance, so all positions in a cell
share a cluster without pairwise comparison. Only neighbouring cells are compared, and their bounding boxes and one
sample position nearly always suffice. The few unresolved pairs are subdivided into finer parts until resolved.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame

from ampatlas.functions.expressions import with_columns, double, aliased_columns
from ampatlas.operators.components import connected_components
from ampatlas.operators.crs import project_points
from ampatlas.operators.joins import skew_safe_left_join, measure
from ampatlas.session import checkpoint

# Cell size as a fraction of the linking distance. Linked positions are then at most two cells apart.
_CELL_SIZE_RATIO = 0.7
_SEARCH_RADIUS_CELLS = 2

# Neighbouring cells are joined within square blocks this many cells wide, which bounds the rows per join key.
_BLOCK_CELLS = 16

# An unresolved part is split into an N x N grid, or into single positions if it has at most N * N of them.
_SPLIT_FACTOR = 8


def _part_summary_aggs() -> list[Column]:
    """Return aggregates for a part's position count, bounding box and one sample position."""
    return aliased_columns(
        positions="count(*)",
        west="min(x_m)",
        east="max(x_m)",
        south="min(y_m)",
        north="max(y_m)",
        x="min_by(x_m, first_id)",
        y="min_by(y_m, first_id)",
    )


def _part_struct_expr(alias: str) -> str:
    return f"struct(cell, part, positions, west, east, south, north, x, y) AS {alias}"


def _grid_key_expr(cell_size_m: float) -> str:
    """Return SQL for a position's key: its operator and its cell in a grid of `cell_size_m` metres."""
    x, y = (f"double(floor({axis} / {double(cell_size_m)}))" for axis in ("x_m", "y_m"))
    return (
        f"named_struct('operator', operator, 'x', {x}, 'y', {y}, 'is_position', false)"
    )


def _find_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Return the unique pairs `a`, `b` of same-operator cells within the search radius of each other."""

    def block_expr(axis: str, offset: int = 0) -> str:
        return f"floor((part.{axis} + {offset}) / {_BLOCK_CELLS})"

    cells_by_block = cells.selectExpr(
        "part.operator",
        f"{block_expr('x')} AS block_x",
        f"{block_expr('y')} AS block_y",
        _part_struct_expr("b"),
    )
    replicated_cells = cells.selectExpr(
        "part.operator",
        f"explode(sequence({block_expr('x')}, {block_expr('x', _SEARCH_RADIUS_CELLS)})) AS block_x",
        f"explode(sequence({block_expr('y', -_SEARCH_RADIUS_CELLS)}, {block_expr('y', _SEARCH_RADIUS_CELLS)})) AS block_y",
        _part_struct_expr("a"),
    )
    return replicated_cells.join(
        cells_by_block.hint("merge"), ["block_x", "block_y", "operator"]
    ).filter(
        f"(a.part.x < b.part.x OR a.part.x = b.part.x AND a.part.y < b.part.y)"
        f" AND b.part.x - a.part.x <= {_SEARCH_RADIUS_CELLS} AND abs(b.part.y - a.part.y) <= {_SEARCH_RADIUS_CELLS}"
    )


def _split_parts(
    positions: DataFrame, unresolved_pairs: DataFrame, cell_size_m: float
) -> DataFrame:
    """Return the positions in unresolved parts, each assigned a finer `part` with the previous one as `parent`."""
    parts_to_split = (
        unresolved_pairs.selectExpr("inline(array(a, b))")
        .selectExpr("part AS lookup_key", "cell", "positions")
        .distinct()
    )
    position_key = (
        "named_struct('operator', operator, 'x', x_m, 'y', y_m, 'is_position', true)"
    )
    candidates = positions.select("operator", "x_m", "y_m", "first_id", "part")
    members = skew_safe_left_join(
        candidates, "part", parts_to_split, ["first_id"]
    ).filter("cell IS NOT NULL")
    return with_columns(
        members,
        parent="part",
        part=f"if(positions <= {_SPLIT_FACTOR**2}, {position_key}, {_grid_key_expr(cell_size_m)})",
    )


def _link_cells(positions: DataFrame, cells: DataFrame, distance_m: float) -> DataFrame:
    """Return the pairs `a`, `b` of cells that have positions at most `distance_m` apart."""
    bbox_distance = "hypot(greatest(a.west - b.east, b.west - a.east, 0), greatest(a.south - b.north, b.south - a.north, 0))"
    linked_expr = f"hypot(a.x - b.x, a.y - b.y) <= {double(distance_m)} AS linked"
    pairs = _find_neighbouring_cells(cells)
    cell_size_m = distance_m * _CELL_SIZE_RATIO
    links = []
    while True:
        candidates = pairs.filter(f"{bbox_distance} <= {double(distance_m)}")
        classified = measure(
            candidates.selectExpr(
                "a", "b", "a.cell AS cell_a", "b.cell AS cell_b", linked_expr
            ),
            "int(NOT linked)",
        )
        links.append(
            classified.frame.filter("linked").select("cell_a", "cell_b").distinct()
        )
        if not classified.weight:
            return reduce(DataFrame.union, links).toDF("a", "b")
        unresolved_pairs = classified.frame.filter("NOT linked").join(
            links[-1], ["cell_a", "cell_b"], "left_anti"
        )
        cell_size_m /= _SPLIT_FACTOR
        positions = checkpoint(_split_parts(positions, unresolved_pairs, cell_size_m))
        parts = positions.groupBy("cell", "parent", "part").agg(*_part_summary_aggs())
        pairs = unresolved_pairs.selectExpr("a.part AS parent_a", "b.part AS parent_b")
        for alias in "ab":
            pairs = pairs.join(
                parts.selectExpr(f"parent AS parent_{alias}", _part_struct_expr(alias)),
                f"parent_{alias}",
            )


def cluster_sites(locations: DataFrame, distance_m: float = 10.0) -> DataFrame:
    """Return `site_id`, `site_records` and `site_positions` for each record with valid coordinates.

    Records are linked if they have the same non-empty `operator_standardised` and are at most `distance_m` apart.
    A site is a connected component of these links, identified by its minimum record id.
    """
    records = with_columns(
        project_points(locations.filter("NOT coordinate_invalid")),
        operator="operator_standardised",
    )
    cell_key = _grid_key_expr(distance_m * _CELL_SIZE_RATIO)
    positions = checkpoint(
        records.filter("operator != ''")
        .groupBy("operator", "latitude", "longitude", "x_m", "y_m")
        .agg(*aliased_columns(first_id="min(record_id)", records="count(*)"))
        .drop("latitude", "longitude")
    )
    positions = with_columns(positions, part=cell_key)
    cells = checkpoint(
        positions.groupBy("part").agg(
            *aliased_columns(cell="min(first_id)", records="sum(records)"),
            *_part_summary_aggs(),
        )
    )

    labels = connected_components(
        _link_cells(positions, cells, distance_m)
    ).withColumnRenamed("node", "cell")
    clustered_cells = cells.join(measure(labels).for_join(), "cell", "left").filter(
        "component IS NOT NULL OR records > 1"
    )
    clustered_cells = checkpoint(
        clustered_cells.selectExpr(
            "part", "cell", "records", "positions", "ifnull(component, cell) AS site"
        )
    )
    sites = clustered_cells.groupBy(*aliased_columns(lookup_key="site")).agg(
        *aliased_columns(
            site_id="min(cell)",
            site_records="sum(records)",
            site_positions="sum(positions)",
            cells="count(*)",
        )
    )
    site_lookup = skew_safe_left_join(
        clustered_cells, "site", sites, ["cell"], key_rows="cells"
    ).selectExpr(
        "part AS lookup_key", "records", "site_id", "site_records", "site_positions"
    )
    clustered_records = skew_safe_left_join(
        records,
        f"if(operator != '', {cell_key}, NULL)",
        site_lookup,
        key_rows="records",
    )
    return clustered_records.selectExpr(
        "record_id",
        "ifnull(site_id, record_id) AS site_id",
        "ifnull(site_records, 1) AS site_records",
        "ifnull(site_positions, 1) AS site_positions",
    )
