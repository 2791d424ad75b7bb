"""Large-scale point-in-polygon join. Polygons may overlap and vary widely in size."""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, let_binding, aliased_columns
from ampatlas.operators import grid
from ampatlas.operators.boundaries import from_wkb
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.session import checkpoint


def _with_cell_size(shapes: DataFrame) -> DataFrame:
    """Add a per-shape `cell_size` that gives a few dozen vertices per grid cell."""
    extent = (
        "greatest(array_max(v.x) - array_min(v.x), array_max(v.y) - array_min(v.y))"
    )
    target_size = let_binding(
        "v", "flatten(flatten(geometry))", f"{extent} * sqrt(16 / size(v))"
    )
    return with_columns(shapes, cell_size=grid.quantise_cell_size(target_size))


def points_in_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return one row per distinct point (x, y) and `shape` whose valid `geometry` strictly contains it.

    Each shape is tiled at a grid resolution suited to its size, and each point is looked up once per resolution.
    The grid cell is the join key, so a point is only tested against shapes that intersect its cell.
    """
    sized_shapes = checkpoint(_with_cell_size(shapes.select("shape", "geometry")))
    tiles = grid.tile_edges(
        grid.explode_edges(grid.explode_rings(sized_shapes)), by=("shape", "cell_size")
    )
    cells = tiles.selectExpr(
        "struct(cell_size, cell_x, cell_y) AS lookup_key", "shape", "tiles"
    )
    probes = points.selectExpr(
        "*", f"explode({grid.distinct_cell_sizes_expr(sized_shapes)}) AS cell_size"
    )
    cell_key = "struct(cell_size, floor(x / cell_size) AS cell_x, floor(y / cell_size) AS cell_y)"
    candidates = skew_safe_left_join(probes, cell_key, cells, ["x", "y"]).filter(
        "shape IS NOT NULL"
    )
    containing_shapes = let_binding(
        "hits",
        grid.ring_hits_expr("tiles", "x", "y"),
        grid.containing_shapes_expr("hits"),
    )
    return candidates.filter(f"size({containing_shapes}) > 0").select(
        *points.columns, "shape"
    )


def count_locations_in_features(locations: DataFrame, features: DataFrame) -> DataFrame:
    """Add `location_count` and `existing_dc_count` to features with valid `geometry_wkb`, and drop that column.

    Records are aggregated by position and geometries are deduplicated first, so duplicates add no spatial join work.
    """
    positions = (
        locations.filter("NOT coordinate_invalid")
        .groupBy(*aliased_columns(x="longitude", y="latitude"))
        .agg(
            *aliased_columns(
                records="count(*)", dc_records="count_if(charger_type = 'DC')"
            )
        )
    )
    keyed_features = checkpoint(
        with_columns(features, shape="unhex(sha2(geometry_wkb, 256))")
    )
    shapes = keyed_features.groupBy("shape").agg(
        *aliased_columns(geometry_wkb="any_value(geometry_wkb)")
    )
    matches = points_in_shapes(
        positions, with_columns(shapes, geometry=from_wkb("geometry_wkb"))
    )
    counts = (
        matches.unionByName(
            keyed_features.selectExpr("shape", "1 AS copies"), allowMissingColumns=True
        )
        .groupBy(*aliased_columns(lookup_key="shape"))
        .agg(
            *aliased_columns(
                location_count="ifnull(sum(records), 0)",
                existing_dc_count="ifnull(sum(dc_records), 0)",
                copies="sum(copies)",
            )
        )
    )
    with_counts = skew_safe_left_join(
        keyed_features.drop("geometry_wkb"),
        "shape",
        counts,
        ["feature_id"],
        key_rows="copies",
    )
    return with_counts.drop("shape", "copies")
