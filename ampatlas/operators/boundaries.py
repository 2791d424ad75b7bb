"""Decode, validate, profile and measure boundary geometry.

Geometry validation is row-level, so it runs in the task that reads the row and needs no shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from ampatlas.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    let_binding,
    literal,
    aliased_columns,
)
from ampatlas.functions.numbers import array_sum
from ampatlas.functions.projection import albers
from ampatlas.geometry import wkb
from ampatlas.geometry.validity import validate_shapes
from ampatlas.operators.checks import enforce_checks, stack_checks
from ampatlas.operators.crs import EQUIVALENT_CRS, GDA2020
from ampatlas.schemas import GEOMETRY_TYPE, REGION_ATTRIBUTES

REGION_CHECKS = (
    "no_regions",
    "wrong_crs",
    "missing_values",
    "invalid_geometry",
    "duplicate_code",
    "duplicate_name",
    "non_positive_area",
)


def _decode(values: pa.Array) -> pa.Array:
    return wkb.to_arrow([wkb.decode(value)[1] for value in values.to_pylist()])


def _encode(geometries: pa.Array) -> pa.Array:
    return pa.array(
        [wkb.encode(shape) for shape in wkb.from_arrow(geometries)], pa.binary()
    )


def _normalise(values: pa.Array) -> pa.Array:
    return pa.array(
        [wkb.encode(wkb.decode(value)[1]) for value in values.to_pylist()], pa.binary()
    )


def _inspect(values: pa.Array) -> pa.Array:
    decoded = [wkb.decode(value) for value in values.to_pylist()]
    statuses = validate_shapes([shape or [] for _, shape in decoded])
    rows = [
        (kind, kind, 0) if shape is None else (kind, status, wkb.vertex_count(shape))
        for (kind, shape), status in zip(decoded, statuses, strict=True)
    ]
    return pa.array(
        rows,
        pa.struct(
            {
                "geometry_type": pa.string(),
                "status": pa.string(),
                "vertex_count": pa.int64(),
            }
        ),
    )


def from_wkb(column: str) -> Column:
    """Decode Polygon or MultiPolygon WKB into nested arrays, or null if it cannot be parsed."""
    return arrow_udf(_decode, GEOMETRY_TYPE)(column)


def to_wkb(column: str) -> Column:
    """Encode nested arrays as little-endian MultiPolygon WKB."""
    return arrow_udf(_encode, "binary")(column)


def normalise_wkb(column: str) -> Column:
    """Convert Polygon or MultiPolygon WKB of either byte order to little-endian MultiPolygon WKB."""
    return arrow_udf(_normalise, "binary")(column)


def inspect_geometries(features: DataFrame, column: str = "geometry_wkb") -> DataFrame:
    """Add `geometry_type`, `vertex_count` and `status`, which is the first of the following that applies.

    * `missing`, `unreadable`, `empty`: null, not complete polygon WKB, or without rings.
    * `bad_ring`: a ring is unclosed, has a non-finite coordinate, or has fewer than three edges.
    * `self_intersection`: a ring touches or crosses itself, including collapsed and pinched rings.
    * `rings_cross`: edges of two rings cross.
    * `hole_outside`: a hole has a vertex outside its shell.
    * `nested_shell`: a shell has a vertex within another of the feature's polygons.
    * `valid`. This is less strict than OGC validity, which also requires a connected interior.
    """
    inspect_udf = arrow_udf(
        _inspect, "geometry_type string, status string, vertex_count bigint"
    )
    return (
        with_columns_no_pushdown(features, _findings=inspect_udf(column))
        .select("*", "_findings.*")
        .drop("_findings")
    )


def filter_valid_features(
    features: DataFrame, epsg_codes: Sequence[int] = EQUIVALENT_CRS
) -> DataFrame:
    """Return features with a valid geometry and a CRS in `epsg_codes`."""
    supported = features.filter(col("epsg").isin(*epsg_codes))
    return (
        inspect_geometries(supported)
        .filter("status = 'valid'")
        .drop("geometry_type", "status", "vertex_count")
    )


def find_unsupported_crs(features: DataFrame) -> DataFrame:
    """Return features that cannot be projected because their CRS is missing or would need a datum shift."""
    return features.filter(f"epsg IS NULL OR epsg NOT IN {EQUIVALENT_CRS}").selectExpr(
        "feature_id",
        "release_id",
        "epsg",
        "if(epsg IS NULL, 'missing_crs', 'unsupported_crs') AS reason",
    )


def count_release_violations(
    inspected: DataFrame,
    state: str,
    by: Sequence[str] = ("release_id",),
    **region_counts: str,
) -> DataFrame:
    """Return one row per release with `feature_count`, `region_count` and a column for each of `REGION_CHECKS`.

    A release's regions are its features in `state` that have a geometry. Violations in other features are ignored.
    Each keyword argument adds a count of the regions that meet its SQL condition.
    """
    is_region = f"ste_code26 = {literal(state)} AND status NOT IN ('missing', 'empty')"
    has_missing_values = " OR ".join(
        [*(f"{name} IS NULL" for name in REGION_ATTRIBUTES), "isnan(areasqkm26)"]
    )

    def count_duplicates(column: str) -> str:
        return f"count(if({is_region}, {column}, NULL)) - count(DISTINCT if({is_region}, {column}, NULL))"

    return inspected.groupBy(*by).agg(
        *aliased_columns(
            feature_count="count(*)",
            region_count=f"count_if({is_region})",
            no_regions=f"bigint(count_if({is_region}) = 0)",
            wrong_crs=f"count_if({is_region} AND NOT epsg <=> {GDA2020})",
            missing_values=f"count_if({is_region} AND ({has_missing_values}))",
            invalid_geometry=f"count_if({is_region} AND status != 'valid')",
            duplicate_code=count_duplicates("sa4_code26"),
            duplicate_name=count_duplicates("sa4_name26"),
            non_positive_area=f"count_if({is_region} AND areasqkm26 <= 0)",
            **{
                name: f"count_if({is_region} AND {condition})"
                for name, condition in region_counts.items()
            },
        )
    )


def check_releases(
    features: DataFrame,
    state: str,
    by: Sequence[str] = ("release_id",),
    strict: bool = False,
) -> DataFrame:
    """Count each release's violations of `REGION_CHECKS`. In strict mode, raise on the first failed check."""
    report = stack_checks(
        count_release_violations(inspect_geometries(features), state, by),
        by,
        REGION_CHECKS,
    )
    if strict:
        enforce_checks(report, REGION_CHECKS)
    return report


def profile_geometries(
    features: DataFrame, by: Sequence[str] = ("ste_code26",)
) -> DataFrame:
    """Count features, empty and invalid geometries, and vertices by group and type. A missing geometry is invalid."""
    return (
        inspect_geometries(features)
        .groupBy(*by, "geometry_type")
        .agg(
            *aliased_columns(
                feature_count="count(*)",
                empty_count="count_if(status = 'empty')",
                invalid_count="count_if(status NOT IN ('valid', 'empty'))",
                vertex_count="sum(vertex_count)",
                max_vertices="max(vertex_count)",
            )
        )
    )


def _sum_over_edges(term: str) -> str:
    edges = f"zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) -> {term})"
    return array_sum(edges)


def measure_geometries(features: DataFrame) -> DataFrame:
    """Project valid `geometry` to EPSG:9473, and add its bounds, `area_sqkm` and `perimeter_m`."""
    x, y = albers("v.x", "v.y")
    # Use offsets from the ring's first vertex to preserve precision for small rings far from the origin.
    doubled_area = _sum_over_edges(
        "(a.x - ring[0].x) * (b.y - ring[0].y) - (b.x - ring[0].x) * (a.y - ring[0].y)"
    )
    metrics = f"""named_struct(
        'min_x', array_min(ring.x), 'min_y', array_min(ring.y), 'max_x', array_max(ring.x), 'max_y', array_max(ring.y),
        'area', if(ring_no = 0, 0.5D, -0.5D) * abs({doubled_area}),
        'length', {_sum_over_edges("hypot(b.x - a.x, b.y - a.y)")})"""
    projected_metrics = let_binding(
        "ring", f"transform(degrees, v -> named_struct('x', {x}, 'y', {y}))", metrics
    )
    rings = f"flatten(transform(geometry, polygon -> transform(polygon, (degrees, ring_no) -> {projected_metrics})))"
    return with_columns(
        with_columns_no_pushdown(features, _rings=rings),
        min_x_m="array_min(_rings.min_x)",
        min_y_m="array_min(_rings.min_y)",
        max_x_m="array_max(_rings.max_x)",
        max_y_m="array_max(_rings.max_y)",
        area_sqkm=f"{array_sum('_rings.area')} / 1e6",
        perimeter_m=array_sum("_rings.length"),
    ).drop("_rings")
