"""Validate, measure, repair and store boundary releases."""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.functions.expressions import with_columns
from ampatlas.operators import boundaries
from ampatlas.operators.checks import log_skipped_counts
from ampatlas.operators.crs import EQUIVALENT_CRS, GDA2020, get_epsg, with_epsg
from ampatlas.operators.overlaps import find_overlaps
from ampatlas.operators.repair import repair_features, assess_release_repairability
from ampatlas.queries import views
from ampatlas.schemas import REGION_ATTRIBUTES
from ampatlas.session import new_scratch_path
from ampatlas.settings import DEFAULT_STUDY
from ampatlas.sources.published import GeoTable
from ampatlas.sources.tables import read_input


def check_geometry_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometry validation status of each draft feature."""
    inspected = boundaries.inspect_geometries(
        views.read_draft_boundaries(spark, data_dir)
    )
    return inspected.selectExpr("feature_id", "status", "status = 'valid' AS is_valid")


def check_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each draft release's violations of each check that published regions must pass."""
    return boundaries.check_releases(
        views.read_draft_boundaries(spark, data_dir), DEFAULT_STUDY.state
    )


def geometry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile draft features, geometry errors and vertex counts by state and geometry type."""
    return boundaries.profile_geometries(views.read_draft_boundaries(spark, data_dir))


def geoparquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid GDA2020 draft features as GeoParquet and read them back."""
    features = boundaries.filter_valid_features(
        views.read_draft_boundaries(spark, data_dir), [GDA2020]
    )
    encoded = with_columns(
        features, geometry=boundaries.normalise_wkb("geometry_wkb")
    ).drop("epsg", "geometry_wkb")
    table = GeoTable(spark, new_scratch_path(spark, "draft-regions"), "MultiPolygon")
    stored = table.publish(with_epsg(encoded, "geometry", GDA2020))
    epsg = f"{get_epsg(stored, 'geometry')} AS epsg"
    return stored.selectExpr(
        "feature_id",
        "release_id",
        epsg,
        *REGION_ATTRIBUTES,
        "hex(geometry) AS geometry_hex",
    )


def unsupported_boundary_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draft features that cannot be measured or joined because their CRS is missing or unsupported."""
    return boundaries.find_unsupported_crs(
        read_input(spark, data_dir, "draft_boundaries")
    )


def project_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each valid draft feature in metres, and compute the ratio of its stated area to its measured area.

    Features with a missing or unsupported CRS are skipped, and their counts are logged by reason.
    """
    log_skipped_counts(
        unsupported_boundary_systems(spark, data_dir), "reason", "features"
    )
    valid = boundaries.filter_valid_features(
        views.read_draft_boundaries(spark, data_dir)
    )
    return boundaries.measure_geometries(
        with_columns(valid, geometry=boundaries.from_wkb("geometry_wkb"))
    ).selectExpr(
        "feature_id",
        "min_x_m",
        "min_y_m",
        "max_x_m",
        "max_y_m",
        "area_sqkm",
        "perimeter_m",
        "try_divide(areasqkm26, area_sqkm) AS stated_ratio",
    )


def region_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of official regions that touch or overlap. A location in an overlap cannot be assigned."""
    return find_overlaps(views.regions(spark, data_dir, state=None))


def repair_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each draft feature and return the outcome and method, with the geometry and its area if valid."""
    repaired = with_columns(
        repair_features(views.read_draft_boundaries(spark, data_dir)),
        geometry_wkb="if(status_after = 'valid', geometry_wkb, NULL)",
    )
    measured = boundaries.measure_geometries(
        with_columns(repaired, geometry=boundaries.from_wkb("geometry_wkb"))
    )
    return with_columns(
        measured, area_sqkm=f"if(epsg IN {EQUIVALENT_CRS}, area_sqkm, NULL)"
    ).selectExpr(
        "feature_id",
        "release_id",
        "status_before",
        "status_after",
        "outcome",
        "repair_method",
        "area_sqkm",
        "try_divide(areasqkm26, area_sqkm) AS stated_ratio",
        "hex(geometry_wkb) AS geometry_hex",
    )


def release_repair_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which draft releases would pass the region checks after geometry repair, and why the rest would fail."""
    return assess_release_repairability(
        views.read_draft_boundaries(spark, data_dir), DEFAULT_STUDY.state
    )
