"""Spatial queries: region assignment, distance to the nearest region and distances between locations."""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.functions.numbers import round_to_millimetres
from ampatlas.functions.planar import point_wkb_hex, point_wkt
from ampatlas.operators import nearest, regions
from ampatlas.operators.boundaries import filter_valid_features
from ampatlas.operators.cleaning import parse_charger_type
from ampatlas.operators.containment import count_locations_in_features
from ampatlas.operators.crs import project_points
from ampatlas.queries import views
from ampatlas.schemas import MATCH_COLUMNS

TOLERANCES_CM = (10, 100, 500, 1000, 2500, 10000)
GAPS_KM = (1, 5, 25)


def _with_valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.register_with_coordinates(spark, data_dir).filter(
        "NOT coordinate_invalid"
    )


def project_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's projected coordinates in metres, and its WKB and WKT points in degrees."""
    return project_points(_with_valid_coordinates(spark, data_dir)).selectExpr(
        "record_id",
        f"{round_to_millimetres('x_m')} AS x_m",
        f"{round_to_millimetres('y_m')} AS y_m",
        f"{point_wkb_hex('longitude', 'latitude')} AS point_hex",
        f"{point_wkt('longitude', 'latitude')} AS point_wkt",
    )


def join_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each location to the region that strictly contains it, and count the matching regions."""
    index = views.build_region_index(spark, data_dir)
    points = index.points_of(_with_valid_coordinates(spark, data_dir))
    return regions.join_within(points, index).selectExpr(
        "record_id", "match_count", "sa4_code"
    )


def join_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each location to every region that contains or touches it, to diagnose unmatched boundary points."""
    index = views.build_region_index(spark, data_dir)
    points = index.points_of(_with_valid_coordinates(spark, data_dir))
    return regions.join_intersects(points, index).selectExpr(
        "record_id", "sa4_code", "on_boundary"
    )


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's region, matched by containment with a 10 m fallback tolerance, or its reject reason."""
    return views.register_with_regions(spark, data_dir).selectExpr(
        "record_id", "sa4_code", *MATCH_COLUMNS, "reject_reason"
    )


def match_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched records by match method and rejected records by reason."""
    return regions.profile_matches(views.register_with_regions(spark, data_dir))


def nearest_region_for_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest region for locations outside all regions, to separate shoreline offsets from bad coordinates."""
    return nearest.find_nearest_regions(
        views.register_with_coordinates(spark, data_dir),
        views.build_region_index(spark, data_dir),
    )


def fallback_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched locations that each candidate tolerance would recover."""
    return regions.sweep_tolerances(
        views.register_with_coordinates(spark, data_dir),
        views.regions(spark, data_dir),
        TOLERANCES_CM,
    )


def coverage_by_draft_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the locations in each valid draft region. A location counts in every region that contains it."""
    features = filter_valid_features(
        views.read_draft_boundaries(spark, data_dir)
    ).selectExpr("feature_id", "release_id", "areasqkm26", "geometry_wkb")
    counts = count_locations_in_features(
        parse_charger_type(views.register_with_coordinates(spark, data_dir)), features
    )
    density = "if(areasqkm26 > 0 AND NOT isnan(areasqkm26), 1e3 * location_count / areasqkm26, NULL)"
    return with_columns(counts, locations_per_1000_sqkm=density).drop("areasqkm26")


def nearest_dc_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each AC location's distance to the nearest DC location, using only records matched to a region."""
    sites = views.placed(spark, data_dir).selectExpr(
        "record_id", "sa4_code", "charger_type", "latitude", "longitude"
    )
    distances = nearest.add_nearest_distance(
        sites, origins="charger_type = 'AC'", destinations="charger_type = 'DC'"
    )
    return distances.selectExpr("record_id", "sa4_code", "distance_m")


def dc_gap_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, count AC locations with no DC location within 1, 5 and 25 km, and report the maximum distance."""
    threshold_counts = {
        f"beyond_{km}_km": f"count_if(ifnull(distance_m > {1000 * km}, true))"
        for km in GAPS_KM
    }
    by_region = nearest_dc_distance(spark, data_dir).groupBy("sa4_code")
    return by_region.agg(
        *aliased_columns(
            ac_locations="count(*)",
            **threshold_counts,
            max_distance_m="max(distance_m)",
        )
    )
