"""Data profiling queries for assessing the register's quality before downstream use."""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.functions.expressions import aliased_columns
from ampatlas.operators import cleaning, duplicates, labels, profiling, quality
from ampatlas.operators.ranking import top_n_rows
from ampatlas.queries import views
from ampatlas.schemas import INPUT_KEYS, SOURCE_COLUMNS
from ampatlas.settings import DEFAULT_STUDY
from ampatlas.sources.tables import read_input

CATEGORY_COLUMNS = (
    "operator",
    "charger_type",
    "charger_rating",
    "number_of_plugs",
    "source",
)
NUMERIC_COLUMNS = ("number_of_plugs", "charger_power_kw", "latitude", "longitude")
ANALYTICAL_COLUMNS = (
    "operator_standardised",
    "charger_type",
    "number_of_plugs",
    "charger_power_kw",
    "postcode",
    "station_address",
    "sa4_code",
    "gcc_code",
)
PERCENTS = (1, 25, 50, 75, 99)
EXTREME_ROWS = 20


def input_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input table's row count and whether its key is unique, as the joins assume."""
    return profiling.key_profile(
        {name: read_input(spark, data_dir, name) for name in INPUT_KEYS}, INPUT_KEYS
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw register."""
    return profiling.null_profile(views.register(spark, data_dir), SOURCE_COLUMNS)


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are missing together, to identify the different record layouts in the register."""
    return profiling.missingness_patterns(
        views.register(spark, data_dir), SOURCE_COLUMNS
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full frequency tables for the raw categorical columns."""
    return profiling.value_counts(views.register(spark, data_dir), CATEGORY_COLUMNS)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for plug counts, power and coordinates."""
    return profiling.numeric_profile(
        views.register_with_equipment(spark, data_dir), NUMERIC_COLUMNS
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of plug counts, power and coordinates in a single scan."""
    return profiling.approximate_quantiles(
        views.register_with_equipment(spark, data_dir), NUMERIC_COLUMNS, PERCENTS
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null and distinct values in the analytical columns of records matched to a region."""
    enriched = cleaning.parse_postcodes(
        cleaning.clean_text_fields(views.enriched(spark, data_dir))
    )
    return profiling.cardinality_profile(enriched, ANALYTICAL_COLUMNS)


def approx_region_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of operators, coordinates and addresses by region, by parent area and statewide."""
    enriched = cleaning.clean_text_fields(views.enriched(spark, data_dir))
    return profiling.approximate_cardinality(enriched, DEFAULT_STUDY.state)


def plug_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of valid plug counts with 20 equal-width bins."""
    return profiling.histogram(
        cleaning.parse_plug_counts(views.register(spark, data_dir)), "number_of_plugs"
    )


def distinct_rating_parses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct compound or unparsed rating with its parse result, for checking the parsing patterns."""
    raw_ratings = views.register(spark, data_dir).selectExpr(
        "charger_type AS charger_type_raw", "charger_rating"
    )
    parsed = cleaning.parse_ratings(raw_ratings.distinct())
    return parsed.filter(
        "charger_rating_is_complex OR charger_rating_needs_review"
    ).selectExpr(
        "charger_type_raw",
        "charger_rating_raw",
        "charger_power_min_kw",
        "charger_power_max_kw",
        "charger_rating_is_complex",
        "charger_rating_needs_review",
    )


def top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 locations by power and the top 20 by plug count, for outlier review."""
    display_columns = (
        "record_id",
        "station_address",
        "operator",
        "charger_type",
        "charger_rating_raw",
    )
    raw = views.register(spark, data_dir)

    def select_top_rows(ranking: str, df: DataFrame, measure: str) -> DataFrame:
        rows = df.selectExpr("raw.*", f"{measure} AS measure")
        ranked = top_n_rows(
            rows,
            ["measure IS NULL", "-measure", "record_id"],
            EXTREME_ROWS,
            "list_position",
        )
        return ranked.filter("measure IS NOT NULL").selectExpr(
            f"'{ranking}' AS ranking", "* EXCEPT (measure)"
        )

    # Parse only the ranking measure on the full table; clean the other columns for just the 40 selected rows.
    required_columns = "record_id, station_address, operator, charger_type, charger_rating, number_of_plugs"
    with_raw_struct = raw.selectExpr("*", f"struct({required_columns}) AS raw")
    by_power = select_top_rows(
        "power", cleaning.parse_ratings(with_raw_struct), "charger_power_kw"
    )
    by_plugs = select_top_rows(
        "plugs", cleaning.parse_plug_counts(with_raw_struct), "number_of_plugs"
    )
    cleaned = cleaning.correct_spellings(
        cleaning.parse_equipment(cleaning.clean_addresses(by_power.union(by_plugs)))
    )
    return cleaned.selectExpr(
        "ranking",
        "list_position",
        *display_columns,
        "charger_power_kw",
        "number_of_plugs",
    )


def coordinate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coordinates that are missing, out of range or zero."""
    return quality.check_coordinates(views.register_with_coordinates(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows and rows that only share coordinates."""
    raw = views.register(spark, data_dir)
    return duplicates.duplicate_totals(
        raw, cleaning.parse_coordinates(raw), SOURCE_COLUMNS
    )


def rows_at_repeated_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with duplicate coordinates, for side-by-side review."""
    raw = views.register(spark, data_dir).select(
        "*", *aliased_columns(latitude_raw="latitude", longitude_raw="longitude")
    )
    colocated = duplicates.count_colocated(cleaning.parse_coordinates(raw)).filter(
        "repeated_coordinate"
    )
    raw_columns = (
        f"{name}_raw AS {name}" if name in duplicates.POSITION else name
        for name in SOURCE_COLUMNS
    )
    return colocated.selectExpr("record_id", "dataset_id", *raw_columns)


def colocated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise operators, plug counts and charger types for each coordinate pair with multiple records."""
    return duplicates.summarise_colocated(
        views.register_with_equipment(spark, data_dir)
    )


def operator_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operator labels that differ only in case."""
    return labels.find_case_variants(
        cleaning.normalise_operator_labels(views.register(spark, data_dir)), "operator"
    )


def location_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations on a 1/8-degree grid to show their spatial distribution and coordinate outliers."""
    return profiling.density_grid(
        cleaning.parse_charger_type(views.register_with_coordinates(spark, data_dir))
    )
