"""Views shared by the queries. Each is a query plan over the input tables and publishes no output.

Spark prunes each view to the columns that its query uses, so unused cleaning steps cost nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators import cleaning
from ampatlas.operators.crosswalk import crosswalk_population
from ampatlas.operators.population import extract_population
from ampatlas.operators.regions import RegionIndex, filter_regions_with_geometry
from ampatlas.operators.summaries import (
    PLUG_MEASURES,
    POWER_MEASURES,
    aggregate_locations,
)
from ampatlas.session import checkpoint
from ampatlas.settings import DEFAULT_STUDY
from ampatlas.sources.files import of_kind
from ampatlas.sources.tables import read_input, repartition_small_scan


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw register."""
    return read_input(spark, data_dir, "charging_locations")


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated operator alias lookup table."""
    return read_input(spark, data_dir, "operator_aliases")


def read_landed_files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read the downloaded files of the given kinds."""
    return repartition_small_scan(
        of_kind(read_input(spark, data_dir, "landed_files"), *kinds), "file_id"
    )


def read_draft_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features of the unvalidated boundary releases."""
    return repartition_small_scan(
        read_input(spark, data_dir, "draft_boundaries"), "feature_id"
    )


def regions(
    spark: SparkSession, data_dir: str, state: str | None = DEFAULT_STUDY.state
) -> DataFrame:
    """Return the regions that have a geometry, for one state or for all states if `state` is None."""
    return filter_regions_with_geometry(
        read_input(spark, data_dir, "sa4_boundaries"), state
    )


def build_region_index(
    spark: SparkSession, data_dir: str, keep: bool = False
) -> RegionIndex:
    """Build a spatial index of the regions in the study's state."""
    return RegionIndex(regions(spark, data_dir), keep=keep)


def register_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register with parsed coordinates."""
    return cleaning.parse_coordinates(register(spark, data_dir))


def register_with_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register with parsed coordinates and equipment. Operators are normalised without resolving aliases."""
    return cleaning.parse_equipment(register_with_coordinates(spark, data_dir))


def register_with_standard_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `register_with_equipment` with standardised operators."""
    return cleaning.standardise_operators(
        register_with_equipment(spark, data_dir), read_aliases(spark, data_dir)
    )


def register_with_regions(
    spark: SparkSession, data_dir: str, index: RegionIndex | None = None
) -> DataFrame:
    """Return every record with its assigned region or reject reason."""
    locations = cleaning.parse_coordinates(
        repartition_small_scan(register(spark, data_dir), "record_id")
    )
    return (index or build_region_index(spark, data_dir)).assign(locations)


def placed(
    spark: SparkSession, data_dir: str, index: RegionIndex | None = None
) -> DataFrame:
    """Return the records matched to a region, with the region code and parsed equipment."""
    return cleaning.parse_equipment(
        register_with_regions(spark, data_dir, index).filter("reject_reason IS NULL")
    )


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `placed` with region attributes and standardised operators. Names and addresses are still raw."""
    index = build_region_index(spark, data_dir)
    return cleaning.standardise_operators(
        index.describe(placed(spark, data_dir, index)), read_aliases(spark, data_dir)
    )


def counts_by_region(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """Count matched records by region, type and status. Region attributes are joined after aggregation."""
    index = build_region_index(spark, data_dir)
    return index.describe(
        aggregate_locations(placed(spark, data_dir, index), ["sa4_code", *by]),
        row_id=["locations"],
    )


def counts_by_region_and_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `counts_by_region` also grouped by operator. Each alias keeps its own rows, which rollups then sum."""
    counts = counts_by_region(spark, data_dir, "operator")
    return cleaning.standardise_operators(
        counts, read_aliases(spark, data_dir), row_id=["sa4_code"]
    )


def stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint `counts_by_region_and_operator` without plug and power measures, for reuse by the findings."""
    return checkpoint(
        counts_by_region_and_operator(spark, data_dir).drop(
            *PLUG_MEASURES, *POWER_MEASURES
        )
    )


def read_crosswalk_inputs(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the regions, the correspondence table and the population estimates for the study year."""
    estimates = extract_population(
        read_input(spark, data_dir, "population_cells"), year=DEFAULT_STUDY.year
    )
    return (
        regions(spark, data_dir, state),
        read_input(spark, data_dir, "sa4_correspondence"),
        estimates,
    )


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population of each region in the study's state; null where the crosswalk has no reliable mapping."""
    return crosswalk_population(
        *read_crosswalk_inputs(spark, data_dir, DEFAULT_STUDY.state)
    )
