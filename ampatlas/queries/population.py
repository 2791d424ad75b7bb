"""Extract resident population from the workbook and map it to current regions using the correspondence table."""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators import crosswalk, population, redistribution
from ampatlas.queries import views
from ampatlas.session import checkpoint
from ampatlas.settings import DEFAULT_STUDY
from ampatlas.sources.tables import read_input


def extract_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the workbook's population in long format, by state, old region and year."""
    return population.extract_population(
        read_input(spark, data_dir, "population_cells")
    )


def reconcile_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile regional populations with the workbook's total for every state and year."""
    return population.reconcile_population(
        read_input(spark, data_dir, "population_cells")
    )


def check_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each state has complete, one-to-one, good-quality mappings and valid population counts."""
    return crosswalk.check_crosswalk(*views.read_crosswalk_inputs(spark, data_dir))


def crosswalk_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's population if the mapping to its old code is valid, or the reason it is not."""
    return crosswalk.crosswalk_population(
        *views.read_crosswalk_inputs(spark, data_dir)
    ).drop("sa4_name")


def redistribute_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute population across region splits and merges, so coverage rates can be computed for every state."""
    regions, correspondence, population_counts = views.read_crosswalk_inputs(
        spark, data_dir
    )
    return redistribution.redistribute_population(
        regions, correspondence, checkpoint(population_counts)
    )


def key_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region code mismatches across the boundary, correspondence, population and location tables."""
    regions, correspondence, population_counts = views.read_crosswalk_inputs(
        spark, data_dir
    )
    crosswalked = crosswalk.crosswalk_population(
        regions, correspondence, population_counts
    )
    return crosswalk.find_key_mismatches(
        regions,
        correspondence,
        crosswalked,
        views.register_with_regions(spark, data_dir),
        DEFAULT_STUDY.state,
    )
