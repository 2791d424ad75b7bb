"""Process register updates through incremental merges or streaming."""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators import cleaning, editions
from ampatlas.plans.refresh import (
    LocatedRegister,
    StoredRegister,
    update_region_summary,
)
from ampatlas.queries import views
from ampatlas.session import new_scratch_path
from ampatlas.sources.published import Table
from ampatlas.sources.tables import input_path, read_input
from ampatlas.streaming import jobs
from ampatlas.streaming.arrivals import replay_table


def _replay(
    spark: SparkSession, data_dir: str, table: str = "charging_locations"
) -> DataFrame:
    return replay_table(
        spark, input_path(data_dir, table), new_scratch_path(spark, "arrivals")
    )


def merge_register_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each dataset's rows in the stored register with its latest edition and return the result."""
    stored_register = StoredRegister(spark, new_scratch_path(spark, "register"))
    stored_register.load_register(views.register(spark, data_dir))
    stored_register.merge_refreshes(read_input(spark, data_dir, "location_refreshes"))
    return stored_register.read()


def register_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites added, removed, commissioned or changed by the refreshes."""
    changed = editions.get_changed_datasets(
        views.register(spark, data_dir),
        read_input(spark, data_dir, "location_refreshes"),
    )
    parsed = cleaning.parse_equipment(cleaning.parse_coordinates(changed))
    return editions.diff_sites(
        cleaning.standardise_operators(parsed, views.read_aliases(spark, data_dir))
    )


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update and return the stored region summary, reassigning regions only for refreshed datasets."""
    scratch_dir = new_scratch_path(spark, "incremental")
    index = views.build_region_index(spark, data_dir, keep=True)
    located_register = LocatedRegister(
        f"{scratch_dir}/located", views.read_aliases(spark, data_dir), index
    )
    summary = Table(spark, f"{scratch_dir}/region_summary")
    located_register.load_register(views.register(spark, data_dir))
    update_region_summary(located_register, summary)
    located_register.merge_refreshes(read_input(spark, data_dir, "location_refreshes"))
    return update_region_summary(located_register, summary)


def stream_enrich_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, assign regions to and store streamed records, then return those matched to a region."""
    index = views.build_region_index(spark, data_dir, keep=True)
    aliases = views.read_aliases(spark, data_dir)
    records = jobs.enrich_locations(
        _replay(spark, data_dir), aliases, index, new_scratch_path(spark, "stream")
    )
    return records.filter("outcome = 'placed'").selectExpr(*jobs.LOCATED_COLUMNS)


def stream_region_coverage(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Compute locations per 10,000 residents for each region as a streaming aggregation."""
    index = views.build_region_index(spark, data_dir, keep=True)
    stream = _replay(spark, data_dir)
    population = views.population(spark, data_dir)
    coverage = jobs.track_region_coverage(
        stream, index, population, new_scratch_path(spark, "stream"), state_partitions
    )
    return coverage.selectExpr(
        "sa4_code",
        "charging_location_count",
        "resident_population",
        "existing_charging_location_count",
        "existing_dc_location_count",
        "locations_per_10000_residents",
        "dc_locations_per_10000_residents",
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Compute volume, lateness and data quality metrics by publication date as a streaming aggregation."""
    return jobs.track_daily_quality(
        _replay(spark, data_dir), new_scratch_path(spark, "stream"), state_partitions
    )


def stream_current_editions(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Return each dataset's latest edition from a stream with out-of-order downloads and duplicate rows."""
    stream = _replay(spark, data_dir, "location_refreshes")
    return jobs.track_current_editions(
        stream, new_scratch_path(spark, "stream"), state_partitions
    )


def stream_duplicate_watch(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Detect groups of potential duplicates in the stream, regardless of the time between their records."""
    stream = _replay(spark, data_dir)
    return jobs.watch_duplicates(
        stream, new_scratch_path(spark, "stream"), state_partitions
    )
