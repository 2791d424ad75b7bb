"""Incrementally refresh stored results as datasets are downloaded again.

A refresh writes only the datasets that have a newer edition, and publishes them atomically. An edition that is
already stored, or older than the stored one, is skipped, so a refresh is idempotent and safe to restart.
"""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.functions.expressions import with_columns
from ampatlas.operators.checks import require_equal
from ampatlas.operators.cleaning import (
    parse_coordinates,
    parse_equipment,
    standardise_operators,
)
from ampatlas.operators.editions import (
    REFRESH,
    REGISTER,
    get_replacement_rows,
    with_origin,
)
from ampatlas.operators.regions import RegionIndex
from ampatlas.operators.summaries import summarise_regions, aggregate_locations
from ampatlas.schemas import REGION_FIELDS
from ampatlas.session import checkpoint
from ampatlas.sources.published import KeyedTable, Table
from ampatlas.sources.storage import AnyPath

_LOCATED_COLUMNS = (
    "origin",
    "record_id",
    "dataset_id",
    "published_at",
    "retrieved_at",
    "operator_standardised",
    "number_of_plugs",
    "charger_type",
    "is_upcoming",
    "charger_power_kw",
    *REGION_FIELDS,
    "sa4_match_method",
    "reject_reason",
)
_EDITION_COLUMNS = ("origin", "dataset_id", "published_at", "retrieved_at")
_AGGREGATE_KEYS = (
    *_EDITION_COLUMNS,
    *REGION_FIELDS,
    "operator_standardised",
    "reject_reason",
)
# Folders with a leading underscore are ignored when a version's records are read.
_AGGREGATE_PATH = "_totals/tally"


class StoredRegister(KeyedTable):
    """A table that stores the current edition of every dataset."""

    def __init__(self, spark: SparkSession, path: AnyPath):
        super().__init__(spark, path, ["dataset_id"])

    def _prepare(self, df: DataFrame) -> DataFrame:
        """Prepare the raw rows of new editions for storage. By default, return them unchanged."""
        return df

    def editions(self) -> DataFrame:
        """Return the smallest available table with at least one row per stored edition."""
        return self.read()

    def load_register(self, register: DataFrame) -> None:
        """Run the initial load of the register, unless the table already exists."""
        if not self.exists():
            self.upsert(self._prepare(with_origin(register, REGISTER)))

    def merge_refreshes(self, refreshes: DataFrame) -> None:
        """Deduplicate and upsert later downloads, keeping one edition per dataset."""
        incoming = checkpoint(with_origin(refreshes.distinct(), REFRESH))
        new_rows, retained_rows = get_replacement_rows(
            self.read(), incoming, self.editions()
        )
        self.upsert(self._prepare(new_rows).unionByName(retained_rows))


class LocatedRegister(StoredRegister):
    """The current editions, cleaned and assigned to regions. Rejected records are retained to track their edition.

    Each version also stores per-edition aggregates, so records and aggregates are published atomically.
    """

    def __init__(self, path: AnyPath, aliases: DataFrame, index: RegionIndex):
        super().__init__(aliases.sparkSession, path)
        self._aliases = aliases
        self._index = index

    def _prepare(self, df: DataFrame) -> DataFrame:
        located = self._index.describe(self._index.assign(parse_coordinates(df)))
        return standardise_operators(
            parse_equipment(located), self._aliases
        ).selectExpr(*_LOCATED_COLUMNS)

    def _write(self, df: DataFrame, folder: str) -> None:
        super()._write(df, folder)
        stored = self.spark.read.schema(df.schema).parquet(folder)
        aggregate_locations(stored, _AGGREGATE_KEYS).write.parquet(
            f"{folder}/{_AGGREGATE_PATH}"
        )

    def editions(self) -> DataFrame:
        """Return the stored aggregates by edition, region, operator and reject reason."""
        return self._overlay(
            lambda version: self.spark.read.parquet(
                f"{version.folder}/{_AGGREGATE_PATH}"
            )
        )


def update_region_summary(located: LocatedRegister, summary: Table) -> DataFrame:
    """Rebuild the stored region summary from the located records, and return it with each region's `location_change`.

    Distinct operator counts and maximum power cannot be updated by subtraction, so the summary is recomputed from the
    stored aggregates. The records themselves are only counted, to reconcile the total.
    """
    valid_records = located.read().filter("reject_reason IS NULL")
    version = summary.stage(
        summarise_regions(located.editions().filter("reject_reason IS NULL"))
    )
    current = summary.load(version)
    (total,) = current.selectExpr("ifnull(sum(charging_location_count), 0)").first()
    require_equal("summary_total", total, valid_records.count())

    previous = summary.read() if summary.exists() else current.limit(0)
    version.publish()
    joined = current.join(
        previous.selectExpr("sa4_code", "charging_location_count AS before"),
        "sa4_code",
        "left",
    )
    return with_columns(
        joined, location_change="charging_location_count - ifnull(before, 0)"
    ).drop("before")
