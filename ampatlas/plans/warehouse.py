"""Warehouse layout, lineage checks and catalog registration for job outputs."""

import threading
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ampatlas.operators.checks import CheckFailed
from ampatlas.session import clone_session
from ampatlas.sources import storage
from ampatlas.sources.published import GeoTable, VersionedOutput, Table
from ampatlas.sources.storage import AnyPath

# Replacing a table takes two catalog calls, which must not interleave with jobs in other threads of the session.
_CATALOG_LOCK = threading.Lock()

# Spark targets one split per core but often creates one or two extra, which become stragglers while other cores idle.
_SPLITS_PER_CORE = 4

_BULK_SETTINGS = {
    # A split holds whole row groups, so row groups must be small too.
    "parquet.block.size": str(16 * 2**20),
    # With any lower limit, Spark sums the sizes of all columns after each row it writes to Arrow. Location
    # records are small, so it is enough to cap the row count at the Parquet reader's batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
}


class Warehouse:
    """The imported inputs, the Silver and Gold tables and the evidence under one output folder."""

    def __init__(self, spark: SparkSession, folder: AnyPath):
        self.spark = spark
        self.folder = folder = storage.qualify_path(spark, folder)
        self.imported = VersionedOutput(spark, f"{folder}/bronze/tables")
        self.locations = Table(spark, f"{folder}/silver/ev_locations")
        self.locations_csv = VersionedOutput(spark, f"{folder}/silver/ev_locations_csv")
        self.regions = GeoTable(spark, f"{folder}/silver/sa4_regions", "MultiPolygon")
        self.enriched = GeoTable(spark, f"{folder}/silver/ev_locations_sa4", "Point")
        self.rejected = GeoTable(
            spark, f"{folder}/silver/ev_locations_rejected", "Point"
        )
        self.population = Table(spark, f"{folder}/silver/sa4_population")
        self.region_summary = Table(spark, f"{folder}/gold/sa4_ev_summary")
        self.parent_summary = Table(spark, f"{folder}/gold/gcc_ev_summary")
        self.operator_summary = Table(spark, f"{folder}/gold/operator_ev_summary")
        self.type_summary = Table(spark, f"{folder}/gold/charger_type_summary")
        self.evidence = VersionedOutput(spark, f"{folder}/evidence")
        self.snapshots = VersionedOutput(spark, f"{folder}/snapshots")

    @cached_property
    def bulk(self) -> "Warehouse":
        """The same warehouse in a separate session, tuned for full scans of the location records."""
        splits = {
            "spark.sql.files.minPartitionNum": str(
                _SPLITS_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
        }
        return Warehouse(
            clone_session(self.spark, _BULK_SETTINGS | splits), self.folder
        )

    @property
    def silver(self) -> list[Table]:
        """The Silver tables derived from locations and boundaries."""
        return [self.locations, self.regions, self.enriched, self.rejected]

    @property
    def gold(self) -> list[Table]:
        """The four Gold summary tables."""
        return [
            self.region_summary,
            self.parent_summary,
            self.operator_summary,
            self.type_summary,
        ]

    @property
    def tables(self) -> list[Table]:
        """All tables included in a snapshot."""
        return [*self.silver, self.population, *self.gold]

    def name_of(self, table: VersionedOutput) -> str:
        """Return a table's qualified name in the catalog, such as 'gold.sa4_ev_summary'."""
        return table.path.removeprefix(f"{self.folder}/").replace("/", ".")

    def require_silver(self) -> None:
        """Raise an error naming any `silver` table that is unpublished or belongs to another snapshot."""
        self.require_consistent(*self.silver)

    def lineage(self, *inputs: Table) -> dict:
        """Return lineage metadata for a new version: the checksum of each published input table."""
        return {
            "inputs": {
                self.name_of(table): table.current().facts["checksum"]
                for table in inputs
            }
        }

    def require_consistent(self, *outputs: VersionedOutput) -> None:
        """Fail if an upstream table has changed since an output was built, as can happen after an interrupted run."""
        tables = {self.name_of(table): table for table in self.tables}
        for output in outputs:
            for name, checksum in output.current().facts.get("inputs", {}).items():
                if tables[name].current().facts["checksum"] != checksum:
                    raise CheckFailed(
                        "mixed_snapshot",
                        f"{self.name_of(output)} was made from an earlier {name}",
                    )

    def superseded(self, keep: int = 1) -> list[str]:
        """Return the folders that a retention policy may delete, retaining `keep` earlier versions of each output."""
        outputs = [
            self.imported,
            *self.tables,
            self.locations_csv,
            self.evidence,
            self.snapshots,
        ]
        return [folder for output in outputs for folder in output.superseded(keep)]

    def register(self, table: Table) -> None:
        """Register the table's published version in the session catalog, creating the schema if needed."""
        name = self.name_of(table)
        version = table.current()
        catalog = self.spark.catalog
        with _CATALOG_LOCK:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.partition('.')[0]}")
            if catalog.tableExists(name):
                # Dropping an external table preserves its files. Other table types are not ours, so never drop them.
                if catalog.getTable(name).tableType != "EXTERNAL":
                    raise CheckFailed(
                        "name_taken",
                        f"the catalog already has a managed table or view {name}",
                    )
                self.spark.sql(f"DROP TABLE {name}")
            catalog.createTable(
                name,
                version.folder,
                "parquet",
                StructType.fromJson(version.facts["schema"]),
            )
