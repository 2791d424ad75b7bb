"""Versioned outputs using the write-audit-publish pattern.

An output is a folder of numbered versions, and readers see the latest one with a `_PUBLISHED` marker. A job
writes a new version alongside the current one, validates it, and only then adds the marker. A rerun therefore
replaces a table atomically, while a failed check or an interrupted job leaves the previous version intact.
Nothing is ever deleted: `VersionedOutput.superseded` lists the versions that a retention policy may remove.
Concurrent writers to the same output are not supported.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.types import StructType

from ampatlas.functions.expressions import with_columns, aliased_columns, quoted
from ampatlas.operators.checks import require_equal
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.session import run_concurrently
from ampatlas.sources import storage
from ampatlas.sources.geoparquet import (
    OutputSubset,
    read_geoparquet,
    write_geoparquet,
    write_subsets,
)
from ampatlas.sources.parts import write_parquet_and_csv
from ampatlas.sources.storage import AnyPath
from ampatlas.sources.widening import Origin

PUBLISH_MARKER = "_PUBLISHED"

# Standard CSV: quotes are doubled, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass
class Version:
    """One version of an output, with the metadata stored in its publish marker."""

    folder: str
    facts: dict = field(default_factory=dict)

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self.facts["rows"]

    def publish(self) -> None:
        """Write the publish marker, making this version visible to readers."""
        storage.write_json(f"{self.folder}/{PUBLISH_MARKER}", self.facts)


class VersionedOutput:
    """A versioned output folder for files of any format."""

    def __init__(self, spark: SparkSession, path: AnyPath):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)

    def _numbers(self) -> list[int]:
        names = storage.list_names(self.path)
        return sorted(
            (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)),
            reverse=True,
        )

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/v{version_number:06d}"

    def _live(self) -> Iterator[Version]:
        """Yield the published versions that make up the current snapshot, newest first."""
        for folder in map(self._folder, self._numbers()):
            if storage.exists(f"{folder}/{PUBLISH_MARKER}"):
                version = Version(
                    folder, storage.read_json(f"{folder}/{PUBLISH_MARKER}")
                )
                yield version
                if not version.facts.get("is_patch"):
                    return

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return any(self._live())

    def current(self) -> Version:
        """Return the latest published version."""
        for version in self._live():
            return version
        raise FileNotFoundError(f"Missing input: nothing is published at {self.path}")

    def begin(self) -> Version:
        """Return a new version to write to. Readers ignore it until it is published."""
        return Version(self._folder(max(self._numbers(), default=0) + 1))

    def superseded(self, keep: int = 0) -> list[str]:
        """List superseded and abandoned version folders that no new reader will use, excluding the latest `keep`."""
        oldest_live = min((version.folder for version in self._live()), default="")
        return [
            folder
            for folder in map(self._folder, self._numbers())
            if folder < oldest_live
        ][keep:]


def _fingerprint_sql(subset: OutputSubset) -> str:
    """Build a SQL aggregate for a row count and checksum that are independent of row order and partitioning."""
    row_hash = (
        f"cast(xxhash64({', '.join(map(quoted, subset.columns))}) AS decimal(20))"
    )
    checksum = f"string(ifnull(sum(if({subset.condition}, {row_hash}, NULL)), 0))"
    return f"struct(count_if({subset.condition}) AS rows, {checksum} AS checksum)"


def _schema_signature(df: DataFrame) -> list[tuple]:
    return [
        (column.name, column.dataType.simpleString(), column.metadata.get("epsg"))
        for column in df.schema
    ]


class Table(VersionedOutput):
    """A versioned Parquet table."""

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _read_back(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(folder)

    def _inspect(
        self, version: Version, df: DataFrame, *column_groups: Sequence[str]
    ) -> tuple[Version, list[Row]]:
        """Validate the stored schema, and return the version with its metadata and a fingerprint per column group."""
        stored_df = self._read_back(version.folder)
        require_equal(
            "round_trip_columns", _schema_signature(stored_df), _schema_signature(df)
        )
        table_fingerprint, *group_fingerprints = stored_df.selectExpr(
            *(
                _fingerprint_sql(OutputSubset(columns))
                for columns in (stored_df.columns, *column_groups)
            )
        ).first()
        return (
            Version(
                version.folder,
                {**table_fingerprint.asDict(), "schema": stored_df.schema.jsonValue()},
            ),
            group_fingerprints,
        )

    def _audit(self, version: Version, df: DataFrame, fingerprint: Row) -> Version:
        stored, _ = self._inspect(version, df)
        require_equal(
            "round_trip_rows",
            Row(rows=stored.rows, checksum=stored.facts["checksum"]),
            fingerprint,
        )
        return stored

    def stage(self, df: DataFrame) -> Version:
        """Write a new version without publishing it, and verify that its schema and rows round-trip unchanged."""
        version, observation = self.begin(), Observation()
        self._write(
            df.observe(
                observation,
                *aliased_columns(rows=_fingerprint_sql(OutputSubset(df.columns))),
            ),
            version.folder,
        )
        return self._audit(version, df, observation.get["rows"])

    def stage_with_csv(
        self, csv_output: VersionedOutput, df: DataFrame
    ) -> tuple[Version, Version]:
        """Stage a flat DataFrame in this table and as CSV in `csv_output`, evaluating `df` only once."""
        version = self.begin()
        csv_version = csv_output.begin()
        observation = Observation()
        observed_df = df.observe(
            observation,
            *aliased_columns(rows=_fingerprint_sql(OutputSubset(df.columns))),
        )
        csv_version.facts["rows"] = write_parquet_and_csv(
            observed_df, version.folder, csv_version.folder
        )
        return self._audit(version, df, observation.get["rows"]), csv_version

    def publish(self, df: DataFrame) -> DataFrame:
        """Replace the table with `df`, and return the published data."""
        self.stage(df).publish()
        return self.read()

    def load(self, version: Version) -> DataFrame:
        """Read a specific version, whether or not it is published."""
        return self.spark.read.schema(
            StructType.fromJson(version.facts["schema"])
        ).parquet(version.folder)

    def read(self) -> DataFrame:
        """Read the latest published version."""
        return self.load(self.current())


class GeoTable(Table):
    """A versioned GeoParquet table. Its `geometry` column holds WKB, with the CRS in the column metadata."""

    def __init__(self, spark: SparkSession, path: AnyPath, geometry_type: str):
        super().__init__(spark, path)
        self._geometry_type = geometry_type

    def _write(self, df: DataFrame, folder: str) -> None:
        write_geoparquet(df, folder, [self._geometry_type])

    def _read_back(self, folder: str) -> DataFrame:
        return read_geoparquet(self.spark, folder, allow_empty=True)

    def stage_with(
        self,
        other: Self,
        base: Version,
        df: DataFrame,
        own_subset: OutputSubset,
        other_subset: OutputSubset,
    ) -> tuple[Version, Version]:
        """Add columns to `base`, and stage one subset of its rows in this table and the rest in `other`, in one pass.

        `df` holds the new columns, plus each row's key and address; see `widening`. Its values must round-trip
        unchanged, and the union of both subsets must match `base` on the original columns.
        """
        origin = Origin(base.folder, StructType.fromJson(base.facts["schema"]))
        own_version = self.begin()
        other_version = other.begin()
        layout_df = origin.layout(df)

        def select_computed(subset: OutputSubset) -> OutputSubset:
            return subset._replace(
                columns=[name for name in subset.columns if name in df.columns]
            )

        def audit(
            table: Self, version: Version, subset: OutputSubset, expected: Row
        ) -> tuple[Version, int]:
            subset_df = layout_df.selectExpr(*subset.columns)
            column_groups = (select_computed(subset).columns, origin.schema.names)
            stored, (actual, base_fingerprint) = table._inspect(
                version, subset_df, *column_groups
            )
            require_equal("round_trip_rows", actual, expected)
            return stored, int(base_fingerprint.checksum)

        aggregates = aliased_columns(
            own=_fingerprint_sql(select_computed(own_subset)),
            others=_fingerprint_sql(select_computed(other_subset)),
        )
        metrics = write_subsets(
            df,
            {own_version.folder: own_subset, other_version.folder: other_subset},
            [self._geometry_type],
            aggregates,
            origin,
        )
        audit_results = run_concurrently(
            self.spark,
            lambda: audit(self, own_version, own_subset, metrics["own"]),
            lambda: audit(other, other_version, other_subset, metrics["others"]),
        )
        versions, checksums = zip(*audit_results, strict=True)
        require_equal(
            "rows_preserved", sum(version.rows for version in versions), base.rows
        )
        require_equal("round_trip_rows", sum(checksums), int(base.facts["checksum"]))
        return versions


class KeyedTable(Table):
    """A merge-on-read Parquet table whose upsert cost scales with the size of the change, not of the table.

    Each upsert is published as a patch: a version that holds only the changed keys and supersedes their earlier rows.
    Once `max_patches` patches have accumulated, the next upsert compacts them into a full version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        key: Sequence[str],
        max_patches: int = 8,
    ):
        super().__init__(spark, path)
        self._key = list(key)
        self._max_patches = max_patches

    def read(self) -> DataFrame:
        """Read the published rows with all patches applied."""
        return self._overlay(self.load)

    def _overlay(self, load_version: Callable[[Version], DataFrame]) -> DataFrame:
        """Merge the live versions, keeping each key's rows from the latest version that contains it."""
        version_dfs = [load_version(version) for version in self._live()]
        if len(version_dfs) <= 1:
            return load_version(self.current())
        *patch_dfs, base_df = (
            with_columns(df, _age=str(age)) for age, df in enumerate(version_dfs)
        )
        updates_df = reduce(DataFrame.unionByName, patch_dfs)
        key = f"struct({', '.join(map(quoted, self._key))})"
        min_age_df = updates_df.groupBy(*aliased_columns(lookup_key=key)).agg(
            *aliased_columns(_newest="min(_age)")
        )
        joined_df = skew_safe_left_join(
            base_df.unionByName(updates_df), key, min_age_df, row_id=base_df.columns
        )
        return joined_df.filter("ifnull(_age = _newest, true)").drop("_age", "_newest")

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Replace all stored rows for each key in `updates_df`, and return the new rows as stored."""
        live_version_count = len(list(self._live()))
        version = self.begin()
        self._write(updates_df, version.folder)
        version.facts = {
            "is_patch": live_version_count > 0,
            "schema": updates_df.schema.jsonValue(),
        }
        version.publish()
        if live_version_count > self._max_patches:
            self.publish(self.read())
        return self.load(version)
