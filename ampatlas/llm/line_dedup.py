"""Deduplicate lines shared by many documents, using LSM-style sorted runs of line hashes. Runs entirely in the JVM.

Documents are processed in batches. Each batch's line hashes are sort-merge anti-joined against the runs of earlier
batches. The unmatched hashes are new, and each is assigned a `keeper`: the document in this batch that retains the
line. The batch then writes its own run. When a level reaches `fan_in` runs, they are compacted into one run at the next
level, so both the number of runs joined per batch and the number of rewrites per hash grow logarithmically.

Each run is a Parquet table bucketed and sorted by hash, so the joins only shuffle the incoming batch.
"""

import uuid
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, lit

from ampatlas.functions.expressions import (
    with_columns,
    let_binding,
    literal,
    aliased_columns,
)
from ampatlas.llm.corpus import (
    join_annotations,
    select_keyed_text,
    releasing_shuffles,
    unnest_rows,
    materialise_and_clean_shuffles,
)
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.session import new_scratch_path
from ampatlas.sources.storage import AnyPath, qualify_path

BUCKET_LINES = 4_000_000

_MAX_BUCKETS = 100_000
_RUN_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"
_WHITE_SPACE = " \t\n\v\f\r"


class Run(NamedTuple):
    """A sorted run covering batches `first` to `end` (exclusive). `name` is both its directory and table name."""

    first: int
    end: int
    buckets: int
    attempt: int

    @property
    def name(self) -> str:
        return "_".join(["lines", *map(str, self)])


class LineRunStore:
    """Sorted runs in a shared directory, storing the document count and `keeper` of each `line_hash`.

    Reopening a directory resumes after its last completed batch. Runs stay registered in the catalog until the `with`
    block exits. Files are never deleted, so runs superseded by compaction remain until a retention policy removes them.
    """

    def __init__(
        self, spark: SparkSession, folder: AnyPath, buckets: int, fan_in: int = 2
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._buckets = buckets
        self._fan_in = fan_in
        self._registered: list[Run] = []
        self.runs: list[Run] = []
        for run in sorted(self._complete_runs(), key=lambda run: (run.first, -run.end)):
            if run.first == self.batches:
                self.runs.append(self._register(run))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._registered:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._registered.pop().name}")

    @property
    def batches(self) -> int:
        """The number of batches stored in the runs."""
        return self.runs[-1].end if self.runs else 0

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose `line_hash` is not in any run."""
        for run in self.runs:
            lines = lines.join(
                self._spark.table(run.name).hint("merge"), "line_hash", "left_anti"
            )
        return lines

    def add(self, lines: DataFrame) -> None:
        """Add a batch of new documents as `doc_id` and `line_hash` rows. A new line's `keeper` is its largest id."""
        line_stats = lines.groupBy("line_hash").agg(
            *aliased_columns(n_docs="count(DISTINCT doc_id)", keeper="max(doc_id)")
        )
        batch = line_stats.repartition(self._buckets, "line_hash")
        new_hashes = self.unseen(batch.select("line_hash", "keeper"))
        run_rows = batch.select("line_hash", "n_docs").join(
            new_hashes.hint("merge"), "line_hash", "left"
        )
        self.runs.append(self._write(run_rows, self.batches, self.batches + 1))
        self._compact()

    def merged(self, runs: list[Run] | None = None) -> DataFrame:
        """Aggregate `n_docs` and `keeper` by `line_hash` across `runs`, or across all runs by default."""
        # Read the files directly: Spark 4.1 treats a union of bucketed tables as bucketed but skips the bucketed scan.
        rows = self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(f"{self._folder}/{run.name}" for run in runs or self.runs)
        )
        return rows.groupBy("line_hash").agg(
            *aliased_columns(n_docs="sum(n_docs)", keeper="max(keeper)")
        )

    def _compact(self) -> None:
        while len(latest_runs := self.runs[-self._fan_in :]) == self._fan_in:
            if (
                latest_runs[0].end - latest_runs[0].first
                > latest_runs[-1].end - latest_runs[-1].first
            ):
                break
            merged = self.merged(latest_runs).repartition(self._buckets, "line_hash")
            self.runs[-self._fan_in :] = [
                self._write(merged, latest_runs[0].first, latest_runs[-1].end)
            ]

    def _complete_runs(self) -> list[Run]:
        sc = self._spark.sparkContext
        marker_glob = sc._jvm.org.apache.hadoop.fs.Path(
            f"{self._folder}/lines_*/_SUCCESS"
        )
        markers = (
            marker_glob.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(
                marker_glob
            )
            or []
        )
        return [
            Run(*map(int, marker.getPath().getParent().getName().split("_")[1:]))
            for marker in markers
        ]

    def _register(self, run: Run) -> Run:
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {run.name} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS "
            f"LOCATION {literal(f'{self._folder}/{run.name}')}"
        )
        self._registered.append(run)
        return run

    def _write(self, rows: DataFrame, first_batch: int, end_batch: int) -> Run:
        run = self._register(
            Run(first_batch, end_batch, self._buckets, uuid.uuid4().int >> 80)
        )
        with releasing_shuffles(self._spark):
            rows.write.insertInto(run.name)
        return run


def hash_lines(documents: DataFrame, min_length: int = 40) -> DataFrame:
    """Return `doc_id`, `text_hash`, `line` number and 128-bit `line_hash` per line whose key meets `min_length`."""
    lines = select_keyed_text(documents).selectExpr(
        "doc_id", "text_hash", r"posexplode(split(text, '\n')) AS (line, content)"
    )
    stripped = with_columns(lines, key=btrim("content", lit(_WHITE_SPACE))).filter(
        f"length(key) >= {min_length}"
    )
    # `lower` is much faster than `translate`, but also changes letters outside A-Z, so only use it for ASCII keys.
    translate_expr = f"translate(key, '{ascii_uppercase}', '{ascii_lowercase}')"
    lower_expr = f"if(length(key) = octet_length(key), lower(key), {translate_expr})"
    return stripped.selectExpr(
        "doc_id",
        "text_hash",
        "line",
        f"unhex(left(sha2({lower_expr}, 256), 32)) AS line_hash",
    )


def _batch_by_descending_id(
    lines: DataFrame, n_batches: int
) -> tuple[list[DataFrame], int]:
    """Return roughly equal-sized batches in descending `doc_id` order, and the total line count."""
    quantiles = ", ".join(str(i / n_batches) for i in range(n_batches))
    boundaries, n_lines = lines.selectExpr(
        f"approx_percentile(doc_id, array({quantiles}))", "count(*)"
    ).first()
    boundaries = sorted(set((boundaries or [])[1:]))
    batch_expr = " + ".join(
        ["0", *(f"int(doc_id < {boundary}L)" for boundary in boundaries)]
    )
    return [
        lines.filter(f"doc_id IS NOT NULL AND {batch_expr} = {i}")
        for i in range(len(boundaries) + 1)
    ], n_lines


def drop_common_lines(
    documents: DataFrame, lines: DataFrame, store: LineRunStore, min_documents: int = 5
) -> DataFrame:
    """Drop the `lines` that `store` has seen in at least `min_documents` documents, except from their `keeper`."""
    common_lines = (
        store.merged()
        .filter(f"n_docs >= {min_documents}")
        .withColumnRenamed("line_hash", "lookup_key")
    )
    joined = skew_safe_left_join(
        lines,
        "line_hash",
        common_lines,
        ["doc_id", "text_hash", "line"],
        key_rows="n_docs",
    )
    duplicates_by_doc = joined.filter(
        "keeper IS NOT NULL AND NOT keeper <=> doc_id"
    ).groupBy("doc_id", "text_hash")
    annotated = join_annotations(
        documents, duplicates_by_doc.agg(*aliased_columns(lost="collect_set(line)"))
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), lost), line -> lines[line])"
    deduped_text_expr = let_binding(
        "lines", r"split(row.text, '\n')", rf"array_join({retained_lines_expr}, '\n')"
    )
    return unnest_rows(
        annotated,
        text=f"if(lost IS NULL, row.text, {deduped_text_expr})",
        n_lines=r"1L + ifnull(octet_length(row.text) - octet_length(replace(row.text, '\n')), 0)",
        n_dropped="bigint(ifnull(array_size(lost), 0))",
    )


def dedup_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    batches: int = 3,
    fan_in: int = 2,
) -> DataFrame:
    """Drop lines whose key appears in at least `min_documents` documents, except in the one with the largest id.

    Lines are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed and A-Z lower-cased.
    Lines whose key has fewer than `min_length` code points are always kept. The result does not depend on `batches` or
    `fan_in`.

    Returns every input row with its original columns plus the deduplicated `text`, `n_lines` and `n_dropped`, which
    overwrite columns of the same name. A null or empty text counts as one empty line and is unchanged. Texts are never
    truncated. Rows with the same id count as one document, and the document that retains a line keeps every copy of it.
    Rows with a null id are not counted and have all common lines removed. Empty input produces empty output.
    """
    spark = documents.sparkSession
    lines = materialise_and_clean_shuffles(hash_lines(documents, min_length))
    line_batches, n_lines = _batch_by_descending_id(lines, batches)
    parallelism = min(spark.sparkContext.defaultParallelism, n_lines // 10_000)
    buckets = min(max(n_lines // BUCKET_LINES + 1, parallelism), _MAX_BUCKETS)
    with LineRunStore(
        spark, new_scratch_path(spark, "line-runs"), buckets, fan_in
    ) as store:
        for batch in line_batches:
            store.add(batch)
        return drop_common_lines(documents, lines, store, min_documents)
