"""Shared helpers for corpus operators: row keys, annotation joins, and materialisation of intermediate results.

Documents have a `doc_id` and a `text`. Ids may be null or duplicated, so the row key combines the id with a hash
of the text. Operators first select the columns they need, to avoid name collisions with other input columns.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ampatlas.functions.expressions import Expression, aliased_columns
from ampatlas.operators.joins import measure
from ampatlas.session import checkpoint

ROW_KEY = "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within this block, so Spark deletes each query's shuffle files when it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialise_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and delete its upstream shuffle files, which are no longer needed."""
    with releasing_shuffles(df.sparkSession):
        return checkpoint(df.select("*"))


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Return the `doc_id`, `text_hash` and `text` of each row."""
    return documents.select(*aliased_columns(key=ROW_KEY), "text").select(
        "key.*", "text"
    )


def nest_rows(documents: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct and add the `row_key` join key."""
    return documents.select(*aliased_columns(row=struct("*"), row_key=ROW_KEY))


def with_row_key(df: DataFrame) -> DataFrame:
    """Replace `doc_id` and `text_hash` with `row_key`, the join key for the output of `nest_rows`."""
    return df.withColumn("row_key", struct("doc_id", "text_hash")).drop(
        "doc_id", "text_hash"
    )


def join_annotations(documents: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join `annotations` to each nested `row`. No text is shuffled if they are small enough to broadcast."""
    with releasing_shuffles(documents.sparkSession):
        measured = measure(with_row_key(annotations))
    return nest_rows(documents).join(measured.for_join(), "row_key", "left")


def unnest_rows(nested_df: DataFrame, /, **overrides: Expression) -> DataFrame:
    """Expand the `row` struct from `nest_rows`. `overrides` replace columns of the same name or are appended."""
    columns = {
        name.lower() if name.lower() in overrides else name: col("row")[name]
        for name in nested_df.schema["row"].dataType.names
    }
    return nested_df.select(*aliased_columns(**columns | overrides))
