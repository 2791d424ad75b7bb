"""Read register records as a stream, and run streaming queries until all available data is processed."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ampatlas.schemas import REGISTER_COLUMNS, REGISTER_SCHEMA
from ampatlas.sources.storage import AnyPath
from ampatlas.sources.tables import read_table

BATCH_BYTES = 64 * 2**30

# State never expires, so default to RocksDB to keep it on disk instead of on the heap. Session config takes precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STREAM_START_LOCK = threading.Lock()


def read_file_stream(
    spark: SparkSession, folder: AnyPath, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from `folder`. Each micro-batch reads up to `batch_bytes`, but at least one file."""
    return (
        spark.readStream.schema(REGISTER_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(str(folder))
    )


def replay_table(
    spark: SparkSession,
    path: AnyPath,
    staging_path: AnyPath,
    num_batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a stored table for a backfill in about `num_batches` micro-batches, or more if `batch_bytes` requires it.

    A table with too few files is first split into smaller files under `staging_path`.
    """
    df = read_table(spark, path, REGISTER_COLUMNS)
    if len(df.inputFiles()) < num_batches:
        rows_per_file = math.ceil(
            df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(str(staging_path))
        path = staging_path
        df = spark.read.schema(REGISTER_SCHEMA).parquet(str(staging_path))
    files_df = spark.read.format("binaryFile").load(str(path))
    (target_bytes,) = files_df.selectExpr(
        f"ifnull(ceil(count(*) / {num_batches}) * max(length), 1)"
    ).first()
    return read_file_stream(spark, path, min(target_bytes, batch_bytes))


@contextmanager
def _temporary_stream_config(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply streaming config. A query copies the session config at startup, so it can then be restored."""
    with _STREAM_START_LOCK:
        stream_config = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            stream_config["spark.sql.shuffle.partitions"] = str(state_partitions)
        previous_config = {key: spark.conf.get(key, None) for key in stream_config}
        try:
            for key, value in stream_config.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_config.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: AnyPath,
    state_partitions: int | None = None,
) -> None:
    """Process all new data since the last checkpoint in `folder`. Schedule this as often as results are needed.

    The first run fixes the number of state partitions, which defaults to the session's shuffle partition count.
    """
    with _temporary_stream_config(spark, state_partitions):
        query = (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def upsert_totals(
    totals_df: DataFrame,
    upsert: Callable[[DataFrame], object],
    folder: AnyPath,
    state_partitions: int | None = None,
) -> None:
    """Call `upsert` with the updated aggregates for the keys changed by each micro-batch.

    These are cumulative totals rather than deltas, so replaying a batch after a restart is idempotent.
    """
    writer = totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: upsert(batch_df)
    )
    run_available_now(totals_df.sparkSession, writer, folder, state_partitions)
