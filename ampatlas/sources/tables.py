"""Read the input tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators.checks import CheckFailed, require_columns
from ampatlas.operators.crs import GDA2020, with_epsg
from ampatlas.schemas import INPUT_COLUMNS
from ampatlas.sources.storage import AnyPath


@contextmanager
def reporting_missing(path: AnyPath) -> Iterator[None]:
    """Re-raise Spark's missing-path errors as `FileNotFoundError`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"Missing input: {path}") from error
        raise


def read_table(
    spark: SparkSession,
    path: AnyPath,
    columns: Sequence[str] | None = None,
    allow_empty: bool = True,
) -> DataFrame:
    """Read a Parquet table, optionally selecting `columns`. Raise an error naming any missing table or column."""
    with reporting_missing(path):
        df = spark.read.parquet(str(path))
    if not allow_empty and df.isEmpty():
        raise CheckFailed("empty_input", f"{path} has no rows")
    if columns is None or df.columns == list(columns):
        return df
    require_columns(df, columns, str(path))
    return df.selectExpr(*columns)


def input_path(folder: AnyPath, table_name: str) -> str:
    """Return the path of a table in the input folder."""
    return f"{folder}/{table_name}.parquet"


def read_input(spark: SparkSession, folder: AnyPath, table_name: str) -> DataFrame:
    """Read one of the tables in `INPUT_COLUMNS`. The official boundaries are tagged with their source CRS, GDA2020."""
    df = read_table(spark, input_path(folder, table_name), INPUT_COLUMNS[table_name])
    return with_epsg(df, "geometry", GDA2020) if table_name == "sa4_boundaries" else df


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than the default parallelism. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
