"""Write DataFrame partitions with Arrow, which encodes whole columns while Spark's writers encode value by value.

Files are named by partition ID and committed atomically, so task retries do not produce duplicates.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ampatlas.sources import storage
from ampatlas.sources.storage import AnyPath

_GROUP_BYTES = 32 * 2**20
_CSV_ROWS = 2**15

# High-cardinality columns fall back to plain encoding once their dictionary reaches this size.
_DICTIONARY_BYTES = 2**17


def qualify_empty_folders(spark: SparkSession, paths: Iterable[AnyPath]) -> list[str]:
    """Return fully qualified folder URIs, raising `FileExistsError` if any folder is not empty."""
    folders = [storage.qualify_path(spark, path) for path in paths]
    if non_empty := [folder for folder in folders if storage.list_names(folder)]:
        raise FileExistsError(", ".join(non_empty))
    return folders


def file_schema(df: DataFrame) -> pa.Schema:
    """Return the Arrow schema used to store `df`, with every field nullable."""
    return pa.schema([(field.name, field.type) for field in to_arrow_schema(df.schema)])


@contextmanager
def part_writer(
    folder: str, number: int, schema: pa.Schema
) -> Iterator[pq.ParquetWriter]:
    """Open a Parquet writer for one partition's part file."""
    with (
        storage.create_file(f"{folder}/part-{number:05d}.parquet") as file,
        pq.ParquetWriter(
            file, schema, dictionary_pagesize_limit=_DICTIONARY_BYTES
        ) as writer,
    ):
        yield writer


def iter_row_groups(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Buffer record batches into tables of about `target_bytes` in memory."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _quote_csv_strings(texts: pa.Array) -> pa.Array:
    # Also quote empty strings to distinguish them from nulls.
    quote = pc.if_else(pc.match_substring_regex(texts, r'\A[^",\r\n]+\z'), "", '"')
    return pc.binary_join_element_wise(
        quote, pc.replace_substring(texts, '"', '""'), quote, ""
    )


def _format_scientific(number: float) -> str:
    text = np.format_float_scientific(number, trim="0", exp_digits=1)
    return (
        text.replace("e+", "e")
        .replace("e", "E")
        .replace("inf", "Infinity")
        .replace("nan", "NaN")
    )


def _format_csv_doubles(numbers: pa.Array) -> pa.Array:
    """Format doubles like Spark: always with a decimal point, and in scientific notation if very small or large."""
    values = numbers.to_numpy()
    texts = pc.binary_join_element_wise(
        numbers.cast(pa.string()), pc.if_else(values == np.rint(values), ".0", ""), ""
    )
    needs_exponent = (values != 0) & ~((abs(values) >= 1e-3) & (abs(values) < 1e7))
    if not needs_exponent.any():
        return texts
    return pc.replace_with_mask(
        texts,
        needs_exponent,
        pa.array(map(_format_scientific, values[needs_exponent]), pa.string()),
    )


def _format_csv_column(column: pa.ChunkedArray) -> pa.Array:
    values = column.combine_chunks()
    formatter = {
        pa.string(): _quote_csv_strings,
        pa.float64(): _format_csv_doubles,
    }.get(values.type)
    if formatter is None:
        return values.cast(pa.string())
    encoded = values.dictionary_encode()
    return formatter(encoded.dictionary).take(encoded.indices)


def _encode_csv_lines(columns: Sequence[pa.ChunkedArray]) -> pa.Buffer:
    lines = pc.binary_join_element_wise(
        *map(_format_csv_column, columns), ",", null_handling="replace"
    )
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[
        0
    ].as_buffer()


def write_parquet_and_csv(
    df: DataFrame, parquet_folder: AnyPath, csv_folder: AnyPath
) -> int:
    """Write a flat DataFrame to new Parquet and CSV folders in a single pass, and return the CSV row count.

    The output is standard CSV: each file has a header, quotes are doubled, and surrounding whitespace is preserved.
    """
    parquet_folder, csv_folder = qualify_empty_folders(
        df.sparkSession, [parquet_folder, csv_folder]
    )
    schema = file_schema(df)

    def write_part_files(number: int, row_groups: Iterable[pa.Table]) -> int:
        row_count = 0
        with (
            part_writer(parquet_folder, number, schema) as parquet_writer,
            storage.create_file(f"{csv_folder}/part-{number:05d}.csv") as csv_file,
        ):
            csv_file.writelines(
                [
                    _encode_csv_lines(
                        [pa.chunked_array([[name]]) for name in schema.names]
                    ),
                    b"\n",
                ]
            )
            for row_group in row_groups:
                table = row_group.cast(schema)
                parquet_writer.write_table(table)
                for start in range(0, table.num_rows, _CSV_ROWS):
                    csv_file.writelines(
                        [
                            _encode_csv_lines(table.slice(start, _CSV_ROWS).columns),
                            b"\n",
                        ]
                    )
                row_count += table.num_rows
        return row_count

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = iter_row_groups(filter(len, batches), _GROUP_BYTES)
        if first := next(groups, None):
            yield pa.record_batch(
                {
                    "rows": [
                        write_part_files(
                            TaskContext.get().partitionId(), chain([first], groups)
                        )
                    ]
                }
            )

    partition_counts = df.mapInArrow(write_partition, "rows bigint").collect()
    # Write both files even for an empty DataFrame, to preserve its schema.
    return (
        sum(partition.rows for partition in partition_counts)
        if partition_counts
        else write_part_files(0, [])
    )
