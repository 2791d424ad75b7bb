"""Read downloaded CSV files into string columns, given a list of required headers.

Spark's CSV source matches columns by position and validates each line separately. Publishers reorder columns, and a
bad encoding or malformed line makes the entire file unreliable, so columns are matched by name and each file is
validated as a whole. Arrow parses files whose records all match the header's column count. Only the remaining files
fall back to row-by-row parsing.
"""

import csv
import io
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, literal, quoted
from ampatlas.functions.numbers import to_number
from ampatlas.schemas import CORRESPONDENCE_HEADERS, REGISTER_HEADERS
from ampatlas.sources.files import (
    Content,
    Undecodable,
    contents,
    decode_batches,
    open_content,
)

BLOCK_BYTES = 2**20

_RAGGED_BATCH_ROWS = 10_000

# Strings treated as null: the default NA values of pandas' CSV reader.
NULL_MARKERS = frozenset(
    {
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "<NA>",
        "NULL",
        "null",
        "None",
        "NaN",
        "-NaN",
        "nan",
        "-nan",
        "1.#IND",
        "-1.#IND",
        "1.#QNAN",
        "-1.#QNAN",
    }
)


class _BlockReader(io.RawIOBase):
    """File reader that avoids ending a block on CR, since Arrow would drop a following LF even inside quotes."""

    def __init__(self, content: Content):
        self._file = open_content(content)

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        block = self._file.read(size)
        if len(block) > 1 and block.endswith(b"\r"):
            self._file.seek(-1, io.SEEK_CUR)
            return block[:-1]
        return block


def _iter_records(content: Content) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    try:
        with io.TextIOWrapper(open_content(content), "utf-8-sig", newline="") as text:
            yield from filter(None, csv.reader(text))
    except UnicodeDecodeError as error:
        raise Undecodable("not_utf8") from error


def _read_arrow_batches(
    content: Content, column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the header and records using Arrow, which requires a consistent column count."""
    options = (
        arrow_csv.ReadOptions(
            use_threads=False, block_size=BLOCK_BYTES, column_names=column_names
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()), null_values=[]
        ),
    )
    if isinstance(content, bytes) and len(content) < BLOCK_BYTES:
        yield from arrow_csv.read_csv(pa.BufferReader(content), *options).to_batches()
    else:
        yield from arrow_csv.open_csv(_BlockReader(content), *options)


def _read_batches_with_fallback(
    content: Content, num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Yield the header and records. If Arrow fails, parse the remainder row by row and pad short records."""
    column_names = list(map(str, range(num_columns)))
    rows_read = 0
    has_extra_fields = False
    try:
        for batch in _read_arrow_batches(content, column_names):
            yield batch
            rows_read += len(batch)
    except pa.ArrowInvalid:
        for records in batched(
            islice(_iter_records(content), rows_read, None), _RAGGED_BATCH_ROWS
        ):
            has_extra_fields |= max(map(len, records)) > num_columns
            padded = ((record + [""] * num_columns)[:num_columns] for record in records)
            yield pa.record_batch(
                [pa.array(column, pa.string()) for column in zip(*padded, strict=True)],
                column_names,
            )
    if has_extra_fields:
        raise Undecodable("record_longer_than_header")


def _decode(content: Content, headers: Sequence[str]) -> Iterator[pa.RecordBatch]:
    records = _iter_records(content)
    header_row = next(records, [])
    if missing := [name for name in headers if name not in header_row]:
        # Read the rest of the file so that an encoding error takes precedence over missing headers.
        deque(records, maxlen=0)
        raise Undecodable(f"missing_headers: {', '.join(missing)}")
    indices = [header_row.index(name) for name in headers]
    line_no = 0
    for batch in _read_batches_with_fallback(content, len(header_row)):
        numbered = batch.select(indices).add_column(
            0, "line_no", pa.array(np.arange(line_no, line_no + len(batch)))
        )
        yield numbered.slice(0 if line_no else 1)
        line_no += len(batch)


def decode_csv(files: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Parse CSV files into one row per data record, with `line_no` and a lower-case column for each header."""
    names = [header.lower() for header in headers]
    schema = ", ".join(
        ["line_no bigint", *(f"{quoted(name)} string" for name in names)]
    )
    decoded = decode_batches(
        contents(files), lambda content: _decode(content, headers), schema
    )
    markers = ", ".join(map(literal, sorted(NULL_MARKERS)))
    return with_columns(
        decoded,
        **{
            name: f"if({quoted(name)} IN ({markers}), NULL, {quoted(name)})"
            for name in names
        },
    )


def decode_registers(files: DataFrame) -> DataFrame:
    """Parse register downloads, keeping values as untrimmed strings to preserve leading zeros in postcodes."""
    return decode_csv(files, REGISTER_HEADERS)


def decode_correspondences(files: DataFrame) -> DataFrame:
    """Parse correspondence downloads, keeping codes as strings and casting the ratio and null flag to numbers."""
    records = decode_csv(files, CORRESPONDENCE_HEADERS)
    return with_columns(
        records,
        ratio_from_to=to_number("ratio_from_to"),
        bmos_null_flag=to_number("bmos_null_flag"),
    )
