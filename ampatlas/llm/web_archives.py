"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files as DataFrames.

The converter streams every file twice. The first pass lists the captures with their payload digests, and Spark
selects one original per digest. The second pass writes one WARC file per ARC file. Payloads are never shuffled.
Record ids and file names are deterministic and files are written atomically, so tasks are idempotent and safe to
retry.
"""

import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ampatlas.functions.expressions import aliased_columns
from ampatlas.llm.archive_records import (
    ArcRecord,
    CorruptArchiveError,
    digest,
    read_arc,
    read_warc_records,
    split_http,
    encode_warc_record,
)
from ampatlas.llm.corpus import materialise_and_clean_shuffles
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.sources import storage
from ampatlas.sources.storage import AnyPath

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_RESPONSE = "application/http;msgtype=response"
_MAX_TASKS = 100_000
_BATCH_BYTES = 8 * 2**20
_ROW_BYTES = 1024
_CAPTURE_SCHEMA = (
    "path string, ordinal bigint, record_id string, url string, date string, http_head string, "
    "payload_bytes bigint, payload_digest string"
)
_CONVERSION_SCHEMA = (
    "path string, arc_path string, records bigint, revisits bigint, problem string"
)
_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, content_type string, "
    "refers_to string, http_head string, payload_bytes bigint, payload_digest string, payload binary, problem string"
)


def list_archives(
    spark: SparkSession, directory: AnyPath, pattern: str = "*"
) -> DataFrame:
    """List the `path` of every file under `directory` whose name matches `pattern`, without opening the files."""
    files = spark.read.format("binaryFile").load(
        str(directory), pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path")


def _distinct_paths(files: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct non-null paths and a partition count of one per path, capped at `_MAX_TASKS`."""
    paths = materialise_and_clean_shuffles(
        files.select("path").where("path IS NOT NULL").distinct()
    )
    return paths, min(max(paths.count(), 1), _MAX_TASKS)


def _flat_map_files(
    files: DataFrame,
    num_partitions: int,
    process_file: Callable[..., Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Call `process_file` with each file's columns as keyword arguments and emit its rows in bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_struct_array()):
            for row in process_file(**file.as_py()):
                rows.append(row)
                buffered_bytes += _ROW_BYTES + len(row.get("payload") or "")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.repartitionByRange(num_partitions, "path").mapInArrow(
        process_partition, schema
    )


def _record_id(path: str, ordinal: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{ordinal}').urn}>"


def _read_captures(path: str) -> Iterator[dict]:
    """Yield metadata for a file's HTTP responses, stopping at any corruption. The conversion pass reports the error."""
    try:
        for ordinal, record in enumerate(read_arc(path)):
            http_head, payload = split_http(record.block)
            if http_head:
                yield {
                    "path": path,
                    "ordinal": ordinal,
                    "record_id": _record_id(path, ordinal),
                    "url": record.url,
                    "date": record.date,
                    "http_head": http_head.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": digest(payload),
                }
    except CorruptArchiveError:
        return


def _to_warc_record(record: ArcRecord, original: dict | None) -> tuple[dict, bytes]:
    """Convert an ARC record to WARC headers and a content block, as a revisit if `original` is given."""
    if record.url.startswith("filedesc:"):
        return {"WARC-Type": "warcinfo", "Content-Type": "text/plain"}, record.block
    http_head, payload = split_http(record.block)
    content_type = (
        "application/octet-stream"
        if record.content_type in ("-", "no-type")
        else record.content_type
    )
    headers = {
        "WARC-Type": (
            "response" if http_head or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if record.ip in ("-", "0.0.0.0") else record.ip,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": _HTTP_RESPONSE if http_head else content_type,
    }
    if not original:
        return headers, record.block
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers | revisit_headers, http_head


def _convert_file(
    path: str, originals: dict[int, dict], output_dir: str, compression_level: int
) -> dict:
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    output_path = f"{output_dir}/{storage.safe_name(stem)}-{digest(path.encode())[:16].lower()}.warc.gz"
    counts_by_type = Counter()
    error_message = None
    warcinfo_id = None
    with storage.create_file(output_path) as output:
        try:
            for ordinal, record in enumerate(read_arc(path)):
                headers, block = _to_warc_record(record, originals.get(ordinal))
                headers |= {
                    "WARC-Record-ID": _record_id(path, ordinal),
                    "WARC-Date": record.date,
                }
                if headers["WARC-Type"] == "warcinfo":
                    warcinfo_id, headers["WARC-Filename"] = headers[
                        "WARC-Record-ID"
                    ], posixpath.basename(output_path)
                else:
                    headers["WARC-Warcinfo-ID"] = warcinfo_id
                output.write(encode_warc_record(headers, block, compression_level))
                counts_by_type[headers["WARC-Type"]] += 1
        except CorruptArchiveError as error:
            error_message = str(error)
    counts = {"records": counts_by_type.total(), "revisits": counts_by_type["revisit"]}
    return {"path": output_path, "arc_path": path, **counts, "problem": error_message}


def convert_arc(
    files: DataFrame,
    output_dir: AnyPath,
    min_revisit_bytes: int = 0,
    precedence: str = "date",
    compression_level: int = 1,
) -> DataFrame:
    """Convert each plain or compressed ARC file in the `path` column to a compressed WARC file in `output_dir`.

    Version blocks become warcinfo records, HTTP and DNS captures become responses, and all others become resources.
    HTTP responses with identical payloads of at least `min_revisit_bytes` are deduplicated across all files: one
    remains a response, and the others become revisits that refer to it and keep their own HTTP headers. Empty payloads
    get no special handling, and payloads are never truncated.

    Args:
        precedence: SQL expression over a capture's `url`, `date` and `http_head`. The capture with the lowest value
            (nulls first) remains the response. Ties are broken by file path, then record order.
        compression_level: The gzip compression level.

    Returns one row per file: the output `path`, its `arc_path`, the `records` and `revisits` counts, and an error
    message in `problem` if the file is corrupt; records before the corruption are still converted. Null paths and other
    columns are ignored, duplicate paths are converted once, and empty input returns an empty DataFrame.
    """
    output_dir = storage.qualify_path(files.sparkSession, output_dir)
    paths, num_partitions = _distinct_paths(files)
    captures = _flat_map_files(
        paths, num_partitions, _read_captures, _CAPTURE_SCHEMA
    ).where(f"payload_bytes >= {min_revisit_bytes}")
    sort_key_expr = f"struct({precedence} AS precedence, path, ordinal, record_id, url, date) AS capture"
    captures = materialise_and_clean_shuffles(
        captures.selectExpr("payload_digest", "path", "ordinal", sort_key_expr)
    )
    digest_groups = captures.groupBy(*aliased_columns(lookup_key="payload_digest")).agg(
        *aliased_columns(first="min(capture)", copies="count(*)")
    )
    with_originals = skew_safe_left_join(
        captures,
        "payload_digest",
        digest_groups.where("copies > 1"),
        ["path", "ordinal"],
        key_rows="copies",
    )
    revisits_expr = (
        "collect_list(struct(ordinal, first.record_id, first.url, first.date))"
    )
    revisits = (
        with_originals.where("first.record_id != capture.record_id")
        .groupBy("path")
        .agg(*aliased_columns(revisits=revisits_expr))
    )

    def convert(path: str, revisits: list[dict] | None) -> list[dict]:
        return [
            _convert_file(
                path,
                {revisit["ordinal"]: revisit for revisit in revisits or ()},
                output_dir,
                compression_level,
            )
        ]

    return materialise_and_clean_shuffles(
        _flat_map_files(
            paths.join(revisits, "path", "left"),
            num_partitions,
            convert,
            _CONVERSION_SCHEMA,
        )
    )


def read_warc(files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the WARC files in the `path` column into a DataFrame with one row per record.

    `payload_digest` is the unprefixed base-32 SHA-1 of the payload as read; revisits have no payload and use the
    declared digest. `refers_to` is the `record_id` of a revisit's original. If `with_payloads` is false, `payload` is
    null and payloads never leave the task. A corrupt file yields the records before the corruption, then one row with
    the error message in `problem`. Paths are handled as in `convert_arc`.
    """

    def read_records(path: str) -> Iterator[dict]:
        try:
            for headers, block in read_warc_records(path):
                record_type, content_type = headers.get("warc-type"), headers.get(
                    "content-type"
                )
                http_head, payload = (
                    split_http(block)
                    if "application/http" in (content_type or "")
                    else (b"", block)
                )
                declared_digest = (
                    headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                )
                yield {
                    "path": path,
                    "record_id": headers.get("warc-record-id"),
                    "record_type": record_type,
                    "url": headers.get("warc-target-uri"),
                    "date": headers.get("warc-date"),
                    "content_type": content_type,
                    "refers_to": headers.get("warc-refers-to"),
                    "http_head": http_head.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": (
                        declared_digest if record_type == "revisit" else digest(payload)
                    ),
                    "payload": payload if with_payloads else None,
                }
        except CorruptArchiveError as error:
            yield {"path": path, "problem": str(error)}

    return _flat_map_files(*_distinct_paths(files), read_records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from `read_warc` to its `original`: a struct of `url`, `date`, `http_head` and `payload_bytes`.

    `original` is null for other records, and `payload` is dropped. The join is skew-safe, so the revisits of a heavily
    referenced record are not concentrated in one task.
    """
    records = materialise_and_clean_shuffles(records.drop("payload"))
    reference_counts = (
        records.where("refers_to IS NOT NULL")
        .groupBy(*aliased_columns(record_id="refers_to"))
        .count()
    )
    originals = records.join(reference_counts, "record_id").groupBy(
        *aliased_columns(lookup_key="record_id"), "count"
    )
    lookup = originals.agg(
        *aliased_columns(original="min(struct(url, date, http_head, payload_bytes))")
    )
    return skew_safe_left_join(
        records, "refers_to", lookup, ["record_id"], key_rows="count"
    ).drop("count")
