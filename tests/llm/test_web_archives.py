"""Tests for ARC and WARC processing. All archives, including the corrupt ones, are synthetic."""

import gzip

import pytest

from ampatlas.llm.archive_records import (
    CorruptArchiveError,
    read_arc,
    read_warc_records,
)
from ampatlas.llm.web_archives import (
    convert_arc,
    list_archives,
    read_warc,
    resolve_revisits,
)
from tests.llm.samples import collect_row_counts, corpus

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAYLOAD_WITH_FAKE_HEADERS = (
    b"\xff\x00\r\n\r\nhttp://fake.example/ 0.0.0.0 19990101000000 text/html 3\nWARC/1.1\n"
    * 40_000
)
EMPTY_DIGEST = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def make_arc_record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address Archive-date\n",
    ),
    make_arc_record(
        "http://a.example/two words 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + PAYLOAD_WITH_FAKE_HEADERS,
    ),
    make_arc_record(
        "dns:a.example 192.0.2.2 199611041421 text/dns", b"a.example. 60 IN A 192.0.2.1"
    ),
    make_arc_record("ftp://a.example/é 192.0.2.1 19961104142104 no-type", b"abc"),
    make_arc_record(
        "http://a.example/empty 192.0.2.1 19961104142105 text/html", HTTP_HEADER
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19950101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Test\nURL\n",
    ),
    make_arc_record(
        "http://b.example/ 192.0.2.3 19950101000001 text/html 200 - - 90 two.arc",
        b"HTTP/1.0 200\n\n" + PAYLOAD_WITH_FAKE_HEADERS,
    ),
    make_arc_record(
        "http://b.example/empty 192.0.2.3 19970101000000 text/html 200 - - 99 two.arc",
        HTTP_HEADER,
    ),
]


def test_conversion_round_trip(spark, tmp_path, either_scale):
    (arc_dir := tmp_path / "old crawl+%41").mkdir()
    (arc_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    (arc_dir / "cut.arc").write_bytes(ARC_V1_RECORDS[0] + ARC_V1_RECORDS[1][:-9])
    files_df = list_archives(spark, arc_dir)
    dirty_files_df = (
        files_df.union(files_df)
        .union(spark.range(1).selectExpr("string(NULL)"))
        .selectExpr("path", "1 AS revisits")
    )
    converted_df = convert_arc(dirty_files_df, tmp_path / "new")
    assert set(collect_row_counts(converted_df, "records", "revisits", "problem")) == {
        (5, 1, None),
        (3, 1, None),
        (1, 0, "cut_off"),
    }

    records_df = read_warc(list_archives(spark, tmp_path / "new"))
    rows = records_df.collect()
    assert len({row.record_id for row in rows}) == len(rows) == 9
    by_url = {row.url: row for row in rows if row.record_type != "warcinfo"}
    assert {
        url: (row.record_type, row.date, row.payload) for url, row in by_url.items()
    } == {
        "http://a.example/two%20words": ("revisit", "1996-11-04T14:21:03Z", b""),
        "dns:a.example": (
            "response",
            "1996-11-04T14:21:00Z",
            b"a.example. 60 IN A 192.0.2.1",
        ),
        "ftp://a.example/%C3%A9": ("resource", "1996-11-04T14:21:04Z", b"abc"),
        "http://a.example/empty": ("response", "1996-11-04T14:21:05Z", b""),
        "http://b.example/": (
            "response",
            "1995-01-01T00:00:01Z",
            PAYLOAD_WITH_FAKE_HEADERS,
        ),
        "http://b.example/empty": ("revisit", "1997-01-01T00:00:00Z", b""),
    }
    revisit = by_url["http://a.example/two%20words"]
    original = by_url["http://b.example/"]
    assert (revisit.refers_to, revisit.payload_digest) == (
        original.record_id,
        original.payload_digest,
    )
    assert revisit.http_head == HTTP_HEADER.decode()
    assert by_url["http://b.example/empty"].payload_digest == EMPTY_DIGEST
    resolved_df = resolve_revisits(records_df).filter("original IS NOT NULL")
    assert set(
        collect_row_counts(resolved_df, "original.url", "original.payload_bytes")
    ) == {
        ("http://b.example/", len(PAYLOAD_WITH_FAKE_HEADERS)),
        ("http://a.example/empty", 0),
    }


def test_conversion_is_idempotent_and_respects_min_revisit_bytes(spark, tmp_path):
    (tmp_path / "joined.arc").write_bytes(b"".join(ARC_V1_RECORDS + ARC_V2_RECORDS))
    files_df = list_archives(spark, tmp_path, "*.arc")
    outputs = []
    for _ in range(2):
        assert convert_arc(files_df, tmp_path / "new", min_revisit_bytes=1).first()[
            2:
        ] == (8, 1, None)
        outputs += [path.read_bytes() for path in (tmp_path / "new").iterdir()]
    assert len(outputs) == 2 and outputs[0] == outputs[1]
    assert gzip.decompress(outputs[0]).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (ARC_V1_RECORDS[2], "no_version_block"),
        (ARC_V1_RECORDS[0].replace(b"1 0 Test", b"9 0 Test"), "unknown_version"),
        (ARC_V2_RECORDS[0] + ARC_V1_RECORDS[2], "bad_header"),
        (
            ARC_V1_RECORDS[0] + ARC_V1_RECORDS[2].replace(b"199611", b"199613"),
            "bad_date",
        ),
        (
            ARC_V1_RECORDS[0] + b"http://a.example/ - 19961104142105 text/html -1\n",
            "bad_length",
        ),
        (
            ARC_V1_RECORDS[0]
            + b"http://a.example/ - 19961104142105 text/html 999999999999999\n",
            "cut_off",
        ),
        (gzip.compress(ARC_V1_RECORDS[0])[:-12], "bad_compression"),
        (gzip.compress(ARC_V1_RECORDS[0]) + b"no gzip member", "bad_compression"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_archive_raises_with_reason(tmp_path, content, problem):
    (tmp_path / "file").write_bytes(content)
    with pytest.raises(CorruptArchiveError, match=problem):
        list(read_arc(f"file:{tmp_path}/file"))


def test_modified_block_raises_digest_mismatch(tmp_path):
    header = f"WARC/1.0\r\nWARC-Block-Digest: sha1:{EMPTY_DIGEST}\r\nContent-Length: 1\r\n\r\n"
    (tmp_path / "file").write_text(header + "x\r\n\r\n")
    with pytest.raises(CorruptArchiveError, match="digest_mismatch"):
        list(read_warc_records(f"file:{tmp_path}/file"))


def test_handles_empty_input(spark, tmp_path):
    assert (
        read_warc(convert_arc(corpus(spark, [], "path string"), tmp_path)).collect()
        == []
    )
