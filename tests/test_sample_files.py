"""Test the file readers on the sample downloads against standard-library and regex-based parsing."""

import csv
import hashlib
import io
import re
import struct
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ampatlas.queries import files
from ampatlas.sources.delimited import NULL_MARKERS
from tests import brute_force


@pytest.fixture
def read(spark, data_root):
    """Return a query runner that pairs each file's bytes with its result rows, skipping files with no rows."""
    landed_files = pq.read_table(
        data_root / "sf0.01" / "landed_files.parquet"
    ).to_pylist()

    def run_query(query):
        rows = query(spark, str(data_root / "sf0.01")).collect()
        file_results = [
            (
                file["file_bytes"],
                [row for row in rows if row.file_id == file["file_id"]],
            )
            for file in landed_files
        ]
        assert sum(bool(file_rows) for _, file_rows in file_results) > 20
        return [
            (content, file_rows) for content, file_rows in file_results if file_rows
        ]

    return run_query


def members(content):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }


def test_read_register_csv(read):
    for content, rows in read(files.read_register_csv):
        records = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        assert [(row.station_address, row.pcode) for row in sorted(rows)] == [
            tuple(
                None if record[name] in NULL_MARKERS else record[name]
                for name in ("Station_address", "PCODE")
            )
            for record in records
        ]


def test_unpack_archives(read):
    for content, rows in read(files.unpack_archives):
        if rows[0].archive_valid:
            assert {
                row.member_name: (row.member_size, row.member_sha256) for row in rows
            } == {
                name: (len(data), hashlib.sha256(data).hexdigest())
                for name, data in members(content).items()
            }
        else:
            with pytest.raises(zipfile.BadZipFile):
                members(content)


def test_read_shapefiles(read):
    for content, rows in read(files.read_shapefiles):
        components = {name[-3:]: data for name, data in members(content).items()}
        assert len(rows) == (len(components["shx"]) - 100) // 8
        for row, (offset_words, length_words) in zip(
            sorted(rows),
            struct.iter_unpack(">II", components["shx"][100:]),
            strict=True,
        ):
            record = components["shp"][
                2 * offset_words + 8 : 2 * (offset_words + length_words) + 8
            ]
            rings = sum(
                brute_force.parse_wkb(bytes.fromhex(row.geometry_hex or "")) or [], []
            )
            expected_vertices = struct.iter_unpack("<dd", record[44 + 4 * len(rings) :])
            assert Counter(
                tuple(vertex) for ring in rings for vertex in ring
            ) == Counter(expected_vertices)
            assert (row.sa4_name26 or "").encode() in components["dbf"]


def test_read_workbook_cells(read):
    for content, rows in read(files.read_workbook_cells):
        sheets_xml = b"".join(
            data for name, data in members(content).items() if "worksheets/" in name
        )
        numeric_values = re.findall(
            rb'<c (?![^>]*\bt="[^n])[^>/]*>(?:<f>[^<]*</f>)?<v>([^<]+)</v>', sheets_xml
        )
        assert sorted(
            row.number_value for row in rows if row.text_value is None
        ) == sorted(map(float, numeric_values))
