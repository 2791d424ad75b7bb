"""Tests for reading downloaded files. All contents, including the deliberately corrupt files, are synthetic."""

import hashlib
import io
import zipfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from ampatlas.plans import landing
from ampatlas.queries import files as queries
from ampatlas.schemas import REGISTER_HEADERS, SOURCE_COLUMNS
from ampatlas.sources.published import GeoTable, Table
from tests.builders import (
    make_aliases_df,
    make_zip_archive,
    make_region_attributes,
    box,
    timestamp_for_day,
    make_landed_files_df,
    make_population_sheets,
    regions,
    make_shapefile,
    values,
    wkb,
    workbook,
)

HEADER = ",".join(REGISTER_HEADERS)
ERROR_PAGE = b"<html><body>Not found</body></html>"


def shell(*bounds):
    return box(*bounds)[::-1]


ONE_REGION = [(make_region_attributes("101"), [shell(0, 0, 1, 1)])]


def drop_members_by_suffix(members, suffix):
    return {
        name: content for name, content in members.items() if not name.endswith(suffix)
    }


def make_bad_checksum_archive(members):
    return make_zip_archive(members, zipfile.ZIP_STORED).replace(
        b"SPHEROID", b"SPHEROIX"
    )


def test_register_csv_reader_matches_pandas(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = []
    for file in pq.read_table(
        data_dir / "landed_files.parquet", filters=[("kind", "=", "register")]
    ).to_pylist():
        try:
            raw_pdf = pd.read_csv(
                io.BytesIO(file["file_bytes"]), dtype=str, header=None
            )
            register_pdf = raw_pdf[1:].set_axis(raw_pdf.iloc[0], axis=1)[
                list(REGISTER_HEADERS)
            ]
        except (ValueError, KeyError):
            continue
        expected += [
            (file["file_id"], *row)
            for row in register_pdf.astype(object)
            .where(register_pdf.notna(), None)
            .itertuples()
        ]
    actual_df = queries.read_register_csv(spark, str(data_dir))
    assert values(
        actual_df, "file_id", "line_no", *SOURCE_COLUMNS, order=["file_id", "line_no"]
    ) == sorted(expected)


def test_workbooks_are_reconciled_independently(spark, tmp_path):
    residents = {101: 10, 102: 20, 201: "np"}
    sheets = [
        make_population_sheets(residents, 30),
        make_population_sheets(residents, 30, gap=24),
        make_population_sheets(residents, 31),
        make_population_sheets(residents, None),
        make_population_sheets({101: 10.5, 102: "np"}, 30),
        {"Table 5": make_population_sheets(residents, 30)["Table 5"]},
        {"Blank": {}},
    ]
    status_df = landing.publish_workbooks(
        make_landed_files_df(spark, [*map(workbook, sheets), ERROR_PAGE]), tmp_path
    )
    assert [row[1:] for row in status_df.orderBy("file_id").collect()] == [
        ("ok", 2, 0, 30.0, 30.0),
        ("ok", 2, 0, 30.0, 30.0),
        ("mismatch", 2, 0, 30.0, 31.0),
        ("no_total", 2, 0, 30.0, None),
        ("bad_values", 2, 2, 10.5, 30.0),
        *[("no_regions", None, None, None, None)] * 2,
        ("unreadable", None, None, None, None),
    ]
    published_df = (
        Table(spark, tmp_path)
        .read()
        .select("file_id", "sa4_code_2021", "resident_population")
    )
    assert sorted(map(tuple, published_df.collect())) == [
        (1, "101", 10),
        (1, "102", 20),
        (2, "101", 10),
        (2, "102", 20),
    ]


def test_regions_are_published_only_from_valid_archives(spark, tmp_path):
    out_of_state_region = (
        make_region_attributes("201", areasqkm26=0),
        [shell(5, 5, 6, 6)],
    )
    files = [
        make_zip_archive(
            make_shapefile(
                [
                    *ONE_REGION,
                    out_of_state_region,
                    (make_region_attributes("199"), None),
                ]
            )
        ),
        make_bad_checksum_archive(make_shapefile(ONE_REGION)),
        make_zip_archive(drop_members_by_suffix(make_shapefile(ONE_REGION), ".dbf")),
        make_zip_archive(make_shapefile([])),
        make_zip_archive(make_shapefile([out_of_state_region])),
        make_zip_archive(make_shapefile(ONE_REGION * 2)),
    ]
    status_df = landing.publish_boundary_files(
        make_landed_files_df(spark, files), tmp_path
    )
    assert values(
        status_df, "feature_count", "region_count", "status", order="file_id"
    ) == [
        (3, 1, "published"),
        (0, 0, "bad_archive"),
        (0, 0, "incomplete"),
        (0, 0, "no_features"),
        (1, 0, "no_regions"),
        (2, 2, "failed_checks"),
    ]
    published_df = GeoTable(spark, tmp_path, "MultiPolygon").read()
    actual = values(published_df, "file_id", "sa4_code26", "geometry", order="file_id")
    assert actual == [(1, "101", wkb([[shell(0, 0, 1, 1)]]))]


def test_latest_versions_of_register_files_are_cleaned_together(spark, tmp_path):
    def make_register_csv(name, latitude=-33.5):
        return f"{HEADER}\n,{name},,Zap,2,AC,7 kW,{latitude},150.5\n".encode()

    files = [
        {
            "file_path": "a.csv",
            "file_bytes": make_register_csv("new"),
            "retrieved_at": timestamp_for_day(2),
        },
        {
            "file_path": "a.csv",
            "file_bytes": make_register_csv("old"),
            "retrieved_at": timestamp_for_day(1),
        },
        {
            "file_path": "b.csv",
            "file_bytes": make_register_csv("replaced by an error page"),
        },
        {"file_path": "b.csv", "file_bytes": ERROR_PAGE},
        make_register_csv("twin"),
        make_register_csv("at sea", -40),
    ]
    regions_df = regions(spark, {"101": [[box(150, -34, 151, -33)]]})
    records_df = landing.publish_register_files(
        make_landed_files_df(spark, files), make_aliases_df(spark), regions_df, tmp_path
    )
    assert values(
        records_df,
        "station_name",
        "potential_duplicate",
        "sa4_code",
        "reject_reason",
        order="file_id",
    ) == [
        ("new", True, "101", None),
        ("twin", True, "101", None),
        ("at sea", False, None, "too_far"),
    ]
    assert values(
        Table(spark, tmp_path / "rejected_files").read(), "file_id", order="file_id"
    ) == [4]


def test_each_file_is_validated_by_reader_for_its_kind(spark):
    kinds = ("register", "correspondence", "population", "boundaries")
    files_df = make_landed_files_df(
        spark,
        [{"kind": kind, "file_bytes": f"{HEADER}\n1\n".encode()} for kind in kinds],
    )
    problems = values(
        landing.find_problems(files_df), "kind", "problem", order="file_id"
    )
    assert [(kind, problem.partition(":")[0]) for kind, problem in problems] == [
        ("correspondence", "missing_headers"),
        ("population", "unreadable"),
        ("boundaries", "bad_archive"),
    ]
