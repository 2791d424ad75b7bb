"""Tests for published tables: version replacement, failure recovery, upserts and GeoParquet."""

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from ampatlas.operators.checks import CheckFailed
from ampatlas.operators.crs import GDA2020, WGS84, get_epsg, with_epsg
from ampatlas.sources import storage
from ampatlas.sources.geoparquet import read_geoparquet, write_geoparquet
from ampatlas.sources.published import GeoTable, KeyedTable, Table
from ampatlas.sources.tables import read_table
from tests.builders import box, timestamp_for_day, values, wkb


def shapes(spark, count, epsg=GDA2020):
    rows = [
        (i, timestamp_for_day(i), wkb([[box(-0.0, 0, 1, 1 + i)]])) for i in range(count)
    ]
    return with_epsg(
        spark.createDataFrame(rows, "id long, seen timestamp, geometry binary"),
        "geometry",
        epsg,
    )


def test_readers_see_only_the_last_published_version(spark, tmp_path):
    table = Table(spark, tmp_path / "with space")
    with pytest.raises(FileNotFoundError, match="with space"):
        table.read()
    table.publish(spark.range(3))
    uncommitted_version = table.stage(spark.range(5))
    assert table.read().count() == 3
    assert table.publish(spark.range(4)).count() == 4
    assert table.superseded() == [uncommitted_version.folder, f"{table.path}/v000001"]


def test_round_trip_mismatch_prevents_publishing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        Table,
        "_read_back",
        lambda _, folder: spark.read.parquet(folder).selectExpr("id * 2 AS id"),
    )
    table = Table(spark, tmp_path)
    with pytest.raises(CheckFailed, match="round_trip_rows"):
        table.publish(spark.range(3))
    assert not table.exists()


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_patches=2)
    expected = {}
    for update in (
        {"a": [1, 2], None: [3]},
        {"a": [4], "b": [5]},
        {},
        {None: [6, 7]},
        {"b": [8]},
        {"b": [8]},
    ):
        rows = [(key, value) for key in update for value in update[key]]
        table.upsert(spark.createDataFrame(rows, "key string, value long"))
        expected |= update
        actual = {value: key for key, value in table.read().collect()}
        assert actual == {v: key for key in expected for v in expected[key]}
    assert table.read().count() == 4
    assert table.superseded()


def test_every_geoparquet_file_declares_crs(spark, tmp_path):
    table = GeoTable(spark, tmp_path / "with space", "MultiPolygon")
    table.publish(shapes(spark, 2, WGS84))
    published_df = table.publish(shapes(spark, 20))
    assert get_epsg(published_df, "geometry") == GDA2020
    assert values(published_df, "seen", "geometry", order="id") == values(
        shapes(spark, 20), "seen", "geometry", order="id"
    )
    files = list((tmp_path / "with space" / "v000002").glob("*.parquet"))
    assert len(files) > 1
    for file in files:
        geo_metadata = json.loads(pq.read_metadata(file).metadata[b"geo"])["columns"][
            "geometry"
        ]
        assert (geo_metadata["encoding"], geo_metadata["crs"]["id"]) == (
            "WKB",
            {"authority": "EPSG", "code": GDA2020},
        )


def test_write_task_retry_does_not_duplicate_or_drop_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ampatlas.sources.geoparquet._ROW_GROUP_BYTES", 1)

    def fail_midway_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 15 and TaskContext.get().attemptNumber() == 0:
                raise InterruptedError
            yield batch

    df = spark.range(400_000, numPartitions=2).mapInArrow(fail_midway_once, "id long")
    points_df = with_epsg(
        df.selectExpr("id", "binary(string(id)) AS geometry"), "geometry", WGS84
    )
    published_df = GeoTable(spark, tmp_path, "Point").publish(points_df)
    assert tuple(published_df.selectExpr("count(*)", "count(DISTINCT id)").first()) == (
        400_000,
        400_000,
    )


def test_geoparquet_rejects_missing_path_empty_input_and_missing_crs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_geoparquet(spark, tmp_path / "absent")
    write_geoparquet(shapes(spark, 0), tmp_path / "empty")
    with pytest.raises(CheckFailed, match="empty_input"):
        read_geoparquet(spark, tmp_path / "empty")
    write_geoparquet(shapes(spark, 3), tmp_path / "mixed")
    shapes(spark, 1).write.parquet(str(tmp_path / "mixed"), mode="append")
    with pytest.raises(CheckFailed, match="missing_crs"):
        read_geoparquet(spark, tmp_path / "mixed")
    with pytest.raises(FileExistsError):
        write_geoparquet(shapes(spark, 3), tmp_path / "mixed")


def test_read_table_rejects_missing_columns_and_empty_input(spark, tmp_path):
    spark.range(0).write.parquet(str(tmp_path / "table"))
    with pytest.raises(CheckFailed, match="lacks name"):
        read_table(spark, tmp_path / "table", ["id", "name"])
    with pytest.raises(CheckFailed, match="empty_input"):
        read_table(spark, tmp_path / "table", allow_empty=False)


def test_falls_back_to_copy_when_hard_link_fails(tmp_path, monkeypatch):
    def raise_permission_error(*_):
        raise PermissionError

    monkeypatch.setattr("os.link", raise_permission_error)
    (tmp_path / "source").write_bytes(b"content")
    storage.link_or_copy(f"file:{tmp_path}/source", f"file:{tmp_path}/new/target")
    assert (tmp_path / "new" / "target").read_bytes() == b"content"


def test_write_json_rejects_non_finite_values(tmp_path):
    with pytest.raises(ValueError, match="JSON"):
        storage.write_json(f"file:{tmp_path}/findings.json", {"rate": math.inf})
    assert not list(tmp_path.iterdir())


def test_sanitised_names_prevent_path_traversal():
    assert storage.safe_path("../a b//_c.csv") == "%2E./a%20b/%/%5Fc.csv"
    assert storage.safe_name("/etc/passwd") == "%2Fetc%2Fpasswd"
    long_names = {
        storage.safe_name("é" * 300 + suffix) for suffix in ("a.shp", "b.shp")
    }
    assert len(long_names) == 2 and all(
        len(name) < 100 and name.endswith(".shp") for name in long_names
    )
