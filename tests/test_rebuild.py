"""End-to-end CLI tests covering outputs, reruns, restarts and validation failures."""

import csv
import hashlib
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ampatlas.cli import main
from ampatlas.plans.evidence import read_density
from ampatlas.plans.snapshot import export_path
from ampatlas.plans.warehouse import Warehouse
from ampatlas.schemas import CORRESPONDENCE_HEADERS, REGISTER_HEADERS, SILVER_COLUMNS
from tests import builders
from tests.builders import at, box, timestamp_for_day, link, values

SHAPES = {
    "101": [[box(150, -34, 151, -33)]],
    "106": [[box(151, -34, 152, -33)]],
    "199": None,
    "201": [[[(0, 0)]]],
}

# A synthetic label containing every character that needs quoting in CSV.
SPECIAL_CHARS_TEXT = ' "Zap", \\ and\r\nsons '


def make_input_tables(spark):
    rows = [
        at(150.5, -33.5, charger_type="DC", operator=SPECIAL_CHARS_TEXT),
        at(150.6, -33.5, charger_type="AC", operator="Zap Motors"),
        at(150.7, -33.5, charger_type="Upcoming"),
        at(152.00002, -33.5, charger_type="DC", operator="Zap"),
        at(0, 0),
        {},
    ]
    return {
        "charging_locations": builders.register(spark, rows),
        "operator_aliases": builders.make_aliases_df(spark, {"Zap Motors": "Zap"}),
        "sa4_boundaries": builders.regions(spark, SHAPES),
        "population_cells": builders.cells(
            spark, builders.make_population_sheets({101: 10_000, 102: 20_000}, 30_000)
        ),
        "sa4_correspondence": builders.correspondence(
            spark, [link("101", "101"), link("102", "106")]
        ),
        "provenance_sidecars": builders.make_sidecars_df(
            spark,
            [
                ("a", timestamp_for_day(0), '{"publisher": "Counts"}'),
                ("b", timestamp_for_day(0), "{"),
            ],
        ),
    }


def local(version) -> Path:
    return Path(version.folder.removeprefix("file:"))


def read_json_lines(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for part_file in folder.glob("*.json")
        for line in part_file.read_text().splitlines()
    ]


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Run a full rebuild and return the directory containing its `inputs` and `outputs`."""
    base_dir = tmp_path_factory.mktemp("built")
    for name, df in make_input_tables(spark).items():
        df.coalesce(1).write.parquet(str(base_dir / "inputs" / f"{name}.parquet"))
    assert main([str(base_dir / "inputs"), str(base_dir / "outputs")]) == 0
    return base_dir


@pytest.fixture
def warehouse(spark, built, tmp_path):
    """Return a warehouse backed by a per-test copy of the rebuild outputs."""
    return Warehouse(spark, shutil.copytree(built / "outputs", tmp_path / "outputs"))


def test_every_record_is_assigned_a_region_or_quarantined(warehouse):
    actual = values(warehouse.enriched.read(), "sa4_code", "sa4_match_method")
    assert actual == [*[("101", "within")] * 3, ("106", "nearest_fallback")]
    assert values(warehouse.rejected.read(), "reject_reason") == [
        "too_far",
        "invalid_coordinates",
    ]
    assert len(warehouse.region_summary.read().columns) == 21


def test_silver_csv_preserves_special_characters(warehouse):
    rows = []
    for part_file in local(warehouse.locations_csv.current()).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    assert list(rows[0]) == ["record_id", *SILVER_COLUMNS]
    assert sorted(row["operator_raw"] for row in rows) == [
        "",
        "",
        "",
        SPECIAL_CHARS_TEXT,
        "Zap",
        "Zap Motors",
    ]


def test_evidence_includes_findings_provenance_and_checksums(warehouse, tmp_path):
    evidence_dir = local(warehouse.evidence.current())
    document = json.loads((evidence_dir / "findings.json").read_text())
    assert document["findings"]["existing_locations"] == 3
    assert document["findings"]["focus_dc_per_10000_residents"] == 0.5
    assert document["top_three_operators"][0]["operator_standardised"] == "Zap"
    assert document["population_provenance"]["state_population"] == 30_000
    assert [
        record["provenance"]
        for record in read_json_lines(evidence_dir / "download_provenance")
    ] == [{"publisher": "Counts"}]

    input_files = [
        part_file
        for table in (warehouse.enriched, warehouse.population)
        for part_file in local(table.current()).glob("*.parquet")
    ]
    assert {
        tmp_path / "outputs" / record["file"]: record["sha256"]
        for record in read_json_lines(evidence_dir / "input_sha256")
    } == {
        part_file: hashlib.sha256(part_file.read_bytes()).hexdigest()
        for part_file in input_files
    }
    density_df = read_density(warehouse).select(
        "sa4_code", "locations_per_10000_residents"
    )
    assert list(map(tuple, density_df.collect())) == [("101", 2.0), ("106", 0.5)]


def test_rebuild_from_silver_replaces_stale_gold_and_preserves_silver(
    spark, built, warehouse, tmp_path
):
    input_dir = shutil.copytree(
        built / "inputs",
        tmp_path / "inputs",
        ignore=shutil.ignore_patterns("charging_*", "sa4_b*"),
    )
    expected_gold = [sorted(table.read().collect()) for table in warehouse.gold]
    silver_before = [
        read_folder_contents(local(table.current()).parent)
        for table in warehouse.silver
    ]
    warehouse.region_summary.publish(spark.range(7))
    warehouse.type_summary.stage(spark.range(7))

    assert main([str(input_dir), warehouse.folder, "--from-silver"]) == 0
    assert [
        sorted(spark.table(warehouse.name_of(table)).collect())
        for table in warehouse.gold
    ] == expected_gold
    assert [
        read_folder_contents(local(table.current()).parent)
        for table in warehouse.silver
    ] == silver_before


def test_export_paths_are_stable_and_contain_only_current_version(
    spark, built, warehouse, tmp_path
):
    input_dir = shutil.copytree(
        built / "inputs",
        tmp_path / "inputs",
        ignore=shutil.ignore_patterns("charging_*"),
    )
    register_df = builders.register(spark, [at(150.5, -33.5, charger_type="DC")])
    register_df.coalesce(1).write.parquet(str(input_dir / "charging_locations.parquet"))
    path = export_path(warehouse, warehouse.locations)
    assert (
        path.endswith("/outputs/current/silver/ev_locations")
        and spark.read.parquet(path).count() == 6
    )

    assert main([str(input_dir), warehouse.folder]) == 0
    exported_tables = [
        pq.read_table(export_path(warehouse, table).removeprefix("file:"))
        for table in warehouse.tables
    ]
    assert [table.num_rows for table in exported_tables] == [1, 2, 1, 0, 2, 1, 1, 0, 1]
    assert spark.read.parquet(path).count() == 1
    assert (tmp_path / "outputs/current/evidence/findings.json").exists()
    assert warehouse.superseded(keep=1) == []
    assert f"{warehouse.snapshots.path}/v000001" in warehouse.superseded(keep=0)


def test_snapshot_links_part_files_instead_of_copying(spark, built):
    outputs = Warehouse(spark, built / "outputs")
    for output in (outputs.locations, outputs.locations_csv, outputs.enriched):
        export_dir = Path(export_path(outputs, output).removeprefix("file:"))
        part_files = list(local(output.current()).glob("part-*"))
        assert part_files and all(
            part_file.samefile(export_dir / part_file.name) for part_file in part_files
        )


def test_mixed_snapshot_is_rejected_even_if_row_counts_match(built, warehouse, capsys):
    warehouse.locations.publish(warehouse.locations.read().replace("Zap", "Amp"))
    assert main([str(built / "inputs"), warehouse.folder, "--from-silver"]) == 1
    assert "mixed_snapshot" in capsys.readouterr().err


def test_missing_input_fails_before_writing_output(spark, built, tmp_path, capsys):
    assert main([str(built / "inputs"), str(tmp_path), "--from-silver"]) == 1
    assert "silver/ev_locations" in capsys.readouterr().err
    assert main([str(tmp_path), str(tmp_path)]) == 1
    assert "charging_locations" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_failed_check_is_reported_and_stops_downstream_stages(
    built, warehouse, tmp_path, capsys
):
    contents_before = read_folder_contents(tmp_path)
    assert (
        main(
            [str(built / "inputs"), warehouse.folder, "--from-silver", "--year", "2024"]
        )
        == 1
    )
    assert "population_total" in capsys.readouterr().err
    assert read_folder_contents(tmp_path) == contents_before


def test_rebuild_from_downloaded_files(spark, tmp_path, capsys):
    register_csv = (
        f"{','.join(REGISTER_HEADERS)}\n,,,Zap Motors,2,DC,50 kW,-33.5,150.5\n".encode()
    )
    files = {
        "register/north.csv": register_csv,
        "register/south.csv": register_csv,
        "register/south.csv.metadata.json": b'{"publisher": "South"}',
        "register/error.csv": b"<html>",
        "operator_aliases/reviewed.csv": b"operator_alias,standard_name\nZap Motors,Zap\n",
        "boundaries/regions.zip": builders.make_zip_archive(
            builders.make_shapefile(
                [
                    (
                        builders.make_region_attributes("101"),
                        [box(150, -34, 151, -33)[::-1]],
                    )
                ]
            )
        ),
        "population/residents.xlsx": builders.workbook(
            builders.make_population_sheets({151: 40_000}, 40_000)
        ),
        "correspondence/links.csv": f"{','.join(CORRESPONDENCE_HEADERS)}\n151,101,A,1,Good,Good,0\n".encode(),
    }
    metadata = {"source_url": "https://counts.example/residents.xlsx"}
    metadata["sha256"] = hashlib.sha256(files["population/residents.xlsx"]).hexdigest()
    files["population/residents.xlsx.metadata.json"] = json.dumps(metadata).encode()
    download_dir = tmp_path / "downloads"
    outputs = Warehouse(spark, tmp_path / "outputs")
    for name, content in files.items():
        (download_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (download_dir / name).write_bytes(content)

    assert main([str(download_dir), outputs.folder, "--from-files"]) == 0
    assert values(outputs.enriched.read(), "record_id", "operator_standardised") == [
        (1, "Zap"),
        (2, "Zap"),
    ]
    assert read_density(outputs).first().dc_locations_per_10000_residents == 0.5
    sidecars = read_json_lines(
        local(outputs.evidence.current()) / "download_provenance"
    )
    assert sorted(sidecar["file_path"] for sidecar in sidecars) == [
        "population/residents.xlsx",
        "register/south.csv",
    ]
    provenance = json.loads(
        (local(outputs.evidence.current()) / "findings.json").read_text()
    )["population_provenance"]
    assert provenance["population_source"] == metadata["source_url"]
    assert provenance["correspondence_source"].endswith("/correspondence/links.csv")

    (download_dir / "correspondence/links.csv").write_bytes(b"<html>")
    assert (
        main([str(download_dir), outputs.folder, "--from-files", "--from-silver"]) == 1
    )
    assert "unreadable_file" in capsys.readouterr().err

    (download_dir / "population/residents.xlsx").write_bytes(
        builders.workbook(builders.make_population_sheets({151: 4}, 4))
    )
    assert main([str(download_dir), outputs.folder, "--from-files"]) == 1
    assert "checksum_mismatch" in capsys.readouterr().err
