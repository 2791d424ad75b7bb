"""Test queries against hand-computed results on eight synthetic records with nulls, ties and duplicates."""

import pytest
from pyspark.errors import PySparkException

from ampatlas.operators.crosswalk import find_key_mismatches
from ampatlas.operators.profiling import key_profile, row_counts
from ampatlas.queries import (
    coverage,
    files,
    population,
    profiles,
    report,
    spatial,
    views,
)
from tests import builders
from tests.builders import at, box, timestamp_for_day, link

DUPLICATE_RECORD = at(
    150.5,
    -33.5,
    operator="Zap",
    charger_type="DC",
    charger_rating="50 kW",
    number_of_plugs="2",
)
RECORDS = [
    DUPLICATE_RECORD,
    DUPLICATE_RECORD,
    at(
        150.5,
        -33.5,
        operator="Amp",
        charger_type="AC",
        charger_rating="fast",
        number_of_plugs="2",
        station_name="B",
    ),
    at(
        150.6,
        -33.5,
        operator="Amp",
        charger_type="AC",
        number_of_plugs=str(2**63 - 1),
        station_name="A",
    ),
    at(
        151.5,
        -33.5,
        charger_type="AC",
        number_of_plugs="1",
        station_address="1 High St, Town 2000",
        pcode="2001",
    ),
    at(
        152.00002,
        -33.5,
        operator="Zap Motors",
        charger_type="Upcoming",
        number_of_plugs="0",
        dataset_id="d2",
    ),
    at(0, 0, dataset_id="d2"),
    {"dataset_id": "d2", "latitude": "95"},
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "charging_locations": builders.register(spark, RECORDS),
        "operator_aliases": builders.make_aliases_df(spark, {"Zap Motors": "Zap"}),
        "sa4_boundaries": builders.regions(
            spark,
            {"101": [[box(150, -34, 151, -33)]], "106": [[box(151, -34, 152, -33)]]},
        ),
        "population_cells": builders.cells(
            spark, builders.make_population_sheets({101: 10_000, 106: 20_000}, 30_000)
        ),
        "sa4_correspondence": builders.correspondence(
            spark, [link("101", "101"), link("106", "106")]
        ),
        "landed_files": builders.make_landed_files_df(spark, [b"data"]),
        "provenance_sidecars": builders.make_sidecars_df(
            spark,
            [("lost", timestamp_for_day(0), "{}"), ("lost", timestamp_for_day(1), "{")],
        ),
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture
def rows(spark, folder):
    def run_query(query, *columns, where="true"):
        return sorted(
            map(
                tuple,
                query(spark, folder)
                .filter(where)
                .selectExpr(*columns or "*")
                .collect(),
            ),
            key=repr,
        )

    return run_query


def test_missing_values(rows):
    assert rows(
        profiles.null_profile, where="column_name IN ('operator', 'source')"
    ) == [
        ("operator", 3, 37.5),
        ("source", 8, 100.0),
    ]
    pair_filter = "present_column = 'operator' AND missing_column = 'charger_rating'"
    assert rows(
        profiles.missingness_patterns,
        "present_count",
        "record_count",
        "share",
        where=pair_filter,
    ) == [(5, 2, 0.4)]


def test_frequencies_and_distinct_values(rows):
    type_counts = rows(
        profiles.value_counts,
        "raw_value",
        "record_count",
        "share",
        where="column_name = 'charger_type'",
    )
    assert type_counts == [
        ("AC", 3, 0.375),
        ("DC", 2, 0.25),
        ("Upcoming", 1, 0.125),
        (None, 2, 0.25),
    ]
    assert rows(
        profiles.cardinality_profile, where="column_name = 'operator_standardised'"
    )[0][1:] == (6, 5, 2, 3)
    assert rows(profiles.distinct_rating_parses) == [
        ("AC", "fast", None, None, False, True)
    ]


def test_duplicate_and_key_profiles(spark, folder, rows):
    assert rows(profiles.duplicate_profile) == [(8, 1, 1, 3, 3)]
    assert rows(profiles.rows_at_repeated_coordinates, "record_id") == [
        (1,),
        (2,),
        (3,),
    ]
    tables = {"register": views.register(spark, folder)}
    assert tuple(row_counts(tables).first()) == ("register", 8)
    assert tuple(key_profile(tables, {"register": ["operator"]}).first()) == (
        "register",
        8,
        4,
        3,
        3,
    )


def test_top_rows_breaks_ties_by_record_id(rows):
    assert rows(profiles.top_rows, "ranking", "list_position", "record_id") == [
        *(
            ("plugs", position, record_id)
            for position, record_id in enumerate((4, 1, 2, 3, 5), 1)
        ),
        ("power", 1, 1),
        ("power", 2, 2),
    ]


def test_coordinate_checks_and_density_grid(rows):
    assert dict(rows(profiles.coordinate_checks)) == {
        "missing_latitude": 0,
        "missing_longitude": 1,
        "latitude_out_of_range": 1,
        "longitude_out_of_range": 1,
        "zero_zero_coordinates": 1,
    }
    assert rows(profiles.location_density_grid) == [
        (0, 0, 1, 1, 0),
        (1204, -268, 4, 2, 2),
        (1212, -268, 1, 1, 0),
        (1216, -268, 1, 1, 0),
    ]


def test_spatial_joins(rows):
    matched_rows = rows(
        spatial.join_within, "record_id", "sa4_code", where="match_count = 1"
    )
    assert matched_rows == [(1, "101"), (2, "101"), (3, "101"), (4, "101"), (5, "106")]
    assert rows(spatial.match_profile, "outcome", "location_count", "share") == [
        ("invalid_coordinates", 1, 0.125),
        ("nearest_fallback", 1, 0.125),
        ("too_far", 1, 0.125),
        ("within", 5, 0.625),
    ]
    # A tenth of a degree of longitude is about 9.3 km at this latitude.
    assert rows(
        spatial.dc_gap_by_region,
        "* EXCEPT (max_distance_m)",
        "int(round(max_distance_m / 9300))",
    ) == [
        ("101", 2, 1, 1, 0, 1),
        ("106", 1, 1, 1, 1, 10),
    ]


def test_location_details_are_sorted_by_station_name(spark, folder):
    details_df = report.location_details(
        spark, folder, report.measures.Selection(types=["AC"])
    )
    assert builders.values(details_df, "record_id", order="list_position") == [5, 4, 3]


def test_selections_filter_location_counts_but_not_population(rows, monkeypatch):
    monkeypatch.setattr(report, "FEATURED_OPERATORS", ("Zap",))
    measures = {row[:4]: row[4:] for row in rows(report.population_measures)}
    assert len(measures) == len({selection[:2] for selection in measures}) * 4 * 2
    assert measures["state", "1", "ALL", "ALL"] == pytest.approx(
        (30_000, 5, 2, 5 / 3, 2 / 3)
    )
    assert measures["state", "1", "AC", "ALL"] == (30_000, 3, 0, 1, 0)
    assert measures["state", "1", "Unknown", "ALL"] == (30_000, 0, 0, 0, 0)
    assert measures["region", "101", "ALL", "Zap"] == (10_000, 2, 2, 2, 2)
    assert measures["region", "106", "ALL", "ALL"] == (20_000, 1, 0, 0.5, 0)
    assert measures["region", "106", "ALL", "Zap"] == (20_000, 0, 0, 0, 0)


def test_finds_key_mismatches_across_tables(spark, rows):
    assert rows(population.key_differences) == []

    def make_table(schema, *records):
        return builders.make_df(
            spark,
            [record if isinstance(record, tuple) else (record,) for record in records],
            schema,
        )

    region_codes = ("101", "102", "103", "103", "201")
    regions_df = make_table(
        "sa4_code26 string, ste_code26 string",
        *((code, code[0]) for code in region_codes),
    )
    correspondence_df = make_table(
        "sa4_code_2026 string", "101", "102", "103", "201", "999", "999", None
    )
    population_df = make_table(
        "sa4_code string, status string",
        ("101", "ok"),
        ("102", "ok"),
        ("103", None),
        ("201", "ok"),
    )
    locations_df = make_table("sa4_code string", "101", "101", "103", None)
    assert sorted(
        map(
            tuple,
            find_key_mismatches(
                regions_df, correspondence_df, population_df, locations_df, "1"
            ).collect(),
        )
    ) == [
        ("102", 1, 1, 1, 0),
        ("103", 2, 1, 0, 1),
        ("999", 0, 2, 0, 0),
    ]


def test_verify_manifest_reports_orphaned_sidecar(rows):
    assert rows(files.verify_manifest, "file_path", "status") == [
        ("bronze/1/file", "new"),
        ("lost", "file_gone"),
    ]


def test_findings_and_rankings_handle_max_int64_plug_count(rows):
    top_operators = rows(
        coverage.top_operators,
        "operator_rank",
        "operator_standardised",
        "existing_locations",
    )
    assert top_operators[:2] == [(1, "Amp", 2), (2, "Zap", 2)]
    assert rows(
        report.rank_by_measure,
        "member",
        "measure_value",
        "member_rank",
        where="chart = 'operator_reach'",
    ) == [
        ("Amp", 1, 2),
        ("Zap", 2, 1),
    ]
    assert rows(report.coverage_findings, "existing_locations") == [(5,)]
    assert rows(report.headline_findings) and rows(
        coverage.operator_concentration_by_region
    )


@pytest.mark.parametrize("query", [coverage.region_summary, report.overview_measures])
def test_int64_overflow_fails_plug_total_check(rows, query):
    with pytest.raises(PySparkException, match="check 'plug_total' failed"):
        rows(query)
