"""Tests for the optimisations that publishing jobs use on large registers. All records are synthetic."""

import pytest

from ampatlas.operators import cleaning
from ampatlas.operators.joins import split_duplicate_candidates
from ampatlas.plans.warehouse import Warehouse
from ampatlas.queries import views
from tests.builders import make_aliases_df, at, box, regions, register, values

COLOCATED_RECORDS = [
    at(150.5, -33.5, operator="Zap"),
    at(150.5, -33.5, operator="Zap "),
    at(150.5, -33.5, operator="Volt"),
]
UNIQUE_LOCATION_RECORDS = [
    at(150 + i / 100, -33.25, number_of_plugs=str(i % 4)) for i in range(60)
]


class DuplicateLookupReached(Exception):
    """Raised to stop a job at the duplicate lookup and report the lookup's input record count."""


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("inputs")
    tables = {
        "charging_locations": register(
            spark, COLOCATED_RECORDS + UNIQUE_LOCATION_RECORDS
        ),
        "operator_aliases": make_aliases_df(spark, {"Volt": "Zap"}),
        "sa4_boundaries": regions(spark, {"101": [[box(150, -34, 151, -33)]]}),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_saturated_duplicate_filter_finds_all_duplicates_and_preserves_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("ampatlas.operators.joins._SIEVE_WORDS", 2)
    df = spark.range(400).selectExpr("id", "if(id < 100, id DIV 2, id) AS key")
    candidate_ids, non_candidate_ids = (
        values(split_df, "id", order="id")
        for split_df in split_duplicate_candidates(df, ["key"], "id > 1")
    )
    assert set(range(2, 100)) < set(candidate_ids)
    assert non_candidate_ids[:2] == [0, 1]
    assert sorted(candidate_ids + non_candidate_ids) == list(range(400))


def test_stored_register_cleaning_matches_default_cleaning(spark, either_join):
    reformatted_record = {
        "longitude": " 150.50",
        "latitude": "-3.35e1",
        "operator": "Volt",
        "number_of_plugs": "81.0",
    }
    edge_cases = [
        reformatted_record,
        at(0, 0),
        at(-0.0, 0),
        *[at(999, 1)] * 2,
        {},
        *[at(151, -33, record_id=1)] * 2,
    ]
    raw_df = register(spark, COLOCATED_RECORDS + UNIQUE_LOCATION_RECORDS + edge_cases)
    aliases_df = make_aliases_df(spark, {"Volt": "Zap"})
    actual_df, row_count = cleaning.clean_and_count(raw_df, aliases_df, stored=True)
    expected_df = cleaning.clean_register(raw_df, aliases_df)
    assert row_count == len(COLOCATED_RECORDS + UNIQUE_LOCATION_RECORDS + edge_cases)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_duplicate_filter_plan_has_no_generate_node(spark, inputs, capsys):
    cleaning.clean_register(
        views.register(spark, inputs), views.read_aliases(spark, inputs), stored=True
    ).explain()
    assert "Generate" not in capsys.readouterr().out


def test_bulk_session_inherits_config_without_modifying_parent(spark, tmp_path):
    original_conf = spark.conf.getAll
    bulk_conf = Warehouse(spark, tmp_path).bulk.spark.conf
    assert (
        int(bulk_conf.get("spark.sql.files.minPartitionNum"))
        > spark.sparkContext.defaultParallelism
    )
    assert bulk_conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert spark.conf.getAll == original_conf
