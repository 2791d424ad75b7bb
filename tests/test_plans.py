"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from ampatlas.operators.cleaning import clean_and_count
from ampatlas.queries import (
    coverage,
    files,
    population,
    profiles,
    report,
    spatial,
    views,
)


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        df = query(spark, str(data_root / "sf0.001"))
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [spatial.project_locations])
def test_row_cleaning_avoids_python_udfs_and_shuffles(plan_of, query):
    assert not re.search("Python|Arrow|Exchange", plan_of(query))


def test_region_assignment_prunes_columns_and_pushes_down_state_filter(plan_of):
    plan = plan_of(spatial.assign_regions)
    assert (
        "ReadSchema: struct<record_id:bigint,latitude:string,longitude:string>" in plan
    )
    assert "EqualTo(ste_code26,1)" in plan
    assert not re.search("Python|Arrow|SortMergeJoin", plan)


def test_file_readers_push_down_kind_filter(plan_of):
    assert "EqualTo(kind,boundaries)" in plan_of(files.unpack_archives)


@pytest.mark.parametrize(
    "query",
    [
        coverage.region_dc_index,
        coverage.top_operators,
        report.headline_findings,
        report.overview_measures,
        population.reconcile_population,
        profiles.value_counts,
        profiles.duplicate_profile,
        spatial.fallback_tolerance_sweep,
    ],
)
def test_totals_are_combined_without_a_cross_join(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query))


def test_top_operators_per_region_are_limited_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(coverage.operator_concentration_by_region),
    )


def test_findings_prune_plug_and_rating_columns(plan_of, monkeypatch):
    monkeypatch.setattr(views, "checkpoint", lambda df: df)
    assert not re.search("number_of_plugs|charger_rating", plan_of(views.stored_counts))


def test_large_register_is_scanned_twice_and_shuffled_once(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr("ampatlas.operators.joins.MAX_BROADCAST_BYTES", 5000)
    data_dir = str(data_root / "sf0.001")
    rows_scanned = spark.sparkContext.accumulator(0)
    raw_df = views.register(spark, data_dir)
    instrumented_df = raw_df.mapInArrow(
        lambda batches: (rows_scanned.add(len(batch)) or batch for batch in batches),
        raw_df.schema,
    )
    cleaned_df, row_count = clean_and_count(
        instrumented_df, views.read_aliases(spark, data_dir)
    )
    assert (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("SortMergeJoin")
        == 1
    )
    assert len(cleaned_df.collect()) == row_count == rows_scanned.value / 2


def test_large_region_index_shuffles_only_unmatched_rows_twice(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr("ampatlas.operators.joins.MAX_BROADCAST_BYTES", 50_000)
    data_dir = str(data_root / "sf0.001")
    index = views.build_region_index(spark, data_dir)
    enriched_df = index.describe(
        index.assign(views.register_with_coordinates(spark, data_dir))
    )
    assert len(enriched_df.collect()) == views.register(spark, data_dir).count()
    plan = (
        enriched_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        plan.index("BroadcastHashJoin")
        < plan.index("Union")
        < plan.index("SortMergeJoin")
    )
    assert plan.count("FileScan parquet") == 1
