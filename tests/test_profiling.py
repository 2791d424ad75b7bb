"""Tests for profiles, quantiles and row ordering, checked against NumPy and Python sorting."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last

from ampatlas.operators import profiling
from ampatlas.operators.cleaning import clean_text_fields
from ampatlas.operators.ranking import number_rows
from ampatlas.queries import profiles, views
from tests.builders import collect_by_key, values

FRACTIONS = [0, 0.01, 0.25, 0.5, 0.75, 1]
_rng = random.Random(6)
SAMPLES = {
    "four values": [1.0, 2.0, 4.0, 20.0],
    "continuous": [_rng.lognormvariate(0, 3) for _ in range(20_000)],
    "one hot value": [0.5] * 7000 + [_rng.random() for _ in range(13_001)],
    "two far clusters": [
        _rng.gauss(centre, 1e-6) for centre in (-1e9, 1e9) for _ in range(3000)
    ],
}


def column(spark, numbers, dtype="double"):
    return spark.createDataFrame(
        [(number,) for number in numbers], f"`a value` {dtype}"
    )


def test_numeric_profile_handles_few_or_no_values(spark):
    df = spark.createDataFrame(
        [(1, 5.0, None), (2, None, None), (4, None, None), (20, None, None)],
        "a int, b double, c double",
    )
    profile = collect_by_key(profiling.numeric_profile(df, df.columns), "column_name")
    assert profile["a"][1:] == pytest.approx(
        (4, 6.75, np.std([1, 2, 4, 20], ddof=1), 1, 1.75, 3, 8, 20)
    )
    assert profile["b"][1:] == (1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)
    assert profile["c"][1:] == (0, *[None] * 7)


@pytest.mark.parametrize(
    ("numbers", "kind"),
    [([1, 5, 5, 41, 81], "long"), ([3, 3], "long"), ([-0.5, 0.0, 2.0], "double")],
)
def test_histogram_matches_numpy(spark, numbers, kind):
    counts, edges = np.histogram(numbers, 20)
    bins = (
        profiling.histogram(column(spark, [*numbers, None], kind), "a value")
        .orderBy("bin_no")
        .collect()
    )
    assert [row.record_count for row in bins] == counts.tolist()
    assert [bins[0].lower_edge, *(row.upper_edge for row in bins)] == pytest.approx(
        edges
    )


def test_profiles_handle_empty_table(spark):
    empty_df = spark.createDataFrame([], "`a b` string, c long")
    assert values(
        profiling.null_profile(empty_df, empty_df.columns),
        "missing_percent",
        order="column_name",
    ) == [None, None]
    assert sorted(
        map(tuple, profiling.missingness_patterns(empty_df, empty_df.columns).collect())
    ) == [
        ("a b", "c", 0, 0, None),
        ("c", "a b", 0, 0, None),
    ]
    assert [
        row[1:]
        for row in profiling.cardinality_profile(empty_df, empty_df.columns).collect()
    ] == [(0, 0, 0, 0)] * 2
    assert values(
        profiling.approximate_quantiles(empty_df, ["c"], [1, 99]),
        "estimate",
        order="percent",
    ) == [None, None]
    assert profiling.value_counts(empty_df, empty_df.columns).isEmpty()
    assert profiling.histogram(empty_df, "c").isEmpty()


def test_rows_are_numbered_across_partitions(spark):
    names = [
        _rng.choice([None, "", "a", "B", "é", "\U0001f50c", "�", "hot", "hot", "hot"])
        for _ in range(3000)
    ]
    df = spark.createDataFrame(list(enumerate(names)), "record_id long, name string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = number_rows(df, [asc_nulls_last("name"), "record_id"], "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected_ids = sorted(
        range(len(names)), key=lambda i: (names[i] is None, names[i] or "", i)
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert values(numbered_df, "place", "record_id", order="place") == list(
        enumerate(expected_ids, 1)
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    source_table = (
        views.register_with_equipment(spark, data_dir)
        .select(*profiles.NUMERIC_COLUMNS)
        .toArrow()
    )
    estimates = profiles.approx_numeric_profile(spark, data_dir).collect()
    assert len(estimates) == 20
    for name, percent, count, estimate in estimates:
        numbers = source_table[name].drop_null().to_numpy()
        assert count == len(numbers) and estimate in numbers
        assert (numbers < estimate).sum() <= (percent / 100 + 0.001) * count + 1
        assert (numbers <= estimate).sum() >= (percent / 100 - 0.001) * count - 1


def test_approximate_cardinalities_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    columns = (
        "sa4_code",
        "gcc_code",
        "operator_standardised",
        "struct(latitude, longitude)",
        "station_address",
    )
    records = (
        clean_text_fields(views.enriched(spark, data_dir))
        .selectExpr(*columns)
        .collect()
    )
    estimates = profiles.approx_region_cardinality(spark, data_dir).collect()
    assert {row.geo_code for row in estimates} == {
        code for record in records for code in ("1", *record[:2])
    }
    for level, code, count, *approx_counts in estimates:
        region_records = [
            record[2:] for record in records if level == "state" or code in record[:2]
        ]
        assert count == len(region_records)
        assert approx_counts == pytest.approx(
            [
                len(set(column_values) - {None})
                for column_values in zip(*region_records, strict=True)
            ],
            rel=0.05,
            abs=2,
        )
