"""Tests for summaries, findings and report metrics on a small set of region-assigned records."""

import pytest

from ampatlas.operators import findings, summaries
from ampatlas.settings import DEFAULT_STUDY, StudyConfig
from tests.builders import make_region_attributes, make_df, values

RECORDS = [
    ("101", "Zap", "DC", False, 4, 150.0),
    ("101", "Zap", "AC", False, 2, 22.0),
    ("101", "", None, True, None, None),
    ("106", "Amp", "DC", False, 3, 50.0),
    ("106", None, "AC", False, 1, None),
    ("106", None, None, None, 1, 7.0),
    ("107", "Amp", None, True, None, None),
]


def make_location_counts_df(spark, records):
    rows = [
        (*list(make_region_attributes(code).values())[:4], *rest)
        for code, *rest in records
    ]
    enriched_df = make_df(
        spark,
        rows,
        "sa4_code string, sa4_name string, gcc_code string, gcc_name string, operator_standardised string,"
        " charger_type string, is_upcoming boolean, number_of_plugs long, charger_power_kw double",
    )
    match_method_expr = (
        "if(charger_power_kw = 150, 'nearest_fallback', 'within') AS sa4_match_method"
    )
    return summaries.aggregate_locations(
        enriched_df.selectExpr(
            "*", "if(sa4_code = '107', 0D, 100D) AS sa4_area_sqkm", match_method_expr
        )
    )


def make_residents_df(spark, population_by_region):
    rows = [(code, "1", count) for code, count in population_by_region.items()]
    return make_df(
        spark, rows, "sa4_code string, state_code string, resident_population long"
    )


@pytest.fixture(scope="module")
def tally(spark):
    return make_location_counts_df(spark, RECORDS)


@pytest.fixture(scope="module")
def population(spark):
    return make_residents_df(
        spark, {"101": 10_000, "106": 20_000, "107": 10_000, "108": 60_000}
    )


def test_region_summary_skips_missing_values(tally):
    assert [
        row[5:]
        for row in summaries.summarise_regions(tally).orderBy("sa4_code").collect()
    ] == [
        (3, 6, 3.0, 2, 86.0, 150.0, 30.0, 1),
        (3, 5, 1.67, 1, 28.5, 50.0, 30.0, 0),
        (1, None, None, 1, None, None, None, 0),
    ]


def test_parent_area_operator_and_charger_type_summary_counts(tally):
    parent_areas_df = summaries.summarise_parent_areas(tally)
    actual = values(
        parent_areas_df,
        "charging_location_count",
        "operator_count",
        "sa4_count",
        order="gcc_code",
    )
    assert actual == [(3, 2, 1), (4, 1, 2)]
    operators_df = summaries.summarise_operators(tally)
    actual = values(
        operators_df, "operator_name", "sa4_coverage_count", order="operator_name"
    )
    assert actual == [("", 1), ("Amp", 2), ("Zap", 1)]
    charger_types_df = summaries.summarise_charger_types(tally).select(
        "charger_type", "charging_location_count"
    )
    assert dict(charger_types_df.collect()) == {"AC": 2, "DC": 2, "Unknown": 3}


def test_rates_count_only_existing_locations(tally, population):
    coverage_df = summaries.per_capita_coverage(tally, population, 2025)
    assert values(coverage_df, *summaries.COVERAGE_COLUMNS[-2:], order="sa4_code") == [
        (2.0, 1.0),
        (1.0, 0.5),
        (0.0, 0.0),
    ]


def test_dc_index_includes_population_of_regions_without_locations(tally, population):
    index_df = findings.compute_dc_index(tally, population)
    actual = values(
        index_df, "relative_dc_share", "relative_dc_per_capita", order="sa4_code"
    )
    assert actual == [(1.0, 5.0), (1.0, 2.5), (None, 0.0), (None, 0.0)]


def test_operator_ties_are_broken_by_name_with_nulls_last(tally):
    assert sorted(map(tuple, findings.top_operators(tally).collect())) == [
        (1, "Zap", 2, 0.5, 0.5),
        (2, "Amp", 1, 0.25, 0.75),
        (3, None, 1, 0.25, 1.0),
    ]
    assert values(
        findings.compute_operator_concentration(tally),
        "leading_operator",
        order="sa4_code",
    ) == ["Zap", "Amp"]


def test_headline_metrics_are_ratios_of_sums(spark):
    counts = {"101": (901, 252), "106": (122, 9), "107": (837, 172)}
    sites = [
        (code, "DC" if i < dc else "AC")
        for code, (total, dc) in counts.items()
        for i in range(total)
    ]
    operators = (
        ["A"] * 301 + ["B"] * 263 + ["C"] * 254 + [f"Small {i}" for i in range(1042)]
    )
    records = [
        (code, name, charger_type, False, 1, None)
        for (code, charger_type), name in zip(sites, operators, strict=True)
    ]
    counts_df = make_location_counts_df(
        spark, records + [("101", "D", None, True, 1, None)] * 400
    )
    population_df = make_residents_df(
        spark, {"101": 5_638_830, "106": 316_250, "107": 2_637_444}
    )

    metrics = findings.compute_headline_metrics(
        counts_df, population_df, DEFAULT_STUDY
    ).first()
    assert len(metrics) == 21
    assert metrics.state_dc_per_10000_residents == pytest.approx(0.5039264365)
    assert metrics.focus_relative_dc_per_capita == pytest.approx(0.5647351669)
    assert metrics.dc_gap_percentage_points == pytest.approx(9.0950965154)
    assert metrics.top_three_share == pytest.approx(0.4397849462)
    assert dict(
        findings.format_headline_sentences(
            counts_df, population_df, DEFAULT_STUDY
        ).collect()
    ) == {
        "focus_region": "0.28 DC / 10k residents; 56.5% of state rate",
        "share_gap": "DC share: capital 28.0% vs rest 18.9%; 9.1 pp gap",
        "top_operators": "A, B, C: 44.0% of existing locations",
    }


def test_state_population_optionally_includes_empty_regions(tally, population):
    for include_empty, expected_population in ((False, 40_000), (True, 100_000)):
        metrics = findings.compute_headline_metrics(
            tally, population, DEFAULT_STUDY, include_empty_regions=include_empty
        ).first()
        assert (metrics.state_population, metrics.existing_locations) == (
            expected_population,
            4,
        )


def test_headline_is_null_when_metrics_are_missing(tally, population):
    actual = dict(
        findings.format_headline_sentences(
            tally, population, StudyConfig(focus_region="108", rest="Nowhere")
        ).collect()
    )
    assert actual == {
        "focus_region": None,
        "share_gap": None,
        "top_operators": "Zap, Amp: 75.0% of existing locations",
    }
