"""Tests for extracting population from workbook cells and mapping it to the current regions."""

import pytest

from ampatlas.operators import crosswalk
from ampatlas.operators.checks import CheckFailed
from ampatlas.operators.population import extract_population, reconcile_population
from ampatlas.operators.redistribution import redistribute_population
from ampatlas.queries import population as queries
from tests.builders import (
    box,
    cells,
    correspondence,
    make_population_df,
    link,
    make_population_sheets,
    regions,
    values,
)

LINKS = [link("151", "101"), link("101", "102", ratio="1.0000000")]
RESIDENTS = [("151", 10_000), ("101", 20_000)]


def inputs(spark, links=LINKS, residents=RESIDENTS, codes=("101", "102")):
    regions_df = regions(spark, dict.fromkeys(codes, [[box(0, 0, 1, 1)]]))
    return (
        regions_df,
        correspondence(spark, links),
        make_population_df(spark, residents),
    )


@pytest.mark.parametrize("gap", [0, 30])
def test_columns_are_located_by_header(spark, gap):
    sheets = make_population_sheets({101: 10, 102: "np", 201: None}, 10, gap)
    extracted_df = extract_population(cells(spark, sheets))
    assert extracted_df.count() == 6
    assert sorted(
        map(tuple, extracted_df.filter("population_year = 2025").collect())
    ) == [
        (7, 2025, "1", "101", "Old 101", 10.0),
        (8, 2025, "1", "102", "Old 102", None),
        (9, 2025, "2", "201", "Old 201", None),
    ]


def test_sheet_missing_name_header_yields_no_rows(spark):
    sheets = make_population_sheets({101: 10}, 10)
    del sheets["Table 3"][6, 4]
    assert extract_population(cells(spark, sheets)).isEmpty()


def test_first_row_per_state_is_used_as_control_total(spark):
    sheets = make_population_sheets({101: 10, 102: 20, 201: "np"}, 30)
    sheets["Table 5"] |= {(9, 1): 1, (9, 3): 999}
    assert sorted(
        map(tuple, reconcile_population(cells(spark, sheets), year=2025).collect())
    ) == [
        ("1", 2025, 2, 0, 30.0, 30.0, 0.0, True),
        ("2", 2025, 1, 1, None, 5.0, None, False),
    ]


def test_crosswalk_maps_population_to_renumbered_regions(spark):
    input_dfs = inputs(
        spark,
        [*LINKS, link("151", None, ratio="0"), link("151", "999", quality="Poor")],
    )
    crosswalk.check_crosswalk(*input_dfs, strict=True)
    actual = values(
        crosswalk.crosswalk_population(*input_dfs),
        "sa4_code_2021",
        "resident_population",
        order="sa4_code",
    )
    assert actual == RESIDENTS


@pytest.mark.parametrize(
    ("first_links", "first_residents", "check", "status"),
    [
        ([], [("151", 1)], "missing_destination", "no_link"),
        (
            [link("151", "101")] * 2,
            [("151", 1)],
            "repeated_destination",
            "not_one_to_one",
        ),
        ([link("101", "101")], [], "repeated_source", "not_one_to_one"),
        ([link("151", "101", ratio="0.9")], [("151", 1)], "not_weight_one", "bad_link"),
        ([link("151", "101", quality=None)], [("151", 1)], "not_good", "bad_link"),
        ([link("151", "101", flag=None)], [("151", 1)], "null_geography", "bad_link"),
        (
            [link("151", "101")],
            [("151", 1)] * 2,
            "repeated_population_key",
            "bad_population",
        ),
        ([link("151", "101")], [("151", 0)], "bad_population", "bad_population"),
        ([link("151", "101")], [("151", None)], "bad_population", "bad_population"),
    ],
)
def test_invalid_crosswalk_reports_failed_check_and_status(
    spark, first_links, first_residents, check, status
):
    input_dfs = inputs(
        spark, [*first_links, LINKS[1]], [*first_residents, RESIDENTS[1]]
    )
    with pytest.raises(CheckFailed, match=check):
        crosswalk.check_crosswalk(*input_dfs, strict=True)
    actual = values(
        crosswalk.crosswalk_population(*input_dfs),
        "status",
        "resident_population",
        order="sa4_code",
    )
    assert actual[0] == (status, None)


def test_redistribution_preserves_total_population(spark):
    links = [
        *(
            link("101", target_code, ratio="0.3333333")
            for target_code in ("101", "102", "103")
        ),
        link("104", "104"),
        link("105", "104"),
        *[link("106", "106")] * 2,
        link("107", "107", ratio="0.9"),
        link("107", None, ratio="0.1"),
        link("108", "108", ratio="n.p."),
        link("109", "109"),
        link("110", "109"),
        link(None, "106", ratio=None),
    ]
    residents = [
        ("101", 100),
        ("104", 5),
        ("105", 6),
        ("106", 7),
        ("106", 7),
        ("107", 50),
        ("108", 8),
        ("109", None),
    ]
    codes = ("101", "102", "103", "104", "106", "107", "108", "109", "111")
    redistributed_df = redistribute_population(
        *inputs(spark, links, [*residents, ("110", 9), ("112", 2)], codes)
    )
    assert values(
        redistributed_df,
        "sa4_code",
        "method",
        "resident_population",
        "needs_review",
        order="sa4_code",
    ) == [
        (None, "unallocated", 7, True),
        ("101", "apportioned", 34, False),
        ("102", "apportioned", 33, False),
        ("103", "apportioned", 33, False),
        ("104", "merged", 11, False),
        ("106", "one_to_one", 7, False),
        ("107", "apportioned", 45, False),
        ("108", "one_to_one", 8, True),
        ("109", "missing_figure", None, True),
        ("111", "no_link", None, True),
    ]
    assert (
        sum(values(redistributed_df, "carried_population", order="sa4_code"))
        == 100 + 5 + 6 + 7 + 50 + 8 + 9 + 2
    )


def test_sample_redistribution_matches_valid_crosswalk_rows(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    valid_df = (
        queries.crosswalk_population(spark, data_dir)
        .filter("status = 'ok'")
        .select("sa4_code", "resident_population")
    )
    redistributed = dict(
        queries.redistribute_population(spark, data_dir)
        .select(*valid_df.columns)
        .dropna()
        .collect()
    )
    assert dict(valid_df.collect()).items() < redistributed.items()
