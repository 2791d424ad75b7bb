"""Tests for merging incremental loads into stored results."""

import pytest

from ampatlas.operators import cleaning
from ampatlas.operators.editions import get_changed_datasets, diff_sites
from ampatlas.operators.regions import RegionIndex
from ampatlas.plans.refresh import (
    LocatedRegister,
    StoredRegister,
    update_region_summary,
)
from ampatlas.sources.published import Table, Version
from tests.builders import (
    make_aliases_df,
    at,
    box,
    timestamp_for_day,
    regions,
    register,
    values,
)


def line(record_id, dataset_id, published_day, retrieved_day=0, **fields):
    timestamps = {
        "published_at": published_day and timestamp_for_day(published_day),
        "retrieved_at": timestamp_for_day(retrieved_day),
    }
    return {"record_id": record_id, "dataset_id": dataset_id, **timestamps, **fields}


INITIAL_LOAD = [
    line(1, "a", 5),
    line(2, "a", 5),
    line(3, "b", 5),
    line(4, "c", 5),
    line(5, "d", 5),
    line(6, "d", None),
]
INCREMENTAL_LOADS = [
    [line(1, "a", 7), line(1, "a", 7), line(2, "a", 7), line(3, "b", None, 9)],
    [line(4, "a", 6, 9), line(5, "c", 5), line(6, "e", None)],
]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_keeps_latest_edition_regardless_of_load_order(
    spark, tmp_path, order, either_join
):
    stored_register = StoredRegister(spark, tmp_path)
    for load_index in order:
        stored_register.load_register(register(spark, INITIAL_LOAD))
        stored_register.merge_refreshes(register(spark, INCREMENTAL_LOADS[load_index]))
    assert values(
        stored_register.read(),
        "dataset_id",
        "origin",
        "record_id",
        order=["dataset_id", "record_id"],
    ) == [
        ("a", "refresh", 1),
        ("a", "refresh", 2),
        ("b", "register", 3),
        ("c", "refresh", 5),
        ("d", "register", 5),
        ("e", "refresh", 6),
    ]


def test_diff_sites_classifies_changes_and_ignores_renames(spark):
    def make_edition_df(published_day, sites):
        return register(
            spark,
            [
                at(
                    longitude,
                    -33,
                    published_at=timestamp_for_day(published_day),
                    **fields,
                )
                for longitude, fields in sites
            ],
        )

    ac = {"charger_type": "AC", "operator": "Zap"}
    upcoming = {"charger_type": "Upcoming"}
    before_df = make_edition_df(
        1, [(1, ac), (2, ac), (3, upcoming), (4, ac), (999, ac)]
    )
    renamed = {
        "charger_type": " ac",
        "operator": "Zap Motors",
        "station_name": "New name",
    }
    after_df = make_edition_df(
        2, [(1, renamed), (3, ac), (4, ac), (4, ac), (5, upcoming)]
    )
    parsed_df = cleaning.parse_equipment(
        cleaning.parse_coordinates(
            get_changed_datasets(before_df, after_df.union(after_df))
        )
    )
    changes_df = diff_sites(
        cleaning.standardise_operators(
            parsed_df, make_aliases_df(spark, {"Zap Motors": "Zap"})
        )
    )
    assert [row[2:] for row in changes_df.orderBy("longitude").collect()] == [
        (2, "removed", 1, 0, 0, 0),
        (3, "commissioned", 1, 1, 1, 0),
        (4, "changed", 1, 2, 0, 0),
        (5, "added", 0, 1, 0, 1),
    ]


def test_retry_after_interrupted_refresh_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    index = RegionIndex(
        regions(
            spark, {f"10{n}": [[box(150 + n, -34, 151 + n, -33)]] for n in (1, 2, 3)}
        ),
        keep=True,
    )
    located_register = LocatedRegister(
        tmp_path / "located", make_aliases_df(spark), index
    )
    summary_table = Table(spark, tmp_path / "summary")
    initial_rows = [
        line(1, "a", 1, **at(151.5, -33.5, operator="Zap", charger_rating="350")),
        line(2, "a", 1, **at(152.5, -33.5)),
        line(3, "b", 1, **at(151.5, -33.5, operator="Amp", charger_rating="7")),
    ]
    refreshes_df = register(
        spark, [line(1, "a", 2, **at(153.5, -33.5)), line(2, "a", 2)]
    )
    located_register.load_register(register(spark, initial_rows))
    update_region_summary(located_register, summary_table)

    def interrupt_publish(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "publish", interrupt_publish)
        located_register.merge_refreshes(refreshes_df)
    assert located_register.read().count() == 3

    for expected_changes in ((-1, 1), (0, 0)):
        located_register.merge_refreshes(refreshes_df)
        summary_df = update_region_summary(located_register, summary_table)
        assert values(
            summary_df,
            "sa4_code",
            "operator_count",
            "max_charger_power_kw",
            "location_change",
            order="sa4_code",
        ) == [
            ("101", 1, 7.0, expected_changes[0]),
            ("103", 0, None, expected_changes[1]),
        ]
