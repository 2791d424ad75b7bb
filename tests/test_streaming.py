"""Test restarting each streaming job after a simulated failure between the output write and the checkpoint commit."""

import pytest

from ampatlas.operators.regions import RegionIndex
from ampatlas.streaming import jobs
from ampatlas.streaming.arrivals import read_file_stream
from tests.builders import (
    make_aliases_df,
    at,
    box,
    timestamp_for_day,
    make_df,
    regions,
    register,
    values,
)


@pytest.fixture
def run_twice(spark, tmp_path):
    def run_with_restart(job, first_batch, second_batch):
        landing_dir = str(tmp_path / "landing")
        job_dir = tmp_path / "job"
        register(spark, first_batch).coalesce(1).write.parquet(landing_dir)
        job(read_file_stream(spark, landing_dir, 1), job_dir)
        for commit_file in (job_dir / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        register(spark, second_batch).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
        return job(read_file_stream(spark, landing_dir, 1), job_dir)

    return run_with_restart


@pytest.fixture(scope="module")
def index(spark):
    return RegionIndex(
        regions(
            spark,
            {"101": [[box(150, -34, 151, -33)]], "102": [[box(152, -34, 153, -33)]]},
        ),
        keep=True,
    )


def test_records_are_stored_or_quarantined_exactly_once(spark, run_twice, index):
    stored_df = run_twice(
        lambda stream_df, job_dir: jobs.enrich_locations(
            stream_df, make_aliases_df(spark, {"Zap Motors": "Zap"}), index, job_dir
        ),
        [at(150.5, -33.5, operator="Zap Motors"), at(0, 0)],
        [at(150.5, -33.5, operator="Zap Motors", record_id=3), {"record_id": 4}],
    )
    assert values(
        stored_df, "outcome", "operator_standardised", "gcc_code", "reject_reason"
    ) == [
        ("placed", "Zap", "1G", None),
        ("quarantined", None, None, "too_far"),
        ("placed", "Zap", "1G", None),
        ("quarantined", None, None, "invalid_coordinates"),
    ]


def test_region_totals_count_each_record_once(spark, run_twice, index):
    population_df = make_df(
        spark, [("101", 20_000)], "sa4_code string, resident_population long"
    )
    coverage_df = run_twice(
        lambda stream_df, job_dir: jobs.track_region_coverage(
            stream_df, index, population_df, job_dir
        ),
        [
            at(150.5, -33.5, charger_type="DC"),
            at(152.5, -33.5, charger_type="AC"),
            at(0, 0),
        ],
        [
            at(150.5, -33.5, charger_type="AC"),
            at(150.5, -33.5, charger_type="Upcoming"),
        ],
    )
    columns = (
        "charging_location_count",
        "locations_per_10000_residents",
        "dc_locations_per_10000_residents",
    )
    assert values(coverage_df, *columns, order="sa4_code") == [
        (3, 1.0, 0.5),
        (1, None, None),
    ]


def test_late_and_undated_records_are_grouped_by_published_day(run_twice):
    daily_quality_df = run_twice(
        jobs.track_daily_quality,
        [
            {
                "published_at": timestamp_for_day(0.99),
                "retrieved_at": timestamp_for_day(1.99),
            },
            {"published_at": timestamp_for_day(100)},
            {},
        ],
        [
            at(
                150,
                -33,
                published_at=timestamp_for_day(0),
                retrieved_at=timestamp_for_day(200),
            ),
            {},
        ],
    )
    assert values(
        daily_quality_df,
        "published_day",
        "record_count",
        "late_count",
        "invalid_coordinate_count",
        order="published_day",
    ) == [
        (None, 2, 0, 2),
        (timestamp_for_day(0).date(), 2, 1, 1),
        (timestamp_for_day(100).date(), 1, 0, 1),
    ]


def test_edition_records_are_deduplicated_across_batches(run_twice):
    current_rows = [
        {
            "record_id": record_id,
            "published_at": timestamp_for_day(5),
            "charger_type": "DC",
        }
        for record_id in (1, 2, 3)
    ]
    stale_rows = [
        {
            "record_id": 4,
            "published_at": timestamp_for_day(4),
            "retrieved_at": timestamp_for_day(9),
        },
        {"record_id": 5, "retrieved_at": timestamp_for_day(9)},
    ]
    datasets_df = run_twice(
        jobs.track_current_editions,
        [*current_rows[:2], {"record_id": 6, "dataset_id": "d2"}],
        current_rows[1:] + stale_rows,
    )
    assert values(
        datasets_df, "record_count", "dc_count", "edition_count", order="dataset_id"
    ) == [(3, 3, 3), (1, 0, 1)]


def test_streaming_job_preserves_session_config(spark, run_twice):
    conf_before = spark.conf.getAll
    run_twice(jobs.track_daily_quality, [{}], [{}])
    assert spark.conf.getAll == conf_before


def test_duplicates_are_detected_across_restarts(run_twice):
    duplicates_df = run_twice(
        jobs.watch_duplicates,
        [at(150, -33, record_id=7), at(151, -33, record_id=8), {"record_id": 9}],
        [
            at(150, -33, retrieved_at=timestamp_for_day(300)),
            at(151, -33, operator="Zap"),
            {},
        ],
    )
    assert values(
        duplicates_df, "longitude", "record_count", "first_record_id", order="longitude"
    ) == [(150.0, 2, 1)]
