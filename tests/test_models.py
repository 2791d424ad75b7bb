"""Tests for model accuracy on held-out data, reproducibility and label leakage. Place names are fictional."""

import json
import random
import statistics

import pytest

from ampatlas.models import charger_type, places, power
from ampatlas.operators import cleaning
from ampatlas.plans.training import EVALUATION_FILE, train_and_score
from ampatlas.queries import advice, views
from ampatlas.sources.published import Table
from tests.builders import make_aliases_df, at, register, values


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def test_suggested_types_halve_majority_class_baseline_error(spark, sample):
    rows = advice.suggest_charger_type(spark, sample).collect()
    held_out = [row for row in rows if row.held_out]
    majority_class = statistics.mode(
        row.known_type for row in rows if row.known_type and not row.held_out
    )
    assert len(rows) == views.register(spark, sample).count()
    assert all(0 <= row.dc_probability <= 1 for row in rows)
    assert (
        0.15 <= len(held_out) / sum(row.known_type is not None for row in rows) <= 0.25
    )
    errors = sum(row.suggested_type != row.known_type for row in held_out)
    assert 2 * errors <= sum(row.known_type != majority_class for row in held_out)


def test_estimated_power_beats_median_baseline(spark, sample):
    rows = advice.estimate_missing_power(spark, sample).collect()
    held_out = [row for row in rows if row.held_out]
    train_labels = [
        row.known_power_kw
        for row in rows
        if row.known_power_kw is not None and not row.held_out
    ]
    low = min(train_labels)
    median = statistics.median(train_labels)
    high = max(train_labels)
    assert all(low <= row.estimated_power_kw <= high for row in rows)
    error = sum(abs(row.estimated_power_kw - row.known_power_kw) for row in held_out)
    assert error <= 0.8 * sum(abs(median - row.known_power_kw) for row in held_out)


@pytest.mark.parametrize(
    ("method", "label", "other_value", "output"),
    [
        (charger_type, "charger_type", "'DC'", "dc_probability"),
        (power, "charger_power_kw", "999D", "estimated_power_kw"),
    ],
)
def test_saved_model_is_independent_of_held_out_labels_and_partitioning(
    spark, sample, tmp_path, method, label, other_value, output
):
    cleaned_df = views.register_with_standard_operators(spark, sample)
    model_table = Table(spark, tmp_path)
    original_predictions = values(
        train_and_score(method, cleaned_df, model_table), output
    )
    evaluation = json.loads((tmp_path / "v000001" / EVALUATION_FILE).read_text())
    assert evaluation["model_error"] < evaluation["baseline_error"]

    flagged_df = cleaned_df.join(
        method.encode(cleaned_df).select("record_id", "held_out"), "record_id"
    )
    relabelled_df = flagged_df.selectExpr(
        f"* EXCEPT ({label})", f"if(held_out, {other_value}, {label}) AS {label}"
    )
    assert (
        values(
            train_and_score(method, relabelled_df.repartition(5), model_table), output
        )
        == original_predictions
    )

    unseen_df = cleaning.clean_rows(
        register(spark, [{}, at(1, 1, operator="Never seen", number_of_plugs="9999")])
    )
    encoded_df = method.encode(
        cleaning.standardise_operators(unseen_df, make_aliases_df(spark))
    )
    assert None not in values(method.score(encoded_df, model_table.read()), output)


def test_distinguishes_misplaced_records_from_address_conflicts(spark, either_join):
    rng = random.Random(9)

    def make_record(town_index, x, y, postcode=None):
        name = ("Zorwira", "Port Kelm", "St. Ode's")[town_index]
        address = f"1 High St, {name} VLD {postcode or 2000 + town_index}, Australia"
        return at(
            x,
            y,
            station_address=address,
            lganame=rng.choice([f"{name} Shire", f"{name} Shire".upper()]),
        )

    valid_records = [
        make_record(n % 3, 145 + 2 * (n % 3) + rng.gauss(0, 0.02), rng.gauss(-33, 0.02))
        for n in range(60)
    ]
    invalid_by_verdict = {
        ("misplaced", None): [
            make_record(0, 149, -33),
            *[make_record(1, 150, -30)] * 100,
        ],
        ("misplaced", "latitude_sign"): [make_record(0, 145, 33)],
        ("no_coordinates", "swapped_axes"): [make_record(1, -33, 147)],
        ("no_coordinates", None): [{"pcode": "2000"}],
        ("address_conflict", None): [make_record(0, 145, -33, postcode=2002)],
        ("unknown_place", None): [at(140, -30, station_address="Elsewhere, 2999")],
    }
    cleaned_df = cleaning.clean_rows(
        register(
            spark,
            valid_records
            + [row for rows in invalid_by_verdict.values() for row in rows],
        )
    )
    places_df = places.extract_places(
        cleaned_df.selectExpr(
            "*", "if(latitude BETWEEN -40 AND -20, '101', NULL) AS sa4_code"
        )
    )
    flagged_df = places.flag_misplaced(places_df, places.fit_places(places_df))
    expected = [("consistent", None)] * 60 + [
        verdict for verdict, rows in invalid_by_verdict.items() for _ in rows
    ]
    assert values(flagged_df, "verdict", "likely_slip") == expected
    assert values(flagged_df, "locality")[:3] == ["zorwira", "port kelm", "st. ode's"]
