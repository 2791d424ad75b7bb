"""Naive Bayes classifier that suggests AC or DC for records with a missing charger type.

The model is a table of weights derived from integer counts, so it trains in a single scan and, unlike a model
fitted by summing gradients, is deterministic regardless of partitioning.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.models.features import apply_model, encode_records, training_rows
from ampatlas.session import checkpoint

# Null is a valid category for every feature. No feature uses the type text or its derived status (label leakage).
FEATURES = {
    "prior": "NULL",
    "rating": """
        rint(4 * log2(ifnull(charger_power_kw, charger_power_max_kw))),
        charger_rating_is_complex,
        if(charger_rating_needs_review, charger_rating, NULL)""",
    "operator": "operator_standardised",
    "plugs": "floor(log2(number_of_plugs))",
    "position": "if(coordinate_invalid, NULL, struct(floor(latitude), floor(longitude)))",
}

# Pseudocount added to every category, split by the class prior, to shrink the weights of rare categories.
_PRIOR_RECORDS = 2


def encode(cleaned: DataFrame) -> DataFrame:
    """Encode each record's features, with `known_type` as the label."""
    return encode_records(cleaned, FEATURES, "charger_type", "known_type")


def train(encoded: DataFrame) -> DataFrame:
    """Fit the model, returning the `weight` that each `feature` and `category` adds to the log-odds of DC."""
    counts = checkpoint(
        training_rows(encoded, FEATURES, "known_type")
        .groupBy("feature", "category")
        .agg(
            *aliased_columns(
                dc="count_if(known_type = 'DC')", ac="count_if(known_type = 'AC')"
            )
        )
    )
    dc_prior = (
        counts.filter("feature = 'prior'")
        .selectExpr("(sum(dc) + 1) / (sum(dc + ac) + 2)")
        .scalar()
    )
    smoothed_odds = (
        f"(dc + {_PRIOR_RECORDS} * overall) / (ac + {_PRIOR_RECORDS} * (1 - overall))"
    )
    weight = (
        f"ln({smoothed_odds}) - if(feature = 'prior', 0, ln(overall / (1 - overall)))"
    )
    return with_columns(counts, overall=dc_prior).selectExpr(
        "feature", "category", "dc", "ac", f"{weight} AS weight"
    )


def score(encoded: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each record's `dc_probability` and `suggested_type`. Unseen categories contribute zero weight."""
    log_odds = " + ".join(f"ifnull({name}_value, 0)" for name in FEATURES)
    return apply_model(encoded, FEATURES, model, "weight").selectExpr(
        "record_id",
        "known_type",
        "held_out",
        f"1 / (1 + exp(-({log_odds}))) AS dc_probability",
        "if(dc_probability >= 0.5, 'DC', 'AC') AS suggested_type",
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the held-out error rates of the model and of a baseline predicting the training majority class."""
    dc_is_majority = "count_if(NOT held_out AND known_type = 'DC') > count_if(NOT held_out AND known_type = 'AC')"
    baseline_error_count = f"if({dc_is_majority}, count_if(held_out AND known_type = 'AC'), count_if(held_out AND known_type = 'DC'))"
    return scored.agg(
        *aliased_columns(
            held_out_records="count_if(held_out)",
            model_error="try_divide(count_if(held_out AND suggested_type != known_type), count_if(held_out))",
            baseline_error=f"try_divide({baseline_error_count}, count_if(held_out))",
        )
    )
