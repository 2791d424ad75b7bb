"""Impute the power of records whose rating is missing or unparseable.

The estimate is the median of the most specific group with enough training records. Operators install few charger
models, so an operator's median is usually the exact rating. The median also minimises absolute error.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import aliased_columns
from ampatlas.models.features import apply_model, encode_records, training_rows
from ampatlas.models.medians import quantile_from_counts

_KIND = "coalesce(charger_type, if(is_upcoming, 'upcoming', 'unknown'))"

# Grouping features, most specific first. None of them depends on the rating.
FEATURES = {
    "operator": f"{_KIND}, operator_standardised",
    "plugs": f"{_KIND}, floor(log2(number_of_plugs))",
    "kind": _KIND,
    "overall": "NULL",
}

# A single record is informative for an operator, but plug count is a weak predictor and needs larger groups.
MIN_PLUG_GROUP = 30

# Log-scale power bins, each about 1% wide.
_BINS_PER_DOUBLING = 64


def encode(cleaned: DataFrame) -> DataFrame:
    """Encode the features and the label `known_power_kw`, excluding records with compound ratings."""
    non_compound = cleaned.filter("NOT charger_rating_is_complex")
    return encode_records(non_compound, FEATURES, "charger_power_kw", "known_power_kw")


def train(encoded: DataFrame) -> DataFrame:
    """Fit the model by computing `median_kw` and `support` for each `feature` and `category`."""
    counts = (
        training_rows(encoded, FEATURES, "known_power_kw")
        .groupBy(
            "feature",
            "category",
            *aliased_columns(bin=f"floor({_BINS_PER_DOUBLING} * log2(known_power_kw))"),
        )
        .agg(*aliased_columns(value="min(known_power_kw)", count="count(*)"))
    )
    medians = quantile_from_counts(counts, ["feature", "category"])
    return medians.filter(
        f"feature != 'plugs' OR support >= {MIN_PLUG_GROUP}"
    ).withColumnRenamed("value", "median_kw")


def score(encoded: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each record's `estimated_power_kw`, with the overall training median as `baseline_kw`."""
    return apply_model(encoded, FEATURES, model, "median_kw").selectExpr(
        "record_id",
        "known_power_kw",
        "held_out",
        f"coalesce({', '.join(f'{name}_value' for name in FEATURES)}) AS estimated_power_kw",
        "overall_value AS baseline_kw",
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the holdout mean absolute error of the model and of the training-median baseline."""
    return scored.filter("held_out").agg(
        *aliased_columns(
            held_out_records="count(*)",
            model_error="avg(abs(estimated_power_kw - known_power_kw))",
            baseline_error="avg(abs(baseline_kw - known_power_kw))",
        )
    )
