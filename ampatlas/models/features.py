"""Shared model utilities: categorical feature encoding and the train/holdout split.

A model is a table with one row per `category`, which is the hash of a feature's name and value.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ampatlas.operators.joins import skew_safe_left_join

HELD_OUT_PERCENT = 20


def encode_records(
    cleaned: DataFrame, features: Mapping[str, str], label: str, label_name: str
) -> DataFrame:
    """Return each record's ID, label, `held_out` flag and hashed category for each feature.

    The holdout split of labelled records is deterministic and independent of label values and partitioning.
    """
    return cleaned.selectExpr(
        "record_id",
        f"{label} AS {label_name}",
        f"{label} IS NOT NULL AND pmod(xxhash64('held out', record_id), 100) < {HELD_OUT_PERCENT} AS held_out",
        *(f"xxhash64('{name}', {value}) AS {name}" for name, value in features.items()),
    )


def training_rows(
    encoded: DataFrame, features: Iterable[str], label_name: str
) -> DataFrame:
    """Unpivot the training set into one (label, `feature`, `category`) row per record and feature."""
    training = encoded.filter(f"{label_name} IS NOT NULL AND NOT held_out")
    return training.unpivot(label_name, list(features), "feature", "category")


def apply_model(
    encoded: DataFrame, features: Iterable[str], model: DataFrame, value_expr: str
) -> DataFrame:
    """Add `<feature>_value`: the model's `value_expr` for the record's category, or null for unseen categories."""
    for name in features:
        lookup = model.filter(f"feature = '{name}'").selectExpr(
            "category AS lookup_key", f"{value_expr} AS {name}_value"
        )
        encoded = skew_safe_left_join(encoded, name, lookup)
    return encoded
