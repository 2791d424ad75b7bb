"""Impute missing values and flag likely errors using models trained on the register."""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.models import charger_type, places, power
from ampatlas.operators import cleaning
from ampatlas.plans.training import train_and_score
from ampatlas.queries import views
from ampatlas.session import checkpoint, new_scratch_path
from ampatlas.sources.published import Table


def suggest_charger_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict AC or DC for every record, using a model trained on records with a known type."""
    model = Table(spark, new_scratch_path(spark, "charger-type-model"))
    return train_and_score(
        charger_type, views.register_with_standard_operators(spark, data_dir), model
    )


def estimate_missing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate power for every record without a compound rating, so that power comparisons can be tested for bias."""
    model = Table(spark, new_scratch_path(spark, "power-model"))
    return train_and_score(
        power, views.register_with_standard_operators(spark, data_dir), model
    ).drop("baseline_kw")


def flag_misplaced_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose coordinates are inconsistent with their postcode, locality and council."""
    cleaned = cleaning.parse_postcodes(
        cleaning.clean_text_fields(views.register_with_regions(spark, data_dir))
    )
    records = checkpoint(places.extract_places(cleaned))
    return places.flag_misplaced(records, checkpoint(places.fit_places(records)))
