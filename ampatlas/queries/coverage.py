"""Charging coverage metrics by region, population and operator."""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators import findings, summaries
from ampatlas.queries import views
from ampatlas.settings import DEFAULT_STUDY


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise locations, plugs, operators, power and density by region."""
    return summaries.summarise_regions(
        views.counts_by_region_and_operator(spark, data_dir)
    )


def parent_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise locations, plugs, operators, power and regions by parent area."""
    return summaries.summarise_parent_areas(
        views.counts_by_region_and_operator(spark, data_dir)
    )


def operator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise locations, plugs, power and geographic coverage by operator."""
    return summaries.summarise_operators(
        views.counts_by_region_and_operator(spark, data_dir)
    )


def charger_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise locations, plugs, power and geographic coverage by charger type (AC, DC or unknown)."""
    return summaries.summarise_charger_types(
        views.counts_by_region_and_operator(spark, data_dir)
    )


def per_capita_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute existing locations and existing DC locations per 10,000 residents for each region."""
    return summaries.per_capita_coverage(
        views.counts_by_region(spark, data_dir),
        views.population(spark, data_dir),
        DEFAULT_STUDY.year,
    )


def region_dc_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's DC share and DC coverage relative to the state's, including regions with no locations."""
    return findings.compute_dc_index(
        views.counts_by_region(spark, data_dir), views.population(spark, data_dir)
    )


def top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three operators by existing location count, with their share."""
    return findings.top_operators(views.stored_counts(spark, data_dir))


def operator_concentration_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's market concentration among its three largest operators."""
    return findings.compute_operator_concentration(views.stored_counts(spark, data_dir))
