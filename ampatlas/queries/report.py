"""Queries for the metrics, charts and tables in the coverage report."""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators import measures
from ampatlas.operators.cleaning import clean_text_fields
from ampatlas.operators.findings import (
    compute_headline_metrics,
    format_headline_sentences,
)
from ampatlas.operators.summaries import PLUG_MEASURES
from ampatlas.queries import views
from ampatlas.session import checkpoint
from ampatlas.settings import DEFAULT_STUDY

# Default filter selections for the report.
FEATURED_OPERATORS = ("Vorregrid",)
STATION_SELECTION = measures.Selection(
    parents=[DEFAULT_STUDY.rest], types=["DC", "Unknown"]
)


def overview_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 11 core measures for every combination of parent area, type and status filters."""
    return measures.overview_grid(
        checkpoint(views.counts_by_region_and_operator(spark, data_dir))
    )


def population_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute locations per capita for every combination of geography, type and featured operator."""
    return measures.resident_grid(
        views.counts_by_region_and_operator(spark, data_dir),
        views.population(spark, data_dir),
        DEFAULT_STUDY.state,
        FEATURED_OPERATORS,
    )


def coverage_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 21 headline metrics directly from the input tables, without publishing any output."""
    return compute_headline_metrics(
        views.stored_counts(spark, data_dir),
        views.population(spark, data_dir),
        DEFAULT_STUDY,
    )


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three headline sentences, which are independent of the report filters."""
    return format_headline_sentences(
        views.stored_counts(spark, data_dir),
        views.population(spark, data_dir),
        DEFAULT_STUDY,
    )


def top_operators_in_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 operators by location count, including ties, for every filter selection."""
    return measures.leading_operators(
        views.counts_by_region_and_operator(spark, data_dir)
    )


def rank_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions, parent areas, operators and types for the bar charts."""
    counts = checkpoint(
        views.counts_by_region_and_operator(spark, data_dir).drop(*PLUG_MEASURES)
    )
    return measures.chart_rankings(counts, views.population(spark, data_dir))


def location_details(
    spark: SparkSession,
    data_dir: str,
    selection: measures.Selection = STATION_SELECTION,
) -> DataFrame:
    """Return the station table for a filter selection, in display order."""
    return measures.station_table(
        clean_text_fields(views.enriched(spark, data_dir)), selection
    )
