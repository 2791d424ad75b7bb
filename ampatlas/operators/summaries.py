"""Build the Gold summaries.

Located records are pre-aggregated by region, operator, type and status into `location_stats`, whose measures can
be re-aggregated. Every summary, finding and report measure is a roll-up of that table, so the records are scanned
only once, and a skewed operator or region is reduced to a few rows before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ampatlas.functions.expressions import with_columns, literal, aliased_columns
from ampatlas.operators.regions import MATCH_FALLBACK
from ampatlas.schemas import REGION_FIELDS

UNKNOWN_TYPE = "Unknown"
DISPLAY_TYPE = f"ifnull(charger_type, '{UNKNOWN_TYPE}')"

# A record of unknown status is neither existing nor upcoming.
IS_EXISTING = "NOT is_upcoming"
IS_EXISTING_DC = f"{IS_EXISTING} AND charger_type = 'DC'"

POPULATION_FIELDS = (
    "resident_population",
    "population_year",
    "population_reference_date",
    "population_geography",
)

COVERAGE_COLUMNS = (
    "sa4_code",
    "sa4_name",
    "gcc_name",
    "resident_population",
    "population_year",
    "existing_charging_location_count",
    "existing_dc_location_count",
    "locations_per_10000_residents",
    "dc_locations_per_10000_residents",
)

# Columns of `location_stats`. Dropping them before it is stored avoids reading and parsing their source columns.
PLUG_MEASURES = ("plugs", "with_plugs")
POWER_MEASURES = ("power_kw", "with_power", "top_power_kw")

MEAN_POWER = "try_divide(sum(power_kw), sum(with_power))"


def plug_total(condition: str = "true") -> str:
    """Return SQL that sums plugs over the aggregated rows matching `condition`. 64-bit overflow fails a named check."""
    total = f"try_sum(if({condition}, plugs, NULL))"
    is_counted = f"({condition}) AND with_plugs > 0"
    overflows = f"bool_or({is_counted} AND plugs IS NULL) OR bool_or({is_counted}) AND {total} IS NULL"
    error_message = literal(
        "check 'plug_total' failed: a total of plugs does not fit 64 bits"
    )
    return f"if({overflows}, raise_error({error_message}), {total})"


_METRICS = {
    "charging_location_count": "sum(locations)",
    "total_plug_count": plug_total(),
    "avg_plugs_per_location": f"round(try_divide({plug_total()}, sum(with_plugs)), 2)",
    "avg_charger_power_kw": f"round({MEAN_POWER}, 2)",
    "max_charger_power_kw": "max(top_power_kw)",
    "operator_count": "count(DISTINCT operator_standardised)",
    "sa4_count": "count(DISTINCT sa4_code)",
    "sa4_coverage_count": "count(DISTINCT sa4_code)",
    "gcc_coverage_count": "count(DISTINCT gcc_code)",
    "locations_per_1000_sqkm": "round(try_divide(1e3 * sum(locations), sa4_area_sqkm), 2)",
    "fallback_location_count": "sum(fallbacks)",
}
_SIZE_METRICS = (
    "charging_location_count",
    "total_plug_count",
    "avg_plugs_per_location",
)
_POWER_METRICS = ("avg_charger_power_kw", "max_charger_power_kw")


def _metric_columns(*names: str) -> list[Column]:
    return aliased_columns(**{name: _METRICS[name] for name in names})


def count_locations_where(condition: str) -> str:
    """Return SQL that sums the location counts of the aggregated rows matching `condition`."""
    return f"ifnull(sum(if({condition}, locations, 0)), 0)"


def per_10000(count: str, population: str = "resident_population") -> str:
    """Return SQL for a count per 10,000 residents; null if the population is zero or null."""
    return f"try_divide(1e4 * {count}, {population})"


def explode_geo_levels(state: str) -> str:
    """Return SQL that expands a region's row into region, parent area and state rows (`geo_level`, `geo_code`)."""
    return f"stack(3, 'region', sa4_code, 'parent', gcc_code, 'state', {literal(state)}) AS (geo_level, geo_code)"


def aggregate_locations(
    located: DataFrame,
    group_cols: Sequence[str] = (*REGION_FIELDS, "operator_standardised"),
) -> DataFrame:
    """Aggregate located records by `group_cols` (region and operator by default), charger type and status."""
    return located.groupBy(*group_cols, "charger_type", "is_upcoming").agg(
        *aliased_columns(
            locations="count(*)",
            fallbacks=f"count_if(sa4_match_method = '{MATCH_FALLBACK}')",
            plugs="try_sum(number_of_plugs)",
            with_plugs="count(number_of_plugs)",
            power_kw="sum(charger_power_kw)",
            with_power="count(charger_power_kw)",
            top_power_kw="max(charger_power_kw)",
        )
    )


def roll_up(
    location_stats: DataFrame, group_cols: Sequence[str], *metrics: str
) -> DataFrame:
    """Compute the named metrics by `group_cols`. `location_stats` needs only the measures those metrics use."""
    return location_stats.groupBy(*group_cols).agg(*_metric_columns(*metrics))


def summarise_regions(location_stats: DataFrame) -> DataFrame:
    """Return one row per region that has locations, including upcoming ones."""
    return location_stats.groupBy(*REGION_FIELDS).agg(
        *_metric_columns(
            *_SIZE_METRICS,
            "operator_count",
            *_POWER_METRICS,
            "locations_per_1000_sqkm",
            "fallback_location_count",
        )
    )


def summarise_parent_areas(location_stats: DataFrame) -> DataFrame:
    """Return one row per parent area. An operator present in several of its regions is counted once."""
    return location_stats.groupBy("gcc_code", "gcc_name").agg(
        *_metric_columns(
            *_SIZE_METRICS,
            "operator_count",
            *_POWER_METRICS,
            "sa4_count",
            "fallback_location_count",
        )
    )


def summarise_operators(location_stats: DataFrame) -> DataFrame:
    """Return one row per operator, with its geographic coverage. Records with a null operator are excluded."""
    return (
        location_stats.filter("operator_standardised IS NOT NULL")
        .groupBy(*aliased_columns(operator_name="operator_standardised"))
        .agg(
            *_metric_columns(
                *_SIZE_METRICS,
                "sa4_coverage_count",
                "gcc_coverage_count",
                *_POWER_METRICS,
            )
        )
    )


def summarise_charger_types(location_stats: DataFrame) -> DataFrame:
    """Return one row per charger type: AC, DC and 'Unknown', which includes upcoming records."""
    return location_stats.groupBy(*aliased_columns(charger_type=DISPLAY_TYPE)).agg(
        *_metric_columns(*_SIZE_METRICS, *_POWER_METRICS, "sa4_coverage_count")
    )


def count_existing(location_stats: DataFrame, *group_cols: str) -> DataFrame:
    """Count existing and existing DC locations by region. Both are zero if all locations are upcoming."""
    return location_stats.groupBy("sa4_code", *group_cols).agg(
        *aliased_columns(
            existing_charging_location_count=count_locations_where(IS_EXISTING),
            existing_dc_location_count=count_locations_where(IS_EXISTING_DC),
        )
    )


def with_coverage_rates(counts: DataFrame, population: DataFrame) -> DataFrame:
    """Join population to the output of `count_existing`, and add both counts per 10,000 residents."""
    return with_columns(
        counts.join(population, "sa4_code", "left"),
        locations_per_10000_residents=per_10000("existing_charging_location_count"),
        dc_locations_per_10000_residents=per_10000("existing_dc_location_count"),
    )


def per_capita_coverage(
    location_stats: DataFrame, population: DataFrame, year: int
) -> DataFrame:
    """Return the `COVERAGE_COLUMNS` for each region that has locations."""
    counts = count_existing(location_stats, "sa4_name", "gcc_name")
    rates = with_coverage_rates(
        counts, population.select("sa4_code", "resident_population")
    )
    return with_columns(rates, population_year=f"{int(year)}L").selectExpr(
        *COVERAGE_COLUMNS
    )


def summarise_regions_with_population(
    location_stats: DataFrame, population: DataFrame
) -> DataFrame:
    """Return the region summary joined with population fields, existing location counts and per-capita rates."""
    rates = with_coverage_rates(
        count_existing(location_stats),
        population.select("sa4_code", *POPULATION_FIELDS),
    )
    return summarise_regions(location_stats).join(
        rates.select("sa4_code", *POPULATION_FIELDS, *COVERAGE_COLUMNS[-4:]), "sa4_code"
    )
