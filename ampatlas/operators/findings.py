"""Headline metrics for existing locations, aggregated from the location counts.

Every overall rate is a ratio of sums, never a mean of regional rates. A zero or null denominator yields null.
Several functions scan `location_counts` more than once, so pass a stored or checkpointed DataFrame.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, literal, aliased_columns
from ampatlas.functions.numbers import array_sum, format_fixed
from ampatlas.operators.ranking import top_n_rows
from ampatlas.operators.summaries import (
    IS_EXISTING,
    IS_EXISTING_DC,
    count_locations_where,
    per_10000,
)
from ampatlas.settings import StudyConfig

TOP_OPERATOR_COUNT = 3

# Order by location count descending, then by operator name with nulls last.
_OPERATOR_RANK_ORDER = (
    "-existing_locations",
    "operator_standardised IS NULL",
    "operator_standardised",
)


def _count_by_operator(location_counts: DataFrame, *by: str) -> DataFrame:
    return (
        location_counts.filter(IS_EXISTING)
        .groupBy(*by, "operator_standardised")
        .agg(*aliased_columns(existing_locations="sum(locations)"))
    )


def _count_by_region(location_counts: DataFrame, *by: str) -> DataFrame:
    return location_counts.groupBy("sa4_code", *by).agg(
        *aliased_columns(
            existing_locations=count_locations_where(IS_EXISTING),
            dc_locations=count_locations_where(IS_EXISTING_DC),
        )
    )


def top_operators(
    location_counts: DataFrame, count: int = TOP_OPERATOR_COUNT
) -> DataFrame:
    """Return the top operators by existing locations, with their shares. Null operators are ranked as one group."""
    top_ranked = top_n_rows(
        _count_by_operator(location_counts),
        _OPERATOR_RANK_ORDER,
        count,
        "operator_rank",
    )
    collected = with_columns(
        top_ranked.selectExpr("sort_array(collect_list(struct(*))) AS leaders"),
        total=location_counts.selectExpr(count_locations_where(IS_EXISTING)).scalar(),
    )
    return collected.selectExpr("*", "inline(leaders)").selectExpr(
        *top_ranked.columns,
        "existing_locations / total AS share",
        f"{array_sum('slice(leaders.existing_locations, 1, operator_rank)')} / total AS cumulative_share",
    )


def compute_operator_concentration(location_counts: DataFrame) -> DataFrame:
    """Compute the leading operator and the top-three operator share for each region with existing locations."""
    counts = _count_by_operator(location_counts, "sa4_code")
    # Spark applies the rank limit in each task before the shuffle, which avoids a full sort of any region.
    ranked = with_columns(
        counts,
        place=f"row_number() OVER (PARTITION BY sa4_code ORDER BY {', '.join(_OPERATOR_RANK_ORDER)})",
    )
    top_ranked = ranked.filter(f"place <= {TOP_OPERATOR_COUNT}").withColumnRenamed(
        "existing_locations", "held"
    )
    return (
        top_ranked.unionByName(
            counts.select("sa4_code", "existing_locations"), allowMissingColumns=True
        )
        .groupBy("sa4_code")
        .agg(
            *aliased_columns(
                existing_locations="sum(existing_locations)",
                leading_operator="max(if(place = 1, operator_standardised, NULL))",
                leading_locations="max(held)",
                top_three_locations="sum(held)",
                top_three_share="sum(held) / sum(existing_locations)",
            )
        )
    )


def compute_dc_index(location_counts: DataFrame, population: DataFrame) -> DataFrame:
    """Compute DC share and rate relative to the state for each region in `population`, even those with no locations."""
    counts = population.join(
        _count_by_region(location_counts), "sa4_code", "left"
    ).fillna(0, ["existing_locations", "dc_locations"])
    state_existing, state_dc, state_population = (
        f"sum({name}) OVER (PARTITION BY state_code)"
        for name in ("existing_locations", "dc_locations", "resident_population")
    )
    rates = with_columns(
        counts,
        dc_share="try_divide(dc_locations, existing_locations)",
        dc_per_10000=per_10000("dc_locations"),
    )
    return rates.selectExpr(
        "sa4_code",
        "existing_locations",
        "dc_locations",
        "resident_population",
        "dc_share",
        "dc_per_10000",
        f"try_divide(dc_share, try_divide({state_dc}, {state_existing})) AS relative_dc_share",
        f"try_divide(dc_per_10000, {per_10000(state_dc, state_population)}) AS relative_dc_per_capita",
    )


def _join_region_population(
    location_counts: DataFrame, population: DataFrame, include_empty: bool = False
) -> DataFrame:
    region_population = population.select("sa4_code", "resident_population")
    return _count_by_region(location_counts, "gcc_name").join(
        region_population, "sa4_code", "full" if include_empty else "left"
    )


def _aggregate_headline_metrics(
    regions: DataFrame, operator_counts: DataFrame, study: StudyConfig
) -> DataFrame:
    """Aggregate the headline metrics, including `top_three_names` from `operator_counts`."""
    top_ranked = top_n_rows(
        operator_counts, _OPERATOR_RANK_ORDER, TOP_OPERATOR_COUNT, "place"
    ).withColumnRenamed("existing_locations", "held")
    area_filters = {
        "focus": f"sa4_code = {literal(study.focus_region)}",
        "capital": f"gcc_name = {literal(study.capital)}",
        "rest": f"gcc_name = {literal(study.rest)}",
    }
    area_aggs = [
        f"ifnull(sum(if({condition}, {column}, 0)), 0) AS {area}_{suffix}"
        for area, condition in area_filters.items()
        for suffix, column in (
            ("locations", "existing_locations"),
            ("dc", "dc_locations"),
        )
    ]
    totals = regions.unionByName(top_ranked, allowMissingColumns=True).selectExpr(
        "ifnull(sum(existing_locations), 0) AS existing_locations",
        "ifnull(sum(dc_locations), 0) AS dc_locations",
        *area_aggs,
        "sum(resident_population) AS state_population",
        f"sum(if({area_filters['focus']}, resident_population, NULL)) AS focus_population",
        "ifnull(sum(held), 0) AS held",
        "sort_array(collect_list(if(place > 0, struct(place, operator_standardised), NULL))) AS leaders",
    )
    return totals.selectExpr(
        "* EXCEPT (held, leaders)",
        "try_divide(focus_dc, focus_locations) AS focus_dc_share",
        "try_divide(dc_locations, existing_locations) AS state_dc_share",
        "try_divide(focus_dc_share, state_dc_share) AS focus_relative_dc_share",
        "try_divide(capital_dc, capital_locations) AS capital_dc_share",
        "try_divide(rest_dc, rest_locations) AS rest_dc_share",
        "100 * (capital_dc_share - rest_dc_share) AS dc_gap_percentage_points",
        f"{per_10000('focus_dc', 'focus_population')} AS focus_dc_per_10000_residents",
        f"{per_10000('dc_locations', 'state_population')} AS state_dc_per_10000_residents",
        "try_divide(focus_dc_per_10000_residents, state_dc_per_10000_residents) AS focus_relative_dc_per_capita",
        "held AS top_three_locations",
        "try_divide(held, existing_locations) AS top_three_share",
        "leaders.operator_standardised AS top_three_names",
    )


def compute_headline_metrics(
    location_counts: DataFrame,
    population: DataFrame,
    study: StudyConfig,
    include_empty_regions: bool = False,
) -> DataFrame:
    """Return one row of 21 metrics. By default, the state population excludes regions with no locations."""
    regions = _join_region_population(
        location_counts, population, include_empty_regions
    )
    return _aggregate_headline_metrics(
        regions, _count_by_operator(location_counts), study
    ).drop("top_three_names")


def format_headline_sentences(
    location_counts: DataFrame, population: DataFrame, study: StudyConfig
) -> DataFrame:
    """Format the report's three headlines. Each is null if any of its metrics is. Null operators are not ranked."""
    named_operators = _count_by_operator(location_counts).filter(
        "operator_standardised IS NOT NULL"
    )
    metrics = _aggregate_headline_metrics(
        _join_region_population(location_counts, population), named_operators, study
    )

    def format_percent(ratio: str) -> str:
        return format_fixed(f"100 * {ratio}", 1)

    sentences = aliased_columns(
        focus_region=f"""concat(
            {format_fixed("focus_dc_per_10000_residents", 2)}, ' DC / 10k residents; ',
            {format_percent("focus_relative_dc_per_capita")}, '% of state rate')""",
        share_gap=f"""concat(
            'DC share: capital ', {format_percent("capital_dc_share")}, '% vs rest ', {format_percent("rest_dc_share")}, '%; ',
            {format_fixed("dc_gap_percentage_points", 1)}, ' pp gap')""",
        top_operators=f"""concat(
            if(size(top_three_names) > 0, array_join(top_three_names, ', '), NULL), ': ',
            {format_percent("top_three_share")}, '% of existing locations')""",
    )
    return metrics.select(*sentences).unpivot([], None, "finding", "headline")
