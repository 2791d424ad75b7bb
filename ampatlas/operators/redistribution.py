"""Apportion population across split or merged regions as integer counts that preserve the total."""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.operators.crosswalk import (
    aggregate_population_by_code,
    select_region_codes,
    parse_correspondence,
)

# Published ratios have seven decimal places, so a source region's ratios may not sum to exactly one.
RATIO_TOLERANCE = 1e-5

_SOURCE_REGION_WINDOW = "PARTITION BY sa4_code_2021"


def _compute_allocation_weights(
    regions: DataFrame, correspondence: DataFrame
) -> DataFrame:
    """Compute the `share` of each source region allocated to each target region, with an `is_sound` validity flag.

    Mappings are deduplicated. Those with missing or invalid ratios split the remaining share equally. Ratios are
    normalised to sum to one unless they fall short by `RATIO_TOLERANCE` or more.
    """
    ratios = (
        parse_correspondence(correspondence)
        .filter("sa4_code_2021 IS NOT NULL")
        .groupBy("sa4_code_2021", "sa4_code")
        .agg(
            *aliased_columns(
                ratio="max(if(ratio BETWEEN 0 AND 1, ratio, NULL))",
                is_sound="bool_and(is_good AND is_mapped)",
            )
        )
    )
    ratios_with_totals = with_columns(
        ratios,
        stated=f"ifnull(sum(ratio) OVER ({_SOURCE_REGION_WINDOW}), 0)",
        unreadable=f"count_if(ratio IS NULL) OVER ({_SOURCE_REGION_WINDOW})",
    )
    denominator = f"if(stated > 1 OR unreadable = 0 AND stated > 1 - {RATIO_TOLERANCE}, stated, 1)"
    weights = ratios_with_totals.selectExpr(
        "sa4_code_2021",
        "sa4_code",
        f"ifnull(ratio / {denominator}, try_divide(1 - stated, unreadable)) AS share",
        f"is_sound AND unreadable = 0 AND abs(stated - 1) <= {RATIO_TOLERANCE} AS is_sound",
    )
    return weights.filter("share > 0").join(select_region_codes(regions), "sa4_code")


def _build_population_flows(weights: DataFrame, population: DataFrame) -> DataFrame:
    """Join weights to the source population (`figure`), adding a flow with a null `sa4_code` for the unallocated share."""
    consistent_population_expr = (
        "if(count(*) = 1 AND bool_and(figures_agree), max(figure), NULL)"
    )
    source_population = (
        aggregate_population_by_code(population)
        .groupBy("sa4_code_2021")
        .agg(
            *aliased_columns(
                state_code="min(state_code)", figure=consistent_population_expr
            )
        )
    )
    allocated_shares = weights.groupBy("sa4_code_2021").agg(
        *aliased_columns(carried="sum(share)")
    )
    unallocated_flows = (
        source_population.filter("figure IS NOT NULL")
        .join(allocated_shares, "sa4_code_2021", "left")
        .selectExpr(
            *source_population.columns, "greatest(1 - ifnull(carried, 0), 0) AS share"
        )
    )
    allocated_flows = weights.join(
        source_population.drop("state_code"), "sa4_code_2021", "left"
    )
    return allocated_flows.unionByName(unallocated_flows, allowMissingColumns=True)


def _round_by_largest_remainder(flows: DataFrame) -> DataFrame:
    """Add `people` by rounding each flow down, then distributing the shortfall to those with the largest remainders."""
    shortfall = f"figure - sum(floor(figure * share)) OVER ({_SOURCE_REGION_WINDOW})"
    remainder_rank = f"row_number() OVER ({_SOURCE_REGION_WINDOW} ORDER BY (figure * share) % 1 DESC, sa4_code NULLS LAST)"
    return with_columns(
        flows, people=f"floor(figure * share) + int({remainder_rank} <= {shortfall})"
    )


def redistribute_population(
    regions: DataFrame, correspondence: DataFrame, population: DataFrame
) -> DataFrame:
    """Return one row per target region, plus one with a null `sa4_code` for each state with unallocated population.

    * `method` is 'one_to_one', 'merged', 'apportioned', 'unallocated', 'no_link' or 'missing_figure'.
    * `resident_population` is null for the last two, since a partial count would overstate coverage rates.
    * `carried_population` includes partial counts, so it sums exactly to the valid source population.
    * `needs_review` flags results that are incomplete or depend on an unreliable mapping.
    """
    flows = _round_by_largest_remainder(
        _build_population_flows(
            _compute_allocation_weights(regions, correspondence), population
        )
    )
    return (
        flows.filter("sa4_code IS NOT NULL OR people > 0")
        .unionByName(select_region_codes(regions), allowMissingColumns=True)
        .groupBy("sa4_code", "state_code")
        .agg(
            *aliased_columns(
                method="""CASE
                    WHEN sa4_code IS NULL THEN 'unallocated'
                    WHEN count(share) = 0 THEN 'no_link'
                    WHEN count(figure) < count(share) THEN 'missing_figure'
                    WHEN min(share) < 1 THEN 'apportioned'
                    WHEN count(share) > 1 THEN 'merged'
                    ELSE 'one_to_one' END""",
                source_regions="count(share)",
                carried_population="ifnull(sum(people), 0)",
                resident_population="if(count(figure) = count(share), sum(people), NULL)",
                needs_review="bool_and(is_sound) IS NOT true OR count(figure) < count(share)",
            )
        )
    )
