"""Crosswalk population from its source regions to the current region boundaries.

In this module, `regions` holds mapped boundary features, `correspondence` maps old codes to new ones, and `population`
is one year of `extract_population` output. Mappings whose destination is not in `regions` are ignored.
"""

from functools import reduce

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, literal, aliased_columns
from ampatlas.functions.numbers import to_number
from ampatlas.operators.checks import enforce_checks, stack_checks
from ampatlas.operators.population import IS_VALID_POPULATION

CROSSWALK_CHECKS = (
    "missing_destination",
    "repeated_destination",
    "repeated_source",
    "not_weight_one",
    "not_good",
    "null_geography",
    "repeated_population_key",
    "bad_population",
)

# Reference date and geography description for the published population table.
POPULATION_DAY = "06-30"
POPULATION_GEOGRAPHY = "ASGS 2021 ERP; ABS weight-one correspondence to SA4 2026"


def parse_correspondence(correspondence: DataFrame) -> DataFrame:
    """Parse each mapping's numeric `ratio` and its `is_good` (quality) and `is_mapped` (on both sides) flags."""
    return correspondence.selectExpr(
        "sa4_code_2026 AS sa4_code",
        "sa4_name_2026 AS sa4_name",
        "sa4_code_2021",
        f"{to_number('string(ratio_from_to)')} AS ratio",
        "indiv_to_region_qlty_indicator <=> 'Good' AND overall_quality_indicator <=> 'Good' AS is_good",
        f"{to_number('string(bmos_null_flag)')} <=> 0 AS is_mapped",
    )


def select_region_codes(regions: DataFrame) -> DataFrame:
    """Select the `sa4_code` and `state_code` of each region."""
    return regions.selectExpr("sa4_code26 AS sa4_code", "ste_code26 AS state_code")


def aggregate_population_by_code(population: DataFrame) -> DataFrame:
    """Return each source region's row count, largest valid population (`figure`), and whether valid values agree."""
    valid_population = (
        f"if({IS_VALID_POPULATION}, try_cast(resident_population AS bigint), NULL)"
    )
    return population.groupBy("state_code", "sa4_code_2021").agg(
        *aliased_columns(
            figure_count="count(*)",
            figure=f"max({valid_population})",
            figures_agree=f"min({valid_population}) = max({valid_population})",
        )
    )


def _join_correspondence(
    regions: DataFrame, correspondence: DataFrame, population: DataFrame
) -> DataFrame:
    """Return one row per region and mapping, with its population. `is_good` is null for unmatched regions."""
    joined = select_region_codes(regions).join(
        parse_correspondence(correspondence), "sa4_code", "left"
    )
    return joined.join(
        aggregate_population_by_code(population),
        ["state_code", "sa4_code_2021"],
        "left",
    )


def check_crosswalk(
    regions: DataFrame,
    correspondence: DataFrame,
    population: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Count violations of `CROSSWALK_CHECKS` per state. In strict mode, raise on the first failed check."""
    mapping_violations = (
        _join_correspondence(regions, correspondence, population)
        .groupBy("state_code")
        .agg(
            *aliased_columns(
                missing_destination="count_if(is_good IS NULL)",
                repeated_destination="count(*) - count(DISTINCT sa4_code)",
                repeated_source="count(is_good) - count(DISTINCT if(is_good IS NULL, NULL, struct(sa4_code_2021)))",
                not_weight_one="count(is_good) - count_if(ratio = 1)",
                not_good="count_if(NOT is_good)",
                null_geography="count_if(NOT is_mapped)",
                bad_population="count(is_good) - count(figure)",
            )
        )
    )
    duplicate_counts = (
        aggregate_population_by_code(population)
        .groupBy("state_code")
        .agg(*aliased_columns(repeats="sum(figure_count - 1)"))
    )
    counts = with_columns(
        mapping_violations.join(duplicate_counts, "state_code", "left"),
        repeated_population_key="ifnull(repeats, 0)",
    )
    report = stack_checks(counts, ["state_code"], CROSSWALK_CHECKS)
    if strict:
        enforce_checks(report, CROSSWALK_CHECKS)
    return report


def crosswalk_population(
    regions: DataFrame, correspondence: DataFrame, population: DataFrame
) -> DataFrame:
    """Assign `resident_population` to regions with a valid one-to-one mapping. `status` explains any failure."""
    joined = with_columns(
        _join_correspondence(regions, correspondence, population),
        source_uses="count(is_good) OVER (PARTITION BY state_code, sa4_code_2021)",
    )
    validated = joined.groupBy("sa4_code", "state_code").agg(
        *aliased_columns(
            status="""CASE
                WHEN count(is_good) = 0 THEN 'no_link'
                WHEN count(*) > 1 OR max(source_uses) > 1 THEN 'not_one_to_one'
                WHEN NOT bool_and(ratio <=> 1 AND is_good AND is_mapped) THEN 'bad_link'
                WHEN max(figure) IS NULL OR max(figure_count) > 1 THEN 'bad_population'
                ELSE 'ok' END""",
            sa4_code_2021="max(sa4_code_2021)",
            resident_population="max(figure)",
            sa4_name="max(sa4_name)",
        )
    )
    return with_columns(
        validated,
        sa4_code_2021="if(status = 'ok', sa4_code_2021, NULL)",
        resident_population="if(status = 'ok', resident_population, NULL)",
    )


def build_population_dimension(crosswalked: DataFrame, year: int) -> DataFrame:
    """Build the published population dimension from crosswalked populations."""
    return crosswalked.selectExpr(
        "sa4_code",
        "sa4_name",
        "resident_population",
        f"{int(year)}L AS population_year",
        f"'{int(year)}-{POPULATION_DAY}' AS population_reference_date",
        f"{literal(POPULATION_GEOGRAPHY)} AS population_geography",
    )


def find_key_mismatches(
    regions: DataFrame,
    correspondence: DataFrame,
    crosswalked: DataFrame,
    assigned: DataFrame,
    state: str,
) -> DataFrame:
    """Find region codes that are missing or duplicated in the tables joined to compute coverage rates."""
    sources = [
        regions.selectExpr(
            "sa4_code26 AS sa4_code",
            "1 AS boundary",
            f"ste_code26 = {literal(state)} AS in_study",
        ),
        correspondence.selectExpr("sa4_code_2026 AS sa4_code", "1 AS link"),
        crosswalked.filter("status = 'ok'").selectExpr("sa4_code", "1 AS population"),
        assigned.selectExpr("sa4_code", "1 AS location"),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    counts = unioned.groupBy("sa4_code").agg(
        *aliased_columns(
            **{
                f"{name}_rows": f"count({name})"
                for name in ("boundary", "link", "population", "location")
            }
        ),
        *aliased_columns(in_study="ifnull(bool_or(in_study), false)"),
    )
    is_valid = "boundary_rows = 1 AND link_rows = 1 AND population_rows = 1 AND (location_rows > 0 OR NOT in_study)"
    return counts.filter(f"sa4_code IS NOT NULL AND NOT ({is_valid})").drop("in_study")
