"""Data profiling for arbitrary tables. Each profile covers all its columns in one scan unless noted otherwise."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct
from pyspark.sql.types import IntegralType

from ampatlas.functions.expressions import (
    Expression,
    constant_rows,
    with_columns,
    double,
    literal,
    aliased_columns,
    quoted,
)
from ampatlas.operators.quantiles import quantile_aggregates
from ampatlas.operators.summaries import explode_geo_levels
from ampatlas.session import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2**15 registers give distinct counts with a standard error of 0.6%.
_SKETCH_BITS = 15

_HISTOGRAM_SCHEMA = (
    "bin_no int, lower_edge double, upper_edge double, record_count bigint"
)


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Expression]],
) -> DataFrame:
    """Compute `build_metrics(column)` for all columns in a single aggregation and return one row per column."""
    metric_structs = [
        struct(*aliased_columns(column_name=literal(column), **build_metrics(column)))
        for column in columns
    ]
    return df.agg(array(*metric_structs).alias("rows")).selectExpr("inline(rows)")


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    value_structs = ", ".join(
        f"struct({literal(column)}, string({quoted(column)}))" for column in columns
    )
    unpivoted = df.selectExpr(
        f"inline(array({value_structs})) AS (column_name, raw_value)"
    )
    return unpivoted.groupBy("column_name", "raw_value").agg(
        *aliased_columns(record_count="count(*)")
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and percentage for each column."""

    def build_metrics(column: str) -> dict[str, str]:
        null_count = f"(count(*) - count({quoted(column)}))"
        return {
            "missing_count": null_count,
            "missing_percent": f"try_divide(1e2 * {null_count}, count(*))",
        }

    return _aggregate_per_column(df, columns, build_metrics)


def missingness_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each ordered pair of columns, count the rows where the first is non-null and the second is null.

    Rows are pre-aggregated by null pattern, so only the few distinct patterns are exploded into column pairs.
    """
    null_mask = f"array({', '.join(f'{quoted(column)} IS NULL' for column in columns)})"
    pattern_counts = df.groupBy(*aliased_columns(nulls=null_mask)).agg(
        *aliased_columns(rows="count(*)")
    )
    zero_count_row = constant_rows(
        df.sparkSession, f"array_repeat(true, {len(columns)})", "0L"
    )
    null_flags = f"map_from_arrays(array({', '.join(map(literal, columns))}), nulls)"
    counts = (
        pattern_counts.union(zero_count_row)
        .selectExpr(
            "rows",
            f"explode({null_flags}) AS (present_column, first)",
            f"explode({null_flags}) AS (missing_column, second)",
        )
        .filter("present_column != missing_column")
        .groupBy("present_column", "missing_column")
        .agg(
            *aliased_columns(
                present_count="sum(if(first, 0, rows))",
                record_count="sum(if(NOT first AND second, rows, 0))",
            )
        )
    )
    return with_columns(counts, share="try_divide(record_count, present_count)")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's full frequency table, with values cast to strings and null counted as a value."""
    return with_columns(
        _count_values(df, columns),
        share=col("record_count") / df.selectExpr("count(*)").scalar(),
    )


def cardinality_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact non-null and distinct counts for each column."""

    def build_metrics(column: str) -> dict[str, str]:
        column_filter = f"column_name = {literal(column)}"
        return {
            "total_count": f"ifnull(sum(if({column_filter}, record_count, 0)), 0)",
            "non_null_count": f"ifnull(sum(if({column_filter} AND raw_value IS NOT NULL, record_count, 0)), 0)",
            "distinct_count": f"count_if({column_filter} AND raw_value IS NOT NULL)",
            "distinct_with_null": f"count_if({column_filter})",
        }

    return _aggregate_per_column(_count_values(df, columns), columns, build_metrics)


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles. Bracketing the quartiles takes extra scans."""
    quartiles = quantile_aggregates(df, columns, list(QUARTILES.values()))

    def build_metrics(column: str) -> dict[str, Expression]:
        value = f"double({quoted(column)})"
        return {
            "value_count": f"count({value})",
            "mean_value": f"avg({value})",
            "std_dev": f"stddev_samp({value})",
            "min_value": f"min({value})",
            **{
                name: quartiles[column, fraction]
                for name, fraction in QUARTILES.items()
            },
            "max_value": f"max({value})",
        }

    return _aggregate_per_column(df, columns, build_metrics)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate each column's percentiles. Each estimate is an observed value with rank error within `relative_error`."""
    fractions = ", ".join(double(percentile / 100) for percentile in percentiles)

    def build_metrics(column: str) -> dict[str, str]:
        estimates = f"percentile_approx(double({quoted(column)}), array({fractions}), {round(2 / relative_error)})"
        return {"value_count": f"count({quoted(column)})", "estimates": estimates}

    return (
        _aggregate_per_column(df, columns, build_metrics)
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, percent)",
        )
        .selectExpr(
            "column_name", "percent", "value_count", "estimates[place] AS estimate"
        )
    )


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Count values in equal-width bins from the column's min to max. A value on an inner edge goes to the higher bin."""
    frequencies = checkpoint(
        df.groupBy(*aliased_columns(value=quoted(column))).count()
    ).filter("value IS NOT NULL")
    low, high = frequencies.selectExpr("min(value)", "max(value)").first()
    if low is None:
        return df.sparkSession.createDataFrame([], _HISTOGRAM_SCHEMA)
    if low == high:
        bin_index, low, high = str(bins // 2), low - 0.5, high + 0.5
    elif isinstance(df.schema[column].dataType, IntegralType):
        # Integers often fall exactly on a bin edge, so bin them using exact arithmetic.
        bin_index = f"(cast(value AS decimal(20)) - {low}) * {bins} DIV {high - low}"
    else:
        bin_index = f"floor((value - {double(low)}) * {bins} / {double(high - low)})"

    def bin_edge_expr(edge_index: str) -> str:
        return f"{double(low)} + {double(high - low)} * ({edge_index}) / {bins}"

    binned = frequencies.selectExpr(
        f"int(least({bin_index} + 1, {bins})) AS bin_no", "count"
    )
    counts = (
        binned.union(
            constant_rows(df.sparkSession, f"explode(sequence(1, {bins}))", "0L")
        )
        .groupBy("bin_no")
        .agg(*aliased_columns(record_count="sum(count)"))
    )
    return counts.select(
        "bin_no",
        *aliased_columns(
            lower_edge=bin_edge_expr("bin_no - 1"), upper_edge=bin_edge_expr("bin_no")
        ),
        "record_count",
    )


def density_grid(locations: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """Count records, distinct positions and DC records in each non-empty cell of a regular grid."""
    cell_keys = aliased_columns(
        cell_x=f"int(floor(longitude * {cells_per_degree}))",
        cell_y=f"int(floor(latitude * {cells_per_degree}))",
    )
    return (
        locations.filter("NOT coordinate_invalid")
        .groupBy(*cell_keys)
        .agg(
            *aliased_columns(
                location_count="count(*)",
                position_count="count(DISTINCT latitude, longitude)",
                dc_count="count_if(charger_type = 'DC')",
            )
        )
    )


def approximate_cardinality(enriched: DataFrame, state: str) -> DataFrame:
    """Estimate distinct operators, positions and addresses by geography by rolling up regional HLL sketches."""
    # Hashing first lets the sketch count coordinate pairs, as well as empty strings, which it would otherwise skip.
    hash_exprs = {
        "approx_operators": "nvl2(operator_standardised, xxhash64(operator_standardised), NULL)",
        "approx_positions": "xxhash64(latitude, longitude)",
        "approx_addresses": "nvl2(station_address, xxhash64(station_address), NULL)",
    }
    region_sketches = enriched.groupBy("sa4_code", "gcc_code").agg(
        *aliased_columns(
            locations="count(*)",
            **{
                name: f"hll_sketch_agg({expr}, {_SKETCH_BITS})"
                for name, expr in hash_exprs.items()
            },
        )
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in hash_exprs
    }
    return (
        region_sketches.selectExpr("*", explode_geo_levels(state))
        .groupBy("geo_level", "geo_code")
        .agg(*aliased_columns(location_count="sum(locations)", **estimates))
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    counts = [
        table.selectExpr(f"{literal(name)} AS table_name", "count(*) AS row_count")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def key_profile(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each table's row count, distinct key count, duplicate key count and maximum rows per key."""

    def profile_table(name: str) -> DataFrame:
        return (
            tables[name]
            .groupBy(*keys[name])
            .count()
            .selectExpr(
                f"{literal(name)} AS table_name",
                "ifnull(sum(count), 0) AS row_count",
                "count(*) AS key_count",
                "count_if(count > 1) AS repeated_keys",
                "ifnull(max(count), 0) AS largest_group",
            )
        )

    return reduce(DataFrame.union, map(profile_table, tables))
