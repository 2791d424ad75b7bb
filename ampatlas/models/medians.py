"""Per-group quantiles computed from value counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, double, aliased_columns


def quantile_from_counts(
    counts: DataFrame, by: Sequence[str], fraction: float = 0.5
) -> DataFrame:
    """Return each group's total count (`support`) and quantile (`value`) from (`value`, `count`) rows.

    The quantile is the smallest value whose cumulative count reaches `fraction` of the total.
    Callers bin their values first, which bounds the rows per group regardless of the record count.
    """
    partition_clause = f"PARTITION BY {', '.join(by)}"
    cumulative = with_columns(
        counts,
        reached=f"sum(count) OVER ({partition_clause} ORDER BY value)",
        total=f"sum(count) OVER ({partition_clause})",
    )
    return cumulative.groupBy(*by).agg(
        *aliased_columns(
            support="sum(count)",
            value=f"min(if(reached >= {double(fraction)} * total, value, NULL))",
        )
    )
