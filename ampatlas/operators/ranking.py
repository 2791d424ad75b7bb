"""Scalable row numbering and ranking that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.session import checkpoint


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by sorting into range partitions and offsetting each by the preceding rows."""
    sorted_df = checkpoint(df).orderBy(*order_by)
    indexed_df = checkpoint(
        with_columns(
            sorted_df,
            _partition="spark_partition_id()",
            _slot="monotonically_increasing_id()",
        )
    )
    partition_stats = indexed_df.groupBy("_partition").agg(
        *aliased_columns(first="min(_slot)", rows="count(*)")
    )
    offsets, preceding_rows = {}, 0
    for partition, first_id, row_count in sorted(partition_stats.collect()):
        offsets[partition] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    offset_literals = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    return with_columns(
        indexed_df, **{output_col: f"_slot + array({offset_literals})[_partition]"}
    ).drop("_partition", "_slot")


def top_n_rows(
    df: DataFrame, sort_exprs: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows in ascending order of the SQL expressions `sort_exprs`, numbered from 1."""
    sort_cols = [f"_key{i}" for i in range(len(sort_exprs))]
    top_rows = (
        with_columns(df, **dict(zip(sort_cols, sort_exprs, strict=True)))
        .orderBy(*sort_cols)
        .limit(n)
    )
    collected = top_rows.selectExpr(
        f"sort_array(collect_list(struct({', '.join([*sort_cols, *df.columns])}))) AS rows"
    )
    return (
        collected.selectExpr("posexplode(rows)")
        .selectExpr(f"pos + 1 AS {output_col}", "col.*")
        .drop(*sort_cols)
    )


def rank_descending(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    row_id: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Rank rows within each group by `value_col` in descending order; ties share a rank.

    Only the distinct values of a group are sorted. For counts that sum to n, there are at most sqrt(2n) of them.
    """
    df = checkpoint(df)
    join_key = f"struct({', '.join([*by, value_col])})"
    rank_window = f"PARTITION BY {', '.join(by)} ORDER BY {value_col} DESC ROWS UNBOUNDED PRECEDING"
    tie_counts = df.groupBy(*by, value_col).agg(*aliased_columns(_tied="count(*)"))
    ranks = tie_counts.selectExpr(
        f"{join_key} AS lookup_key",
        "_tied",
        f"sum(_tied) OVER ({rank_window}) - _tied + 1 AS {output_col}",
    )
    return skew_safe_left_join(df, join_key, ranks, row_id, key_rows="_tied").drop(
        "_tied"
    )
