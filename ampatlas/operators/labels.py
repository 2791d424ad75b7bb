"""Find operator labels that likely refer to the same organisation. Operates on distinct labels, not on records."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.operators.components import connected_components
from ampatlas.operators.duplicates import LIST_SEPARATOR
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.session import checkpoint


def _fold_case(labels: pa.Array) -> pa.Array:
    return pa.array([label.casefold() for label in labels.to_pylist()], pa.string())


def count_labels(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null `label` with its `record_count` and `case_key` (full Unicode case folding)."""
    counts = (
        df.groupBy(*aliased_columns(label=column))
        .agg(*aliased_columns(record_count="count(*)"))
        .filter("label IS NOT NULL")
    )
    return with_columns(counts, case_key=arrow_udf(_fold_case, "string")("label"))


def find_case_variants(df: DataFrame, column: str) -> DataFrame:
    """Find labels that differ only in case, returning each group's variants and total record count."""
    return (
        count_labels(df, column)
        .groupBy("case_key")
        .agg(
            *aliased_columns(
                variants=f"array_join(sort_array(collect_list(label)), '{LIST_SEPARATOR}')",
                variant_count="count(*)",
                record_count="sum(record_count)",
            )
        )
        .filter("variant_count > 1")
    )


def _build_prefix_links(labels: DataFrame) -> DataFrame:
    """Link each case-folded label to labels that are its whole-word prefixes, by join rather than pairwise comparison."""
    keys = labels.select("case_key").distinct()
    prefix_lengths = keys.filter("contains(case_key, ' ')").selectExpr(
        "case_key", "explode(sequence(1, regexp_count(case_key, ' '))) AS words"
    )
    prefixes = prefix_lengths.selectExpr(
        "case_key AS a", "substring_index(case_key, ' ', words) AS b"
    )
    joined = skew_safe_left_join(
        prefixes,
        "b",
        keys.selectExpr("case_key AS lookup_key", "true AS is_label"),
        ["a"],
    )
    return joined.filter("is_label").drop("is_label")


def _build_alias_links(labels: DataFrame, aliases: DataFrame) -> DataFrame:
    """Link the case-folded forms of each alias and its standard name when both occur in `labels`."""
    alias_labels = labels.selectExpr("label AS operator_alias", "case_key AS a")
    standard_labels = labels.selectExpr("label AS standard_name", "case_key AS b")
    return (
        aliases.join(alias_labels, "operator_alias")
        .join(standard_labels, "standard_name")
        .select("a", "b")
    )


def suggest_alias_groups(
    df: DataFrame, aliases: DataFrame, column: str = "operator"
) -> DataFrame:
    """Cluster labels connected by case, word prefix or known alias, and suggest each group's most frequent label."""
    labels = checkpoint(count_labels(df, column).filter("label != ''"))
    components = connected_components(
        _build_prefix_links(labels).unionByName(_build_alias_links(labels, aliases))
    )
    members = with_columns(
        labels.join(
            components.withColumnRenamed("node", "case_key"), "case_key", "left"
        ),
        component="ifnull(component, case_key)",
    )
    groups = members.groupBy(*aliased_columns(lookup_key="component")).agg(
        *aliased_columns(
            suggested_name="min(struct(-record_count, label)).label",
            group_labels="count(*)",
            group_records="sum(record_count)",
        )
    )
    return skew_safe_left_join(
        members, "component", groups, ["label"], key_rows="group_labels"
    ).select("label", "record_count", "suggested_name", "group_labels", "group_records")
