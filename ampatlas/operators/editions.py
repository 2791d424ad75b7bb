"""Select the latest edition of each register dataset and detect changes between editions.

Every download is a full snapshot of its dataset, so the latest edition replaces all others. Editions are ordered by
publication date (nulls first), then by retrieval time. On a tie, a refresh takes precedence over the register.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.session import checkpoint

REGISTER = "register"
REFRESH = "refresh"

EDITION = f"struct(published_at, retrieved_at, origin = '{REFRESH}' AS is_refresh)"

# Attributes compared for change detection. Changes to names, addresses and line numbers are not site changes.
SITE_ATTRIBUTES = (
    "operator_standardised",
    "number_of_plugs",
    "charger_type",
    "is_upcoming",
    "charger_rating_raw",
)
SITE_KEY = ("dataset_id", "latitude", "longitude")


def with_origin(df: DataFrame, origin: str) -> DataFrame:
    """Prepend an `origin` column (`REGISTER` or `REFRESH`) to raw rows."""
    return df.selectExpr(f"'{origin}' AS origin", "*")


def _get_latest_editions(df: DataFrame) -> DataFrame:
    """Return the `latest` edition and the number of `editions` for each dataset (`lookup_key`)."""
    editions = df.select(
        "dataset_id", "published_at", "retrieved_at", "origin"
    ).distinct()
    return editions.groupBy(*aliased_columns(lookup_key="dataset_id")).agg(
        *aliased_columns(latest=f"max({EDITION})", editions="count(*)")
    )


def _filter_to_latest_edition(df: DataFrame, latest_editions: DataFrame) -> DataFrame:
    """Keep only rows from the `latest` edition of each dataset in `latest_editions`."""
    joined = skew_safe_left_join(
        df, "dataset_id", latest_editions.select("lookup_key", "latest")
    )
    return joined.filter(f"{EDITION} = latest").selectExpr(*df.columns)


def get_replacement_rows(
    stored: DataFrame, incoming: DataFrame, editions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the replacement rows for the datasets a merge must rewrite, as two DataFrames.

    The first holds incoming rows from editions newer than any stored one. The second holds the latest stored rows
    of datasets that have multiple stored editions and no newer incoming one. `editions` must have at least one row
    per stored edition; `stored` is scanned only if some dataset has multiple stored editions.
    """
    stored_editions = checkpoint(_get_latest_editions(editions))
    newer_editions = (
        _get_latest_editions(incoming)
        .join(
            stored_editions.selectExpr("lookup_key", "latest AS known"),
            "lookup_key",
            "left",
        )
        .filter("ifnull(latest > known, true)")
    )
    multi_edition = stored_editions.filter("editions > 1")
    retained_rows = (
        stored.limit(0)
        if multi_edition.isEmpty()
        else _filter_to_latest_edition(
            stored, multi_edition.join(newer_editions, "lookup_key", "left_anti")
        )
    )
    return _filter_to_latest_edition(incoming, newer_editions), retained_rows


def get_changed_datasets(register: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Return the rows of datasets changed by a merge, flagged `is_old` (pre-merge) and `is_new` (post-merge)."""
    unioned = with_origin(register, REGISTER).unionByName(
        with_origin(refreshes.distinct(), REFRESH)
    )
    changed = _get_latest_editions(unioned).filter("editions > 1 OR latest.is_refresh")
    joined = skew_safe_left_join(unioned, "dataset_id", changed).filter("editions > 0")
    return with_columns(
        joined, is_old=f"origin = '{REGISTER}'", is_new=f"{EDITION} <=> latest"
    ).filter("is_old OR is_new")


def diff_sites(cleaned: DataFrame) -> DataFrame:
    """Return one row per site whose `is_old` and `is_new` records differ, with its `change_kind`."""
    attribute_counts = (
        cleaned.filter("NOT coordinate_invalid")
        .groupBy(*SITE_KEY, *SITE_ATTRIBUTES)
        .agg(*aliased_columns(before="count_if(is_old)", after="count_if(is_new)"))
    )
    sites = attribute_counts.groupBy(*SITE_KEY).agg(
        *aliased_columns(
            differs="bool_or(before != after)",
            gained_existing="sum(if(NOT is_upcoming, after - before, 0)) > 0",
            old_records="sum(before)",
            new_records="sum(after)",
            old_upcoming="sum(if(is_upcoming, before, 0))",
            new_upcoming="sum(if(is_upcoming, after, 0))",
        )
    )
    return sites.filter("differs").selectExpr(
        *SITE_KEY,
        """CASE
            WHEN old_records = 0 THEN 'added'
            WHEN new_records = 0 THEN 'removed'
            WHEN new_upcoming < old_upcoming AND gained_existing THEN 'commissioned'
            ELSE 'changed' END AS change_kind""",
        "old_records",
        "new_records",
        "old_upcoming",
        "new_upcoming",
    )
