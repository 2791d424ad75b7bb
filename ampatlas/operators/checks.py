"""Data quality checks. Spark counts the violations; `enforce_checks` raises `CheckFailed` on the first failed check."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from ampatlas.functions.expressions import Expression, as_column

logger = logging.getLogger(__name__)


class CheckFailed(ValueError):
    """Raised when a data quality check finds violations. `check` holds the check's name."""

    def __init__(self, check: str, detail: str):
        super().__init__(f"check '{check}' failed: {detail}")
        self.check = check


def require_columns(frame: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise `CheckFailed` listing any of `columns` that are missing from `frame`."""
    present = set(frame.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise CheckFailed("missing_columns", f"{table_name} lacks {', '.join(missing)}")


def require_equal(check: str, actual: object, expected: object) -> None:
    """Raise `CheckFailed` if `actual` differs from `expected`."""
    if actual != expected:
        raise CheckFailed(check, f"found {actual}, expected {expected}")


def require_no_violations(violations: Mapping[str, int | None]) -> None:
    """Raise `CheckFailed` for the first check, in mapping order, that has violations."""
    for check, count in violations.items():
        if count:
            raise CheckFailed(check, f"{count} violation(s)")


def stack_checks(
    counts: DataFrame, by: Sequence[str], checks: Sequence[str]
) -> DataFrame:
    """Unpivot the check columns into a report with one (check_name, violations) row per group and check."""
    return counts.unpivot(list(by), list(checks), "check_name", "violations")


def enforce_checks(report: DataFrame, checks: Sequence[str]) -> None:
    """Raise `CheckFailed` for the first of `checks` that has violations in a (check_name, violations) report."""
    totals = report.groupBy().pivot("check_name", list(checks)).sum("violations")
    require_no_violations(totals.first().asDict())


def count_rules(
    frame: DataFrame,
    rules: Mapping[str, Expression],
    name_column: str,
    count_column: str,
) -> DataFrame:
    """Return one row per rule with its matching row count, evaluating all rules in a single scan."""
    totals = frame.agg(
        *(count_if(as_column(rule)).alias(label) for label, rule in rules.items())
    )
    return totals.unpivot([], list(rules), name_column, count_column)


def repeated_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`."""
    return (
        frame.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def require_unique(frame: DataFrame, keys: Sequence[str], check: str) -> None:
    """Raise `CheckFailed` if there are duplicate keys."""
    require_no_violations({check: repeated_keys(frame, keys).count()})


def log_skipped_counts(
    skipped: DataFrame, reason_column: str, entity_name: str
) -> None:
    """Log a warning with the skipped row count for each reason. `reason_column` must have low cardinality."""
    for reason, count in sorted(skipped.groupBy(reason_column).count().collect()):
        logger.warning("Passed over %d %s: %s", count, entity_name, reason)
