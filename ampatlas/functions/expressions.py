"""Helpers for building and aliasing expressions. An expression is a Column or a SQL string."""

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a SQL string to a Column. A Column is returned unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a SQL double literal. Spark would parse a bare `0.5` as a decimal."""
    return f"double('{float(value)!r}')"


def literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def let_binding(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def aliased_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword name, for use in `select`, `groupBy` and `agg`."""
    return [
        (
            expr(f"{expression} AS {quoted(name)}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def constant_rows(spark: SparkSession, *expressions: str) -> DataFrame:
    """Create a DataFrame of constants. Union it with an aggregation's input to retain groups that have no rows."""
    return spark.range(1, numPartitions=1).selectExpr(*expressions)


def with_columns(df: DataFrame, /, **expressions: Expression) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns(
        {name: as_column(expression) for name, expression in expressions.items()}
    )


def with_layered_columns(
    df: DataFrame, *steps: Sequence[Mapping[str, Expression]]
) -> DataFrame:
    """Add the first layer of columns from every step, then the second, and so on. Layers can reference earlier ones.

    Applying steps sequentially creates a long chain of projections, which Spark fuses into a method too large for the
    JVM to optimise. Merging them by layer limits the number of projections to the layer count of the deepest step.
    """
    for layers in zip_longest(*steps, fillvalue={}):
        df = with_columns(
            df,
            **{
                name: expression
                for layer in layers
                for name, expression in layer.items()
            },
        )
    return df


def with_columns_no_pushdown(df: DataFrame, /, **expressions: Expression) -> DataFrame:
    """Like `with_columns`, but block predicate pushdown for expensive expressions used in later filters or joins.

    Pushing a filter below a projection inlines the projected expression at every reference. Passing the values
    through a single-row generator prevents that, while filters on other columns are still pushed down to the scan.
    """
    other_columns = [quoted(name) for name in df.columns if name not in expressions]
    struct_fields = ", ".join(map(quoted, expressions))
    return with_columns(df, **expressions).selectExpr(
        *other_columns, f"inline(array(struct({struct_fields})))"
    )
