"""Helpers for building Spark SQL expressions.

Expressions are built as strings because the feature table has thousands of terms: a string needs one JVM call per
column, whereas ``Column`` objects need several calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def double(value: float) -> str:
    """Format a double literal; without the suffix Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def flag(condition: str) -> str:
    """Return an indicator expression: 1 if the condition is true, 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Return the ratio of two prices, null unless both are positive."""
    return (
        f"IF({numerator} > 0 AND {denominator} > 0, {numerator} / {denominator}, NULL)"
    )


def over(partition_keys: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    clauses = {"PARTITION BY": ", ".join(partition_keys), "ORDER BY": order_by}
    return f"OVER ({' '.join(f'{keyword} {terms}' for keyword, terms in clauses.items() if terms)} {frame})"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names with backticks for use in SQL strings."""
    return [f"`{name}`" for name in names]


def double_array(names: Iterable[str]) -> str:
    """Combine the named columns into an array of doubles."""
    return f"array({', '.join(f'double({name})' for name in quote_identifiers(names))})"


def text_array(strings: Iterable[str]) -> Column:
    """Build a constant array column from single-line strings."""
    return split(lit("\n".join(strings)), "\n")


def named(
    columns: Mapping[str, str] | None = None, /, **extra_columns: str
) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`")
        for name, expr in {**(columns or {}), **extra_columns}.items()
    ]


def derive(
    df: DataFrame, columns: Mapping[str, str] | None = None, /, **extra_columns: str
) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in {**(columns or {}), **extra_columns}.items()
        }
    )


def derive_once(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add or replace an expensive column that downstream filters reference.

    With a plain projection, predicate pushdown would inline the expression into each filter. Those filters cannot be
    pushed through a generator, so wrapping the expression in one evaluates it once per row.
    """
    return derive(df, {name: f"explode(array({expr}))"})
