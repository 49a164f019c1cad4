"""Helpers for quoting column names and parsing numeric columns.

The ``*_sql`` helpers return SQL strings. Projections that repeat an expression for every feature use
them with ``selectExpr``, which costs one JVM call per column instead of one per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Matches a decimal number with optional sign, exponent and surrounding spaces. Spark's cast is more
# permissive: it also accepts 'NaN', 'Infinity', '1d' and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def double_sql(value: float) -> str:
    """Format a number as a SQL double without losing precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text_sql(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal string array column."""
    return F.expr(f"CAST(array({', '.join(map(text_sql, values))}) AS ARRAY<STRING>)")


def _finite_or_null_sql(expr: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"


def finite_sql(name: str) -> str:
    return _finite_or_null_sql(f"CAST({quoted(name)} AS DOUBLE)")


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return F.expr(finite_sql(name))


def fill_non_finite(name: str, fill_value: float | None) -> Column:
    """Apply ``finite_or_null``, then replace nulls with ``fill_value`` unless it is None."""
    return (
        finite_or_null(name)
        if fill_value is None
        else F.expr(f"nvl({finite_sql(name)}, {double_sql(fill_value)})")
    )


def to_number_sql(name: str) -> str:
    string_expr = f"CAST({quoted(name)} AS STRING)"
    return f"IF({string_expr} RLIKE r'{_DECIMAL_PATTERN}', {_finite_or_null_sql(f'try_cast({string_expr} AS DOUBLE)')}, NULL)"


def to_number(name: str) -> Column:
    """Parse a string column as a double, returning null for anything but a finite decimal number."""
    return F.expr(to_number_sql(name))


def binary_label_sql(name: str) -> str:
    return f"CASE try_cast({quoted(name)} AS DOUBLE) WHEN 0 THEN 0 WHEN 1 THEN 1 END"


def binary_label(name: str) -> Column:
    """Cast a target column to integer 0 or 1, returning null for missing or other values."""
    return F.expr(binary_label_sql(name))


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, using each keyword as the alias."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
