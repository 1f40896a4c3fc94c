"""Arithmetic helpers that handle nulls, infinities and division by zero."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the denominator of ratio features. Saved scalers and models depend on its exact value.
EPSILON = 1e-9


def named_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of column names to SQL expressions."""
    return [F.expr(f"{expr} AS {name}") for name, expr in expressions.items()]


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return null_to_zero(F.try_divide(numerator, denominator))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
