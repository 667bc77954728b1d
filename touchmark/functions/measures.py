"""Helpers for sums, null defaults and ratios.

Monetary values are aggregated as decimals and cast to double only in the final result, so totals do not
depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_default(value: Column | str, default: str | int | bool) -> Column:
    """Replace nulls with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if the group has no non-null values."""
    return or_default(F.sum(value), 0)


def sum_if(condition: Column, name: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(F.when(condition, F.col(name)))


def sums(*columns: str, **aliases: str) -> list[Column]:
    """Build one sum per column, aliased to the column name or keyword. An all-null group sums to null."""
    return [
        F.sum(source).alias(name)
        for name, source in [*zip(columns, columns), *aliases.items()]
    ]


def sums_or_zero(*columns: str, **aliases: str) -> list[Column]:
    """Like :func:`sums`, but an all-null group sums to 0."""
    return [
        sum_or_zero(source).alias(name)
        for name, source in [*zip(columns, columns), *aliases.items()]
    ]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))
