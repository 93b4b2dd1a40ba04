"""Aggregate expressions for deterministic sums and means, and for rates that count or ignore null flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    greatest,
    lit,
    rint,
    try_divide,
    when,
)

from termwatch.functions.columns import ColumnOrName, as_column

_MILLION = 10**6
# Scale factor for the remainder beyond six decimal places.
_FIXED_POINT_SCALE = 1e18
_MAX_EXACT_INTEGER = float(2**53)


def row_count() -> Column:
    return count(lit(1))


def sum_or_zero(value: ColumnOrName) -> Column:
    return coalesce(F.sum(value), lit(0))


def exact_sum(value: ColumnOrName) -> Column:
    """Sum decimal measurements such as 12.3 or 0.875 deterministically, regardless of row order.

    The result is the double nearest to the decimal sum, provided a double can represent its integer part exactly.
    """
    return _fixed_point_sum_divided_by(as_column(value), lit(1.0))


def exact_mean(value: ColumnOrName) -> Column:
    """Return the mean of the non-null values, dividing their exact sum before rounding to a double."""
    return _fixed_point_sum_divided_by(
        as_column(value), greatest(count(value), lit(1.0))
    )


def _fixed_point_sum_divided_by(value: Column, divisor: Column) -> Column:
    """Sum units, millionths and the remainder separately as whole numbers, then divide by `divisor`.

    This gives fixed-point precision at the speed of double arithmetic.
    """
    units = rint(value)
    millionths = rint(value * _MILLION)
    has_fraction = F.abs(value) < _MAX_EXACT_INTEGER
    units_sum = F.sum(units)
    fraction_sum = F.sum(
        when(has_fraction, millionths - units * _MILLION).otherwise(0).cast("long")
    )
    remainder_sum = F.sum(
        when(
            has_fraction, rint((value - millionths / _MILLION) * _FIXED_POINT_SCALE)
        ).otherwise(0)
    )
    total_millionths = units_sum * _MILLION + fraction_sum
    leftover_millionths = fraction_sum % _MILLION
    large_result = (
        units_sum
        + (fraction_sum - leftover_millionths) / _MILLION
        + leftover_millionths / _MILLION
    ) / divisor
    small_result = when(
        F.abs(units_sum) < _MAX_EXACT_INTEGER / _MILLION / 2,
        total_millionths / (divisor * _MILLION),
    )
    return small_result.otherwise(large_result) + remainder_sum / (
        divisor * _FIXED_POINT_SCALE
    )


def fraction_where(condition: ColumnOrName) -> Column:
    """Return the fraction of all rows where the condition is true, treating null as false."""
    return try_divide(count_if(condition), row_count())


def non_null_fraction_where(
    condition: ColumnOrName, among: Column | None = None
) -> Column:
    """Return the fraction of rows where the condition is true, ignoring nulls and optionally filtering by `among`."""
    indicator = as_column(condition).cast("int")
    return avg(indicator if among is None else when(among, indicator))
