"""Numeric column helpers that propagate nulls and guard against floating-point error."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    floor,
    format_string,
    greatest,
    lit,
    log1p,
    nanvl,
    when,
)

from termwatch.functions.columns import ColumnOrName, as_column

# Scores are rounded to this many decimal places before being compared with thresholds or with each other.
COMPARISON_DECIMAL_PLACES = 9

# Outliers are clipped at this multiple of the expected range's width when binning.
_MAX_OUTLIER_DISTANCE = 1e12


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None).cast("double"))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip the value to `low..high`. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def is_out_of_range(value: ColumnOrName, low: float, high: float) -> Column:
    """Return true if the value is outside `low..high`, null or NaN."""
    return coalesce(~as_column(value).between(low, high), lit(True))


def round_half_up(value: ColumnOrName, scale: int) -> Column:
    """Round to `scale` decimal places, with ties away from zero. Doubles are rounded by their printed decimal value.

    This is exact for a single division of integers: the double nearest to 201/400 prints as 0.5025. Longer
    calculations can accumulate enough floating-point error to miss a tie, and need `functions.precise`.
    """
    return F.round(value, scale).cast("double")


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round off floating-point noise before comparing or ranking."""
    return F.round(value, COMPARISON_DECIMAL_PLACES)


def double_lit(value: float | None) -> Column:
    """Return a double literal, or a typed null for None."""
    return lit(value).cast("double")


def is_at_most(value: ColumnOrName, cutoff: float | None) -> Column:
    """Check whether the value is at or below a computed cutoff; null if the cutoff is None."""
    return round_for_comparison(value) <= round_for_comparison(double_lit(cutoff))


def is_at_least(value: ColumnOrName, cutoff: float | None) -> Column:
    """Check whether the value is at or above a computed cutoff; null if the cutoff is None."""
    return round_for_comparison(value) >= round_for_comparison(double_lit(cutoff))


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns; null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def equal_width_bin(
    value: ColumnOrName, low: float, high: float, num_bins: int
) -> Column:
    """Return a bin index that is monotonically non-decreasing in the value.

    `low..high` is split into equal-width bins, with `high` in a bin of its own. Values below the range go to one
    underflow bin, and values above it to one overflow bin.
    """
    return floor(
        clip((as_column(value) - low) / (high - low) * num_bins, -1, num_bins + 1)
    )


def open_ended_bin(
    value: ColumnOrName, low: float, high: float, num_bins: int
) -> Column:
    """Bin like `equal_width_bin`, but spread outliers over another `num_bins` log-scaled bins on each side."""
    normalized = clip(
        (as_column(value) - low) / (high - low),
        -_MAX_OUTLIER_DISTANCE,
        _MAX_OUTLIER_DISTANCE,
    )
    log_below, log_above = (
        log1p(greatest(excess, lit(0.0))) for excess in (-normalized, normalized - 1)
    )
    return floor(
        (
            clip(normalized, 0.0, 1.0)
            + (log_above - log_below) / math.log1p(_MAX_OUTLIER_DISTANCE)
        )
        * num_bins
    )


def format_percent(rate: ColumnOrName) -> Column:
    """Format a rate as a percentage string such as '41.0%'."""
    percent = round_half_up(rate, 3) * 100
    return when(percent.isNotNull(), format_string("%.1f%%", percent))
