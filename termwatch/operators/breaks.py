"""Exact change point detection for many short series, using penalized least squares with piecewise-constant means.

A segment's squared error is its sum of squares minus its *gain*, defined as its squared sum divided by its length. The
optimal breakpoints therefore maximize total gain minus a penalty per break. They are found by dynamic programming over
the number of breaks (Auger and Lawrence, 1989), using array functions on one row per series to avoid Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_repeat,
    col,
    collect_list,
    element_at,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    var_pop,
)

from termwatch.functions.columns import alias_columns

# Costs within this tolerance of the minimum are treated as ties.
TIE_TOLERANCE = 1e-10


def with_periods(
    points: DataFrame,
    series_col: str,
    order_col: str,
    value_col: str,
    min_length: int,
    penalty: float,
) -> DataFrame:
    """Add a 1-based `period_no` by splitting each series into minimum-cost segments of at least `min_length` points.

    Cost is the sum of squared deviations from the segment means, plus `penalty * log(length) * variance` per break,
    using the length and variance of the whole series. Ties go to the fewest segments, then the earliest first break,
    second break and so on. A series that is too short to split is a single segment.

    Values must be finite. Runtime is quadratic in series length, so this suits series of up to a few thousand points.
    """
    if min_length < 1 or penalty < 0:
        raise ValueError("min_length must be positive, and penalty can't be negative")
    other_cols = [
        name for name in points.columns if name not in (series_col, order_col)
    ]
    sorted_points = sort_array(collect_list(struct(order_col, *other_cols)))
    length = size("points")
    # Breaks can add at most length * variance of gain in total, which bounds how many can outweigh their penalty.
    max_breaks = floor(
        least(length / min_length - 1, try_divide(length, penalty * log(length)))
    ).cast("int")
    net_gains = transform(
        "best",
        lambda gains, num_breaks: gains[0]
        - num_breaks * penalty * log(length) * col("variance"),
    )
    segmented = (
        points.groupBy(series_col)
        .agg(*alias_columns(points=sorted_points, variance=var_pop(value_col)))
        .withColumn("sums", _prefix_sums(col("points")[value_col]))
        .withColumn("best", _best_gains(max_breaks, min_length))
        .withColumn("net_gains", net_gains)
        .withColumn(
            "slacks",
            transform(
                "net_gains", lambda gain: gain - array_max("net_gains") + TIE_TOLERANCE
            ),
        )
        .withColumn(
            "cuts",
            array_position(transform("slacks", lambda slack: slack >= 0), True).cast(
                "int"
            )
            - 1,
        )
        .withColumn("starts", _earliest_starts(min_length))
    )
    period_no = size(F.filter("starts", lambda start: start <= col("place")))
    exploded = segmented.select(
        series_col, "starts", posexplode("points").alias("place", "point")
    )
    return exploded.select(series_col, "point.*", period_no.alias("period_no")).select(
        *points.columns, "period_no"
    )


def _last_element(values: Column) -> Column:
    return element_at(values, -1)


def _prefix_sums(values: Column) -> Column:
    """Return the exclusive prefix sums of the values, followed by their total."""
    return aggregate(
        values, lit([0.0]), lambda acc, x: array_append(acc, _last_element(acc) + x)
    )


def _segment_gain(start: Column, end: Column) -> Column:
    """Return the gain of the segment from `start` (inclusive) to `end` (exclusive)."""
    return (col("sums")[end] - col("sums")[start]) ** 2 / (end - start)


def _gains_by_first_cut(start: Column, suffix_gains: Column, min_length: int) -> Column:
    """For each candidate break from `start + min_length` on, return the gain up to it plus the suffix gain after it."""
    return transform(
        sequence(start + min_length, size(suffix_gains) - 1),
        lambda end: _segment_gain(start, end) + suffix_gains[end],
    )


def _best_gains(max_breaks: Column, min_length: int) -> Column:
    """Build the DP table of maximum suffix gains, indexed by number of breaks and then by feasible start index."""

    def append_next_row(dp_table: Column, _: Column) -> Column:
        starts = sequence(lit(0), size(_last_element(dp_table)) - 1 - min_length)
        gains = transform(
            starts,
            lambda start: array_max(
                _gains_by_first_cut(start, _last_element(dp_table), min_length)
            ),
        )
        return array_append(dp_table, gains)

    length = size("points")
    last_start = greatest(length - min_length, lit(0))
    base_gains = transform(
        sequence(lit(0), last_start), lambda start: _segment_gain(start, length)
    )
    return aggregate(
        array_repeat(lit(0), max_breaks), array(base_gains), append_next_row
    )


def _earliest_starts(min_length: int) -> Column:
    """Backtrack to each segment's start index, taking the earliest break within the remaining tie tolerance (`slack`)."""
    num_breaks = col("cuts")

    def append_next_break(acc: Column, suffix_gains: Column) -> Column:
        start = _last_element(acc.starts)
        best_gain = col("best")[num_breaks + 1 - size(acc.starts)][start]

        def build_candidate(gain: Column, offset: Column) -> Column:
            starts = array_append(acc.starts, start + min_length + offset)
            return struct(
                *alias_columns(starts=starts, slack=acc.slack - (best_gain - gain))
            )

        candidates = transform(
            _gains_by_first_cut(start, suffix_gains, min_length), build_candidate
        )
        return F.filter(candidates, lambda candidate: candidate.slack >= 0)[0]

    initial_state = struct(
        *alias_columns(starts=lit([0]), slack=col("slacks")[num_breaks])
    )
    return aggregate(
        reverse(F.slice("best", 1, num_breaks)), initial_state, append_next_break
    ).starts
