"""Single-pass aggregation of sessions per learner, including exact distinct date counts.

`count_distinct` shuffles every learner-day twice, and replicates the input for each additional distinct
count. Here sessions are first aggregated to one row per learner and 64-day block, with the dates packed into
a bitmask, and those few rows are then merged. Both stages aggregate partially before the shuffle, so even a
shared login with a third of all sessions causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    try_divide,
    when,
)

from termwatch.functions.aggregates import exact_sum, row_count, sum_or_zero
from termwatch.functions.columns import ColumnOrName
from termwatch.functions.days import date_bitmask, date_block_index


class Measure(NamedTuple):
    """A two-stage aggregate: `parts` are the partial aggregates per block, and `merge` combines them across blocks."""

    parts: tuple[Column, ...]
    merge: Callable[..., Column]


def distinct_days(where: Column | None = None) -> Measure:
    """Count the distinct non-null dates of the sessions that match the condition."""
    date_bit = date_bitmask("event_date")
    date_bitmap = bit_or(date_bit if where is None else when(where, date_bit))
    return Measure((date_bitmap,), lambda bitmaps: sum_or_zero(bit_count(bitmaps)))


def sessions(where: Column | None = None) -> Measure:
    """Count the rows that match the condition."""
    return Measure((row_count() if where is None else count_if(where),), F.sum)


def integer_sum(value: ColumnOrName) -> Measure:
    return Measure((F.sum(value),), F.sum)


def decimal_sum_measure(value: ColumnOrName) -> Measure:
    return Measure((exact_sum(value),), exact_sum)


def mean(value: ColumnOrName) -> Measure:
    return Measure(
        (exact_sum(value), count(value)),
        lambda sums, counts: try_divide(exact_sum(sums), F.sum(counts)),
    )


def max_measure(value: ColumnOrName) -> Measure:
    return Measure((F.max(value),), F.max)


def aggregate_by_learner_block(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per non-null `student_id` and calendar `block`; undated sessions go in the null block."""
    attributed_df = events.filter(col("student_id").isNotNull())
    return attributed_df.groupBy(
        "student_id", date_block_index("event_date").alias("block")
    ).agg(*aggregates)


def aggregate_by_learner(events: DataFrame, **measures: Measure) -> DataFrame:
    """Aggregate to one row per non-null `student_id`, with a column for each measure."""
    partial_aggs, final_aggs = [], []
    for name, measure in measures.items():
        part_names = [f"_{name}_{i}" for i in range(len(measure.parts))]
        partial_aggs += [
            part.alias(part_name) for part, part_name in zip(measure.parts, part_names)
        ]
        final_aggs.append(measure.merge(*part_names).alias(name))
    return (
        aggregate_by_learner_block(events, *partial_aggs)
        .groupBy("student_id")
        .agg(*final_aggs)
    )
