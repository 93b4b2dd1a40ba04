"""Exact quantiles for columns of any cardinality.

Spark's `percentile` gathers all distinct values in one task. This module instead builds a histogram with a
fixed number of bins, finds the bin containing the target position, and repeats within that bin until the
value is resolved. Each pass is a column scan with a bounded shuffle and narrows the range 65,536-fold,
so a billion values take two or three passes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exists, floor, isnotnull, lit, struct, when

from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import alias_columns, explode_records
from termwatch.functions.numeric import nan_to_null, open_ended_bin, equal_width_bin
from termwatch.operators.joins import lookup_join
from termwatch.operators.ranking import with_exclusive_prefix_sum
from termwatch.sources.scratch import materialize

BINS = 65_536
GROUP_BINS = 4096

Span = tuple[float, float]


def exact_quantiles(
    df: DataFrame,
    spans: Mapping[str, Span],
    probabilities: Sequence[float] | Mapping[str, Sequence[float]],
    num_bins: int = BINS,
) -> dict[str, list[float | None]]:
    """Return the linearly interpolated quantiles of each column in `spans`, or None values for an empty column.

    A column's span is its expected value range. It is only a hint for the first pass: finite values outside it
    are still counted. Null and NaN are ignored. `df` is read more than once, so it should be materialized.
    `probabilities` is either one sequence for all columns or a mapping from column to sequence.
    """
    probabilities_by_column = (
        probabilities
        if isinstance(probabilities, Mapping)
        else dict.fromkeys(spans, probabilities)
    )
    pending = {
        (column, probability, round_fn): span
        for column, span in spans.items()
        for probability in probabilities_by_column[column]
        for round_fn in (math.floor, math.ceil)
    }
    resolved, value_counts = {}, {}
    while pending:
        searches = sorted({(column, span) for (column, _, _), span in pending.items()})
        narrowed = {}
        for bin_row in _bins_near_quantiles(
            df,
            searches,
            sorted({probability for _, probability, _ in pending}),
            num_bins,
        ):
            for target, span in pending.items():
                column, probability, round_fn = target
                position = round_fn(probability * (bin_row.population - 1))
                if (
                    searches[bin_row.search] != (column, span)
                    or not bin_row.first <= position <= bin_row.last
                ):
                    continue
                value_counts[column] = bin_row.population
                if position == bin_row.first or bin_row.low == bin_row.high:
                    resolved[target] = bin_row.low
                elif position == bin_row.last:
                    resolved[target] = bin_row.high
                else:
                    narrowed[target] = (bin_row.low, bin_row.high)
        pending = narrowed

    def interpolate(column: str, probability: float) -> float | None:
        if column not in value_counts:
            return None
        lower = resolved[column, probability, math.floor]
        upper = resolved[column, probability, math.ceil]
        return lower + (upper - lower) * (probability * (value_counts[column] - 1) % 1)

    return {
        column: [
            interpolate(column, probability)
            for probability in probabilities_by_column[column]
        ]
        for column in spans
    }


def with_group_medians(
    groups_df: DataFrame,
    values_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    span: Span,
    output_col: str,
) -> DataFrame:
    """Add to `groups_df` the exact median of the non-null `value_col` in `values_df`, matching `keys` null-safely.

    Each group's distinct values are bucketed over the expected range `span`, so no task gathers a whole group.
    """
    group_key = struct(*keys).alias("_group")
    has_value = isnotnull(value_col)
    counts_df = materialize(
        values_df.filter(has_value)
        .groupBy(group_key, value_col)
        .agg(row_count().alias("_copies"))
    )
    cumulative_df = with_exclusive_prefix_sum(
        counts_df,
        "_copies",
        ["_group"],
        open_ended_bin(value_col, *span, GROUP_BINS),
        value_col,
    )
    midpoints_df = counts_df.groupBy("_group").agg(
        ((F.sum("_copies") - 1) / 2).alias("_middle")
    )
    lower, upper = (
        F.max(when(col("_ahead") <= round_fn("_middle"), col(value_col)))
        for round_fn in (floor, ceil)
    )
    medians_df = (
        lookup_join(cumulative_df, midpoints_df, "_group")
        .groupBy("_group")
        .agg(((lower + upper) / 2).alias(output_col))
    )
    return lookup_join(groups_df.select("*", group_key), medians_df, "_group").drop(
        "_group"
    )


def _bins_near_quantiles(
    df: DataFrame,
    searches: Sequence[tuple[str, Span]],
    probabilities: Sequence[float],
    num_bins: int,
) -> list[Row]:
    """Collect, for each search and probability, the one or two histogram bins around that quantile's position."""
    values_df = df.select(
        explode_records(
            {
                "search": search_id,
                "value": nan_to_null(column),
                "bin": equal_width_bin(column, *span, num_bins),
            }
            for search_id, (column, span) in enumerate(searches)
        )
    )
    histogram_df = (
        values_df.filter(col("value").isNotNull())
        .groupBy("search", "bin")
        .agg(*alias_columns(size=row_count(), low=F.min("value"), high=F.max("value")))
    )
    search_window = Window.partitionBy("search")
    cumulative_count = F.sum("size").over(search_window.orderBy("bin"))
    cumulative_df = histogram_df.withColumns(
        {
            "first": cumulative_count - col("size"),
            "last": cumulative_count - 1,
            "population": F.sum("size").over(search_window),
        }
    )

    def overlaps_quantile(probability):
        position = probability * (col("population") - 1)
        return (col("first") <= ceil(position)) & (col("last") >= floor(position))

    return cumulative_df.filter(
        exists(lit([float(p) for p in probabilities]), overlaps_quantile)
    ).collect()
