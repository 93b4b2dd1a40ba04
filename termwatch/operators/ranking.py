"""Ranks and row numbers for partitions too large to sort in a single task.

A plain window sends each partition to one task. Here duplicate rows are first collapsed into counts, the counts are
split into ordered ranges that are processed in parallel, and only the range totals go through a group-wide window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
)

from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import ColumnOrName, as_column
from termwatch.functions.numeric import round_for_comparison, open_ended_bin
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.sources.scratch import materialize

SCORE_RANGES = 16_384
COPIES_PER_CHUNK = 100_000


def rank_descending(
    df: DataFrame,
    score_col: str,
    span: tuple[float, float],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based rank by descending score. Ties share a rank and leave a gap; null scores tie for last.

    `span` is the expected score range; it is used to distribute the work and does not affect the result.
    Each combination of the non-null `within` columns is ranked separately.
    """
    low, high = span
    sort_key = coalesce(0.0 - round_for_comparison(score_col), lit(float("inf")))
    scored_df = materialize(df.withColumn("_order", sort_key))
    counts_df = scored_df.groupBy(*within, "_order").agg(row_count().alias("_copies"))
    cumulative_df = with_exclusive_prefix_sum(
        counts_df,
        "_copies",
        within,
        open_ended_bin("_order", -high, -low, SCORE_RANGES),
        "_order",
    )
    join_key = struct(*within, "_order").alias("_tie")
    ranks_df = cumulative_df.select(
        join_key, (col("_ahead") + 1).cast("int").alias(name)
    )
    return lookup_join(scored_df.select(*df.columns, join_key), ranks_df, "_tie").drop(
        "_tie"
    )


def number_rows(
    df: DataFrame,
    within: str,
    order: Column,
    coarse_order: Column,
    name: str,
    groups: DataFrame | None = None,
    chunk_size: int = COPIES_PER_CHUNK,
    large: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each `within` group from 1 by ascending `order`; duplicates get consecutive numbers.

    `order` must distinguish any two non-identical rows in a group. `coarse_order` splits a group into ranges, and
    must be non-decreasing in `order`. If `groups` is given, only those groups are returned. Heavily duplicated
    rows are expanded again in chunks, on different tasks.

    Splitting into ranges takes several shuffles. If `large` is a materialized table of the groups too big for one task,
    only those are split, and the rest are numbered in a single shuffle. Its contents do not affect the result.
    """
    if large is not None:
        remaining_df = (
            df
            if groups is None
            else lookup_join(df, groups, within, "left_semi").select(*df.columns)
        )
        large_group_dfs = []
        if not large.isEmpty():
            materialized_df = materialize(remaining_df)
            large_group_dfs.append(
                number_rows(
                    materialized_df,
                    within,
                    order,
                    coarse_order,
                    name,
                    large,
                    chunk_size,
                )
            )
            remaining_df = lookup_join(materialized_df, large, within, "left_anti")
        row_number = (
            F.row_number().over(Window.partitionBy(within).orderBy(order)).alias(name)
        )
        # Repartition first so that the sort key, which duplicates most of the row, is not shuffled.
        return union_by_name(
            [
                remaining_df.filter(isnotnull(within))
                .repartition(within)
                .select(*df.columns, row_number),
                *large_group_dfs,
            ]
        )

    counts_df = df.groupBy(*df.columns).agg(row_count().alias("_copies"))
    if groups is not None:
        counts_df = lookup_join(counts_df, groups, within, "left_semi")
    cumulative_df = with_exclusive_prefix_sum(
        materialize(counts_df), "_copies", [within], coarse_order, order
    )
    last_number = col("_ahead") + col("_copies")
    chunks_df = cumulative_df.withColumn(
        "_first", explode(sequence(col("_ahead") + 1, last_number, lit(chunk_size)))
    )
    row_numbers = sequence(
        col("_first"), least(col("_first") + (chunk_size - 1), last_number)
    ).cast("array<int>")
    return chunks_df.repartition(within, "_first").select(
        *df.columns, explode(row_numbers).alias(name)
    )


def nulls_last_key(*columns: ColumnOrName) -> Column:
    """Build a single sort key that orders by the given columns, ascending with nulls last."""
    fields = [
        field for column in columns for field in (isnull(column), as_column(column))
    ]
    return struct(*[field.alias(f"part_{i}") for i, field in enumerate(fields)])


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    within: Sequence[str],
    coarse_order: Column,
    order: ColumnOrName,
) -> DataFrame:
    """Add `_ahead`: the sum of `value_col` over the preceding rows by `order` in the same `within` group.

    `coarse_order` splits a group into a bounded number of ranges, and must be non-decreasing in `order`.
    """

    def sum_preceding(
        sum_col: str, partition_cols: Sequence[str], order_by: ColumnOrName
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(sum_col).over(window) - col(sum_col)

    range_key = [*within, "_range"]
    bucketed_df = df.withColumn("_range", coarse_order)
    range_totals_df = bucketed_df.groupBy(*range_key).agg(
        F.sum(value_col).alias("_size")
    )
    offsets_df = range_totals_df.select(
        *range_key, sum_preceding("_size", within, "_range").alias("_offset")
    )
    joined_df = bucketed_df.withColumn(
        "_ahead", sum_preceding(value_col, range_key, order)
    ).join(offsets_df, range_key)
    return joined_df.select(
        *df.columns, (col("_offset") + col("_ahead")).alias("_ahead")
    )
