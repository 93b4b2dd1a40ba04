"""Sequential pattern mining on bitmaps of days, by pattern growth (after Ayres, Flannick, Gehrke and Yiu, 2002).

A sequence is one 64-bit bitmap per item, with a bit set for each day on which the item occurs. Matching a path greedily
at the earliest days leaves the most room for later items, so the only state a match needs is a mask of the days after
it. A path's support never exceeds that of its prefix, so only frequent paths are extended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    posexplode,
    split,
    transform,
    when,
    xxhash64,
)

from termwatch.functions.columns import ColumnOrName, as_column, alias_columns
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.sources.scratch import materialize

MAX_DAYS = 63
# During mining, a path is encoded as a string with one letter per item.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def collect_item_days(item: ColumnOrName, day: Column, items: Sequence[str]) -> Column:
    """Aggregate occurrences into one day bitmap per item, for `day` in [0, `MAX_DAYS`). Unlisted items are ignored."""
    day_bit = call_function("shiftleft", lit(1).cast("long"), day)
    return array(
        *[
            coalesce(bit_or(when(as_column(item) == name, day_bit)), lit(0))
            for name in items
        ]
    )


def mine_frequent_paths(
    sequences: DataFrame,
    items: Sequence[str],
    weight_cols: Sequence[str],
    min_support: int,
) -> DataFrame:
    """Return every `path` (an array of items) with at least `min_support`, weighted by the first of `weight_cols`.

    `sequences` has a `days` column built by `collect_item_days`. A sequence supports a path if it contains those items
    in order on strictly increasing days, with any gaps. Each weight is summed over the supporting sequences. Path
    length is unlimited.

    Each pass over the sequences finds the paths that are one item longer. Matches are many times larger than the
    sequences and cheap to recompute, so they are never materialized. Only their counts are shuffled, unless there are
    too many frequent paths for Spark to broadcast.
    """
    if min_support < 1 or not 1 <= len(items) <= len(_LETTERS):
        raise ValueError(
            f"min_weight must be positive, and there must be from 1 to {len(_LETTERS)} items"
        )
    weight_sums = [F.sum(weight_col).alias(weight_col) for weight_col in weight_cols]
    num_partitions = int(
        sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = materialize(
        sequences.groupBy("days")
        .agg(*weight_sums)
        .repartition(num_partitions, xxhash64("days"))
    )
    matches_df = distinct_df.withColumns(
        {"path": lit(""), "open_days": lit(-1).cast("long")}
    )
    frequent_dfs = []
    while not frequent_dfs or not frequent_dfs[-1].isEmpty():
        extended_df = _extend_matches(matches_df, weight_cols)
        frequent_dfs.append(
            materialize(
                extended_df.groupBy("path")
                .agg(*weight_sums)
                .filter(col(weight_cols[0]) >= min_support)
            )
        )
        matches_df = lookup_join(
            extended_df, frequent_dfs[-1].select("path"), "path", "left_semi"
        )
    item_by_letter = map_from_arrays(
        lit(list(_LETTERS[: len(items)])), lit(list(items))
    )
    return union_by_name(frequent_dfs).withColumn(
        "path", transform(split("path", ""), lambda letter: item_by_letter[letter])
    )


def _extend_matches(matches_df: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Extend each match with every item that occurs on one of its remaining `open_days`."""
    candidates_df = matches_df.select(
        "*", posexplode("days").alias("item", "item_days")
    )
    eligible_days = col("item_days").bitwiseAND(col("open_days"))
    path = concat("path", lit(list(_LETTERS))[col("item")])
    # `x ^ -x` sets exactly the bits above the lowest set bit of `x`.
    return candidates_df.filter(eligible_days != 0).select(
        "days",
        *weight_cols,
        *alias_columns(path=path, open_days=eligible_days.bitwiseXOR(-eligible_days)),
    )
