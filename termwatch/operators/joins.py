"""Join and union helpers.

None of these joins forces a broadcast, because the school and learner tables both grow with the data. Spark broadcasts
a side when it is below `spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    first,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from termwatch.functions.columns import null_to_false

# Minimum fraction of rows for a key to count as hot, which limits the number of hot keys to 100.
HOT_KEY_SHARE = 0.01
# Fraction of rows sampled to detect hot keys. Missing one affects performance, not correctness.
HOT_KEY_SAMPLE_FRACTION = 0.01
SALT_BUCKETS = 1024


def lookup_join(
    df: DataFrame, dimension_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join to a dimension table, tolerating heavy skew in the join key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle and
    nothing downstream depends on its partitioning. Deduplicating the dimension by `key` just before the join, or
    grouping by `key` after it, would silently disable that optimisation. Adding the key's hash to the join keys gives
    the join its own partitioning.
    """
    hash_col = {"_key_hash": xxhash64(key)}
    joined_df = df.withColumns(hash_col).join(
        dimension_df.withColumns(hash_col), ["_key_hash", key], how
    )
    return joined_df.drop("_key_hash")


def find_hot_keys(df: DataFrame, key: str) -> list[str]:
    """Return the keys that account for a large fraction of the rows in a materialized table."""
    sample_df = df.select(key).dropna().sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    # The rollup adds the grand total under the null key, which sorts first.
    top_counts = (
        sample_df.rollup(key)
        .count()
        .orderBy(desc("count"), key)
        .take(round(1 / HOT_KEY_SHARE) + 1)
    )
    return [
        value
        for value, count in top_counts[1:]
        if count >= HOT_KEY_SHARE * top_counts[0]["count"]
    ]


def salted_lookup_join(
    df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    hot_keys: Iterable[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Perform a salted `lookup_join` for the largest tables, without relying on Spark's skewed-partition threshold.

    Rows with one of the `hot_keys` are salted across partitions by the `spread_by` column, and only the dimension
    rows for those keys are replicated. The choice of hot keys does not affect the result.
    """
    num_salts = when(col(key).isin(*hot_keys), SALT_BUCKETS).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = dimension_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def with_membership_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's key is in `lookup_df`, which may contain duplicate keys."""
    keys_df = lookup_df.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, keys_df, key).withColumn(flag_col, null_to_false(flag_col))


def join_summaries(students: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Left join each summary to `students`. Summaries must have at most one row per learner."""
    return reduce(
        lambda acc, summary: acc.join(summary, "student_id", "left"),
        summaries,
        students,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row. Spark computes the inputs in parallel."""
    union_df = union_by_name(totals)
    return union_df.agg(
        *[first(name, ignorenulls=True).alias(name) for name in union_df.columns]
    )
