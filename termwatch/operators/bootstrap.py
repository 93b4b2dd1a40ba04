"""Poisson bootstrap: resampling with replacement in which each row is sampled independently.

Instead of drawing n rows from n, each row gets a Poisson(1) weight. The weight is derived from a hash of the row id and
the resample number, so resamples are deterministic across retries, reruns and partitionings.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    try_divide,
    xxhash64,
)

from termwatch.functions.aggregates import exact_mean, exact_sum, row_count
from termwatch.functions.columns import ColumnOrName, case_when, alias_columns
from termwatch.operators.joins import lookup_join

# A Poisson(1) count exceeds this cap with probability below 1e-14.
_MAX_DRAWS = 16
_HASH_BITS = 53
# Each group is salted into batches of about this many rows before exploding. Batches are partially aggregated within
# their task, so the shuffle carries one row per batch and resample, and a skewed group still spreads over many tasks.
ROWS_PER_BATCH = 1024


def poisson_draws(*key_cols: ColumnOrName) -> Column:
    """Return a Poisson(1)-distributed count, derived deterministically from a hash of the key columns."""
    uniform_hash = shiftrightunsigned(xxhash64(*key_cols), 64 - _HASH_BITS)
    cdf = accumulate(
        math.exp(-1) / math.factorial(draws) for draws in range(_MAX_DRAWS)
    )
    branches = [
        (uniform_hash < int(probability * 2**_HASH_BITS), draws)
        for draws, probability in enumerate(cdf)
    ]
    return case_when(branches, _MAX_DRAWS)


def resampled_means(
    materialized_df: DataFrame,
    group_col: str,
    id_col: str,
    value_col: str,
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Return the `mean` value for each non-null group and 1-based `resample`. Rows with a missing value are ignored.

    If a resample draws no rows from a small group, it falls back to that group's original mean.
    """
    rows = materialized_df.select(
        group_col, *alias_columns(_draw=xxhash64(lit(seed), id_col), _value=value_col)
    ).dropna()
    group_stats = alias_columns(
        _lots=ceil(row_count() / ROWS_PER_BATCH), _mean=exact_mean("_value")
    )
    # Set the partition count explicitly. AQE would coalesce by input size, which ignores the cost of the explode below.
    num_partitions = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    batched = lookup_join(
        rows, rows.groupBy(group_col).agg(*group_stats), group_col
    ).repartition(num_partitions, group_col, pmod("_draw", "_lots"))
    exploded = batched.withColumn(
        "resample", explode(sequence(lit(1), lit(num_resamples)))
    )
    weighted = exploded.withColumn("_times", poisson_draws("_draw", "resample"))
    mean = coalesce(
        try_divide(exact_sum(col("_times") * col("_value")), F.sum("_times")),
        first("_mean"),
    )
    return weighted.groupBy(group_col, "resample").agg(mean.alias("mean"))


def percentile_interval(
    value: ColumnOrName, coverage: float, num_resamples: int
) -> tuple[Column, Column]:
    """Aggregate one value per resample into the lower and upper bounds of the central `coverage` interval."""
    sorted_values = sort_array(collect_list(value))
    tail_count = min(
        round((1 - coverage) / 2 * num_resamples), (num_resamples - 1) // 2
    )
    return sorted_values[tail_count], sorted_values[num_resamples - 1 - tail_count]
