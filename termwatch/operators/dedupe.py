"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termwatch.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row for each key in the given order, keeping all columns.

    Spark optimizes this pattern into a window group limit on both sides of the shuffle. Each map task emits only its
    first row per key, so even a heavily skewed key reaches its reducer as at most one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
