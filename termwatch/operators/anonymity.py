"""K-anonymity by local suppression: null out quasi-identifiers until each released row is in a large enough group.

Suppression levels are computed from the counts of attribute combinations. The rows are read only twice, for the counts
and for a lookup join, so heavily skewed combinations are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from termwatch.functions.aggregates import row_count
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.sources.scratch import materialize


def hide_until_common(
    stored: DataFrame, attributes: Sequence[str], min_group: int
) -> DataFrame:
    """Return the releasable rows with their `group_size` and their first `hidden_attributes` attributes set to null.

    Each level suppresses one more of the `attributes`, starting from none, groups the unreleased rows by the rest, and
    releases groups of at least `min_group` rows. Null counts as a value. Fewer than `min_group` rows are dropped.
    """

    def mask_attributes(level: int) -> list[Column]:
        return [
            when(lit(i >= level), col(name)).alias(name)
            for i, name in enumerate(attributes)
        ]

    def build_group_key(level: int) -> Column:
        return struct(lit(level).alias("hidden_attributes"), *mask_attributes(level))

    levels = range(len(attributes) + 1)
    combinations = materialize(
        stored.groupBy(*attributes).agg(row_count().alias("group_size"))
    )
    remaining, released = combinations, []
    for level in levels:
        groups = remaining.groupBy(*mask_attributes(level)).agg(
            F.sum("group_size").alias("group_size")
        )
        meets_min_size = col("group_size") >= min_group
        released.append(
            groups.filter(meets_min_size).select(
                build_group_key(level).alias("_group"), "group_size"
            )
        )
        remaining = groups.filter(~meets_min_size)

    combination_key = struct(*attributes).alias("_combination")
    candidates = combinations.select(
        combination_key, explode(array(*map(build_group_key, levels))).alias("_group")
    )
    least_suppressed = F.min(struct("_group.*", "group_size")).alias("_release")
    release_lookup = (
        lookup_join(candidates, union_by_name(released), "_group", "inner")
        .groupBy("_combination")
        .agg(least_suppressed)
    )
    other_cols = [name for name in stored.columns if name not in attributes]
    keyed_rows = stored.select(*other_cols, combination_key)
    return lookup_join(
        keyed_rows, materialize(release_lookup), "_combination", "inner"
    ).select(*other_cols, "_release.*")


def smallest_group(released: DataFrame, attributes: Sequence[str]) -> int | None:
    """Recompute the size of the smallest equivalence class in the released data. Returns None if there are no rows."""
    return (
        released.groupBy("hidden_attributes", *attributes)
        .count()
        .agg(F.min("count"))
        .first()[0]
    )
