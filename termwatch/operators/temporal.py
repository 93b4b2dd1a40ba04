"""Build validity intervals (SCD Type 2) and join facts to them with point-in-time joins.

An interval runs from `valid_from` to `valid_to` inclusive, and a null bound is open-ended. All windows and arrays here
hold at most one row per key and date, so their size is bounded by the date range regardless of a key's fact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_sub,
    get,
    inline,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from termwatch.functions.columns import null_to_false, alias_columns
from termwatch.sources.scratch import materialize

INTERVAL = ("valid_from", "valid_to")


def build_validity_intervals(
    observations: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Collapse observations (at most one per key and date) into numbered, contiguous validity intervals.

    A new interval starts whenever the value changes, using a null-safe comparison. Each key's first interval has an
    open start and its last has an open end. Returns the key, `spell_no`, the value, `valid_from` and `valid_to`.
    """
    window = Window.partitionBy(key_col).orderBy(date_col)
    is_unchanged = null_to_false(
        lag(struct(value_col)).over(window) == struct(value_col)
    )
    changes_df = observations.withColumn("_unchanged", is_unchanged).filter(
        ~col("_unchanged")
    )
    spell_no = row_number().over(window)
    interval_cols = alias_columns(
        valid_from=when(spell_no > 1, col(date_col)),
        valid_to=date_sub(lead(date_col).over(window), 1),
    )
    return changes_df.select(
        key_col, spell_no.alias("spell_no"), value_col, *interval_cols
    )


def as_of_join(
    facts: DataFrame, history: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Join each fact to the attributes of the `history` row that was valid for its key on `date_col`.

    A key's intervals must not overlap. Facts with no matching interval, a null key or a null date are dropped.

    The history is aggregated into one sorted array per key, and each fact finds its version by binary search. This
    avoids join fan-out, shuffles the facts only once, and lets Spark split skewed keys across tasks.
    """
    attribute_cols = [
        name for name in history.columns if name not in (key_col, *INTERVAL)
    ]
    versions = sort_array(collect_list(struct(*INTERVAL, *attribute_cols)))
    versions_df = materialize(history.groupBy(key_col).agg(versions.alias("_versions")))
    max_versions = versions_df.agg(F.max(size("_versions"))).first()[0] or 1

    version_idx = col("_place")
    fact_date = col(date_col)
    # The versions are materialized, so a plain join can split skewed keys without adding a key hash to each fact.
    # Hint a shuffle hash join: they are far smaller on disk than in memory, so Spark would broadcast millions of rows.
    joined_df = facts.join(versions_df.hint("shuffle_hash"), key_col).withColumn(
        "_place", lit(0)
    )
    for power in reversed(range((max_versions - 1).bit_length())):
        candidate_idx = version_idx + 2**power
        has_started = get("_versions", candidate_idx).valid_from <= fact_date
        joined_df = joined_df.withColumn(
            "_place", when(has_started, candidate_idx).otherwise(version_idx)
        )

    version = get("_versions", version_idx)
    in_interval = (
        fact_date.isNotNull()
        & ~null_to_false(fact_date < version.valid_from)
        & ~null_to_false(fact_date > version.valid_to)
    )
    # Avoid a filter here: predicate pushdown would inline each search step into the next one three times.
    matched_df = joined_df.select(
        *facts.columns, inline(when(in_interval, array(version)))
    )
    return matched_df.drop(*INTERVAL)
