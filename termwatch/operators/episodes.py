"""Time-varying covariates, such as the time since a subject's last session.

Grouping subjects by what they did at any time introduces immortal time bias: it favours groups that take time to enter,
because nobody can have failed before entering them. Each subject's observation period is therefore split into episodes,
and each day is attributed to the group the subject was in at the start of that day (Mantel and Byar, 1974).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    when,
)

from termwatch.errors import SettingsError
from termwatch.functions.columns import alias_columns, explode_records


def split_by_recency(
    subjects: DataFrame, event_days_col: str, bounds: Sequence[int], band_col: str
) -> DataFrame:
    """Split subjects (see `build_risk_sets`) into episodes by the number of whole days since their latest event.

    `event_days_col` is an array of days in any order; nulls and duplicates are ignored. Recency is 0 on the day after
    an event. The array is replaced by `band_col`: the largest of 0 and the ascending `bounds` that recency has reached,
    or null until the first event. A subject's episodes cover their observation period without gaps or overlaps, and
    only the last can have `failed` set.

    Episodes are valid subjects, so they can be split again by other events. No shuffle is required.
    """
    if any(lower >= upper for lower, upper in pairwise([0, *bounds])):
        raise SettingsError(
            f"The bounds of {band_col} must be positive and ascend, unlike {list(bounds)}"
        )
    entry_day = col("entry_day")
    exit_day = col("exit_day")
    event_day = col("_mark")
    event_days = coalesce(event_days_col, array().cast("array<int>"))
    sorted_days = sort_array(
        array_distinct(F.filter(event_days, lambda day: day < exit_day))
    )
    endpoints = alias_columns(
        _mark=array_prepend(event_days_col, lit(None).cast("int")),
        _until=array_append(event_days_col, exit_day),
    )
    observed_df = subjects.filter(entry_day <= exit_day).withColumn(
        event_days_col, sorted_days
    )
    intervals_df = observed_df.select("*", inline(arrays_zip(*endpoints))).drop(
        event_days_col
    )

    bands = [
        {"_from": lower, "_below": lit(upper).cast("int")}
        for lower, upper in pairwise([0, *bounds, None])
    ]
    # `greatest` and `least` skip nulls, so the period before the first event and the last band are open-ended.
    first_day = greatest(entry_day, event_day + 1 + col("_from"))
    last_day = least("_until", event_day + col("_below"))
    episodes_df = intervals_df.select("*", explode_records(bands)).filter(
        (first_day <= last_day) & (event_day.isNotNull() | (col("_from") == 0))
    )
    episode_cols = {
        "entry_day": first_day,
        "exit_day": last_day,
        "failed": col("failed") & (last_day == exit_day),
    }
    banded_df = episodes_df.withColumns(
        episode_cols | {band_col: when(event_day.isNotNull(), col("_from"))}
    )
    return banded_df.drop("_mark", "_until", "_from", "_below")
