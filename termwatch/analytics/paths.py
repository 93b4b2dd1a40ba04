"""Sequential pattern mining on learner activity in the weeks before dropout."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    size,
    try_divide,
    unix_date,
    when,
)

from termwatch import labels
from termwatch.errors import SettingsError
from termwatch.functions.columns import to_indicator, alias_columns
from termwatch.operators import sequences
from termwatch.operators.joins import lookup_join
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.scratch import materialize


def find_paths_before_dropout(
    students: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find activity sequences that are frequent among dropouts, with their support among dropouts and stayers.

    A dropout's window is the `paths.window_days` days ending on their dropout date; dropouts with no date are excluded.
    For comparability, the stayers' window ends on the median dropout date (the lower median for an even count).
    Support is the share of all dropouts or all stayers, including inactive ones. A `lift` above 1 means the path is
    more common among dropouts; it is null if no stayer follows the path. Both input tables must be cleaned.
    """
    rules = settings.paths
    is_dropout = col("dropped_out")
    if not 1 <= rules.window_days <= sequences.MAX_DAYS:
        raise SettingsError(f"paths.window_days must be from 1 to {sequences.MAX_DAYS}")
    outcomes = students.select(
        "student_id",
        is_dropout,
        when(is_dropout, unix_date("dropout_date")).alias("last_day"),
    )
    learners = materialize(outcomes.filter(~is_dropout | isnotnull("last_day")))
    # The exact median buffers one count per distinct date, so its memory use is bounded by the date range.
    median_expr = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY last_day)").cast(
        "int"
    )
    dropout_count, stayer_count, median_day = learners.agg(
        count_if(is_dropout), count_if(~is_dropout), median_expr
    ).first()

    day_offset = (
        unix_date("event_date")
        - coalesce("last_day", lit(median_day))
        + (rules.window_days - 1)
    )
    sessions = events.select("student_id", "event_date", "activity_type")
    window_sessions = lookup_join(sessions, learners, "student_id", "inner").filter(
        day_offset.between(0, rules.window_days - 1)
    )
    activity_days = sequences.collect_item_days(
        "activity_type", day_offset, labels.ACTIVITY_TYPES
    ).alias("days")
    learner_sequences = window_sessions.groupBy(
        "student_id",
        *alias_columns(
            dropouts=to_indicator(is_dropout), stayers=to_indicator(~is_dropout)
        ),
    ).agg(activity_days)

    min_support_count = max(
        1, rules.min_dropouts, math.ceil(Fraction(str(rules.min_share)) * dropout_count)
    )
    frequent_paths = sequences.mine_frequent_paths(
        learner_sequences,
        labels.ACTIVITY_TYPES,
        ["dropouts", "stayers"],
        min_support_count,
    )
    dropout_support = try_divide("dropouts", lit(dropout_count))
    stayer_support = try_divide("stayers", lit(stayer_count))
    return frequent_paths.select(
        *alias_columns(
            path=array_join("path", ">"),
            path_length=size("path"),
            dropouts="dropouts",
            stayers="stayers",
        ),
        *alias_columns(dropout_support=dropout_support, stayer_support=stayer_support),
        try_divide(dropout_support, stayer_support).alias("lift"),
    )
