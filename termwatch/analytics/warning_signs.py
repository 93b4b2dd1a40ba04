"""Dropout risk after a period of inactivity or a school transfer.

Each enrolled day is classified using only data through the previous day, as an outreach rule would be. All functions
here expect cleaned tables, and aggregate a student's sessions to a set of term days before joining the roster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    desc,
    try_divide,
)

from termwatch.analytics.survival import (
    compute_critical_value,
    with_enrollment_intervals,
)
from termwatch.analytics.transfers import find_confirmed_transfers
from termwatch.functions.columns import alias_columns
from termwatch.functions.days import in_term, term_day
from termwatch.operators.episodes import split_by_recency
from termwatch.operators.joins import join_summaries
from termwatch.operators.survival import pooled_log_rank, build_risk_sets
from termwatch.settings import DEFAULTS, Settings, SurvivalRules, Term
from termwatch.sources.scratch import materialize

QUIET_DAYS = "quiet_days"
DAYS_SINCE_MOVE = "days_since_move"


def dropout_by_inactivity(
    students: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return observed and expected dropouts per inactivity bucket, whose lower bound is `quiet_days` full days.

    Inactivity is measured from the latest of the last session, enrollment and the term start. For a rule that flags
    students in this bucket or above, `flagged_day_share` is the fraction of enrolled days flagged (its workload), and
    `warned_dropout_share` is the fraction of dropouts who were flagged on their dropout day (its recall).
    """
    risk_sets = build_risk_sets(
        _build_inactivity_episodes(students, events, settings), [QUIET_DAYS]
    )
    cumulative_window = Window.orderBy(desc(QUIET_DAYS))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_share(count_col: str) -> Column:
        return try_divide(
            F.sum(count_col).over(cumulative_window),
            F.sum(count_col).over(total_window),
        )

    share_cols = alias_columns(
        flagged_day_share=cumulative_share("exposure"),
        warned_dropout_share=cumulative_share("failures"),
    )
    return pooled_log_rank(risk_sets, [], QUIET_DAYS).select(
        QUIET_DAYS, *_risk_metric_exprs(settings.survival), *share_cols
    )


def dropout_after_transfer(
    schools: DataFrame,
    students: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return observed and expected dropouts per `days_since_move` bucket (null if no transfer yet in the term).

    Transfers are inferred from sessions, so recently transferred students were also recently active, which by itself
    lowers dropout risk. The comparison is therefore stratified by inactivity bucket and day.
    """
    school_days = materialize(
        events.select("student_id", "event_date", "school_id").distinct()
    )
    transfer_days = _aggregate_term_day_bitmaps(
        find_confirmed_transfers(schools, school_days),
        "confirmed_on",
        settings.term,
        "move_days",
    )
    episodes = _build_inactivity_episodes(
        join_summaries(students, transfer_days), school_days, settings
    )
    episodes = split_by_recency(
        episodes, "move_days", settings.survival.days_since_move, DAYS_SINCE_MOVE
    )
    log_rank_stats = pooled_log_rank(
        build_risk_sets(episodes, [QUIET_DAYS, DAYS_SINCE_MOVE]),
        [QUIET_DAYS],
        DAYS_SINCE_MOVE,
    )
    return log_rank_stats.select(
        DAYS_SINCE_MOVE, *_risk_metric_exprs(settings.survival)
    )


def _aggregate_term_day_bitmaps(
    facts: DataFrame, date_col: str, term: Term, output_col: str
) -> DataFrame:
    """Collect each student's distinct term days. The term length bounds the array, even for a skewed shared login."""
    return (
        facts.filter(in_term(date_col, term))
        .groupBy("student_id")
        .agg(collect_set(term_day(date_col, term)).alias(output_col))
    )


def _build_inactivity_episodes(
    students: DataFrame, events: DataFrame, settings: Settings
) -> DataFrame:
    active_days = _aggregate_term_day_bitmaps(
        events, "event_date", settings.term, "seen_days"
    )
    seen_days = array_append(
        coalesce("seen_days", array().cast("array<int>")), col("entry_day") - 1
    )
    subjects = join_summaries(
        with_enrollment_intervals(students, settings.term), active_days
    ).withColumn("seen_days", seen_days)
    return split_by_recency(
        subjects, "seen_days", settings.survival.quiet_days, QUIET_DAYS
    )


def _risk_metric_exprs(rules: SurvivalRules) -> list[Column]:
    return alias_columns(
        learner_days="exposure",
        dropouts="failures",
        daily_risk=col("failures") / col("exposure"),
        expected_dropouts="expected",
        dropout_ratio=try_divide("failures", "expected"),
        logrank_chi2="chi2",
        differs=col("chi2") > compute_critical_value(rules) ** 2,
    )
