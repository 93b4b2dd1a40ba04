"""Daily session aggregates, learner rollups, and per-learner histories and timelines for staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lit, unix_date, when

from termwatch.functions.aggregates import exact_mean, exact_sum, row_count
from termwatch.functions.columns import alias_columns
from termwatch.functions.numeric import nan_to_null, equal_width_bin
from termwatch.functions.precise import Precise
from termwatch.operators.joins import join_summaries, union_by_name
from termwatch.operators.ranking import nulls_last_key, number_rows
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.scratch import materialize

# Number of score buckets used to number a learner's same-day attempts at one assessment in parallel.
SCORE_RANGE_BUCKETS = 1000
# Skew threshold: timelines of learners with more results than this (e.g. shared logins) are numbered across tasks.
SITTINGS_PER_TASK = 10_000

ACTIVITY_ENTRY = "activity"
ASSESSMENT_ENTRY = "assessment"


def _daily_agg_exprs() -> list[Column]:
    return alias_columns(
        sessions=row_count(),
        minutes_spent=exact_sum(nan_to_null("minutes_spent")),
        content_completed=F.sum("content_items_completed"),
        avg_accuracy=exact_mean(nan_to_null("accuracy_rate")),
    )


def aggregate_daily_activity(events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate sessions by learner, session school and date. Null keys are kept, so every row is counted."""
    activity_date = col("event_date").alias("activity_date")
    return events.groupBy("student_id", "school_id", activity_date).agg(
        *_daily_agg_exprs(), *alias_columns(**extra_aggs)
    )


def compute_activity_rollup(students: DataFrame, events: DataFrame) -> DataFrame:
    """Roll up `aggregate_daily_activity` to one row per learner, with zero totals for learners without sessions.

    Accuracy is the mean of the daily means, so days are weighted equally regardless of session count. Activity
    at two schools on the same date counts as two active days.
    """
    return _aggregate_by_learner(students, aggregate_daily_activity(events))


def compute_precise_rollup(students: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the activity rollup with additional `Precise` columns for total `minutes` and mean `accuracy`."""

    def build_precise_aggs(minutes: Precise, accuracy: Precise) -> dict[str, Column]:
        return minutes.total().as_columns("minutes") | accuracy.mean().as_columns(
            "accuracy"
        )

    daily_aggs = build_precise_aggs(
        Precise.of(nan_to_null("minutes_spent")),
        Precise.of(nan_to_null("accuracy_rate")),
    )
    learner_aggs = build_precise_aggs(
        Precise.from_columns("minutes"), Precise.from_columns("accuracy")
    )
    return _aggregate_by_learner(
        students, aggregate_daily_activity(events, **daily_aggs), **learner_aggs
    )


def _aggregate_by_learner(
    students: DataFrame, days: DataFrame, **extra_aggs: Column
) -> DataFrame:
    totals = days.groupBy("student_id").agg(
        *alias_columns(
            active_days=count("activity_date"),
            total_sessions=F.sum("sessions"),
            total_minutes=exact_sum("minutes_spent"),
            content_completed=F.sum("content_completed"),
            avg_accuracy=exact_mean("avg_accuracy"),
            last_active_date=F.max("activity_date"),
            **extra_aggs,
        )
    )
    learners = join_summaries(
        students.select("student_id", "school_id", "grade", "socioeconomic_band"),
        totals,
    )
    return learners.fillna(
        0, ["active_days", "total_sessions", "total_minutes", "content_completed"]
    )


def build_activity_history(
    events: DataFrame, selected_learners: DataFrame
) -> DataFrame:
    """Return daily activity for `selected_learners`, with the number of days since the previous active day."""
    daily_activity = events.groupBy("student_id", "event_date").agg(*_daily_agg_exprs())
    previous_date = lag("event_date").over(
        Window.partitionBy("student_id").orderBy("event_date")
    )
    selected_activity = daily_activity.join(
        selected_learners, "student_id", "left_semi"
    )
    return selected_activity.withColumn(
        "days_since_previous", datediff("event_date", previous_date)
    )


def build_assessment_history(
    assessments: DataFrame, selected_learners: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number the cleaned results of each selected learner by date, name, score and pass flag, nulls last."""
    detail_cols = ["assessment_name", "assessment_date", "score", "passed"]
    score_bucket = equal_width_bin("score", *settings.ranges.score, SCORE_RANGE_BUCKETS)
    numbered = number_rows(
        assessments.select("student_id", *detail_cols),
        within="student_id",
        order=nulls_last_key("assessment_date", "assessment_name", "score", "passed"),
        coarse_order=nulls_last_key("assessment_date", "assessment_name", score_bucket),
        name="sitting_no",
        groups=selected_learners,
    )
    return numbered.select("student_id", "sitting_no", *detail_cols)


def build_learner_timelines(
    learners: DataFrame,
    events: DataFrame,
    assessments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Combine daily activity and cleaned assessment results into one numbered timeline per learner.

    `learners` must have a `risk_band` column. Entries are ordered by date, type, name, score and pass flag, nulls
    last. Activity entries include a rolling count of active days over the seven days ending on that date.

    Activity entries are limited to one per date, so only assessment results can make a timeline too large for one
    task. Without such skew, the row numbering, rolling count and risk band join share one shuffle of the entries.
    """
    daily_activity = events.groupBy(
        "student_id",
        *alias_columns(entry_type=lit(ACTIVITY_ENTRY), entry_date="event_date"),
    )
    daily_activity = daily_activity.agg(*_daily_agg_exprs())
    entry_cols = alias_columns(
        entry_type=lit(ASSESSMENT_ENTRY), entry_date="assessment_date"
    )
    result_cols = ("assessment_name", "score", "passed")
    entries = union_by_name(
        [daily_activity, assessments.select("student_id", *entry_cols, *result_cols)]
    )
    skewed_learners = (
        assessments.groupBy("student_id")
        .count()
        .filter(col("count") > SITTINGS_PER_TASK)
    )
    sort_prefix = ("entry_date", "entry_type", "assessment_name")
    numbered = number_rows(
        entries,
        within="student_id",
        order=nulls_last_key(*sort_prefix, "score", "passed"),
        coarse_order=nulls_last_key(
            *sort_prefix,
            equal_width_bin("score", *settings.ranges.score, SCORE_RANGE_BUCKETS),
        ),
        name="entry_no",
        large=materialize(skewed_learners.select("student_id")),
    )
    # A learner's activity entries share one window partition; each assessment entry gets its own.
    is_activity = col("entry_type") == ACTIVITY_ENTRY
    date_window = Window.partitionBy(
        "student_id", when(~is_activity, col("entry_no"))
    ).orderBy(unix_date("entry_date"))
    with_rolling_count = numbered.withColumn(
        "active_days_7",
        F.sum(when(is_activity, 1)).over(date_window.rangeBetween(-6, 0)),
    )
    timelines = with_rolling_count.join(
        materialize(learners.select("student_id", "risk_band")).hint("merge"),
        "student_id",
    )
    active_days = col("active_days_7").cast("int")
    return timelines.select(
        "student_id",
        "entry_no",
        "risk_band",
        *daily_activity.columns[1:],
        active_days,
        *result_cols,
    )
