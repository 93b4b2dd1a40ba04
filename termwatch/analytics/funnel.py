"""Enrollment-to-retention funnel, computed on sessions as delivered.

Each stage has an independent threshold. Stages are neither nested nor ordered in time, so a later stage can contain
more learners than an earlier one, and a conversion rate can exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    datediff,
    desc,
    lit,
    percentile,
    try_divide,
    when,
)

from termwatch import labels
from termwatch.analytics.slicers import (
    LEARNER_SLICERS,
    SLICE_KEY,
    aggregate_by_slice,
    with_school_slicers,
)
from termwatch.functions.aggregates import row_count, sum_or_zero
from termwatch.functions.columns import (
    to_indicator,
    null_to_false,
    alias_columns,
    explode_records,
)
from termwatch.functions.numeric import round_half_up
from termwatch.operators import rollup
from termwatch.operators.joins import join_summaries
from termwatch.settings import DEFAULTS, FunnelRules, Settings

STAGES = (
    "enrolled",
    "activated",
    "reached_three_active_days",
    "consumed_core_lessons",
    "practiced_with_quizzes",
    "submitted_assignment",
    "retained",
)

# Conversion rate columns, one per pair of consecutive stages.
STEP_RATE_COLUMNS = (
    "enrolled_to_activated_rate",
    "activated_to_three_day_rate",
    "three_day_to_lessons_rate",
    "lessons_to_quiz_rate",
    "quiz_to_assignment_rate",
    "assignment_to_retained_rate",
)

ACTIVITY_COUNT_COLUMNS = (
    "active_days",
    "sessions",
    "lesson_views",
    "quiz_attempts",
    "assignment_submits",
)


def _activity_count_conditions() -> dict[str, Column]:
    """Return the filter condition for each activity count."""
    activity = col("activity_type")
    return {
        "sessions": col("event_id").isNotNull(),
        "lesson_views": activity == labels.LESSON,
        "quiz_attempts": activity == labels.QUIZ,
        "assignment_submits": activity == labels.ASSIGNMENT,
    }


def _get_stage_thresholds(rules: FunnelRules) -> dict[str, tuple[str, int]]:
    """Map each stage between enrollment and retention to its count column and minimum threshold."""
    return {
        "activated": ("sessions", rules.sessions),
        "reached_three_active_days": ("active_days", rules.active_days),
        "consumed_core_lessons": ("lesson_views", rules.lessons),
        "practiced_with_quizzes": ("quiz_attempts", rules.quizzes),
        "submitted_assignment": ("assignment_submits", rules.assignments),
    }


def funnel_flags(
    students: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULTS,
    attribute_columns: Sequence[str] = ("grade",),
) -> DataFrame:
    """Return each learner's school, `attribute_columns`, dropout status, activity counts and a 0/1 flag per stage."""
    rules = settings.funnel
    activity_counts = rollup.aggregate_by_learner(
        events,
        active_days=rollup.distinct_days(),
        **{
            name: rollup.sessions(condition)
            for name, condition in _activity_count_conditions().items()
        },
    )
    stage_conditions = {
        "enrolled": lit(True),
        **{
            stage: col(count_column) >= threshold
            for stage, (count_column, threshold) in _get_stage_thresholds(rules).items()
        },
        "retained": (col("active_days") >= rules.retained_days) & ~col("dropped_out"),
    }
    return (
        join_summaries(
            students.select(
                "student_id", "school_id", *attribute_columns, "dropped_out"
            ),
            activity_counts,
        )
        .fillna(0, ACTIVITY_COUNT_COLUMNS)
        .withColumns({stage: to_indicator(stage_conditions[stage]) for stage in STAGES})
    )


def _step_rate_exprs() -> dict[str, Column]:
    steps = zip(STEP_RATE_COLUMNS, pairwise(STAGES))
    return {
        rate_column: round_half_up(try_divide(stage, prev_stage), 3)
        for rate_column, (prev_stage, stage) in steps
    }


def _chart_agg_exprs(rules: FunnelRules) -> dict[str, Column]:
    """Learners per stage as charts count them. Unlike the `retained` flag, they take an unknown status as staying."""
    retained_count = count_if(
        (col("active_days") >= rules.retained_days) & ~null_to_false("dropped_out")
    )
    return {stage: sum_or_zero(stage) for stage in STAGES} | {
        "retained": retained_count
    }


def dropoff_funnel(
    flags: DataFrame, by: Sequence[str] = ("school_id", "grade")
) -> DataFrame:
    """Compute stage counts and conversion rates per group, sorted by ascending final-step conversion rate."""
    return (
        flags.groupBy(*by)
        .agg(*[F.sum(stage).alias(stage) for stage in STAGES])
        .withColumns(_step_rate_exprs())
        .orderBy(asc_nulls_last(STEP_RATE_COLUMNS[-1]), desc("enrolled"), *by)
    )


def compute_overall_funnel(
    flags: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The whole program's funnel as a chart. Unlike the `retained` flag, it takes an unknown status as staying."""
    rules = settings.funnel
    stage_labels = (
        "Enrolled",
        "Activated",
        f"{rules.active_days}+ Active Days",
        f"{rules.lessons}+ Lessons",
        f"{rules.quizzes}+ Quizzes",
        "Submitted Assignment",
        "Retained",
    )
    totals = flags.agg(*alias_columns(**_chart_agg_exprs(rules)))
    return totals.select(
        explode_records(
            {
                "stage_order": order,
                "stage": label,
                "learners": col(stage),
                "share_of_enrolled": try_divide(stage, "enrolled"),
            }
            for order, (stage, label) in enumerate(zip(STAGES, stage_labels), start=1)
        )
    )


def sliced_funnel(
    schools: DataFrame,
    students: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the `compute_overall_funnel` stage counts and their conversion rates for each non-empty slicer combination."""
    flags = with_school_slicers(
        funnel_flags(students, events, settings, LEARNER_SLICERS), schools
    )
    return aggregate_by_slice(flags, _chart_agg_exprs(settings.funnel)).select(
        *SLICE_KEY, *STAGES, *alias_columns(**_step_rate_exprs())
    )


def assignment_dropoff_by_grade(flags: DataFrame) -> DataFrame:
    """Compute, per grade, the share of assignment submitters who were not retained."""
    return (
        flags.filter(col("submitted_assignment") == 1)
        .groupBy("grade")
        .agg(
            *alias_columns(
                submitted=row_count(), not_retained=count_if(col("retained") == 0)
            )
        )
        .withColumn("dropoff_rate", col("not_retained") / col("submitted"))
    )


def retention_by_school_type(flags: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute the assignment-to-retained rate per school type, excluding learners with no matching school."""
    sum_exprs = alias_columns(submitted=F.sum("submitted"), retained=F.sum("retained"))
    return (
        flags.withColumnRenamed("submitted_assignment", "submitted")
        .groupBy("school_id")
        .agg(*sum_exprs)
        .join(schools, "school_id")
        .groupBy("school_type")
        .agg(*sum_exprs)
        .withColumn("assignment_to_retained_rate", try_divide("retained", "submitted"))
    )


def compute_time_to_stage(
    students: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the median and 90th percentile of days from enrollment to each activity stage, per grade.

    Running totals use daily aggregates rather than individual sessions, and durations are whole days. The date
    range therefore bounds both the window partition size and the number of distinct values `percentile` buffers.
    """
    thresholds = _get_stage_thresholds(settings.funnel)
    daily_counts = (
        events.filter(col("event_date").isNotNull())
        .groupBy("student_id", "event_date")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in _activity_count_conditions().items()
            ]
        )
        .withColumn("active_days", lit(1))
    )
    cumulative_window = (
        Window.partitionBy("student_id")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    stage_dates = (
        daily_counts.withColumns(
            {
                stage: F.sum(count_column).over(cumulative_window) >= threshold
                for stage, (count_column, threshold) in thresholds.items()
            }
        )
        .groupBy("student_id")
        .agg(
            *[
                F.min(when(col(stage), col("event_date"))).alias(stage)
                for stage in thresholds
            ]
        )
    )
    days_to_stage = explode_records(
        {"stage": stage, "wait": datediff(stage, "enrollment_date")}
        for stage in thresholds
    )
    quantiles = percentile("wait", [0.5, 0.9])
    return (
        students.join(stage_dates, "student_id")
        .select("grade", days_to_stage)
        .filter(col("wait").isNotNull())
        .groupBy("grade", "stage")
        .agg(
            *alias_columns(
                learners=row_count(), median_days=quantiles[0], p90_days=quantiles[1]
            )
        )
    )
