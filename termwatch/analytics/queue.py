"""Build the weekly outreach queue of learners to contact, with the reasons for each.

The 0-100 score is a weighted sum of binary warning flags that staff can verify manually. It is on a different scale
from the feature table's continuous risk score. The queue uses session and assessment data as delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    desc,
    lag,
    lit,
    percentile,
    try_divide,
    when,
)

from termwatch import labels
from termwatch.analytics.reviews import Review, build_learner_snapshots
from termwatch.functions.aggregates import (
    exact_mean,
    non_null_fraction_where,
    row_count,
)
from termwatch.functions.columns import (
    case_when,
    to_indicator,
    null_to_false,
    alias_columns,
)
from termwatch.functions.days import days_since, term_day
from termwatch.functions.numeric import sum_columns, nan_to_null, round_half_up
from termwatch.operators import rollup
from termwatch.operators.joins import join_summaries
from termwatch.settings import DEFAULTS, Settings

QUEUE_COLUMNS = (
    "student_id",
    "school_id",
    "grade",
    "device_access",
    "internet_quality",
    "socioeconomic_band",
    "early_active_days",
    "recent_active_days",
    "inactive_days",
    "avg_score",
    "pass_rate",
    "declining_engagement_flag",
    "inactive_14_day_flag",
    "low_pass_rate_flag",
    "poor_internet_flag",
    "shared_device_flag",
    "risk_score_100",
    "risk_band",
    "recommended_action",
)


def window_activity(review: Review) -> dict[str, rollup.Measure]:
    """Return measures for active days in the early and recent windows, and for the last active day."""
    day = col("day_number")
    return {
        "early_active_days": rollup.distinct_days(
            day.between(*review.term.early_window)
        ),
        "recent_active_days": rollup.distinct_days(
            day.between(*review.term.recent_window)
        ),
        "last_active_day": rollup.max_measure(when(review.sees_session(), day)),
    }


def sitting_results(review: Review) -> dict[str, Column]:
    """Return aggregate expressions for mean assessment score and pass rate. A null pass flag counts as a fail."""
    in_review_period = review.sees_sitting()
    return {
        "avg_score": exact_mean(when(in_review_period, nan_to_null("score"))),
        "pass_rate": non_null_fraction_where(
            null_to_false("passed"), among=in_review_period
        ),
    }


def engagement_windows(
    students: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the queue's activity measures, total minutes and mean accuracy for all learners, including dropouts."""
    activity = rollup.aggregate_by_learner(
        events,
        **window_activity(Review(settings.term)),
        avg_accuracy=rollup.mean(nan_to_null("accuracy_rate")),
        total_minutes=rollup.decimal_sum_measure(nan_to_null("minutes_spent")),
    )
    learners = join_summaries(students.select("student_id", "school_id"), activity)
    return learners.fillna(
        0, ["early_active_days", "recent_active_days", "total_minutes"]
    )


def score_learners(learners: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the warning flags, risk score, risk band and recommended action.

    `learners` must contain the roster columns, `review_day`, `pass_rate` and the `window_activity` measures.
    """
    queue_settings = settings.queue
    is_declining = col("recent_active_days") < col("early_active_days")
    is_inactive = col("inactive_days") >= settings.term.lapse_days
    is_failing = col("pass_rate") < queue_settings.low_pass_rate_below
    flag_rules = {
        "declining_engagement_flag": (is_declining, queue_settings.declining_points),
        "inactive_14_day_flag": (is_inactive, queue_settings.inactive_points),
        "low_pass_rate_flag": (is_failing, queue_settings.low_pass_rate_points),
        "poor_internet_flag": (
            col("internet_quality") == labels.POOR_INTERNET,
            queue_settings.poor_internet_points,
        ),
        "shared_device_flag": (
            col("device_access") == labels.SHARED_PHONE,
            queue_settings.shared_device_points,
        ),
        "low_band_flag": (
            col("socioeconomic_band") == labels.LOW_BAND,
            queue_settings.low_band_points,
        ),
    }
    score = col("risk_score_100")
    band_rules = [
        (score >= queue_settings.critical_from, labels.CRITICAL),
        (score >= queue_settings.high_from, labels.HIGH),
        (score >= queue_settings.moderate_from, labels.MODERATE),
    ]
    action_rules = [
        (is_inactive, labels.CALL_GUARDIAN),
        (is_failing, labels.ASSIGN_SUPPORT),
        (is_declining, labels.SEND_NUDGE),
    ]
    return (
        learners.withColumn(
            "inactive_days", days_since("last_active_day", col("review_day"))
        )
        .withColumns(
            {
                name: to_indicator(condition)
                for name, (condition, _) in flag_rules.items()
            }
        )
        .withColumn(
            "risk_score_100",
            sum_columns(col(name) * weight for name, (_, weight) in flag_rules.items()),
        )
        .withColumn("risk_band", case_when(band_rules, default=labels.LOW))
        .withColumn(
            "recommended_action", case_when(action_rules, default=labels.MONITOR)
        )
    )


def at_risk_queue(
    students: DataFrame,
    events: DataFrame,
    assessments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score all learners known to be enrolled and sort them by descending urgency."""
    learners = build_learner_snapshots(
        [Review(settings.term)],
        students,
        events,
        assessments,
        window_activity,
        sitting_results,
    )
    return (
        score_learners(learners.filter(~col("has_left")), settings)
        .withColumns(
            {
                "avg_score": F.round("avg_score", 1),
                "pass_rate": round_half_up("pass_rate", 3),
            }
        )
        .select(*QUEUE_COLUMNS)
        .orderBy(
            desc("risk_score_100"),
            desc("inactive_days"),
            "recent_active_days",
            "student_id",
        )
    )


def build_queue_history(
    students: DataFrame,
    events: DataFrame,
    assessments: DataFrame,
    review_days: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the queue as of each review day, with each learner's risk band from the previous review.

    Learners who dropped out after a review are included in it. Sessions are filtered by event time, not arrival time.
    """
    reviews = [Review.on_day(settings.term, day) for day in review_days]

    def build_pass_rate_agg(review: Review) -> dict[str, Column]:
        return {"pass_rate": sitting_results(review)["pass_rate"]}

    learners = build_learner_snapshots(
        reviews, students, events, assessments, window_activity, build_pass_rate_agg
    )
    previous_band = lag("risk_band").over(
        Window.partitionBy("student_id").orderBy("review_day")
    )
    return score_learners(learners.filter(~col("has_left")), settings).select(
        "student_id",
        "review_day",
        "inactive_days",
        "risk_score_100",
        "risk_band",
        previous_band.alias("previous_band"),
    )


def count_band_transitions(history: DataFrame) -> DataFrame:
    """Count learners by review day, current band and previous band in the output of `build_queue_history`."""
    transitions = history.groupBy("review_day", "risk_band", "previous_band").agg(
        row_count().alias("students")
    )
    return transitions.withColumn(
        "band_size",
        F.sum("students").over(Window.partitionBy("review_day", "risk_band")),
    )


def backtest_risk_bands(
    history: DataFrame, students: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute later dropouts and median lead time per review day and band from the output of `build_queue_history`.

    `lift` is the band's dropout rate divided by the whole queue's. `cumulative_recall` is the share of later dropouts
    in this band or a more urgent one. Lead times are whole days, so the calendar bounds the number of distinct
    values that `percentile` holds in memory.
    """
    lead_days = when(
        col("dropped_out"), term_day("dropout_date", settings.term) - col("review_day")
    )
    agg_exprs = alias_columns(
        students=row_count(),
        later_dropouts=count_if("dropped_out"),
        warning=percentile(lead_days, 0.5),
    )
    band_stats = (
        history.join(students, "student_id")
        .groupBy("review_day", "risk_band")
        .agg(*agg_exprs)
    )
    review_window = Window.partitionBy("review_day")
    dropouts = F.sum("later_dropouts")
    band_rank = array_position(
        lit([labels.CRITICAL, labels.HIGH, labels.MODERATE, labels.LOW]),
        col("risk_band"),
    )
    dropout_rate = col("later_dropouts") / col("students")
    metrics = alias_columns(
        dropout_rate=dropout_rate,
        lift=try_divide(
            dropout_rate,
            dropouts.over(review_window) / F.sum("students").over(review_window),
        ),
        cumulative_recall=try_divide(
            dropouts.over(review_window.orderBy(band_rank)),
            dropouts.over(review_window),
        ),
        median_warning_days="warning",
    )
    return band_stats.select(
        "review_day", "risk_band", "students", "later_dropouts", *metrics
    )


def select_urgent_learners(
    queue: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the IDs of learners in the queue's urgent risk bands."""
    return queue.filter(col("risk_band").isin(*settings.queue.urgent_bands)).select(
        "student_id"
    )


def risk_band_by_grade(queue: DataFrame) -> DataFrame:
    """Count queued learners by grade and risk band."""
    return queue.groupBy("grade", "risk_band").agg(row_count().alias("students"))
