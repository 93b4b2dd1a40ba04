"""Approximate aggregates based on mergeable sketches, trading a small, known error for faster refreshes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from termwatch import labels
from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import any_null, alias_columns, explode_records
from termwatch.functions.days import week_start
from termwatch.operators.joins import salted_lookup_join

# Each theta sketch retains the 2^14 smallest hashes: exact up to that many learners, with 0.8% relative error above it.
SKETCH_SIZE_LOG2 = 14

QUANTILE_FEATURES = (
    "engagement_rate",
    "avg_accuracy",
    "avg_assessment_score",
    "risk_score",
)
QUANTILE_PERCENTS = (25, 30, 50, 70, 75)

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
FEATURE_PERCENTILE_ACCURACY = 10_000
MINUTES_PERCENTILE_ACCURACY = 1_000


def active_students(events: DataFrame) -> DataFrame:
    """Estimate distinct learners by session school and week. Total rows have a null school or week.

    Sessions are scanned once, and totals are computed by merging the sketches. A theta sketch depends only on the
    set of input ids, so duplicates and row order do not affect the estimates.
    """
    # Hash the ids first because the sketch ignores empty strings.
    learner_sketch = theta_sketch_agg(xxhash64("student_id"), SKETCH_SIZE_LOG2)
    merged_sketch = theta_union_agg("learners", SKETCH_SIZE_LOG2)
    return (
        events.filter(~any_null(["student_id", "school_id", "event_date"]))
        .groupBy("school_id", week_start("event_date").alias("week_start"))
        .agg(learner_sketch.alias("learners"))
        .cube("school_id", "week_start")
        .agg(theta_sketch_estimate(merged_sketch).alias("active_students"))
    )


def estimate_feature_quantiles(features: DataFrame) -> DataFrame:
    """Estimate the quartiles and segment cutoffs for each of `QUANTILE_FEATURES`."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    feature_stats = features.agg(
        *[count(name).alias(f"{name}_count") for name in QUANTILE_FEATURES],
        *[
            percentile_approx(name, probabilities, FEATURE_PERCENTILE_ACCURACY).alias(
                name
            )
            for name in QUANTILE_FEATURES
        ],
    )
    return feature_stats.select(
        explode_records(
            {
                "feature": name,
                "pct": percent,
                "learners": col(f"{name}_count"),
                "estimate": col(name)[index],
            }
            for name in QUANTILE_FEATURES
            for index, percent in enumerate(QUANTILE_PERCENTS)
        )
    )


def estimate_session_length_quantiles(
    students: DataFrame, events: DataFrame, skewed_student_ids: Iterable[str] = ()
) -> DataFrame:
    """Estimate the median and 90th percentile of cleaned session lengths by grade and activity type.

    Every session is joined to its learner's grade, so `skewed_student_ids` are salted to spread their rows across tasks.
    """
    grades = students.select("student_id", "grade")
    valid_events = events.filter(
        col("minutes_spent").isNotNull()
        & col("activity_type").isin(*labels.ACTIVITY_TYPES)
    )
    quantiles = percentile_approx(
        "minutes_spent", [0.5, 0.9], MINUTES_PERCENTILE_ACCURACY
    )
    return (
        salted_lookup_join(
            valid_events,
            grades,
            "student_id",
            skewed_student_ids,
            spread_by="event_id",
            how="inner",
        )
        .groupBy("grade", "activity_type")
        .agg(
            *alias_columns(
                sessions=row_count(),
                median_minutes=quantiles[0],
                p90_minutes=quantiles[1],
            )
        )
    )
