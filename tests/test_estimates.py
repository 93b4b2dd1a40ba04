"""Test that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from termwatch.analytics import estimates
from termwatch.plain_sql import build_sql
from termwatch.plans import learners, overview
from tests.support import assert_same_rows, index_by, day, run_sql

DELIVERIES = ["medium", "awkward", "empty"]


@pytest.fixture(params=DELIVERIES)
def delivery(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(estimate, values, probability, rank_error):
    values, estimate = [round(value, 9) for value in values], round(estimate, 9)
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (probability + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - rank_error) * len(values) - 1
    )


def test_active_learner_counts_are_exact_below_sketch_capacity(spark, delivery):
    reference_sql = """
        SELECT school_id, date_trunc('week', event_date)::DATE AS week, count(DISTINCT student_id)
        FROM engagement_events
        WHERE student_id IS NOT NULL AND school_id IS NOT NULL AND event_date IS NOT NULL
        GROUP BY CUBE (school_id, week)
        HAVING count(*) > 0
    """
    assert_same_rows(
        overview.approx_active_students(spark, delivery),
        run_sql(delivery, reference_sql).fetchall(),
    )


def test_large_active_learner_counts_are_within_tolerance_and_ignore_duplicates(spark):
    events_df = spark.range(300_000).select(
        col("id").cast("string").alias("student_id"),
        (col("id") % 3).cast("string").alias("school_id"),
        lit(day(1)).alias("event_date"),
    )
    counts_df = estimates.active_students(events_df)
    for row in counts_df.collect():
        assert row.active_students == pytest.approx(
            100_000 if row.school_id else 300_000, rel=0.03
        )
    assert_same_rows(
        estimates.active_students(events_df.union(events_df).repartition(5)), counts_df
    )


def test_feature_quantiles_are_within_rank_error_bound(spark, delivery):
    features = run_sql(delivery, build_sql("student_features")).df()
    quantiles = index_by(
        ("feature", "pct"), learners.approx_feature_quantiles(spark, delivery)
    )
    assert len(quantiles) == 20
    for (feature, percentile), row in quantiles.items():
        values = features[feature].dropna().tolist()
        assert row.learners == len(values)
        if values:
            assert_rank_within(row.estimate, values, percentile / 100, 0.001)
        else:
            assert row.estimate is None


def test_session_minute_quantiles_are_within_rank_error_bound(spark, delivery):
    reference_sql = f"""
        SELECT grade, activity_type, list(minutes_spent)
        FROM ({build_sql("clean_events")}) JOIN ({build_sql("clean_students")}) USING (student_id)
        WHERE minutes_spent IS NOT NULL AND activity_type IN
            ('lesson_view', 'quiz_attempt', 'assignment_submit', 'video_watch', 'discussion_post')
        GROUP BY ALL
    """
    minutes_by_group = {
        (grade, activity): minutes
        for grade, activity, minutes in run_sql(delivery, reference_sql).fetchall()
    }
    actual = index_by(
        ("grade", "activity_type"), learners.approx_session_minutes(spark, delivery)
    )
    assert actual.keys() == minutes_by_group.keys()
    for group, row in actual.items():
        assert (
            row.sessions == len(minutes_by_group[group])
            and row.median_minutes <= row.p90_minutes
        )
        assert_rank_within(row.median_minutes, minutes_by_group[group], 0.5, 0.005)
        assert_rank_within(row.p90_minutes, minutes_by_group[group], 0.9, 0.005)
