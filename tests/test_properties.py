"""Test general invariants: sort order, idempotent cleaning, and results unaffected by duplicates or partitioning."""

from __future__ import annotations

import pytest

from termwatch.analytics import cleaning
from termwatch.catalog import get_all_queries
from termwatch.plans.program import Program
from termwatch.sources import schemas
from termwatch.sources.delivery import Delivery
from tests.support import assert_same_rows, spark_conf


def nulls_last_key(value):
    return value is None, value


SORT_KEYS = {
    "at_risk_queue": lambda row: (
        -row.risk_score_100,
        -row.inactive_days,
        row.recent_active_days,
    ),
    "school_engagement": lambda row: (-row.active_day_rate, -row.recent_active_rate),
    "school_ranking": lambda row: row.school_rank,
    "retention_cohorts": lambda row: [nulls_last_key(value) for value in row[:3]],
    "dropoff_funnel": lambda row: (
        nulls_last_key(row.assignment_to_retained_rate),
        -row.enrolled,
    ),
    "segment_summary": lambda row: -row.avg_risk_score,
    "school_comparison": lambda row: row.engagement_index,
}

CLEANERS = {
    "schools": cleaning.clean_schools,
    "students": cleaning.clean_students,
    "engagement_events": cleaning.clean_events,
    "assessments": cleaning.clean_assessments,
}

ADVERSARIAL_SESSION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_follow_documented_sort_order(spark, medium, name):
    keys = list(map(SORT_KEYS[name], get_all_queries()[name](spark, medium).collect()))
    assert len(keys) > 1 and keys == sorted(keys)


@pytest.mark.parametrize("dataset", schemas.DATASETS, ids=lambda dataset: dataset.name)
def test_cleaning_is_idempotent(spark, awkward, dataset):
    clean = CLEANERS[dataset.name]
    cleaned_df = clean(Delivery(spark, awkward).read(dataset))
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_features_are_identical_after_repartitioning_and_duplicating_rows(
    spark, awkward, tmp_path
):
    for dataset in schemas.DATASETS:
        df = Delivery(spark, awkward).read(dataset)
        replayed_df = df.union(df) if dataset.bookkeeping else df
        replayed_df.repartition(7).write.parquet(
            str(tmp_path / f"{dataset.name}.parquet")
        )
    expected = Program(spark, awkward).full_features().collect()
    with spark_conf(spark, ADVERSARIAL_SESSION_CONF):
        assert sorted(Program(spark, tmp_path).full_features().collect()) == sorted(
            expected
        )
