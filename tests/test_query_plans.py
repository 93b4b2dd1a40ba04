"""Test that physical plans avoid operators and patterns that scale poorly."""

from __future__ import annotations

import re

import pytest

from termwatch.catalog import get_all_queries
from termwatch.sources.files import Location
from tests.support import get_physical_plan, spark_conf

QUERIES = get_all_queries()

# One representative query per plan shape.
PLAN_SHAPE_QUERIES = [
    "at_risk_queue",
    "baseline_propensity",
    "dropout_after_transfer",
    "dropout_by_inactivity",
    "dropout_hazard_checks",
    "dropout_hazard_ratios",
    "dropout_survival",
    "funnel_time_to_stage",
    "key_findings",
    "learner_assessment_history",
    "load_event_files",
    "orphan_key_matches",
    "quality_gate",
    "referential_integrity",
    "retention_cohorts",
    "risk_equity_review",
    "school_engagement",
    "school_rank_movement",
    "school_trend",
    "sliced_measures",
    "support_allocation",
    "weekly_leadership_review",
    "weekly_queue_backfill",
]


@pytest.fixture
def plans_of(spark, small, monkeypatch):
    """Yield a function that returns the physical plans of a query's writes and result, with auto-broadcast disabled."""
    plans = []
    original_write_parquet = Location.write_parquet

    def write_parquet_spy(path, df, **options):
        plans.append(get_physical_plan(df))
        return original_write_parquet(path, df, **options)

    def capture_plans(query_name):
        plans.append(get_physical_plan(QUERIES[query_name](spark, small)))
        return "\n".join(plans)

    monkeypatch.setattr(Location, "write_parquet", write_parquet_spy)
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield capture_plans


def get_event_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each scan of the events table."""
    scans = re.findall(r"FileScan parquet \[(.*?)\] .*engagement_events\.parquet", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.mark.parametrize("name", PLAN_SHAPE_QUERIES)
def test_plans_avoid_unscalable_operators_and_scan_events_at_most_once(plans_of, name):
    plan = plans_of(name)
    assert not re.findall(
        "EvalPython|InPandas|CartesianProduct|NestedLoop|BroadcastExchange|collect_list",
        plan,
    )
    assert len(get_event_scan_columns(plan)) <= 1


@pytest.mark.parametrize(
    "name",
    ["school_rank_intervals", "school_trend_breaks", "sessions_by_school_at_the_time"],
)
def test_plans_collecting_dates_or_resamples_avoid_other_unscalable_operators_and_scan_events_once(
    plans_of, name
):
    plan = plans_of(name)
    assert not re.findall(
        "EvalPython|InPandas|CartesianProduct|NestedLoop|BroadcastExchange", plan
    )
    assert len(get_event_scan_columns(plan)) == 1


@pytest.mark.parametrize(
    "name",
    ["school_trend_breaks", "sessions_by_school_at_the_time", "support_allocation"],
)
def test_plans_avoid_single_partition_exchange(plans_of, name):
    assert "SinglePartition" not in plans_of(name)


def test_dropout_within_schools_uses_equi_join_and_does_not_scan_events(plans_of):
    plan = plans_of("dropout_within_schools")
    assert not re.findall(
        "EvalPython|CartesianProduct|NestedLoop|BroadcastExchange|SinglePartition", plan
    )
    assert not get_event_scan_columns(plan)


def test_at_risk_queue_prunes_event_columns_and_avoids_expand(plans_of):
    plan = plans_of("at_risk_queue")
    assert get_event_scan_columns(plan) == [{"student_id", "event_date", "day_number"}]
    assert "Expand" not in plan


def test_support_load_prunes_event_metric_columns(plans_of):
    required_columns = {
        "event_id",
        "student_id",
        "school_id",
        "event_date",
        "day_number",
        "record_no",
    }
    assert get_event_scan_columns(plans_of("support_load")) == [required_columns]


def test_upload_load_pushes_down_filter_and_parses_lines_once_per_scan(plans_of):
    plan = plans_of("load_school_files")
    assert (
        plan.count("EqualTo(dataset,schools)") == plan.count("regexp_extract_all") == 2
    )


def test_comparison_and_sample_apply_limits_per_partition(plans_of):
    assert "row_number(), 5, Partial" in plans_of("school_comparison")
    assert "TakeOrderedAndProject(limit=1200" in plans_of("accuracy_vs_attempts")


def test_clean_and_publish_deduplicates_full_events_table_only_once(plans_of):
    dedup_plans = [
        plan
        for plan in plans_of("clean_and_publish").split("== Physical")
        if "GroupLimit [event_id" in plan
    ]
    assert ["LeftSemi" in plan for plan in dedup_plans] == [True, False]


def test_student_segments_scans_schools_once(plans_of):
    assert plans_of("student_segments").count("schools.parquet") == 1
