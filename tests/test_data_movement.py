"""Test that jobs over the full events table limit shuffles and bound task sizes."""

from __future__ import annotations

import re
from typing import NamedTuple

import pytest

from termwatch.analytics import activity, quality
from termwatch.catalog import get_all_queries
from termwatch.session import bounded_tasks
from termwatch.sources.files import Location
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    make_df,
    spark_conf,
)

QUERIES = get_all_queries()
SPLIT = "spark.sql.files.maxPartitionBytes"
SHARE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FULL_EVENT_SCAN_PATTERN = (
    r"FileScan parquet \[event_id.*correct_answers.*engagement_events\.parquet"
)


class PlanStep(NamedTuple):
    plan: str
    is_bounded: bool


@pytest.fixture
def steps_of(spark, small, monkeypatch):
    """Yield a function that runs a query with auto-broadcast disabled and captures the plans of its writes and result."""
    steps, write_parquet = [], Location.write_parquet

    def record_plan(df):
        partition_sizes = [spark.conf.get(key) for key in (SPLIT, SHARE)]
        steps.append(
            PlanStep(
                get_physical_plan(df), partition_sizes == [str(32 << 20), str(16 << 20)]
            )
        )

    def record_and_write(location, df, **options):
        record_plan(df)
        return write_parquet(location, df, **options)

    def run_query(name):
        record_plan(QUERIES[name](spark, small))
        return steps

    monkeypatch.setattr(Location, "write_parquet", record_and_write)
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield run_query


def assert_bounded(steps: list[PlanStep], pattern: str) -> None:
    assert {step.is_bounded for step in steps if re.search(pattern, step.plan)} == {
        True
    }


def test_bounded_tasks_scales_shuffle_partitions_and_restores_conf(spark):
    def get_conf_values():
        return [
            spark.conf.get(key, None) for key in (SPLIT, SHARE, INITIAL_PARTITIONS_KEY)
        ]

    with spark_conf(spark, {SPLIT: "1g", SHARE: "1m"}):
        with bounded_tasks(spark, 1000):
            assert get_conf_values() == [str(32 << 20), "1m", None]
        with pytest.raises(KeyError), bounded_tasks(spark, 8 << 30):
            assert get_conf_values() == [str(32 << 20), "1m", "1024"]
            raise KeyError
        assert get_conf_values() == ["1g", "1m", None]


def test_timelines_are_written_in_one_step_with_three_event_shuffles(steps_of):
    (step,) = (
        step
        for step in steps_of("learner_drillthrough")[:-1]
        if "entry_date" in step.plan
    )
    leading_keys = re.findall(r"Exchange \w+\((\w+)#", step.plan)
    # One of the student_id shuffles is for the risk bands rather than the events.
    assert sorted(leading_keys) == [
        "event_id",
        "student_id",
        "student_id",
        "student_id",
    ]
    assert step.is_bounded


def test_timelines_match_sql_when_numbering_spans_multiple_tasks(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(activity, "SITTINGS_PER_TASK", 4)
    with spark_conf(spark, FORCE_SHUFFLE_CONF):
        assert_matches_sql(
            QUERIES["learner_drillthrough"](spark, awkward),
            "learner_drillthrough",
            awkward,
        )


@pytest.mark.parametrize(
    "name", ["school_trend", "engagement_trend", "sliced_engagement_trend"]
)
def test_trends_count_learner_days_in_bounded_tasks(steps_of, name):
    assert_bounded(steps_of(name), r"engagement_events\.parquet")


def test_school_history_shuffles_dates_only_as_bitmasks(steps_of):
    steps = steps_of("sessions_by_school_at_the_time")
    assert not any(
        re.search(r"Exchange \w+\([^)]*event_date", step.plan) for step in steps
    )
    assert_bounded(steps, "event_id#")


def test_refresh_sorts_full_events_in_bounded_tasks_and_does_not_shuffle_by_relation(
    steps_of,
):
    steps = steps_of("term_refresh")
    assert_bounded(steps, FULL_EVENT_SCAN_PATTERN)
    assert not any("Exchange hashpartitioning(relation" in step.plan for step in steps)


def test_trend_break_detection_runs_in_bounded_tasks(steps_of):
    assert_bounded(
        steps_of("school_trend_breaks"), r"engagement_events\.parquet|collect_list"
    )


@pytest.mark.parametrize("name", ["term_restatement", "late_event_merge"])
def test_merges_write_initial_events_in_bounded_tasks(spark, steps_of, name):
    assert_bounded(steps_of(name), FULL_EVENT_SCAN_PATTERN)
    assert spark.conf.get(SPLIT, None) is None


@pytest.mark.parametrize("name", ["clean_and_publish", "dashboard_model_publish"])
def test_publishing_sorts_full_events_in_bounded_tasks(steps_of, name):
    assert_bounded(steps_of(name), FULL_EVENT_SCAN_PATTERN)


def test_orphan_rows_are_counted_without_shuffling_events(spark):
    foreign_keys = [
        ("A", "S1"),
        ("A", "gone"),
        ("nobody", "S1"),
        ("nobody", "gone"),
        ("nobody", "gone"),
    ]
    events_df = make_df(spark, "student_id string, school_id string", foreign_keys)
    orphan_keys = [
        (quality.EVENT_STUDENT, "nobody", 3),
        (quality.EVENT_SCHOOL, "gone", 3),
    ]
    orphans_df = make_df(
        spark, "relation string, missing_key string, orphan_rows long", orphan_keys
    )
    count_df = quality.count_orphan_rows(events_df, orphans_df)["engagement_events"]
    assert_same_rows(count_df, [(4,)])
    assert "hashpartitioning" not in get_physical_plan(count_df)
