"""Test that streaming results are independent of batch boundaries, event order, replays and restarts."""

from __future__ import annotations

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termwatch.sources.files import Location
from termwatch.streaming import learners, sessions
from termwatch.streaming.runner import Pace
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_event,
    get_physical_plan,
    simulate_interrupted_write,
    make_student,
    write_delivery,
)

JOBS = [
    sessions.stream_clean_events,
    sessions.stream_school_daily_activity,
    sessions.stream_quality_monitor,
    learners.stream_at_risk_queue,
    learners.stream_inactivity_alerts,
]


def copy_delivery_without_sessions(delivery, target_dir):
    """Copy the delivery with an empty events directory to stream from, and return the paths of both."""
    shutil.copytree(
        delivery, target_dir, ignore=shutil.ignore_patterns("engagement_events.parquet")
    )
    (target_dir / "engagement_events.parquet").mkdir()
    return target_dir, target_dir / "engagement_events.parquet"


@pytest.mark.parametrize("job", JOBS)
def test_batches_restarts_and_replays_do_not_change_the_result(
    spark, awkward, tmp_path, monkeypatch, job
):
    (delivery, events_dir), output_dir = (
        copy_delivery_without_sessions(awkward, tmp_path / "in"),
        tmp_path / "out",
    )
    events = pq.read_table(awkward / "engagement_events.parquet")
    pq.write_table(events[:2000], events_dir / "first.parquet")
    pq.write_table(events[2000:4000], events_dir / "second.parquet")

    simulate_interrupted_write(monkeypatch, "00000002-upsert")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, delivery, output_dir, pace=Pace(files_per_batch=1))
    job(spark, delivery, output_dir)

    # Simulate a crash after the batch was written but before Spark committed it to the checkpoint.
    for commit_file in output_dir.glob("*/_checkpoint/commits/*1*"):
        commit_file.unlink()
    pq.write_table(events[4000:], events_dir / "third.parquet")
    assert_matches_sql(job(spark, delivery, output_dir), job.__name__, awkward)


def test_single_day_batch_pushes_date_filter_down_to_stored_tables(
    spark, empty, tmp_path, monkeypatch
):
    delivery, events_dir = copy_delivery_without_sessions(empty, tmp_path / "in")
    pq.write_table(
        make_arrow_table("engagement_events", [make_event("A", 1), make_event("A", 2)]),
        events_dir / "first.parquet",
    )
    sessions.stream_school_daily_activity(spark, delivery, tmp_path / "out")
    pq.write_table(
        make_arrow_table("engagement_events", [make_event("A", 2, event_id="new")]),
        events_dir / "second.parquet",
    )
    scans = []
    original_write_parquet = Location.write_parquet

    def write_parquet_spy(path, df):
        scans.extend(
            line
            for line in get_physical_plan(df).splitlines()
            if "live_school_days" in line
        )
        return original_write_parquet(path, df)

    monkeypatch.setattr(Location, "write_parquet", write_parquet_spy)
    totals_df = sessions.stream_school_daily_activity(spark, delivery, tmp_path / "out")
    assert_same_rows(
        totals_df.select("event_date", "active_students", "sessions"),
        [(day(1), 1, 1), (day(2), 1, 2)],
    )
    history_scans = [scan for scan in scans if "00000001-" in scan]
    assert len(history_scans) == 2 and all(
        f"EqualTo(event_date,{day(2)})" in scan for scan in history_scans
    )


def test_restart_fails_when_table_is_missing_a_committed_batch(spark, empty, tmp_path):
    delivery, events_dir = copy_delivery_without_sessions(empty, tmp_path / "in")
    pq.write_table(
        make_arrow_table("engagement_events", [make_event("A", 1)]),
        events_dir / "first.parquet",
    )
    sessions.stream_clean_events(spark, delivery, tmp_path / "out")
    (tmp_path / "out" / "live_events" / "00000001-upsert" / "_SUCCESS").unlink()
    pq.write_table(
        make_arrow_table("engagement_events", [make_event("A", 2)]),
        events_dir / "second.parquet",
    )
    with pytest.raises(StreamingQueryException, match="doesn't match its checkpoint"):
        sessions.stream_clean_events(spark, delivery, tmp_path / "out")


def test_late_events_split_shorten_and_retract_alerts(spark, tmp_path):
    delivery, events_dir = copy_delivery_without_sessions(
        write_delivery(tmp_path / "roster", students=[make_student("A")]),
        tmp_path / "in",
    )

    def ingest_and_get_alerts(*active_days):
        new_events = [
            make_event(student_id, day_number)
            for day_number in active_days
            for student_id in ("A", "not on the roster")
        ]
        pq.write_table(
            make_arrow_table("engagement_events", new_events),
            events_dir / f"{active_days[0]}.parquet",
        )
        return learners.stream_inactivity_alerts(
            spark, delivery, tmp_path / "out"
        ).drop("student_id")

    assert_same_rows(ingest_and_get_alerts(40, 91), [(day(40), None, 50)])
    assert_same_rows(
        ingest_and_get_alerts(55, 69, 76), [(day(40), day(55), 14), (day(76), None, 14)]
    )
    assert_same_rows(ingest_and_get_alerts(41, 77), [])


def test_streaming_queue_lists_students_before_any_event_arrives(spark, tmp_path):
    delivery, _ = copy_delivery_without_sessions(
        write_delivery(tmp_path / "roster", students=[make_student("A")]),
        tmp_path / "in",
    )
    queue_df = learners.stream_at_risk_queue(spark, delivery)
    assert_same_rows(
        queue_df.select("student_id", "inactive_days", "risk_band"), [("A", 90, "High")]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, empty, tmp_path
):
    delivery, events_dir = copy_delivery_without_sessions(empty, tmp_path / "in")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            sessions.stream_clean_events,
            spark,
            delivery,
            tmp_path / "out",
            pace=Pace(every="1 second"),
        )
        try:
            for batch_id in range(2):
                new_events = make_arrow_table(
                    "engagement_events", [make_event("A", 1, event_id=f"E{batch_id}")]
                )
                pq.write_table(new_events, tmp_path / "arriving.parquet")
                (tmp_path / "arriving.parquet").rename(
                    events_dir / f"{batch_id}.parquet"
                )
                deadline = time.monotonic() + 120
                while not (
                    tmp_path
                    / "out"
                    / "live_events"
                    / "_checkpoint"
                    / "commits"
                    / str(batch_id)
                ).exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result().select("event_id"), [("E0",), ("E1",)])
