"""Test that merges produce the same tables when uploads are replayed, batched or retried after an interruption."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termwatch.analytics import features
from termwatch.jobs import loads, merges
from termwatch.operators.joins import union_by_name
from termwatch.plans.program import Program
from termwatch.sources import tables
from termwatch.sources.schemas import STUDENT_FEATURES
from termwatch.sources.store import TableStore
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    index_by,
    day,
    make_event,
    simulate_interrupted_write,
    make_student,
    make_upload_lines,
    write_delivery,
)


def read_current_features(spark, output_dir):
    return (
        merges.stored_features(TableStore(spark, output_dir))
        .read()
        .select(STUDENT_FEATURES.names)
    )


def test_roster_upsert_handles_out_of_order_and_replayed_files(
    spark, awkward, tmp_path
):
    delivery = shutil.copytree(awkward, tmp_path / "in")
    lines_path = awkward / "upload_lines.parquet"
    for file_name in (
        "students_1.csv",
        "students_0.csv",
        "students_2.csv",
        "students_1.csv",
    ):
        pq.write_table(
            pq.read_table(lines_path, filters=[("file_name", "=", file_name)]),
            delivery / lines_path.name,
        )
        roster_df = merges.roster_upsert(spark, delivery, tmp_path / "out")
    assert_matches_sql(roster_df, "roster_upsert", awkward)


@pytest.mark.parametrize(
    ("job", "stopped_at"),
    [
        (merges.roster_upsert, "00000001-upsert"),
        (merges.late_event_merge, "00000000-insert"),
        (merges.late_event_merge, "00000001-insert"),
        (merges.late_assessment_merge, "00000001-insert"),
    ],
)
def test_retrying_interrupted_merge_does_not_lose_or_duplicate_rows(
    spark, awkward, tmp_path, monkeypatch, job, stopped_at
):
    simulate_interrupted_write(monkeypatch, stopped_at)
    with pytest.raises(Stopped):
        job(spark, awkward, tmp_path)
    assert_matches_sql(job(spark, awkward, tmp_path), job.__name__, awkward)


def test_late_event_merge_is_idempotent(spark, awkward, tmp_path):
    total_columns = ["event_date", "total_events", "total_minutes"]
    first_run_rows = (
        merges.late_event_merge(spark, awkward, tmp_path)
        .select(total_columns)
        .collect()
    )
    second_run_df = merges.late_event_merge(spark, awkward, tmp_path)
    assert_same_rows(second_run_df.select(total_columns), first_run_rows)
    assert second_run_df.agg(F.sum("inserted_events")).first()[0] == 0
    assert index_by(
        "event_id", merges.stored_events(TableStore(spark, tmp_path)).read()
    )
    assert merges.stored_events(TableStore(spark, tmp_path)).version == 1


def test_retried_restatement_matches_uninterrupted_run(
    spark, awkward, tmp_path, monkeypatch
):
    simulate_interrupted_write(monkeypatch, "stored_assessments/00000001-insert")
    with pytest.raises(Stopped):
        merges.term_restatement(spark, awkward, tmp_path)
    assert_same_rows(
        merges.term_restatement(spark, awkward, tmp_path),
        merges.term_restatement(spark, awkward),
    )
    assert not list(
        tmp_path.glob("stored_*/00000002-*")
    ), "uploads that were merged already should add no version"
    expected_tables = (
        tables.ORPHAN_KEYS,
        tables.FEATURES,
        tables.SEGMENTS,
        tables.SEGMENT_SUMMARY,
        tables.RANKINGS,
    )
    assert all(map(TableStore(spark, tmp_path).has, expected_tables))


def test_incremental_refresh_matches_full_rebuild_after_retry_and_rerun(
    spark, awkward, tmp_path, monkeypatch
):
    program = Program(spark, awkward)
    new_events_df = loads.load_event_files(spark, awkward).join(
        program.events, "event_id", "left_anti"
    )
    all_events_df = union_by_name([program.events, new_events_df])
    rebuilt_rows = features.student_features(
        program.schools, program.students, all_events_df, program.assessments
    ).collect()

    # Interrupt after the events are merged but before the features are updated.
    simulate_interrupted_write(monkeypatch, "stored_features/00000001-upsert")
    with pytest.raises(Stopped):
        merges.incremental_feature_refresh(spark, awkward, tmp_path)
    changed_df = merges.incremental_feature_refresh(spark, awkward, tmp_path)
    assert_matches_sql(changed_df, "incremental_feature_refresh", awkward)
    assert_same_rows(read_current_features(spark, tmp_path), rebuilt_rows)

    assert merges.incremental_feature_refresh(spark, awkward, tmp_path).isEmpty()
    assert_same_rows(read_current_features(spark, tmp_path), rebuilt_rows)


def test_new_event_updates_imputed_accuracy_of_student_without_events(spark, tmp_path):
    delivery = write_delivery(
        tmp_path / "in",
        students=[make_student("active"), make_student("absent")],
        events=[make_event("active", 1, accuracy_rate=0.2)],
        uploads=make_upload_lines(
            "engagement_events",
            "late.csv",
            [f"late,active,S1,{day(1)},1,quiz_attempt,5,1,1,1,1.0"],
        ),
    )
    (changed_row,) = merges.incremental_feature_refresh(
        spark, delivery, tmp_path / "out"
    ).collect()
    assert (
        changed_row.new_sessions,
        changed_row.total_sessions,
        changed_row.active_days,
    ) == (1, 2, 1)
    accuracy_df = read_current_features(spark, tmp_path / "out").select(
        "student_id", "avg_accuracy"
    )
    assert_same_rows(accuracy_df, [("active", 0.6), ("absent", 0.6)])
