"""Test the term refresh and other publishing jobs: strict mode, missing stages, resuming and overwriting."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from termwatch import DEFAULTS
from termwatch.catalog import get_all_queries
from termwatch.errors import (
    MissingStageError,
    OrphanKeyError,
    QualityError,
    RelationshipError,
    SettingsError,
)
from termwatch.jobs import dashboard_model, exports, refresh, stages
from termwatch.plans.program import Refreshed
from termwatch.session import get_checkpoint_dir
from termwatch.sources import schemas, tables
from termwatch.sources.store import TableStore
from tests.support import (
    Stopped,
    assert_matches_sql,
    list_data_files,
    simulate_interrupted_write,
    write_delivery,
)


def list_files_by_stage(output_dir):
    return {
        stage.name: [list_data_files(output_dir / name) for name in stage.writes]
        for stage in stages.STAGES
    }


def test_interrupted_refresh_resumes_and_matches_uninterrupted_run(
    spark, small, tmp_path, monkeypatch
):
    simulate_interrupted_write(monkeypatch, tables.SEGMENT_SUMMARY)
    with pytest.raises(Stopped):
        refresh.term_refresh(spark, small, tmp_path)
    interrupted_files = list_files_by_stage(tmp_path)

    assert_matches_sql(
        refresh.term_refresh(spark, small, tmp_path), "term_refresh", small
    )
    resumed_files = list_files_by_stage(tmp_path)
    assert [
        name for name in resumed_files if resumed_files[name] == interrupted_files[name]
    ] == ["quality", "clean", "features"]
    store = TableStore(spark, tmp_path)
    for name in (
        tables.FEATURES,
        tables.SEGMENT_SUMMARY,
        tables.RANKINGS,
        tables.FINDINGS,
        *tables.CHART_TABLES,
    ):
        assert_matches_sql(store.read(name), name, small)
    assert_matches_sql(store.read(tables.QUALITY_REPORT), "quality_gate", small)
    assert_matches_sql(store.read(tables.ORPHAN_KEYS), "referential_integrity", small)
    assert store.read(tables.SEGMENTS).columns[:-2] == schemas.STUDENT_FEATURES.names
    assert "The program has 200 learners" in (tmp_path / "key_findings.md").read_text(
        encoding="utf-8"
    )

    assert_matches_sql(
        refresh.term_refresh(spark, small, tmp_path), "term_refresh", small
    )
    assert list_files_by_stage(tmp_path) == resumed_files

    refresh.term_refresh(
        spark, small, tmp_path, DEFAULTS.updated({"sample": {"size": 9}})
    )
    assert [
        name
        for name, files in list_files_by_stage(tmp_path).items()
        if files != resumed_files[name]
    ] == ["charts"]
    assert store.read(tables.SCATTER_CHART).count() == 9


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory):
    """Return refresh output with a nonexistent delivery directory, so reads cannot fall back to raw data.

    Each stage receives only the settings sections it declares, so accessing an undeclared one fails here.
    """
    output_dir = tmp_path_factory.mktemp("refreshed")
    for stage in stages.STAGES:
        stage_settings = SimpleNamespace(
            **{section: getattr(DEFAULTS, section) for section in stage.topics}
        )
        stage.execute(stages.Run(spark, awkward, output_dir, stage_settings))
    return Refreshed(output_dir / "no delivery", output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "bottom_quartile_schools",
        "dashboard_measures",
        "feature_csv_export",
        "outcomes_by_school_type",
        "risk_equity_review",
        "segment_summary",
        "sliced_measures",
        "weekly_leadership_review",
    ],
)
def test_reports_can_read_from_refresh_output(spark, awkward, refreshed, name):
    assert_matches_sql(get_all_queries()[name](spark, refreshed), name, awkward)


def test_stage_reruns_when_settings_or_input_change(spark, tmp_path):
    delivery = write_delivery(tmp_path / "in")
    report_dir = tmp_path / "out" / tables.QUALITY_REPORT
    file_listings = []

    def refresh_writes_report(settings):
        refresh.term_refresh(
            spark, delivery, tmp_path / "out", settings, stage="quality"
        )
        file_listings.append(list_data_files(report_dir))
        return file_listings[-1] not in file_listings[:-1]

    updated_settings = DEFAULTS.updated({"quality": {"students": 0}})
    assert [
        refresh_writes_report(DEFAULTS),
        refresh_writes_report(DEFAULTS),
        refresh_writes_report(updated_settings),
    ] == [True, False, True]
    write_delivery(delivery)
    assert refresh_writes_report(updated_settings)


def test_downstream_stages_run_standalone_from_stored_tables(spark, small, tmp_path):
    refresh.student_features(spark, small, tmp_path)
    with pytest.raises(
        MissingStageError,
        match="needs school_engagement_rankings .* Run first: segments, rankings$",
    ):
        refresh.term_refresh(spark, small, tmp_path, stage="charts")
    for job in (
        refresh.student_segments,
        refresh.school_engagement_rankings,
        refresh.key_findings,
    ):
        assert_matches_sql(job(spark, None, tmp_path), job.__name__, small)
    engagement_indexes = (
        pq.read_table(tmp_path / tables.RANKINGS)["engagement_index"]
        .drop_null()
        .to_pylist()
    )
    assert engagement_indexes == sorted(engagement_indexes, reverse=True)


@pytest.mark.parametrize(
    ("job", "first"),
    [
        (refresh.student_segments, "features"),
        (refresh.school_engagement_rankings, "features, segments"),
        (refresh.key_findings, "features, segments, rankings"),
    ],
)
def test_missing_input_error_lists_upstream_stages(spark, tmp_path, job, first):
    with pytest.raises(MissingStageError, match=f"Run first: {first}$"):
        job(spark, None, tmp_path)


def test_rejects_unknown_stage_and_missing_delivery(spark, tmp_path):
    with pytest.raises(SettingsError, match="choose from quality, clean"):
        refresh.term_refresh(spark, None, tmp_path, stage="polish")
    with pytest.raises(SettingsError, match="needs an input folder"):
        refresh.term_refresh(spark, None, tmp_path)


def test_strict_refresh_raises_after_writing_failed_quality_report(
    spark, small, tmp_path
):
    with pytest.raises(QualityError, match="student_count"):
        refresh.term_refresh(spark, small, tmp_path, strict=True)
    assert [path.name for path in tmp_path.iterdir()] == [tables.QUALITY_REPORT]


def test_strict_cleaning_writes_nothing_when_orphan_keys_exist(
    spark, awkward, tmp_path
):
    with pytest.raises(OrphanKeyError):
        refresh.clean_and_publish(spark, awkward, tmp_path, strict=True)
    assert not list(tmp_path.iterdir())


def test_features_reuse_committed_clean_tables_and_recompute_missing_ones(
    spark, awkward, tmp_path
):
    output_dir = tmp_path / "out"
    delivery = write_delivery(tmp_path / "in")
    refresh.clean_and_publish(spark, awkward, output_dir)
    # Make students available only from the delivery, and the other tables only from the output directory.
    shutil.copy(awkward / "students.parquet", delivery)
    (output_dir / tables.STUDENTS_CLEAN / "_SUCCESS").unlink()
    assert_matches_sql(
        refresh.student_features(spark, delivery, output_dir),
        "student_features",
        awkward,
    )


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, small, awkward, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    exports.feature_csv_export(spark, small, tmp_path)
    assert_matches_sql(
        exports.feature_csv_export(spark, awkward, tmp_path),
        "feature_csv_export",
        awkward,
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"
    for part_file in (tmp_path / "student_features.csv").glob("part-*"):
        assert part_file.read_text(encoding="utf-8").splitlines()[0] == ",".join(
            schemas.STUDENT_FEATURES.names
        )


def test_outreach_lists_are_overwritten_by_empty_results(spark, small, empty, tmp_path):
    assert not exports.outreach_lists(spark, small, tmp_path).isEmpty()
    assert exports.outreach_lists(spark, empty, tmp_path).isEmpty()
    partitions = {
        path.name for path in (tmp_path / "outreach_lists").glob("list_name=*")
    }
    assert partitions == {"list_name=re_engagement", "list_name=academic_support"}


def test_rerunning_review_day_overwrites_only_its_partition(spark, small, tmp_path):
    def list_snapshot_files():
        return {
            path.name: list_data_files(path)
            for path in (tmp_path / "queue_snapshots").iterdir()
        }

    exports.weekly_queue_backfill(spark, small, tmp_path)
    files_before = list_snapshot_files()
    rerun_df = exports.weekly_queue_backfill(spark, small, tmp_path, review_days=[76])
    assert_matches_sql(rerun_df, "weekly_queue_backfill", small)
    assert [
        name
        for name, files in list_snapshot_files().items()
        if files != files_before[name]
    ] == ["review_day=76"]
    with pytest.raises(SettingsError, match="62, 69, 76, 83, 90"):
        exports.weekly_queue_backfill(spark, small, tmp_path, review_days=[75])


def test_dashboard_model_is_queryable_by_table_name_and_can_be_republished(
    spark, empty, small, tmp_path
):
    session = spark.newSession()
    dashboard_model.dashboard_model_publish(
        session, empty, tmp_path / "first", database="board"
    )
    dashboard_model.dashboard_model_publish(
        session, small, tmp_path / "second", database="board"
    )
    query = (
        "SELECT count(*) FROM {0}students JOIN {0}student_segments USING (student_id)"
    )
    assert session.sql(query.format("")).first()[0] == 200
    assert spark.sql(query.format("board.")).first()[0] == 200
    assert len(spark.catalog.listTables("board")) == 7
    assert list_data_files(tmp_path / "first" / "students")


@pytest.mark.parametrize(
    ("changed", "ids", "complaint"),
    [
        ("students", "AAB", "1 keys of students repeat"),
        (tables.FEATURES, "A", "students and student_features"),
        (tables.SEGMENTS, "ABB", "students and student_segments"),
        (tables.SEGMENTS, "ABC", "students and student_segments"),
    ],
)
def test_rejects_invalid_star_schema_relationships(spark, changed, ids, complaint):
    def make_keys_df(student_ids):
        query = "SELECT id AS student_id, id AS school_id FROM explode(:ids) AS ids(id)"
        return spark.sql(query, {"ids": list(student_ids)})

    table_names = {
        name
        for relationship in dashboard_model.RELATIONSHIPS
        for name in relationship[:2]
    }
    model = dict.fromkeys(table_names, make_keys_df("AB")) | {
        changed: make_keys_df(ids)
    }
    with pytest.raises(RelationshipError, match=complaint):
        dashboard_model.require_valid_relationships(
            dashboard_model.profile_relationships(model)
        )


def test_failed_validation_preserves_published_model(
    spark, empty, small, tmp_path, monkeypatch
):
    dashboard_model.dashboard_model_publish(spark.newSession(), empty, tmp_path)
    published_files = set(tmp_path.rglob("part-*"))
    invalid_relationship = dashboard_model.Relationship(
        "schools", "students", "school_id", one_to_one=True
    )
    monkeypatch.setattr(dashboard_model, "RELATIONSHIPS", [invalid_relationship])
    with pytest.raises(RelationshipError):
        dashboard_model.dashboard_model_publish(spark.newSession(), small, tmp_path)
    assert set(tmp_path.rglob("part-*")) == published_files


def test_repeated_runs_clean_up_intermediate_tables(spark, small, tmp_path):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    entries_before = set(checkpoint_dir.iterdir())
    for _ in range(2):
        assert refresh.student_segments(spark, small, tmp_path).count() == 200
        assert set(checkpoint_dir.iterdir()) == entries_before
