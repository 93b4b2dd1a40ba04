"""Jobs that export tables for downstream teams and tools."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from termwatch.analytics import activity, quality, queue, release, risk, support
from termwatch.errors import MissingStageError, SettingsError
from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import alias_columns
from termwatch.functions.numeric import sum_columns
from termwatch.operators.joins import join_summaries, union_by_name
from termwatch.plans.program import Program
from termwatch.session import run_concurrently
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources import schemas, tables
from termwatch.sources.delivery import Delivery
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize, scratch_scope
from termwatch.sources.store import TableStore

logger = logging.getLogger(__name__)

# This secret is public, so it is only suitable for test releases.
EXAMPLE_SECRET = "term-2025"

# One column of each type, plus the free-text columns most likely to be corrupted by a CSV round trip.
ROUND_TRIP_COLUMNS = (
    "student_id",
    "school_name",
    "device_access",
    "internet_quality",
    "enrollment_date",
    "dropped_out",
    "dropout_day",
    "total_sessions",
    "avg_accuracy",
    "risk_score",
)


@scratch_scope()
def dataset_summary(
    spark: SparkSession, data_dir: FolderPath, output_dir: FolderPath | None = None
) -> DataFrame:
    """Write a delivery's row counts and dropout rate as CSV."""
    summary_df = quality.dataset_summary(*Delivery(spark, data_dir).tables)
    return TableStore(spark, output_dir).write_csv("dataset_summary", summary_df)


@scratch_scope()
def feature_csv_export(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the full feature table as CSV, and return `ROUND_TRIP_COLUMNS` read back from the output.

    The round trip is lossless, except that empty strings are read back as null.
    """
    features_df = (
        Program(spark, data_dir, settings).full_features().to(schemas.STUDENT_FEATURES)
    )
    return (
        TableStore(spark, output_dir)
        .write_csv(tables.FEATURES, features_df)
        .select(*ROUND_TRIP_COLUMNS)
    )


@scratch_scope()
def clean_csv_export(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the four clean tables as CSV in the source schema, and count the rows and non-null cells read back."""
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    export_tasks = [
        partial(store.write_csv, name, df.select(*dataset.columns))
        for name, dataset, df in zip(
            tables.CLEAN_TABLES, schemas.DATASETS, program.clean_tables
        )
    ]
    with program.raw.bounded_tasks():
        written_dfs = run_concurrently(spark, export_tasks)
    return union_by_name(
        df.agg(
            *alias_columns(
                table_name=lit(name),
                row_count=row_count(),
                filled_cells=sum_columns(map(count, df.columns)),
            )
        )
        for name, df in zip(tables.CLEAN_TABLES, written_dfs)
    )


@scratch_scope()
def outreach_lists(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write this week's re-engagement and academic-support lists, partitioned by list name."""
    outreach_df = risk.outreach_lists(
        Program(spark, data_dir, settings).measures, settings
    )
    list_names = [risk.REENGAGEMENT_LIST, risk.ACADEMIC_LIST]
    return TableStore(spark, output_dir).replace_partitions(
        "outreach_lists", outreach_df, "list_name", list_names
    )


@scratch_scope()
def weekly_queue_backfill(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    review_days: Sequence[int] | None = None,
) -> DataFrame:
    """Write a snapshot of the outreach queue for each weekly review of the final month.

    If `review_days` is given, only those partitions are overwritten. Returns all stored snapshots.
    """
    scheduled_days = settings.term.review_days
    requested_days = sorted(set(review_days or scheduled_days))
    if not set(requested_days) <= set(scheduled_days):
        raise SettingsError(
            f"Reviews are held on days {scheduled_days}, not on all of {requested_days}"
        )
    program = Program(spark, data_dir, settings)
    history_df = queue.build_queue_history(
        program.students,
        program.raw.events,
        program.raw.assessments,
        scheduled_days,
        settings,
    )
    return TableStore(spark, output_dir).replace_partitions(
        "queue_snapshots", history_df, "review_day", requested_days
    )


@scratch_scope()
def learner_drillthrough(
    spark: SparkSession,
    data_dir: FolderPath | None,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    learners: Sequence[str] | None = None,
) -> DataFrame:
    """Write a timeline of each learner's active days and assessment results, for staff to look up by learner ID.

    If `learners` is given, returns only their entries, in order; unknown IDs match no rows. If `data_dir` is None,
    reads the stored timelines without writing. Each file is sorted by ID, so a lookup skips most Parquet pages.
    """
    store = TableStore(spark, output_dir)
    if data_dir is not None:
        program = Program(spark, data_dir, settings)
        risk_bands_df = join_summaries(
            program.students.select("student_id"),
            program.queue.select("student_id", "risk_band"),
        )
        timelines_df = activity.build_learner_timelines(
            risk_bands_df, program.events, program.assessments, settings
        )
        with program.raw.bounded_tasks():
            store.write(
                tables.TIMELINES,
                timelines_df.sortWithinPartitions("student_id", "entry_no"),
            )
    elif not store.has(tables.TIMELINES):
        raise MissingStageError(
            f"{store.folder.path} has no timelines yet; run this job with an input folder first"
        )
    stored_df = store.read(tables.TIMELINES)
    if learners is None:
        return stored_df
    return stored_df.filter(col("student_id").isin(list(learners))).orderBy(
        "student_id", "entry_no"
    )


@scratch_scope()
def support_allocation(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Allocate support places to high-risk learners, most urgent first, within each school's capacity.

    Writes the decision for each learner, and a summary of allocated places and waitlisted learners by school and grade.
    """
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    allocation_df = support.allocate_support_places(
        program.schools, program.students, program.measures, settings
    )
    written_df = store.write(tables.ALLOCATION, allocation_df)
    store.write(tables.ALLOCATION_SUMMARY, support.summarize_allocation(written_df))
    return written_df


@scratch_scope()
def deidentified_release(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    secret: str = EXAMPLE_SECRET,
) -> DataFrame:
    """Publish pseudonymized learner outcomes, suppressing quasi-identifiers until the data is k-anonymous.

    Group sizes are validated before anything is written, so a failed check leaves the previous release unchanged.
    A second table reports how many learners were withheld. Neither table contains the secret, but it appears in
    Spark's query plans and event logs, so keep those private.
    """
    if secret == EXAMPLE_SECRET:
        logger.warning(
            "The pseudonyms use the example secret; pass your own before you share this release"
        )
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    segmented_df = program.segments(*release.LEARNER_INPUT_COLUMNS)
    staged_df = materialize(
        release.deidentify_learners(program.schools, segmented_df, secret, settings)
    )
    release.require_k_anonymity(staged_df, settings)
    released_df = store.write(tables.RELEASE, staged_df)
    report_df = store.write(
        tables.RELEASE_REPORT, release.build_release_report(segmented_df, released_df)
    )
    logger.info("Release: %s", report_df.first().asDict())
    return released_df
