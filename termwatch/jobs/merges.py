"""Jobs that incrementally merge uploads into stored tables.

A job's first run initializes its table from the delivery; later runs continue from the stored state.
Each change is committed as one atomic version of a `VersionedTable`, so jobs are safe to interrupt and rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnull, lit, struct
from pyspark.sql.types import StructField, StructType

from termwatch.analytics import engagement_index, features, quality, segments
from termwatch.functions.aggregates import exact_sum, row_count
from termwatch.functions.columns import case_when, null_to_false, alias_columns
from termwatch.functions.numeric import double_lit
from termwatch.jobs.loads import load_uploads
from termwatch.operators.dedupe import first_per_key
from termwatch.operators.joins import (
    HOT_KEY_SHARE,
    lookup_join,
    salted_lookup_join,
    union_by_name,
)
from termwatch.plans.program import Program
from termwatch.session import run_concurrently
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources import schemas, tables
from termwatch.sources.delivery import Delivery
from termwatch.sources.files import FolderPath
from termwatch.sources.schemas import ASSESSMENTS, EVENTS, SCHOOLS, STUDENTS, Dataset
from termwatch.sources.scratch import materialize, scratch_scope
from termwatch.sources.store import TableStore
from termwatch.sources.versioned import VersionedTable

# Identify the source upload of a school or roster row; both are null for rows from the delivery.
_LINEAGE_FIELDS = {"uploaded_at": schemas.TIMESTAMP, "line_id": schemas.LONG}

# Flags learners whose accuracy is imputed with the cohort median, and so depends on other learners' accuracy.
_IMPUTED_FLAG_COLUMN = "accuracy_imputed"

_REFRESHED_LEARNERS_SCHEMA = schemas.build_schema(
    student_id=schemas.TEXT,
    new_sessions=schemas.LONG,
    active_days=schemas.LONG,
    total_sessions=schemas.LONG,
    total_minutes=schemas.DOUBLE,
    avg_accuracy=schemas.DOUBLE,
    last_active_day=schemas.INT,
    engagement_momentum=schemas.LONG,
    risk_score_before=schemas.DOUBLE,
    risk_score=schemas.DOUBLE,
)


def get_dimension_table(store: TableStore, dataset: Dataset) -> VersionedTable:
    """Return the versioned schools or roster table."""
    schema = schemas.build_schema(**dataset.columns, **_LINEAGE_FIELDS)
    return VersionedTable(
        store.folder / f"stored_{dataset.name}", schema, dataset.required
    )


def stored_events(store: TableStore) -> VersionedTable:
    return VersionedTable(
        store.folder / "stored_events", schemas.CLEAN_EVENTS, ["event_id"]
    )


def stored_assessments(store: TableStore) -> VersionedTable:
    """Return the assessments table, keyed by attempt. `day` is the date as a string, so null dates can be in the key."""
    schema = schemas.build_schema(
        **ASSESSMENTS.columns, line_id=schemas.LONG, day=schemas.TEXT
    )
    key_columns = ["student_id", "assessment_name", "day", "score"]
    return VersionedTable(store.folder / "stored_assessments", schema, key_columns)


def stored_features(store: TableStore) -> VersionedTable:
    """Return the feature table. Each version corresponds to the `stored_events` version with the same number."""
    schema = StructType(
        [*schemas.STUDENT_FEATURES, StructField(_IMPUTED_FLAG_COLUMN, schemas.BOOLEAN)]
    )
    return VersionedTable(store.folder / "stored_features", schema, ["student_id"])


def _initialize_and_load(
    table: VersionedTable,
    get_initial_df: Callable[[], DataFrame],
    load_fn: Callable[[], DataFrame],
) -> DataFrame:
    """Initialize the table if it doesn't exist while concurrently loading the uploads, and return the uploaded rows."""

    def create_if_missing() -> None:
        if table.version is None:
            table.create(get_initial_df())

    return run_concurrently(table.folder.spark, [create_if_missing, load_fn])[1]


def _upsert_corrections(table: VersionedTable, uploaded: DataFrame) -> DataFrame:
    """Upsert the latest uploaded record per key, replacing the whole row, and return the table with a `change_type`.

    Each row stores its upload lineage, so replaying an older file can't overwrite newer data.
    """
    lineage = struct(*_LINEAGE_FIELDS)
    latest_df = first_per_key(uploaded, table.key, *map(desc, _LINEAGE_FIELDS))
    applied_df = (
        table.read()
        .filter(col("line_id").isNotNull())
        .select(*table.key, lineage.alias("applied"))
    )
    table.upsert(
        latest_df.join(applied_df, table.key, "left").filter(
            ~null_to_false(lineage <= col("applied"))
        )
    )

    data_columns = [name for name in table.schema.names if name not in _LINEAGE_FIELDS]
    record = struct(*data_columns)
    initial_record = col("starting")
    change_type = case_when(
        [(initial_record.isNull(), "inserted"), (record != initial_record, "updated")],
        default="unchanged",
    )
    comparison_df = table.read().join(
        table.read(as_of=0).select(*table.key, record.alias("starting")),
        table.key,
        "left",
    )
    return comparison_df.select(*data_columns, change_type.alias("change_type"))


def _insert_new_sessions(events: VersionedTable, uploaded: DataFrame) -> DataFrame:
    return events.insert_new(uploaded, within=events.key_ranges(uploaded))


def _with_day_key(assessments_df: DataFrame) -> DataFrame:
    return assessments_df.withColumn(
        "day", coalesce(col("assessment_date").cast("string"), lit(""))
    )


def roster_upsert(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    csv_dir: FolderPath | None = None,
) -> DataFrame:
    """Upsert uploaded corrections and new learners into the stored roster.

    A learner's latest uploaded record replaces their row, nulls included, and no rows are deleted. Returns the
    roster, with each learner marked as inserted, updated or unchanged relative to the initial roster.
    """
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    roster_table = get_dimension_table(store, STUDENTS)
    load_fn = partial(load_uploads, store, STUDENTS, data_dir, csv_dir, settings)
    return _upsert_corrections(
        roster_table,
        _initialize_and_load(roster_table, lambda: program.students, load_fn),
    )


def school_upsert(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    csv_dir: FolderPath | None = None,
) -> DataFrame:
    """Upsert uploaded corrections and new schools into the schools table, with the same rules as `roster_upsert`."""
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir)
    schools_table = get_dimension_table(store, SCHOOLS)
    load_fn = partial(load_uploads, store, SCHOOLS, data_dir, csv_dir)
    return _upsert_corrections(
        schools_table,
        _initialize_and_load(schools_table, lambda: program.schools, load_fn),
    )


def late_event_merge(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    csv_dir: FolderPath | None = None,
) -> DataFrame:
    """Insert late-arriving sessions into the events table, ignoring IDs that already exist under any date.

    Returns per-date counts of previously stored, inserted and ignored sessions, and the totals after the merge.
    """
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    events = stored_events(store)
    load_fn = partial(load_uploads, store, EVENTS, data_dir, csv_dir, settings)
    with program.raw.bounded_tasks():
        uploaded = _initialize_and_load(events, lambda: program.events, load_fn)
    sources = {"uploaded": uploaded, "inserted": _insert_new_sessions(events, uploaded)}
    tagged_dfs = [
        df.select("event_date", lit(True).alias(name)) for name, df in sources.items()
    ]
    merged_df = events.read().select(
        "event_date", "minutes_spent", lit(True).alias("after")
    )
    return (
        union_by_name([*tagged_dfs, merged_df])
        .groupBy("event_date")
        .agg(
            *alias_columns(
                stored_events=count("after") - count("inserted"),
                inserted_events=count("inserted"),
                ignored_events=count("uploaded") - count("inserted"),
                total_events=count("after"),
                total_minutes=coalesce(exact_sum("minutes_spent"), lit(0.0)),
            )
        )
    )


def late_assessment_merge(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    csv_dir: FolderPath | None = None,
) -> DataFrame:
    """Insert late-arriving results into the assessments table, keeping retakes and ignoring duplicates.

    A result is a duplicate if its learner, assessment, date and score match a stored row or an earlier line. Stored
    rows are never updated or deduplicated. Returns the table, with `line_id` set on rows that came from an upload.
    """
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    assessments_table = stored_assessments(store)
    load_fn = partial(load_uploads, store, ASSESSMENTS, data_dir, csv_dir, settings)
    uploaded = _initialize_and_load(
        assessments_table, lambda: _with_day_key(program.assessments), load_fn
    )
    assessments_table.insert_new(
        first_per_key(_with_day_key(uploaded), assessments_table.key, "line_id")
    )
    return assessments_table.read().drop("day")


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    csv_dir: FolderPath | None = None,
) -> DataFrame:
    """Merge uploaded sessions, and refresh the stored features to reflect all sessions merged so far.

    Only learners with new sessions are recomputed, but the result is identical to a full rebuild.
    Returns those learners, with their risk score before and after the refresh.
    """
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    events = stored_events(store)
    table = stored_features(store)
    load_fn = partial(load_uploads, store, EVENTS, data_dir, csv_dir, settings)
    with program.raw.bounded_tasks():
        uploaded = _initialize_and_load(events, lambda: program.events, load_fn)
    with scratch_scope() as retain_result:
        if table.version is None:
            measures_df = features.compute_learner_measures(
                program.students, events.read(), program.assessments, settings
            )
            imputed_df = features.impute_medians(
                measures_df.withColumn(_IMPUTED_FLAG_COLUMN, isnull("avg_accuracy")),
                settings,
            )
            table.create(
                features.assemble_feature_table(
                    imputed_df, program.schools, settings, keep=[_IMPUTED_FLAG_COLUMN]
                ),
                events.version,
            )
        _insert_new_sessions(events, uploaded)
        if table.version == events.version:
            return schemas.create_empty_df(spark, _REFRESHED_LEARNERS_SCHEMA)
        return retain_result(
            _refresh_features_incrementally(table, events, settings).select(
                _REFRESHED_LEARNERS_SCHEMA.names
            )
        )


def _refresh_features_incrementally(
    table: VersionedTable, events: VersionedTable, settings: Settings
) -> DataFrame:
    """Advance the feature table to the events table's version, and return the learners with new sessions.

    Those learners are recomputed from their full session history rather than from deltas, to avoid double counting.
    """
    previous_df = table.read()
    sessions_df = events.read()
    new_counts_df = (
        events.inserted_after(table.version)
        .groupBy("student_id")
        .agg(row_count().alias("new_sessions"))
    )
    total_sessions = previous_df.agg(F.sum("total_sessions")).scalar()
    hot_keys_df = previous_df.filter(
        col("total_sessions") > HOT_KEY_SHARE * total_sessions
    ).select("student_id")
    hot_keys = [student_id for (student_id,) in hot_keys_df.collect()]
    history_df = salted_lookup_join(
        sessions_df,
        new_counts_df,
        "student_id",
        hot_keys,
        spread_by="event_id",
        how="left_semi",
    )
    activity_df = features.event_features(history_df, settings)
    stale_df = previous_df.join(new_counts_df, "student_id").withColumnRenamed(
        "risk_score", "risk_score_before"
    )
    recomputed_df = features.with_activity_and_risk(
        stale_df.drop(*activity_df.columns[1:]), activity_df, settings
    )
    recomputed_df = materialize(
        features.with_volume_rates(recomputed_df, settings).withColumn(
            _IMPUTED_FLAG_COLUMN, isnull("avg_accuracy")
        )
    )

    other_learners_df = previous_df.join(recomputed_df, "student_id", "left_anti")
    observed_df = union_by_name(
        df.filter(~col(_IMPUTED_FLAG_COLUMN)).select("avg_accuracy")
        for df in (other_learners_df, recomputed_df)
    )
    medians = features.compute_cohort_medians(observed_df, settings)
    median_accuracy = double_lit(medians["avg_accuracy"])
    stale_imputed_df = other_learners_df.filter(
        col(_IMPUTED_FLAG_COLUMN) & ~col("avg_accuracy").eqNullSafe(median_accuracy)
    )
    refreshed_df = features.fill_medians(recomputed_df, medians)
    table.upsert(
        union_by_name(
            [refreshed_df, stale_imputed_df.withColumn("avg_accuracy", median_accuracy)]
        ),
        events.version,
    )
    return refreshed_df


def term_restatement(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Close the term: merge all late uploads, and restate the features, segments and school rankings.

    Also writes the orphan keys of the merged tables. Returns every learner's school, risk, segment and school index
    with and without the uploads. Medians and cut-offs are taken anew, so a learner in no upload can change too.
    """
    store = TableStore(spark, output_dir)
    merge_jobs = [
        partial(job, settings=settings)
        for job in (roster_upsert, late_event_merge, late_assessment_merge)
    ]
    dimension_tables = [
        get_dimension_table(store, dataset) for dataset in (SCHOOLS, STUDENTS)
    ]
    stored_tables = [*dimension_tables, stored_events(store), stored_assessments(store)]

    def with_school_index(learners_df: DataFrame, rankings_df: DataFrame) -> DataFrame:
        return lookup_join(
            learners_df,
            rankings_df.select(
                "school_id", *alias_columns(school_index="engagement_index")
            ),
            "school_id",
        )

    def restate(merged_dfs: list[DataFrame]) -> DataFrame:
        learners_df = store.write(
            tables.SEGMENTS, segments.build_segmented_features(*merged_dfs, settings)
        )
        restated_tables = store.write_all(
            {
                tables.FEATURES: learners_df.select(schemas.STUDENT_FEATURES.names),
                tables.SEGMENT_SUMMARY: segments.segment_summary(learners_df),
                tables.RANKINGS: engagement_index.compute_school_rankings(
                    learners_df, merged_dfs[0], settings
                ),
            }
        )
        return with_school_index(learners_df, restated_tables[tables.RANKINGS])

    def compute_baseline() -> DataFrame:
        schools_df, *initial_dfs = (table.read(as_of=0) for table in stored_tables)
        input_columns = dict.fromkeys(
            [
                "student_id",
                *engagement_index.LEARNER_INPUT_COLUMNS,
                *segments.SEGMENT_INPUT_COLUMNS,
            ]
        )
        baseline_df = segments.impute_and_segment(
            features.compute_learner_measures(*initial_dfs, settings).select(
                *input_columns
            ),
            settings,
        )
        return with_school_index(
            baseline_df,
            engagement_index.compute_school_rankings(baseline_df, schools_df, settings),
        )

    with scratch_scope() as retain_result:
        # The merges share the Spark session's config, so these overrides must stay in place until all of them finish.
        with Delivery(spark, data_dir).bounded_tasks():
            run_concurrently(
                spark,
                [
                    partial(job, spark, data_dir, store.folder.path)
                    for job in (school_upsert, *merge_jobs)
                ],
            )
        merged_dfs = [table.read() for table in stored_tables]
        write_orphan_keys = partial(
            store.write, tables.ORPHAN_KEYS, quality.find_orphan_keys(*merged_dfs)
        )
        restated_df, baseline_df, _ = run_concurrently(
            spark, [partial(restate, merged_dfs), compute_baseline, write_orphan_keys]
        )

        compared_columns = (
            "school_id",
            "risk_score",
            "engagement_segment",
            "school_index",
        )
        before_df = baseline_df.select(
            "student_id",
            *[col(name).alias(f"{name}_before") for name in compared_columns],
        )
        paired_columns = [
            column for name in compared_columns for column in (f"{name}_before", name)
        ]
        comparison_df = restated_df.join(before_df, "student_id", "left")
        return retain_result(
            comparison_df.select(
                "student_id",
                *paired_columns[:2],
                "total_sessions",
                "assessments_taken",
                *paired_columns[2:],
            )
        )
