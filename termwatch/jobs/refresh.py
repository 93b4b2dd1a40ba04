"""Entry points for the term refresh from raw tables to chart tables, as a full pipeline or as individual jobs.

Jobs downstream of the feature table have two modes. With a `data_dir`, they compute their inputs from the raw
data and write only their own tables. With None, they run as a single stage on the tables in `output_dir`.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit

from termwatch.analytics import cleaning, quality
from termwatch.analytics.engagement_index import LEARNER_INPUT_COLUMNS
from termwatch.analytics.segments import SEGMENT_INPUT_COLUMNS, build_segmented_features
from termwatch.errors import SettingsError
from termwatch.functions.aggregates import exact_sum, row_count, sum_or_zero
from termwatch.functions.columns import alias_columns
from termwatch.functions.numeric import double_lit
from termwatch.jobs import stages
from termwatch.jobs.stages import Run, Stage, Tables
from termwatch.operators.joins import union_by_name
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources import schemas, tables
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

# The column summed as each table's control total, for quick reconciliation between runs.
CONTROL_COLUMNS = {
    tables.SCHOOLS_CLEAN: "implementation_quality",
    tables.STUDENTS_CLEAN: "baseline_engagement_score",
    tables.EVENTS_CLEAN: "minutes_spent",
    tables.ASSESSMENTS_CLEAN: "score",
    tables.FEATURES: "risk_score",
    tables.SEGMENTS: "segment_order",
    tables.SEGMENT_SUMMARY: "students",
    tables.RANKINGS: "engagement_index",
}
CHART_CONTROL_COLUMNS = {
    tables.OVERVIEW_CHART: "total_students",
    tables.TREND_CHART: "sessions",
    tables.SCHOOL_CHART: "engagement_index",
    tables.FUNNEL_CHART: "learners",
    tables.SCATTER_CHART: "attempted_questions",
}


@scratch_scope()
def term_refresh(
    spark: SparkSession,
    data_dir: FolderPath | None,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
    stage: str | None = None,
) -> DataFrame:
    """Run all stages from the quality gate to the chart tables, or only the given `stage`.

    Stages already completed with the same inputs and settings are skipped, so an interrupted run resumes when
    restarted. If `strict`, a failed check or an orphan key aborts the run; otherwise both are only recorded.
    Returns the row count and control total of each main table, or of each table of the selected stage.
    """
    run = Run(spark, data_dir, output_dir, settings, strict)
    selected_stages = [s for s in stages.STAGES if stage in (None, s.name)]
    if not selected_stages:
        raise SettingsError(
            f"No stage '{stage}'; choose from {', '.join(s.name for s in stages.STAGES)}"
        )
    output_tables: Tables = {}
    for current_stage in selected_stages:
        output_tables |= _run_stage_if_stale(current_stage, run)
    tables_to_report = CONTROL_COLUMNS if stage is None else output_tables
    return _compute_control_totals(
        {name: output_tables[name] for name in tables_to_report}
    )


def _run_stage_if_stale(stage: Stage, run: Run) -> Tables:
    """Run the stage unless its manifest in `_receipts` matches the current inputs and outputs.

    The manifest is written last and includes the output table signatures. It is therefore invalidated if the
    stage is interrupted or if anything else overwrites one of its tables.
    """
    manifest_file = run.store.folder / "_receipts" / f"{stage.name}.json"
    inputs = {
        "settings": {
            section: repr(getattr(run.settings, section)) for section in stage.topics
        },
        "strict": run.strict and stage.is_gate,
        **{
            name: (run.store.folder / name).signature()
            for name in stage.needs + stage.prefers
        },
    }
    for dataset in stage.delivered:
        source = run.program.raw.location(dataset)
        inputs[source.path] = source.signature()

    def build_manifest() -> str:
        outputs = {name: (run.store.folder / name).signature() for name in stage.writes}
        return json.dumps({"inputs": inputs, "outputs": outputs}, indent=2)

    if manifest_file.read_note() == build_manifest():
        logger.info("Stage %s is up to date", stage.name)
        return {name: run.store.read(name) for name in stage.writes}
    logger.info("Running stage %s", stage.name)
    output_tables = stage.execute(run)
    manifest_file.write_note(build_manifest())
    return output_tables


def _compute_control_totals(output_tables: Tables) -> DataFrame:
    """Return each table's row count and the sum of its control column, if it has one."""
    control_columns = CONTROL_COLUMNS | CHART_CONTROL_COLUMNS

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        total = (
            coalesce(exact_sum(control_columns[name]), double_lit(0))
            if name in control_columns
            else double_lit(None)
        )
        return df.agg(
            *alias_columns(
                table_name=lit(name), row_count=row_count(), control_total=total
            )
        )

    return union_by_name(
        summarize_table(name, df) for name, df in output_tables.items()
    )


def clean_and_publish(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Write the four clean tables and return a row count reconciliation against the raw data.

    Each raw row counts as incomplete, duplicate or written; `orphan_rows` counts written rows with an unknown
    learner or school. If `strict`, any orphan key raises `OrphanKeyError` before anything is written.
    """
    run = Run(spark, data_dir, output_dir, settings, strict)
    with scratch_scope() as retain:
        return retain(_reconcile_row_counts(run, stages.CLEAN_STAGE.execute(run)))


def _reconcile_row_counts(run: Run, output_tables: Tables) -> DataFrame:
    orphan_counts = quality.count_orphan_rows(
        output_tables[tables.EVENTS_CLEAN], output_tables[tables.ORPHAN_KEYS]
    )
    table_counts = []
    for dataset, table_name in zip(schemas.DATASETS, tables.CLEAN_TABLES):
        count_dfs = [
            cleaning.count_raw_rows(run.program.raw.read(dataset), dataset),
            output_tables[table_name].agg(row_count().alias("rows_written")),
        ]
        if dataset.name in orphan_counts:
            count_dfs.append(orphan_counts[dataset.name])
        table_counts.append(
            union_by_name(count_dfs).withColumn("table_name", lit(table_name))
        )
    agg_exprs = alias_columns(
        rows_read=F.sum("rows_read"),
        rows_incomplete=F.sum("rows_incomplete"),
        rows_repeated=F.sum("rows_read")
        - F.sum("rows_incomplete")
        - F.sum("rows_written"),
        rows_written=F.sum("rows_written"),
        orphan_rows=sum_or_zero("orphan_rows"),
    )
    return union_by_name(table_counts).groupBy("table_name").agg(*agg_exprs)


@scratch_scope()
def student_features(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the learner feature table, reusing any clean tables that already exist in `output_dir`."""
    return stages.FEATURES_STAGE.execute(Run(spark, data_dir, output_dir, settings))[
        tables.FEATURES
    ]


@scratch_scope()
def student_segments(
    spark: SparkSession,
    data_dir: FolderPath | None,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write every learner's outreach segment and the segment summary.

    The written table includes all features; the returned DataFrame includes only those used for segmentation.
    """
    run = Run(spark, data_dir, output_dir, settings)
    if data_dir is None:
        output_tables = stages.SEGMENTS_STAGE.execute(run)
    else:
        output_tables = stages.write_segments(
            run, build_segmented_features(*run.program.clean_tables, settings)
        )
    output_columns = (
        "student_id",
        "school_id",
        *SEGMENT_INPUT_COLUMNS,
        "engagement_segment",
        "segment_order",
    )
    return output_tables[tables.SEGMENTS].select(*output_columns)


@scratch_scope()
def school_engagement_rankings(
    spark: SparkSession,
    data_dir: FolderPath | None,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each school's three-component engagement index and high-risk count, sorted by index descending."""
    run = Run(spark, data_dir, output_dir, settings)
    if data_dir is None:
        output_tables = stages.RANKINGS_STAGE.execute(run)
    else:
        output_tables = stages.publish_rankings(
            run, run.program.features(*LEARNER_INPUT_COLUMNS), run.program.schools
        )
    return output_tables[tables.RANKINGS].orderBy(desc("engagement_index"), "school_id")


@scratch_scope()
def key_findings(
    spark: SparkSession,
    data_dir: FolderPath | None,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the metrics for the term's key findings on momentum, connectivity, segments and schools."""
    run = Run(spark, data_dir, output_dir, settings)
    if data_dir is None:
        output_tables = stages.FINDINGS_STAGE.execute(run)
    else:
        learners = run.program.segments(*LEARNER_INPUT_COLUMNS, "internet_quality")
        output_tables = stages.publish_findings(
            run, learners, materialize(run.program.rankings(learners))
        )
    return output_tables[tables.FINDINGS]


@scratch_scope()
def chart_tables_export(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the five tables for the dashboard's preview charts and return their control totals.

    To build them from stored features and rankings instead, run the `charts` stage of `term_refresh`.
    """
    run = Run(spark, data_dir, output_dir, settings)
    learners = run.program.features(
        "student_id", "grade", "active_days", *LEARNER_INPUT_COLUMNS
    )
    return _compute_control_totals(
        stages.publish_charts(run, learners, run.program.rankings(learners))
    )
