"""The seven stages of the term refresh, with their inputs, actions and outputs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from os import fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from termwatch.analytics import (
    dashboard,
    engagement_index,
    findings,
    funnel,
    quality,
    segments,
    trends,
)
from termwatch.analytics.features import student_features
from termwatch.errors import MissingStageError, SettingsError
from termwatch.jobs.findings_page import render_findings_page
from termwatch.plans.program import Program, Refreshed
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources import schemas, tables
from termwatch.sources.files import FolderPath
from termwatch.sources.schemas import Dataset
from termwatch.sources.scratch import materialize
from termwatch.sources.store import TableStore

Tables = dict[str, DataFrame]


class Run:
    """Paths and configuration shared by the stages of a run. Stages that read no raw data need no `data_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: FolderPath | None,
        output_dir: FolderPath | None,
        settings: Settings = DEFAULTS,
        strict: bool = False,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.store = TableStore(spark, output_dir)
        self.settings = settings
        self.strict = strict

    @cached_property
    def program(self) -> Program:
        """A `Program` over the raw data only, so that a stage never reads tables it is about to overwrite."""
        if self.data_dir is None:
            raise SettingsError(
                "This stage reads the delivery, so it needs an input folder"
            )
        return Program(self.spark, fspath(self.data_dir), self.settings)


def check_quality(run: Run) -> Tables:
    """Write the quality report. In strict mode, then raise on the first failed check."""
    report = run.store.write(
        tables.QUALITY_REPORT,
        quality.build_quality_report(*run.program.raw.tables, run.settings),
    )
    if run.strict:
        quality.require_checks_passed(report)
    return {tables.QUALITY_REPORT: report}


def publish_clean_tables(run: Run) -> Tables:
    """Check for orphan keys, then write the orphan key table and the clean tables.

    In strict mode, nothing is written if an orphan key is found. Otherwise, orphan rows stay in the clean tables.
    """
    program, raw = run.program, run.program.raw
    orphan_keys = quality.find_orphan_keys_from_raw_events(
        raw.schools, raw.students, raw.events, program.assessments
    )
    if run.strict:
        orphan_keys = materialize(orphan_keys)
        quality.require_no_orphans(orphan_keys)
    orphan_output = {
        tables.ORPHAN_KEYS: run.store.write(tables.ORPHAN_KEYS, orphan_keys)
    }
    with raw.bounded_tasks():
        return orphan_output | run.store.write_all(
            dict(zip(tables.CLEAN_TABLES, program.clean_tables))
        )


def publish_features(run: Run) -> Tables:
    """Write the feature table from the stored clean tables, falling back to raw data for any that are missing."""
    program = Program(
        run.spark,
        Refreshed(run.program.raw.folder.path, run.store.folder.path),
        run.settings,
    )
    return run.store.write_all(
        {tables.FEATURES: student_features(*program.clean_tables, run.settings)}
    )


def publish_segments(run: Run, features: DataFrame) -> Tables:
    """Assign each learner a segment, then write the segmented features and the segment summary."""
    return write_segments(run, segments.assign_segments(features, run.settings))


def write_segments(run: Run, segmented_features: DataFrame) -> Tables:
    learners = run.store.write(tables.SEGMENTS, segmented_features)
    summary = run.store.write(
        tables.SEGMENT_SUMMARY, segments.segment_summary(learners)
    )
    return {tables.SEGMENTS: learners, tables.SEGMENT_SUMMARY: summary}


def publish_rankings(
    run: Run, learners: DataFrame, schools: DataFrame | None = None
) -> Tables:
    """Write the school rankings by descending engagement index. If omitted, `schools` is derived from `learners`."""
    if schools is None:
        schools = learners.select(*engagement_index.SCHOOL_INPUT_COLUMNS).distinct()
    rankings = engagement_index.compute_school_rankings(learners, schools, run.settings)
    return run.store.write_all(
        {tables.RANKINGS: rankings.orderBy(desc("engagement_index"), "school_id")}
    )


def publish_findings(run: Run, learners: DataFrame, rankings: DataFrame) -> Tables:
    """Write the key findings as a table and as a Markdown report."""
    findings_df = run.store.write(
        tables.FINDINGS, findings.key_findings(learners, rankings, run.settings)
    )
    (run.store.folder / f"{tables.FINDINGS}.md").write_note(
        render_findings_page(findings_df.first().asDict())
    )
    return {tables.FINDINGS: findings_df}


def publish_charts(run: Run, features: DataFrame, rankings: DataFrame) -> Tables:
    """Write the five chart tables, using the feature table as the student roster."""
    events = run.program.raw.events
    settings = run.settings
    return run.store.write_all(
        {
            tables.OVERVIEW_CHART: dashboard.overview_kpis(features, settings),
            tables.TREND_CHART: trends.engagement_trend(features, events),
            tables.SCHOOL_CHART: engagement_index.school_comparison(
                rankings, settings.index.compared_schools
            ),
            tables.FUNNEL_CHART: funnel.compute_overall_funnel(
                funnel.funnel_flags(features, events, settings), settings
            ),
            tables.SCATTER_CHART: dashboard.accuracy_vs_attempts(
                features, events, settings
            ),
        }
    )


@dataclass(frozen=True, eq=False)
class Stage:
    """A pipeline stage. Its `action` is called with the run and the stored tables listed in `needs`."""

    name: str
    action: Callable[..., Tables]
    writes: tuple[str, ...]
    # Settings sections that affect the output. Changes to other sections don't trigger a rerun.
    topics: tuple[str, ...]
    needs: tuple[str, ...] = ()
    # Optional input tables, read from the store if they exist.
    prefers: tuple[str, ...] = ()
    delivered: tuple[Dataset, ...] = ()
    # Whether this stage can abort the run in strict mode.
    is_gate: bool = False

    def execute(self, run: Run) -> Tables:
        """Run the stage on the stored tables, or raise `MissingStageError` listing the upstream stages to run first."""
        missing_tables = [name for name in self.needs if not run.store.has(name)]
        if missing_tables:
            upstream_names = [
                stage.name for stage in STAGES if stage in self._waiting_for(run.store)
            ]
            raise MissingStageError(
                f"Stage {self.name} needs {' and '.join(missing_tables)} in {run.store.folder.path}. "
                f"Run first: {', '.join(upstream_names)}"
            )
        return self.action(run, *map(run.store.read, self.needs))

    def _waiting_for(self, store: TableStore) -> set[Stage]:
        missing_tables = {name for name in self.needs if not store.has(name)}
        upstream_stages = [
            stage for stage in STAGES if missing_tables.intersection(stage.writes)
        ]
        return set(upstream_stages).union(
            *(stage._waiting_for(store) for stage in upstream_stages)
        )


QUALITY_STAGE = Stage(
    name="quality",
    action=check_quality,
    writes=(tables.QUALITY_REPORT,),
    topics=("quality", "ranges"),
    delivered=schemas.DATASETS,
    is_gate=True,
)
CLEAN_STAGE = Stage(
    name="clean",
    action=publish_clean_tables,
    writes=(*tables.CLEAN_TABLES, tables.ORPHAN_KEYS),
    topics=("ranges",),
    delivered=schemas.DATASETS,
    is_gate=True,
)
FEATURES_STAGE = Stage(
    name="features",
    action=publish_features,
    writes=(tables.FEATURES,),
    topics=("term", "ranges", "risk"),
    prefers=tables.CLEAN_TABLES,
    delivered=schemas.DATASETS,
)
SEGMENTS_STAGE = Stage(
    name="segments",
    action=publish_segments,
    writes=(tables.SEGMENTS, tables.SEGMENT_SUMMARY),
    topics=("segments", "risk"),
    needs=(tables.FEATURES,),
)
RANKINGS_STAGE = Stage(
    name="rankings",
    action=publish_rankings,
    writes=(tables.RANKINGS,),
    topics=("index", "risk"),
    needs=(tables.SEGMENTS,),
)
FINDINGS_STAGE = Stage(
    name="findings",
    action=publish_findings,
    writes=(tables.FINDINGS,),
    topics=("risk",),
    needs=(tables.SEGMENTS, tables.RANKINGS),
)
CHARTS_STAGE = Stage(
    name="charts",
    action=publish_charts,
    writes=tables.CHART_TABLES,
    topics=("term", "index", "funnel", "sample"),
    needs=(tables.FEATURES, tables.RANKINGS),
    delivered=(schemas.EVENTS,),
)

STAGES = (
    QUALITY_STAGE,
    CLEAN_STAGE,
    FEATURES_STAGE,
    SEGMENTS_STAGE,
    RANKINGS_STAGE,
    FINDINGS_STAGE,
    CHARTS_STAGE,
)
