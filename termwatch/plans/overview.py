"""Program-level queries for the dashboard overview page and the weekly leadership review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.analytics import dashboard, estimates, features, findings, trends
from termwatch.analytics.engagement_index import LEARNER_INPUT_COLUMNS
from termwatch.analytics.slicers import LEARNER_SLICERS
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.delivery import Delivery
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize


def overview_kpis(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the learner, engagement and retention KPI cards, formatted for display."""
    return dashboard.overview_kpis(
        Program(spark, data_dir, settings).attendance, settings
    )


def program_summary(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the program in one row: size, dropout, high-risk share and largest segment."""
    program = Program(spark, data_dir, settings)
    learners = program.segments(*LEARNER_INPUT_COLUMNS)
    return findings.program_summary(learners, program.rankings(learners), settings)


def engagement_trend(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compute program-wide daily active learners over the term."""
    delivery = Delivery(spark, data_dir)
    with delivery.bounded_tasks():
        return materialize(trends.engagement_trend(delivery.students, delivery.events))


def dashboard_measures(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the eight dashboard measures with no slicers applied."""
    program = Program(spark, data_dir, settings)
    activity = materialize(
        features.event_features(program.events, settings).select(
            *features.RISK_ACTIVITY_COLUMNS
        )
    )
    students_with_results = features.with_assessment_results(
        program.students, program.assessments
    )
    measures = features.with_activity_and_risk(
        students_with_results, activity, settings
    )
    learners = features.impute_medians(
        measures.select(*LEARNER_INPUT_COLUMNS), settings
    )
    return dashboard.compute_program_measures(
        learners, activity, program.schools, program.rankings(learners), settings
    )


def sliced_measures(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Precompute the eight dashboard measures for every slicer combination, so the dashboard only does lookups."""
    program = Program(spark, data_dir, settings)
    learners = program.features(
        *LEARNER_INPUT_COLUMNS, *LEARNER_SLICERS, "total_sessions"
    )
    return dashboard.sliced_measures(
        learners, program.schools, program.rankings(learners), settings
    )


def sliced_engagement_trend(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily active learners for every combination of dashboard slicers."""
    program = Program(spark, data_dir, settings)
    with program.raw.bounded_tasks():
        return materialize(
            trends.compute_sliced_trend(
                program.schools, program.students, program.raw.events
            )
        )


def weekly_leadership_review(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report weekly active learners, lapses and new dropouts by region."""
    program = Program(spark, data_dir, settings)
    return trends.build_weekly_review(
        program.schools, program.students, program.events, settings
    )


def approx_active_students(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Estimate active learners by school and week, with totals, in a single pass over the sessions."""
    return estimates.active_students(Delivery(spark, data_dir).events)


def accuracy_vs_attempts(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a deterministic sample of learners for plotting accuracy against questions attempted."""
    program = Program(spark, data_dir, settings)
    return dashboard.accuracy_vs_attempts(
        program.students, program.raw.events, settings
    )
