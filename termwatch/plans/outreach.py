"""Queries for prioritizing outreach: the points-based at-risk queue and the continuous risk score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.analytics import activity, queue, risk
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.files import FolderPath


def at_risk_queue(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """List enrolled learners by urgency, with their warning signs and recommended actions."""
    return Program(spark, data_dir, settings).queue


def engagement_windows(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count early and recent active days for every learner, including dropouts excluded from the queue."""
    program = Program(spark, data_dir, settings)
    return queue.engagement_windows(program.students, program.raw.events, settings)


def risk_band_by_grade(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count learners in the outreach queue by grade and risk band."""
    return queue.risk_band_by_grade(Program(spark, data_dir, settings).queue)


def queue_band_transitions(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count weekly risk band sizes and transitions between bands."""
    program = Program(spark, data_dir, settings)
    review_days = settings.term.review_days
    history = queue.build_queue_history(
        program.students,
        program.raw.events,
        program.raw.assessments,
        review_days,
        settings,
    )
    return queue.count_band_transitions(history)


def queue_backtest(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest whether the weekly queue flagged learners before dropout, and measure the lead time in days."""
    program = Program(spark, data_dir, settings)
    review_days = settings.term.review_days
    history = queue.build_queue_history(
        program.students,
        program.raw.events,
        program.raw.assessments,
        review_days,
        settings,
    )
    return queue.backtest_risk_bands(history, program.students, settings)


def learner_activity_history(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily activity history of learners in the urgent risk bands (`queue.urgent_bands`)."""
    program = Program(spark, data_dir, settings)
    return activity.build_activity_history(
        program.events, queue.select_urgent_learners(program.queue, settings)
    )


def learner_assessment_history(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the numbered assessment results of learners in the urgent risk bands (`queue.urgent_bands`)."""
    program = Program(spark, data_dir, settings)
    urgent_learners = queue.select_urgent_learners(program.queue, settings)
    return activity.build_assessment_history(
        program.assessments, urgent_learners, settings
    )


def risk_score_breakdown(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each learner's risk score by component and identify the largest contributor."""
    return risk.risk_score_breakdown(
        Program(spark, data_dir, settings).measures, settings
    )


def high_risk_by_access(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count high-risk learners by internet and device access."""
    return risk.high_risk_by_access(
        Program(spark, data_dir, settings).measures, settings
    )


def support_load(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report high-risk learners by school and grade, to guide support allocation."""
    return risk.support_load(Program(spark, data_dir, settings).measures, settings)


def risk_equity_review(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fairness metrics for the high-risk flag across access, socioeconomic and gender groups."""
    return risk.compute_equity_metrics(
        Program(spark, data_dir, settings).measures, settings
    )


def risk_threshold_sweep(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare outreach workload with dropout recall at every possible high-risk threshold."""
    return risk.sweep_risk_thresholds(
        Program(spark, data_dir, settings).measures, settings
    )


def risk_score_agreement(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure agreement between the queue's risk bands and the high-risk flag."""
    program = Program(spark, data_dir, settings)
    return risk.compute_score_agreement(program.queue, program.measures, settings)
