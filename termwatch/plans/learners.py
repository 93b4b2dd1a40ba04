"""Queries for learner activity, assessment results, intake scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.analytics import (
    activity,
    assessments,
    estimates,
    features,
    intake,
    segments,
)
from termwatch.analytics.engagement_index import LEARNER_INPUT_COLUMNS
from termwatch.operators.joins import find_hot_keys
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.delivery import Delivery
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize


def daily_student_activity(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Aggregate raw sessions by learner, school and day."""
    return activity.aggregate_daily_activity(Delivery(spark, data_dir).events)


def student_activity_rollup(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Roll up daily activity per learner, producing the rows that the school engagement report averages."""
    program = Program(spark, data_dir)
    return activity.compute_activity_rollup(program.students, program.raw.events)


def event_features(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute session features for every learner ID in the cleaned events, including IDs not on the roster."""
    return features.event_features(Program(spark, data_dir, settings).events, settings)


def engagement_momentum(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each learner's late-term and early-term sessions."""
    return features.engagement_momentum(
        Program(spark, data_dir, settings).events, settings
    )


def assessment_summary(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize attempts, mean score and pass rates for each assessed learner."""
    return features.assessment_summary(Program(spark, data_dir, settings).assessments)


def assessment_difficulty(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report skips, first-attempt failures and retake recoveries by grade and assessment."""
    program = Program(spark, data_dir, settings)
    return assessments.compute_assessment_difficulty(
        program.students, program.assessments, settings
    )


def baseline_propensity(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each learner's baseline engagement propensity using only school, access and grade."""
    program = Program(spark, data_dir, settings)
    return intake.baseline_propensity(program.schools, program.students, settings)


def dropout_probability_score(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each learner's dropout probability with the heuristic formula."""
    program = Program(spark, data_dir, settings)
    return intake.dropout_probability(program.schools, program.students, settings)


def segment_summary(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each learner segment and its outreach strategy, ordered by descending risk."""
    return segments.segment_summary(
        Program(spark, data_dir, settings).segments("dropped_out")
    )


def segment_thresholds(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the cohort quantiles used as thresholds for segments and school quartiles."""
    program = Program(spark, data_dir, settings)
    learners = program.features(*LEARNER_INPUT_COLUMNS)
    return segments.build_threshold_report(
        learners, materialize(program.rankings(learners)), settings
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quartiles and segment thresholds for four learner features in a single pass."""
    return estimates.estimate_feature_quantiles(
        Program(spark, data_dir, settings).features(*estimates.QUANTILE_FEATURES)
    )


def approx_session_minutes(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate session length quantiles by grade and activity."""
    program = Program(spark, data_dir, settings)
    return estimates.estimate_session_length_quantiles(
        program.students,
        program.events,
        find_hot_keys(program.raw.events, "student_id"),
    )
