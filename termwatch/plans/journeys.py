"""Queries for the learner journey: funnel conversion, post-enrollment retention and dropout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.analytics import (
    findings,
    funnel,
    paths,
    retention,
    survival,
    warning_signs,
)
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.files import FolderPath


def funnel_flags(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each learner's funnel stage flags and the counts they are derived from."""
    return Program(spark, data_dir, settings).funnel.drop("dropped_out")


def dropoff_funnel(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute drop-off at each funnel stage by school and grade."""
    return funnel.dropoff_funnel(Program(spark, data_dir, settings).funnel)


def funnel_by_grade(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the funnel by grade across all schools, to separate content issues from school-specific ones."""
    return funnel.dropoff_funnel(
        Program(spark, data_dir, settings).funnel, by=["grade"]
    )


def overall_funnel(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the program-wide funnel as counts and as shares of enrolled learners."""
    return funnel.compute_overall_funnel(
        Program(spark, data_dir, settings).funnel, settings
    )


def sliced_funnel(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the funnel and its stage conversion rates for every combination of dashboard slicers."""
    program = Program(spark, data_dir, settings)
    return funnel.sliced_funnel(
        program.schools, program.students, program.raw.events, settings
    )


def assignment_dropoff_by_grade(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute drop-off after assignment submission by grade."""
    return funnel.assignment_dropoff_by_grade(Program(spark, data_dir, settings).funnel)


def retention_by_school_type(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute assignment-to-retention conversion by school type."""
    program = Program(spark, data_dir, settings)
    return funnel.retention_by_school_type(program.funnel, program.schools)


def funnel_time_to_stage(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute days from enrollment to each activity stage by grade."""
    program = Program(spark, data_dir, settings)
    return funnel.compute_time_to_stage(program.students, program.raw.events, settings)


def retention_cohorts(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute activation and retention rates by enrollment week, grade and socioeconomic band."""
    program = Program(spark, data_dir, settings)
    return retention.retention_cohorts(program.students, program.raw.events, settings)


def final_month_retention(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute final-month retention overall and by region, grade and school."""
    program = Program(spark, data_dir, settings)
    return retention.final_month_retention(
        program.schools, program.students, program.raw.events, settings
    )


def student_retention_windows(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each learner's active days in each post-enrollment retention window."""
    program = Program(spark, data_dir, settings)
    return retention.compute_retention_windows(
        program.students, program.raw.events, settings
    )


def activity_before_dropout(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the activity trend in the weeks before dropout."""
    program = Program(spark, data_dir, settings)
    return retention.activity_before_dropout(program.students, program.events, settings)


def outcomes_by_grade(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute dropout and engagement metrics by grade."""
    return retention.outcomes_by_grade(
        Program(spark, data_dir, settings).attendance, settings
    )


def outcomes_by_school_type(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute dropout and engagement metrics by school type."""
    program = Program(spark, data_dir, settings)
    return retention.outcomes_by_school_type(
        program.attendance, program.schools, settings
    )


def connectivity_gap_by_grade(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compute the excess dropout associated with poor internet connectivity by grade."""
    return retention.connectivity_gap_by_grade(Program(spark, data_dir).students)


def dropout_by_connectivity(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compare dropout between learners with poor and good internet connectivity."""
    return findings.dropout_by_connectivity(Program(spark, data_dir).students)


def dropout_by_momentum(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare dropout between learners with declining and increasing activity."""
    return findings.dropout_by_momentum(Program(spark, data_dir, settings).measures)


def dropout_survival(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily enrollment survival curves by grade and access group, and test for group differences."""
    return survival.compute_survival_curves(
        Program(spark, data_dir, settings).students, settings
    )


def dropout_survival_summary(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare observed and expected dropouts by grade and access group, and report when attrition became severe."""
    return survival.summarize_survival(
        Program(spark, data_dir, settings).students, settings
    )


def dropout_within_schools(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare time to dropout across grades and access groups with a log-rank test stratified by school."""
    return survival.compute_stratified_log_rank(
        Program(spark, data_dir, settings).students, settings
    )


def dropout_hazard_ratios(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the dropout hazard ratio for each grade and access condition, adjusted for the other covariates."""
    return survival.compute_hazard_ratios(
        Program(spark, data_dir, settings).students, settings
    )


def dropout_hazard_checks(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the proportional hazards assumption and compute school-clustered confidence intervals for each ratio."""
    return survival.compute_hazard_diagnostics(
        Program(spark, data_dir, settings).students, settings
    )


def dropout_by_inactivity(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily dropout hazard by days inactive, with the workload and coverage of each inactivity rule."""
    program = Program(spark, data_dir, settings)
    return warning_signs.dropout_by_inactivity(
        program.students, program.events, settings
    )


def dropout_after_transfer(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether dropout is higher after a school transfer, controlling for activity recency."""
    program = Program(spark, data_dir, settings)
    return warning_signs.dropout_after_transfer(
        program.schools, program.students, program.events, settings
    )


def paths_before_dropout(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find frequent activity sequences in the weeks before dropout and compare them with retained learners."""
    program = Program(spark, data_dir, settings)
    return paths.find_paths_before_dropout(program.students, program.events, settings)
