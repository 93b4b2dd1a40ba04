"""School-level queries: engagement, the support ranking and the dashboard's engagement index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.analytics import (
    engagement_index,
    features,
    findings,
    schools,
    segments,
    trends,
)
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize


def school_engagement(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report learner activity frequency, recency, volume and performance by school."""
    program = Program(spark, data_dir, settings)
    return schools.school_engagement(
        program.schools, program.students, program.raw.events, settings
    )


def school_ranking(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank schools by the five-component index, including the points for each component."""
    return schools.school_ranking(
        *Program(spark, data_dir, settings).reported_tables, settings
    )


def school_metrics(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the unrounded means used in the ranking for all schools, including those too small to rank."""
    return schools.school_metrics(
        *Program(spark, data_dir, settings).reported_tables, settings
    )


def student_term_engagement(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the per-learner activity metrics that feed the school ranking."""
    program = Program(spark, data_dir, settings)
    return schools.term_engagement(program.students, program.raw.events, settings)


def school_rank_movement(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each school's rank change over the last week."""
    return schools.rank_movement(
        *Program(spark, data_dir, settings).reported_tables, settings
    )


def school_rank_intervals(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate index and rank confidence intervals, so small schools aren't selected for coaching due to noise."""
    return schools.rank_intervals(
        *Program(spark, data_dir, settings).reported_tables, settings
    )


def ranking_weight_sensitivity(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a leave-one-out sensitivity analysis on the ranking components."""
    return schools.weight_sensitivity(
        *Program(spark, data_dir, settings).reported_tables, settings
    )


def school_trend(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compute daily active learners by school over the term."""
    program = Program(spark, data_dir)
    with program.raw.bounded_tasks():
        return materialize(trends.school_trend(program.students, program.raw.events))


def school_trend_breaks(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect change points in each school's daily activity level, adjusting for weekly seasonality."""
    program = Program(spark, data_dir, settings)
    with program.raw.bounded_tasks():
        return materialize(
            trends.detect_change_points(program.students, program.raw.events, settings)
        )


def school_segment_mix(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of learners in each segment by school."""
    return segments.school_segment_mix(
        Program(spark, data_dir, settings).segments("school_id")
    )


def school_comparison(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top and bottom schools by engagement index (`index.compared_schools` of each)."""
    rankings = Program(spark, data_dir, settings).rankings()
    return engagement_index.school_comparison(rankings, settings.index.compared_schools)


def school_extremes(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the highest- and lowest-scoring school by engagement index."""
    return findings.school_extremes(Program(spark, data_dir, settings).rankings())


def index_by_region(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean school engagement index by region."""
    return engagement_index.index_by_region(
        Program(spark, data_dir, settings).rankings()
    )


def bottom_quartile_schools(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """List schools in the bottom quartile of the engagement index as coaching candidates."""
    return engagement_index.bottom_quartile_schools(
        materialize(Program(spark, data_dir, settings).rankings())
    )


def implementation_review(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each bottom-quartile school with its peers on implementation, readiness, staffing and completion."""
    program = Program(spark, data_dir, settings)
    learners = program.features(
        *engagement_index.LEARNER_INPUT_COLUMNS, "total_content_completed"
    )
    completion = learners.withColumn(
        "completion_intensity", features.completion_intensity(settings)
    )
    return engagement_index.implementation_review(
        materialize(program.rankings(learners)), program.schools, completion
    )


def school_quartile_comparison(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare dropout and engagement between top- and bottom-quartile schools."""
    return findings.compare_school_quartiles(
        materialize(Program(spark, data_dir, settings).rankings())
    )


def school_profile(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each school's key metrics and flag priority schools for coaching."""
    return engagement_index.school_profile(
        materialize(Program(spark, data_dir, settings).rankings())
    )
