"""Queries for a delivery's data quality checks, audits and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.analytics import quality
from termwatch.analytics.orphans import fuzzy_match_orphan_keys
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.delivery import Delivery
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize


def quality_gate(
    spark: SparkSession,
    data_dir: FolderPath,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Run the nine data quality checks on the raw tables.

    If `strict`, the first failed check raises `QualityError`.
    """
    report = quality.build_quality_report(*Delivery(spark, data_dir).tables, settings)
    if strict:
        report = materialize(report)
        quality.require_checks_passed(report)
    return report


def referential_integrity(
    spark: SparkSession, data_dir: FolderPath, strict: bool = False
) -> DataFrame:
    """List learner and school keys in the cleaned fact tables that have no matching dimension row.

    If `strict`, any orphan key raises `OrphanKeyError`.
    """
    program = Program(spark, data_dir)
    orphans = quality.find_orphan_keys(
        program.raw.schools, program.raw.students, program.events, program.assessments
    )
    if strict:
        orphans = materialize(orphans)
        quality.require_no_orphans(orphans)
    return orphans


def orphan_key_matches(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match each orphan key to known learners or schools, with supporting evidence for manual review."""
    return fuzzy_match_orphan_keys(
        *Program(spark, data_dir, settings).clean_tables, settings
    )


def event_field_audit(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """List sessions whose reported term day or accuracy is inconsistent with their other fields."""
    return quality.event_field_audit(Delivery(spark, data_dir).events, settings)


def assessment_field_audit(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """List assessment results that are off schedule, use a different scale or are inconsistent with the pass mark."""
    return quality.assessment_field_audit(
        Delivery(spark, data_dir).assessments, settings
    )


def clean_schools(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Deduplicate schools, keeping the first record for each."""
    return Program(spark, data_dir).schools


def clean_students(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the roster to the first record per learner, with baseline scores in the valid range."""
    return Program(spark, data_dir, settings).students


def clean_events(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate events to the first complete record per session, with minutes and accuracy in the valid range."""
    return Program(spark, data_dir, settings).events


def clean_assessments(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid assessment results, with scores in the valid range."""
    return Program(spark, data_dir, settings).assessments
