"""Cleaning and deduplication of raw input tables.

Cleaning drops duplicate and incomplete rows, converts NaN to null and clips numeric values to their valid
range. It never imputes values: strings are left unchanged and nulls are never filled from other rows. Cleaning
is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import any_null, alias_columns
from termwatch.functions.numeric import clip, nan_to_null
from termwatch.operators.dedupe import first_per_key
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.schemas import (
    ASSESSMENTS,
    DOUBLE,
    EVENTS,
    SCHOOLS,
    STUDENTS,
    Dataset,
)


def is_incomplete(dataset: Dataset) -> Column:
    """Return a predicate that is true when any of the dataset's required columns is null or NaN."""
    return any_null(
        nan_to_null(name) if dataset.columns[name] == DOUBLE else col(name)
        for name in dataset.required
    )


def count_raw_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row with `rows_read` and `rows_incomplete` (dropped by cleaning; always 0 for dimension tables)."""
    is_dropped = (
        is_incomplete(dataset) if dataset in (EVENTS, ASSESSMENTS) else lit(False)
    )
    return raw_df.agg(
        *alias_columns(rows_read=row_count(), rows_incomplete=count_if(is_dropped))
    )


def clean_numeric_columns(
    df: DataFrame, dataset: Dataset, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert NaN to null in the dataset's double columns, and clip those with a configured valid range."""
    ranges = {
        "baseline_engagement_score": settings.ranges.baseline,
        "minutes_spent": settings.ranges.minutes,
        "accuracy_rate": settings.ranges.accuracy,
        "score": settings.ranges.score,
    }
    numeric_exprs = {
        name: nan_to_null(name)
        for name, data_type in dataset.columns.items()
        if data_type == DOUBLE
    }
    return df.withColumns(
        {
            name: clip(expr, *ranges[name]) if name in ranges else expr
            for name, expr in numeric_exprs.items()
        }
    )


def clean_schools(schools: DataFrame) -> DataFrame:
    """Deduplicate on `school_id`, keeping the first record in file order."""
    return clean_numeric_columns(
        first_per_key(schools, ["school_id"], "record_no"), SCHOOLS
    )


def clean_students(students: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The first roster record of each learner. Unknown schools, odd grades and an unknown status all stay."""
    return clean_numeric_columns(
        first_per_key(students, ["student_id"], "record_no"), STUDENTS, settings
    )


def clean_events(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep the first complete record per `event_id`, so a complete resend replaces an incomplete original."""
    complete_events = events.filter(~is_incomplete(EVENTS)).select(
        *EVENTS.columns, "record_no"
    )
    return clean_numeric_columns(
        first_per_key(complete_events, ["event_id"], "record_no"), EVENTS, settings
    )


def clean_assessments(
    assessments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop results missing a learner, name or score. Attempts have no key, so duplicates and retakes are kept."""
    return clean_numeric_columns(
        assessments.filter(~is_incomplete(ASSESSMENTS)), ASSESSMENTS, settings
    )


def clean_uploaded_records(
    accepted_df: DataFrame, dataset: Dataset, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate and clean the accepted records from uploaded files, keeping the first record per key.

    Schools and learners are deduplicated within each file, because a later file may correct them. Sessions are
    immutable events, so they are deduplicated across all files.
    """
    dedup_keys = {
        SCHOOLS.name: ["file_name", "school_id"],
        STUDENTS.name: ["file_name", "student_id"],
        EVENTS.name: ["event_id"],
    }
    deduped_df = (
        first_per_key(accepted_df, dedup_keys[dataset.name], "line_id")
        if dataset.name in dedup_keys
        else accepted_df
    )
    return clean_numeric_columns(deduped_df, dataset, settings)
