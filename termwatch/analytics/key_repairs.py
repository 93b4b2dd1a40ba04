"""Remap orphan foreign keys in fact tables to the intended learner or school.

A repairs table has a `relation`, a `missing_key` and the `candidate_key` that replaces it, so staff can create one by
deleting rejected rows from the output of `orphans.fuzzy_match_orphan_keys`. All functions here expect cleaned tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from termwatch.analytics.quality import ASSESSMENT_STUDENT, EVENT_SCHOOL, EVENT_STUDENT
from termwatch.errors import OrphanKeyError
from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import case_when, alias_columns, explode_records
from termwatch.operators.joins import lookup_join, with_membership_flag, union_by_name

# Foreign key column for each relation in the events and assessments tables.
EVENT_FOREIGN_KEYS = {EVENT_STUDENT: "student_id", EVENT_SCHOOL: "school_id"}
ASSESSMENT_FOREIGN_KEYS = {ASSESSMENT_STUDENT: "student_id"}
REPAIR_COLUMNS = ("relation", "missing_key", "candidate_key")
_MAX_REPORTED_ERRORS = 5


def select_unambiguous_matches(matches: DataFrame) -> DataFrame:
    """Return repairs where a majority of the orphan rows support one candidate and none support another."""
    supported_by_key = matches.filter("supporting_rows > 0").groupBy(
        "relation", "missing_key"
    )
    has_majority = bool_or(2 * col("supporting_rows") > col("orphan_rows"))
    match_summary = supported_by_key.agg(
        *alias_columns(
            candidate_key=F.min("candidate_key"),
            is_clear=has_majority & (row_count() == 1),
        )
    )
    return match_summary.filter("is_clear").select(*REPAIR_COLUMNS)


def find_invalid_repairs(
    schools: DataFrame, students: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Return the `fault` for each repair that would duplicate fact rows, remap a valid key or leave rows orphaned."""
    dimensions = {"student_id": students, "school_id": schools}
    known_keys = union_by_name(
        dimensions[column].select(
            struct(*alias_columns(relation=lit(relation), key=column)).alias("entry")
        )
        for relation, column in (EVENT_FOREIGN_KEYS | ASSESSMENT_FOREIGN_KEYS).items()
    )
    key_records = [
        {
            "entry": struct("relation", col(key_column).alias("key")),
            "is_old": key_column == REPAIR_COLUMNS[1],
        }
        for key_column in REPAIR_COLUMNS[1:]
    ]
    flagged_keys = with_membership_flag(
        repairs.select(*REPAIR_COLUMNS)
        .distinct()
        .select("*", explode_records(key_records)),
        known_keys,
        "entry",
        "is_known",
    )
    error_cases = [
        (count_if("is_old") > 1, "has several replacements"),
        (
            expr("missing_key IS NULL OR bool_or(is_old AND is_known)"),
            "is no missing key",
        ),
        (expr("bool_or(NOT is_old AND NOT is_known)"), "has an unknown replacement"),
    ]
    return (
        flagged_keys.groupBy("relation", "missing_key")
        .agg(case_when(error_cases).alias("fault"))
        .dropna(subset="fault")
    )


def require_valid_repairs(
    schools: DataFrame, students: DataFrame, repairs: DataFrame
) -> None:
    if (
        invalid_repairs := find_invalid_repairs(schools, students, repairs)
        .orderBy("relation", "missing_key")
        .take(_MAX_REPORTED_ERRORS)
    ):
        details = "; ".join(
            f"{row.relation} {row.missing_key!r} {row.fault}" for row in invalid_repairs
        )
        raise OrphanKeyError(f"No key was repaired. The first faults are: {details}")


def apply_key_repairs(
    facts: DataFrame, repairs: DataFrame, foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Apply deduplicated, valid `repairs`, preserving the row count. Replaced keys are kept in `replaced_<column>`."""
    for relation, column in foreign_keys.items():
        key_mapping = repairs.filter(col("relation") == relation).select(
            col("missing_key").alias(column), "candidate_key"
        )
        replaced_key = when(isnotnull("candidate_key"), col(column))
        updates = {
            column: coalesce("candidate_key", column),
            _replaced_column_name(column): replaced_key,
        }
        facts = (
            lookup_join(facts, key_mapping, column)
            .withColumns(updates)
            .select(*facts.columns, _replaced_column_name(column))
        )
    return facts


def summarize_applied_repairs(
    facts: DataFrame, foreign_keys: Mapping[str, str]
) -> DataFrame:
    """List each key replaced by `apply_key_repairs`, with its `repaired_key` and `orphan_rows` count."""
    repair_records = [
        {
            "relation": relation,
            "missing_key": col(_replaced_column_name(column)),
            "repaired_key": col(column),
        }
        for relation, column in foreign_keys.items()
    ]
    applied_repairs = facts.select(explode_records(repair_records)).dropna(
        subset="missing_key"
    )
    return applied_repairs.groupBy(applied_repairs.columns).agg(
        row_count().alias("orphan_rows")
    )


def _replaced_column_name(column: str) -> str:
    return f"replaced_{column}"
