"""Suggest the likely learner or school, with supporting evidence, for keys that fail the referential integrity check.

No keys are modified. Sequential IDs are similar to each other, so a small edit distance alone is weak evidence and
staff should review the supporting rows. All functions here expect cleaned tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from termwatch.analytics.quality import ASSESSMENT_STUDENT, EVENT_SCHOOL, EVENT_STUDENT
from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import alias_columns
from termwatch.operators.fuzzy import find_nearest_keys
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.scratch import materialize

_LEARNERS, _SCHOOLS = "learners", "schools"
_KEY_COLUMNS = ["domain", "key"]


def fuzzy_match_orphan_keys(
    schools: DataFrame,
    students: DataFrame,
    events: DataFrame,
    assessments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match each orphan key to all known keys at the minimum edit distance, up to `matching.max_distance`.

    An orphan row supports a candidate learner if it references that learner's school, and a candidate school if its
    learner is on that school's roster. A key with no match within the limit gets a single row with a null candidate.
    """
    known_keys = materialize(
        union_by_name(
            dimension.select(
                *alias_columns(domain=lit(domain), key=key_column, school="school_id")
            )
            for dimension, domain, key_column in (
                (students, _LEARNERS, "student_id"),
                (schools, _SCHOOLS, "school_id"),
            )
        )
    )
    evidence = materialize(_aggregate_orphan_evidence(known_keys, events, assessments))
    matches = find_nearest_keys(
        evidence.select(_KEY_COLUMNS).distinct(),
        known_keys,
        settings.matching.max_distance,
    )

    candidate_counts = matches.groupBy(_KEY_COLUMNS).agg(
        row_count().alias("candidates")
    )
    candidates = matches.join(
        known_keys.withColumnRenamed("key", "match"), ["domain", "match"]
    ).join(candidate_counts, _KEY_COLUMNS)
    orphan_counts = evidence.groupBy("relation", *_KEY_COLUMNS).agg(
        F.sum("rows").alias("orphan_rows")
    )
    suggestions = orphan_counts.join(candidates, _KEY_COLUMNS, "left").join(
        evidence, ["relation", *_KEY_COLUMNS, "school"], "left"
    )
    return suggestions.fillna(0, ["candidates", "rows"]).select(
        "relation",
        *alias_columns(missing_key="key", candidate_key="match"),
        *("distance", "candidates", "orphan_rows"),
        col("rows").alias("supporting_rows"),
    )


def _aggregate_orphan_evidence(
    known_keys: DataFrame, events: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Count orphan `rows` by relation, missing key and the `school` implied by the row's other key.

    Fact tables are scanned once and pre-aggregated by learner and school before being joined to the known keys.
    """
    facts = union_by_name(
        table.select("student_id", "school_id", lit(relation).alias("relation"))
        for table, relation in (
            (events, EVENT_STUDENT),
            (assessments, ASSESSMENT_STUDENT),
        )
    )
    roster = known_keys.filter(col("domain") == _LEARNERS).select(
        *alias_columns(student_id="key", home=struct("school"))
    )
    key_counts = materialize(
        lookup_join(
            facts.groupBy(facts.columns).agg(row_count().alias("rows")),
            roster,
            "student_id",
        )
    )

    school_ids = known_keys.filter(col("domain") == _SCHOOLS).select(
        col("key").alias("school_id")
    )
    school_orphans = lookup_join(
        key_counts.filter(col("relation") == EVENT_STUDENT),
        school_ids,
        "school_id",
        "left_anti",
    )
    school_columns = alias_columns(
        relation=lit(EVENT_SCHOOL),
        domain=lit(_SCHOOLS),
        key="school_id",
        school="home.school",
    )
    learner_columns = alias_columns(
        relation="relation", domain=lit(_LEARNERS), key="student_id", school="school_id"
    )
    evidence = union_by_name(
        [
            school_orphans.select(*school_columns, "rows"),
            key_counts.filter("home IS NULL").select(*learner_columns, "rows"),
        ]
    )
    return evidence.groupBy("relation", *_KEY_COLUMNS, "school").agg(
        F.sum("rows").alias("rows")
    )
