"""Data quality checks and audits for delivered datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    try_divide,
    when,
)

from termwatch.analytics import cleaning
from termwatch.errors import OrphanKeyError, QualityError
from termwatch.functions.aggregates import (
    non_null_fraction_where,
    row_count,
    sum_or_zero,
)
from termwatch.functions.columns import (
    null_to_false,
    alias_columns,
    explode_records,
    map_labels,
)
from termwatch.functions.days import term_day
from termwatch.functions.numeric import (
    round_for_comparison,
    nan_to_null,
    is_out_of_range,
    round_half_up,
)
from termwatch.operators.joins import (
    lookup_join,
    with_membership_flag,
    cross_join_totals,
    union_by_name,
)
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.schemas import ASSESSMENTS, EVENTS
from termwatch.sources.scratch import materialize

EVENT_STUDENT = "event_student"
EVENT_SCHOOL = "event_school"
ASSESSMENT_STUDENT = "assessment_student"

# Accuracy is stored to three decimal places, so rounding alone can cause a difference of 0.001.
ACCURACY_TOLERANCE = 0.0015


def build_quality_report(
    schools: DataFrame,
    students: DataFrame,
    events: DataFrame,
    assessments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the program's nine quality checks on the raw tables and return each observed value and pass/fail result.

    Rows are counted as delivered, including duplicates. An undefined metric, such as the minimum school size of an
    empty roster, is null and fails its check.
    """
    limits, ranges = settings.quality, settings.ranges
    school_sizes = students.groupBy("school_id").agg(
        *alias_columns(
            size=row_count(),
            dropouts=count_if("dropped_out"),
            known=count("dropped_out"),
        )
    )
    roster_metrics = alias_columns(
        student_count=sum_or_zero("size"),
        school_coverage=count("school_id"),
        min_school_size=F.min(when(col("school_id").isNotNull(), col("size"))),
        dropout_rate=try_divide(F.sum("dropouts"), F.sum("known")),
    )
    invalid_event_counts = _count_invalid_facts(
        events, students, is_out_of_range("minutes_spent", *ranges.minutes)
    )
    invalid_assessment_counts = _count_invalid_facts(
        assessments, students, is_out_of_range("score", *ranges.score)
    )
    observed = cross_join_totals(
        school_sizes.agg(*roster_metrics),
        schools.agg(row_count().alias("school_count")),
        invalid_event_counts.toDF("event_students", "minutes_range"),
        invalid_assessment_counts.toDF("assessment_students", "score_range"),
    )
    allowed_ranges = {
        "student_count": (limits.students, limits.students),
        "school_count": (limits.schools, limits.schools),
        "school_coverage": (limits.schools, limits.schools),
        "min_school_size": (limits.min_school_size, float("inf")),
        "event_students": (0, 0),
        "assessment_students": (0, 0),
        "minutes_range": (0, 0),
        "score_range": (0, 0),
        "dropout_rate": limits.dropout_rate,
    }
    return observed.select(
        explode_records(
            {
                "check_no": check_no,
                "check_name": name,
                "observed": col(name).cast("double"),
                "passed": ~is_out_of_range(name, *bounds),
            }
            for check_no, (name, bounds) in enumerate(allowed_ranges.items(), start=1)
        )
    )


def _count_invalid_facts(
    facts: DataFrame, students: DataFrame, is_invalid: Column
) -> DataFrame:
    """Return a single row with two counts: fact rows with no matching learner, and fact rows with an invalid value."""
    by_learner = facts.groupBy("student_id").agg(
        *alias_columns(rows=row_count(), bad=count_if(is_invalid))
    )
    return with_membership_flag(by_learner, students, "student_id", "on_roster").agg(
        sum_or_zero(when(~col("on_roster"), col("rows"))), sum_or_zero("bad")
    )


def require_checks_passed(report: DataFrame) -> None:
    """Raise `QualityError` for the first failed check of a quality report."""
    failed = report.filter(~col("passed")).orderBy("check_no").first()
    if failed:
        raise QualityError(
            f"Check {failed.check_no}, {failed.check_name}, failed: observed {failed.observed}"
        )


def dataset_summary(
    schools: DataFrame, students: DataFrame, events: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Return raw table row counts and the dropout rate (ignoring null statuses) as `metric, value` rows."""
    summary = cross_join_totals(
        students.agg(
            *alias_columns(
                students=row_count(),
                dropout_rate=round_half_up(non_null_fraction_where("dropped_out"), 4),
            )
        ),
        schools.agg(row_count().alias("schools")),
        events.agg(row_count().alias("engagement_events")),
        assessments.agg(row_count().alias("assessments")),
    )
    metrics = (
        "students",
        "schools",
        "engagement_events",
        "assessments",
        "dropout_rate",
    )
    return summary.select(
        explode_records(
            {"metric": metric, "value": col(metric).cast("double")}
            for metric in metrics
        )
    )


def find_orphan_keys(
    schools: DataFrame, students: DataFrame, events: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Find foreign keys in the cleaned fact tables that have no matching dimension row, with affected row counts.

    Three relations are checked: event to learner, event to school and assessment to learner. Fact tables are
    scanned once and pre-aggregated by key before being joined to the dimensions, which may contain duplicate keys.
    """
    foreign_keys = {
        EVENT_STUDENT: "student_id",
        EVENT_SCHOOL: "school_id",
        ASSESSMENT_STUDENT: "student_id",
    }
    relations = list(foreign_keys)
    relation_index = col("place")

    # Encode each relation as its list index while aggregating; its name and key column name would be larger than the key.
    def explode_foreign_keys(facts: DataFrame, *relation_names: str) -> DataFrame:
        entries = (
            {"place": relations.index(name), "missing_key": col(foreign_keys[name])}
            for name in relation_names
        )
        return facts.select(explode_records(entries))

    def select_dimension_keys(dimension: DataFrame, column: str) -> DataFrame:
        return dimension.select(
            *alias_columns(key_column=lit(column), missing_key=column)
        )

    fact_keys = union_by_name(
        [
            explode_foreign_keys(events, EVENT_STUDENT, EVENT_SCHOOL),
            explode_foreign_keys(assessments, ASSESSMENT_STUDENT),
        ]
    )
    dimension_keys = union_by_name(
        [
            select_dimension_keys(students, "student_id"),
            select_dimension_keys(schools, "school_id"),
        ]
    ).distinct()
    return (
        fact_keys.groupBy(relation_index, "missing_key")
        .agg(row_count().alias("orphan_rows"))
        .withColumns(
            {
                "relation": lit(relations)[relation_index],
                "key_column": lit(list(foreign_keys.values()))[relation_index],
            }
        )
        .join(dimension_keys, ["missing_key", "key_column"], "left_anti")
        .select("relation", "missing_key", "orphan_rows")
    )


def find_orphan_keys_from_raw_events(
    schools: DataFrame,
    students: DataFrame,
    raw_events: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Return the same result as `find_orphan_keys` on cleaned events, without cleaning the whole table.

    Only events with an orphan key in at least one complete record need to be deduplicated to their first record.
    """
    complete_events = raw_events.filter(~cleaning.is_incomplete(EVENTS))
    candidate_orphans = materialize(
        find_orphan_keys(schools, students, complete_events, assessments)
    )
    if candidate_orphans.filter(col("relation") != ASSESSMENT_STUDENT).isEmpty():
        return candidate_orphans
    affected_event_ids = materialize(
        _filter_orphan_events(complete_events, candidate_orphans)
        .select("event_id")
        .distinct()
    )
    affected_events = lookup_join(
        complete_events, affected_event_ids, "event_id", "left_semi"
    )
    return find_orphan_keys(
        schools, students, cleaning.clean_events(affected_events), assessments
    )


def _filter_orphan_events(events: DataFrame, orphans: DataFrame) -> DataFrame:
    """Return events whose learner or school key is listed in `orphans` under the corresponding event relation."""
    for relation, column in (
        (EVENT_STUDENT, "student_id"),
        (EVENT_SCHOOL, "school_id"),
    ):
        relation_orphans = orphans.filter(col("relation") == relation)
        events = lookup_join(
            events,
            relation_orphans.select(
                col("missing_key").alias(column), lit(True).alias(relation)
            ),
            column,
        )
    return events.filter(col(EVENT_STUDENT) | col(EVENT_SCHOOL))


def require_no_orphans(orphans: DataFrame) -> None:
    """Raise `OrphanKeyError` if there are orphan keys, with an example key for each violated relation."""
    violations = (
        orphans.groupBy("relation")
        .agg(*alias_columns(keys=row_count(), example=F.min("missing_key")))
        .collect()
    )
    if violations:
        details = sorted(
            f"{row.relation} lacks {row['keys']}, such as {row.example!r}"
            for row in violations
        )
        raise OrphanKeyError(
            f"Facts use keys that no dimension row has: {'; '.join(details)}"
        )


def count_orphan_rows(events: DataFrame, orphans: DataFrame) -> dict[str, DataFrame]:
    """Return a single-row `orphan_rows` count for each fact table. An event with two orphan keys is counted once."""
    # Orphan keys are usually few enough to broadcast, which avoids shuffling the events.
    event_keys = events.select("student_id", "school_id", lit(1).alias("orphan_rows"))
    orphans_by_table = {
        EVENTS.name: _filter_orphan_events(event_keys, orphans),
        ASSESSMENTS.name: orphans.filter(col("relation") == ASSESSMENT_STUDENT),
    }
    return {
        name: df.agg(sum_or_zero("orphan_rows").alias("orphan_rows"))
        for name, df in orphans_by_table.items()
    }


def derive_event_fields(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the term day derived from the event date and the accuracy derived from the answer counts."""
    return events.withColumns(
        {
            "derived_day_number": term_day("event_date", settings.term),
            "derived_accuracy": round_half_up(
                try_divide("correct_answers", "attempted_questions"), 3
            ),
        }
    )


def event_field_audit(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return raw records whose device-reported term day or accuracy differs from the derived value.

    A null on only one side counts as a mismatch. Replayed records are deduplicated.
    """
    stored = nan_to_null("accuracy_rate")
    derived = col("derived_accuracy")
    exceeds_tolerance = F.abs(stored - derived) > ACCURACY_TOLERANCE
    comparison = derive_event_fields(events, settings).select(
        "record_no",
        "event_id",
        "day_number",
        "derived_day_number",
        *alias_columns(
            accuracy_rate=stored,
            derived_accuracy=derived,
            day_differs=~col("day_number").eqNullSafe(col("derived_day_number")),
            accuracy_differs=when(
                exceeds_tolerance,
                round_for_comparison(F.abs(stored - derived)) > ACCURACY_TOLERANCE,
            ).otherwise(stored.isNull() != derived.isNull()),
        ),
    )
    return comparison.filter(col("day_differs") | col("accuracy_differs")).distinct()


def derive_assessment_fields(
    assessments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each assessment's scheduled date and a flag for whether the score meets the pass mark."""
    rules = settings.assessments
    return assessments.withColumns(
        {
            "scheduled_date": date_add(
                lit(settings.term.start), map_labels("assessment_name", rules.schedule)
            ),
            "derived_passed": nan_to_null("score") >= rules.pass_mark,
        }
    )


def assessment_field_audit(
    assessments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw assessment records with an off-schedule date, an unexpected `max_score` or an incorrect pass flag."""
    comparison = derive_assessment_fields(assessments, settings).select(
        "student_id",
        "assessment_name",
        "assessment_date",
        "scheduled_date",
        nan_to_null("score").alias("score"),
        "max_score",
        "passed",
        "derived_passed",
        *alias_columns(
            off_schedule=~null_to_false(
                col("assessment_date") == col("scheduled_date")
            ),
            max_score_differs=~null_to_false(
                col("max_score") == settings.assessments.max_score
            ),
            passed_differs=~col("passed").eqNullSafe(col("derived_passed")),
        ),
    )
    return comparison.filter(
        col("off_schedule") | col("max_score_differs") | col("passed_differs")
    )


def profile_key_relationship(
    parent: DataFrame, child: DataFrame, join_key: str
) -> DataFrame:
    """Return a single row of cardinality and match statistics for two tables on `join_key`. Null keys never match."""
    tagged_keys = union_by_name(
        [
            parent.select(join_key, lit(True).alias("is_parent")),
            child.select(join_key, lit(False).alias("is_parent")),
        ]
    )
    key_counts = tagged_keys.groupBy(join_key).agg(
        *alias_columns(
            parents=count_if("is_parent"), children=count_if(~col("is_parent"))
        )
    )
    parent_count = col("parents")
    child_count = col("children")
    is_matched = col(join_key).isNotNull() & (parent_count > 0) & (child_count > 0)
    return key_counts.agg(
        *alias_columns(
            parent_rows=sum_or_zero(parent_count),
            child_rows=sum_or_zero(child_count),
            unmatched_children=sum_or_zero(when(~is_matched, child_count)),
            childless_parents=sum_or_zero(when(~is_matched, parent_count)),
            max_children=coalesce(F.max(when(is_matched, child_count)), lit(0)),
            repeated_parent_keys=count_if(parent_count > 1),
        )
    )
