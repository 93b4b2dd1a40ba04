"""School attendance history and transfers, inferred from session events.

The roster lists one school per student, so reports attribute a transferred student to that school for the whole term.
Sessions record the school where they were logged, but a single session may be mislabelled or a visit. A school is
therefore confirmed only when two consecutive observed days agree on it. All functions here expect cleaned tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
)

from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import to_indicator, alias_columns, explode_records
from termwatch.functions.days import decode_block_dates, date_bitmask, date_block_index
from termwatch.operators.joins import lookup_join
from termwatch.operators.temporal import INTERVAL, as_of_join, build_validity_intervals

SCHOOL_AT_THE_TIME = "school_at_the_time"
_SPELL_KEY = ["student_id", "spell_no"]


def find_single_school_days(schools: DataFrame, events: DataFrame) -> DataFrame:
    """Return the dates on which a student's sessions reference exactly one known school, with that school.

    Dates stay packed in bitmasks until after the repartition by student, so only the first shuffle is large.
    """
    grouped_events = events.groupBy(
        "student_id", "school_id", date_block_index("event_date").alias("block")
    )
    date_bitmasks = grouped_events.agg(
        bit_or(date_bitmask("event_date")).alias("dates")
    )
    by_student = lookup_join(
        date_bitmasks, schools.select("school_id"), "school_id", "left_semi"
    ).repartition("student_id")
    school_days = by_student.withColumn(
        "event_date", explode(decode_block_dates("dates", "block"))
    )
    agg_exprs = alias_columns(school_id=F.min("school_id"), schools=row_count())
    return (
        school_days.groupBy("student_id", "event_date")
        .agg(*agg_exprs)
        .filter("schools = 1")
        .drop("schools")
    )


def build_school_history(
    schools: DataFrame, students: DataFrame, events: DataFrame
) -> DataFrame:
    """Build each student's school spells: non-overlapping validity intervals covering all dates, even outside the term.

    A single-school day is confirmed if the student's next one has the same school. A spell starts on each confirmed day
    whose school differs from the previous one. Students with no confirmed day get one spell at their roster school.
    """
    next_school = lead("school_id").over(
        Window.partitionBy("student_id").orderBy("event_date")
    )
    confirmed_days = (
        find_single_school_days(schools, events)
        .withColumn("next_school", next_school)
        .filter("school_id = next_school")
    )
    roster = students.select("student_id", col("school_id").alias("roster_school_id"))
    history = roster.join(
        build_validity_intervals(
            confirmed_days, "student_id", "event_date", "school_id"
        ),
        "student_id",
        "left",
    )
    spell_cols = alias_columns(
        spell_no=coalesce("spell_no", lit(1)),
        school_id=coalesce("school_id", "roster_school_id"),
    )
    return history.select("student_id", *spell_cols, "roster_school_id", *INTERVAL)


def find_confirmed_transfers(schools: DataFrame, events: DataFrame) -> DataFrame:
    """Return each school change in `build_school_history` with its `confirmed_on` date.

    This is the second observed day at the new school, the earliest date on which the transfer could have been known.
    """
    prev_school = lag("school_id").over(
        Window.partitionBy("student_id").orderBy("event_date")
    )
    confirmation_days = (
        find_single_school_days(schools, events)
        .withColumn("last_school", prev_school)
        .filter("school_id = last_school")
    )
    transfers = build_validity_intervals(
        confirmation_days, "student_id", "event_date", "school_id"
    ).filter("spell_no > 1")
    return transfers.select(
        "student_id", "school_id", col("valid_from").alias("confirmed_on")
    )


def with_school_as_of(facts: DataFrame, history: DataFrame, date_col: str) -> DataFrame:
    """Add `spell_no` and `school_at_the_time` with an as-of join, keeping each dated fact of a roster student once."""
    spells = history.select(
        *_SPELL_KEY, col("school_id").alias(SCHOOL_AT_THE_TIME), *INTERVAL
    )
    return as_of_join(facts, spells, "student_id", date_col)


def aggregate_by_spell(
    history: DataFrame, sessions: DataFrame, results: DataFrame
) -> DataFrame:
    """Count sessions and assessments per spell. `stray_sessions` counts those whose school differs from the spell's."""
    is_school_mismatch = ~col("school_id").eqNullSafe(col(SCHOOL_AT_THE_TIME))
    session_counts = sessions.groupBy(_SPELL_KEY).agg(
        *alias_columns(
            sessions=row_count(), stray_sessions=count_if(is_school_mismatch)
        )
    )
    assessment_counts = results.groupBy(_SPELL_KEY).agg(
        row_count().alias("assessments")
    )
    spell_counts = history.join(session_counts, _SPELL_KEY, "left").join(
        assessment_counts, _SPELL_KEY, "left"
    )
    return spell_counts.fillna(0, ["sessions", "stray_sessions", "assessments"])


def compute_school_mobility(history: DataFrame) -> DataFrame:
    """Count roster students, first and last spells, arrivals and departures per school in the stored history.

    `misplaced_students` are on the school's roster but last attended another school, so their records need review.
    """
    is_first = isnull("valid_from")
    is_last = isnull("valid_to")
    attendance_flags = {
        "first_students": is_first,
        "arrivals": ~is_first,
        "departures": ~is_last,
        "last_students": is_last,
    }
    roster_flags = {
        "roster_students": is_last,
        "misplaced_students": is_last & expr("school_id != roster_school_id"),
    }
    count_cols = [*roster_flags, *attendance_flags]
    records = [
        {"school_id": col(school_col)}
        | {name: to_indicator(flags.get(name, lit(False))) for name in count_cols}
        for school_col, flags in (
            ("roster_school_id", roster_flags),
            ("school_id", attendance_flags),
        )
    ]
    by_school = (
        history.select(explode_records(records))
        .dropna(subset="school_id")
        .groupBy("school_id")
    )
    return by_school.agg(*[F.sum(name).alias(name) for name in count_cols])
