"""Streaming student-level tables: the outreach queue and inactivity alerts.

The state for each student is their set of active dates. It is bounded by the calendar and updates are
idempotent, so duplicate events, batch boundaries and arrival order do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    inline,
    instr,
    length,
    lit,
    nullifzero,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from termwatch.analytics import queue
from termwatch.analytics.reviews import Review
from termwatch.functions.columns import alias_columns
from termwatch.functions.days import format_attendance_bitmap, in_term, term_day_bitmap
from termwatch.operators.joins import join_summaries
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings, Term
from termwatch.sources.delivery import Delivery
from termwatch.sources.files import FolderPath
from termwatch.sources.schemas import DATE, INT, LONG, TEXT, build_schema
from termwatch.sources.scratch import materialize, scratch_scope
from termwatch.sources.store import TableStore
from termwatch.sources.versioned import VersionedTable
from termwatch.streaming.runner import CATCH_UP, Pace, upsert_stream

LIVE_QUEUE_SCHEMA = build_schema(
    student_id=TEXT,
    school_id=TEXT,
    early_active_days=LONG,
    recent_active_days=LONG,
    inactive_days=INT,
    risk_score_100=INT,
    risk_band=TEXT,
    recommended_action=TEXT,
)

# A student's alerts are stored in one row, so a single upsert can add, update and remove them.
LEARNER_ALERTS_SCHEMA = build_schema(
    student_id=TEXT,
    alerts=ArrayType(
        build_schema(last_active_date=DATE, returned_on=DATE, inactive_days=INT)
    ),
)


@scratch_scope()
def stream_at_risk_queue(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update the outreach queue, rescoring only the students with new events.

    The queue is initialized with every enrolled student as inactive, so students with no events are included.
    """
    program = Program(spark, data_dir, settings)
    term = settings.term
    table = VersionedTable(
        TableStore(spark, output_dir).folder / "live_queue",
        LIVE_QUEUE_SCHEMA,
        ["student_id"],
    )
    pass_rates_df = program.raw.assessments.groupBy("student_id").agg(
        queue.sitting_results(Review(term))["pass_rate"].alias("pass_rate")
    )
    roster_df = program.students.filter(~col("dropped_out")).select(
        "student_id",
        "school_id",
        "device_access",
        "internet_quality",
        "socioeconomic_band",
    )
    enrolled_df = materialize(
        join_summaries(roster_df, pass_rates_df).fillna(0, ["pass_rate"])
    )

    def score_students(df: DataFrame) -> DataFrame:
        return queue.score_learners(
            df.withColumn("review_day", lit(term.days)), settings
        ).to(LIVE_QUEUE_SCHEMA)

    def count_active_days(window: tuple[int, int]) -> Column:
        return size(
            collect_set(when(col("day_number").between(*window), col("event_date")))
        )

    aggs = {
        "early_active_days": count_active_days(term.early_window),
        "recent_active_days": count_active_days(term.recent_window),
        "last_active_day": coalesce(F.max("day_number"), lit(0)),
    }
    if table.version is None:
        table.create(
            score_students(enrolled_df.withColumns(dict.fromkeys(aggs, lit(0))))
        )
    activity_df = (
        program.raw.event_stream(pace.files_per_batch)
        .groupBy("student_id")
        .agg(*alias_columns(**aggs))
    )

    def rescore_batch(batch_df: DataFrame, _: int) -> DataFrame:
        return score_students(enrolled_df.join(batch_df, "student_id"))

    return upsert_stream(table, activity_df, rescore_batch, pace, stateful=True)


@scratch_scope()
def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain an alert for each period in which a student on the roster was inactive for `term.lapse_days` or more.

    A late-arriving event shortens, splits or removes the period it falls in. If the student never returns, the
    period runs to the end of the term. Days before a student's first event do not count as inactivity.
    """
    delivery = Delivery(spark, data_dir)
    term = settings.term
    table = VersionedTable(
        TableStore(spark, output_dir).folder / "live_alerts",
        LEARNER_ALERTS_SCHEMA,
        ["student_id"],
    )
    roster_df = materialize(delivery.students.select("student_id").distinct())
    attendance_df = (
        delivery.event_stream(pace.files_per_batch)
        .filter(in_term("event_date", term))
        .groupBy("student_id")
        .agg(term_day_bitmap("event_date", term).alias("day_set"))
    )

    def build_alerts(batch_df: DataFrame, _: int) -> DataFrame:
        inactive_periods = _find_inactive_periods(
            format_attendance_bitmap("day_set", term), term
        )
        return roster_df.join(batch_df, "student_id").withColumn(
            "alerts", inactive_periods
        )

    return upsert_stream(
        table, attendance_df, build_alerts, pace, stateful=True
    ).select("student_id", inline("alerts"))


def _find_inactive_periods(attendance: Column, term: Term) -> Column:
    """Find each active day followed by at least `term.lapse_days` inactive days in a `format_attendance_bitmap` string."""

    def build_period(rest_of_term: Column) -> Column:
        days_left = length(rest_of_term)
        last_active_date = date_sub(lit(term.end), days_left)
        days_to_return = nullifzero(instr(rest_of_term, "1"))
        return struct(
            *alias_columns(
                last_active_date=last_active_date,
                returned_on=date_add(last_active_date, days_to_return),
                inactive_days=coalesce(days_to_return - 1, days_left),
            )
        )

    # The lookahead captures the rest of the term without consuming it, so later periods also match.
    return transform(
        regexp_extract_all(attendance, lit(f"1(?=(0{{{term.lapse_days}}}.*))"), 1),
        build_period,
    )
