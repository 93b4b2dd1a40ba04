"""Engagement trends: daily for the program and its schools, and weekly for regions."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from termwatch.analytics.slicers import (
    SLICE_KEY,
    SLICERS,
    aggregate_by_slice,
    with_school_slicers,
)
from termwatch.functions.aggregates import row_count, sum_or_zero
from termwatch.functions.columns import alias_columns, explode_records
from termwatch.functions.days import (
    in_term,
    term_day_bitmap,
    count_term_days_between,
    week_start,
)
from termwatch.operators.breaks import with_periods
from termwatch.operators.joins import join_summaries, union_by_name
from termwatch.settings import DEFAULTS, Settings, Term
from termwatch.sources.scratch import materialize

ROLLING_WINDOW_ROWS = 7


def _with_active_rates(
    daily_counts: DataFrame, roster_size: Column, *partition_cols: str
) -> DataFrame:
    """Add the active rate and its rolling mean. Each partition must have one row per date with sessions."""
    rolling_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("event_date")
        .rowsBetween(1 - ROLLING_WINDOW_ROWS, 0)
    )
    with_rate = daily_counts.withColumn(
        "active_rate", try_divide("active_students", roster_size)
    )
    return with_rate.withColumn(
        "rolling_active_rate", avg("active_rate").over(rolling_window)
    )


def _count_daily_sessions(events: DataFrame) -> DataFrame:
    dated_events = events.filter(col("event_date").isNotNull())
    return dated_events.groupBy("student_id", "event_date").agg(
        count("event_id").alias("sessions")
    )


def _daily_agg_exprs() -> list[Column]:
    return alias_columns(
        active_students=count("student_id"), sessions=F.sum("sessions")
    )


def engagement_trend(students: DataFrame, events: DataFrame) -> DataFrame:
    """Return active students, sessions and the active rate per date. The roster may contain duplicate students.

    Dates without sessions have no row, so the rolling mean can span gaps.
    """
    roster_size = students.agg(count_distinct("student_id")).scalar()
    return _with_active_rates(
        _count_daily_sessions(events).groupBy("event_date").agg(*_daily_agg_exprs()),
        roster_size,
    )


def school_trend(students: DataFrame, events: DataFrame) -> DataFrame:
    """Return the engagement trend per school, using each school's roster size as the denominator."""
    roster = students.select("student_id", "school_id").dropna()
    daily_counts = (
        _count_daily_sessions(events)
        .join(roster, "student_id")
        .groupBy("school_id", "event_date")
        .agg(*_daily_agg_exprs())
    )
    roster_sizes = roster.groupBy("school_id").agg(row_count().alias("roster_size"))
    return _with_active_rates(
        daily_counts.join(roster_sizes, "school_id"), col("roster_size"), "school_id"
    ).drop("roster_size")


def detect_change_points(
    students: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment each school's term into periods with a stable mean daily active rate.

    Days without sessions have a rate of 0. Day-of-week means are subtracted first, so weekend dips are not detected as
    change points. Each split must outweigh a penalty (see `with_periods` and the `breaks` settings). `shift` is the
    change in the deseasonalized mean from the previous period. A school without activity has one period.
    """
    term, rules = settings.term, settings.breaks
    dates = explode(sequence(lit(term.start), lit(term.end)))
    date_spine = (
        students.select("school_id").dropna().distinct().withColumn("event_date", dates)
    )
    rates = union_by_name(
        [date_spine, school_trend(students, events).filter(in_term("event_date", term))]
    )
    daily_rates = (
        rates.repartition("school_id")
        .groupBy(date_spine.columns)
        .agg(sum_or_zero("active_rate").alias("active_rate"))
    )
    weekday_mean = avg("active_rate").over(
        Window.partitionBy("school_id", weekday("event_date"))
    )
    residuals = daily_rates.withColumn("residual", col("active_rate") - weekday_mean)

    segmented = with_periods(
        residuals, "school_id", "event_date", "residual", rules.min_days, rules.penalty
    )
    agg_exprs = alias_columns(
        start_date=F.min("event_date"),
        end_date=F.max("event_date"),
        active_rate=avg("active_rate"),
    )
    periods = segmented.groupBy("school_id", "period_no").agg(
        *agg_exprs, avg("residual").alias("level")
    )
    prev_level = lag("level").over(Window.partitionBy("school_id").orderBy("period_no"))
    return periods.withColumn("shift", col("level") - prev_level).drop("level")


def compute_sliced_trend(
    schools: DataFrame, students: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the engagement trend for every slicer combination, over the roster students in that slice."""
    roster = materialize(
        with_school_slicers(students, schools).select("student_id", *SLICERS)
    )
    # Union in the roster as null-date rows, so the same aggregation yields each slice's roster size.
    combined = union_by_name(
        [_count_daily_sessions(events).join(roster, "student_id"), roster]
    )
    daily_counts = aggregate_by_slice(
        combined,
        {"active_students": row_count(), "sessions": F.sum("sessions")},
        by=["event_date"],
    )
    slice_size = F.max(when(isnull("event_date"), col("active_students"))).over(
        Window.partitionBy(*SLICE_KEY)
    )
    with_size = daily_counts.select(
        *SLICE_KEY,
        "event_date",
        slice_size.alias("students"),
        "active_students",
        "sessions",
    )
    return _with_active_rates(
        with_size.filter(isnotnull("event_date")), col("students"), *SLICE_KEY
    )


class _Week(NamedTuple):
    monday: date
    first_day: int
    last_day: int


def _get_term_weeks(term: Term) -> list[_Week]:
    """Return the calendar weeks that overlap the term, each with its first and last term day."""
    start_weekday = term.start.weekday()
    return [
        _Week(
            term.start + timedelta(days=offset),
            max(offset + 1, 1),
            min(offset + 7, term.days),
        )
        for offset in range(-start_weekday, term.days, 7)
    ]


def build_weekly_review(
    schools: DataFrame,
    students: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return active students, active-day rate, lapsed students and new dropouts per region and week of the term.

    A lapsed student was active in the previous week but not in the current one. Students of unknown schools are
    grouped under a null region. Weekly activity comes from one bitmap per student, which avoids a join on weeks.
    """
    term = settings.term
    day_bitmaps = events.groupBy("student_id").agg(
        term_day_bitmap("event_date", term).alias("days")
    )
    week_records, prev_active_days = [], lit(0)
    for week in _get_term_weeks(term):
        active_days = coalesce(
            count_term_days_between("days", week.first_day, week.last_day), lit(0)
        )
        week_length = week.last_day - week.first_day + 1
        week_records.append(
            {
                "week_start": week.monday,
                "length": week_length,
                "now": active_days,
                "before": prev_active_days,
            }
        )
        prev_active_days = active_days
    dropout_week = when(
        col("dropped_out") & in_term("dropout_date", term), week_start("dropout_date")
    )
    count_exprs = {
        "students": row_count(),
        "active_students": count_if(col("now") > 0),
        "active_days": F.sum("now"),
        "lapsed_students": count_if((col("before") > 0) & (col("now") == 0)),
        "new_dropouts": count_if(col("left_in") == col("week_start")),
    }
    by_school = (
        join_summaries(students.withColumn("left_in", dropout_week), day_bitmaps)
        .select("school_id", "left_in", explode_records(week_records))
        .groupBy("school_id", "week_start", "length")
        .agg(*alias_columns(**count_exprs))
    )
    by_region = (
        by_school.join(schools, "school_id", "left")
        .groupBy("region", "week_start", "length")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
    )
    rate = (col("active_days") / col("students") / col("length")).alias(
        "active_day_rate"
    )
    return by_region.select(
        "region",
        "week_start",
        "students",
        "active_students",
        rate,
        "lapsed_students",
        "new_dropouts",
    )
