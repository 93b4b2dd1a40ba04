"""Retention after enrollment, dropout rates and activity leading up to dropout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    grouping,
    lit,
    sequence,
    try_divide,
)

from termwatch import labels
from termwatch.functions.aggregates import (
    non_null_fraction_where,
    row_count,
    fraction_where,
    sum_or_zero,
)
from termwatch.functions.columns import case_when, alias_columns
from termwatch.functions.days import (
    count_block_days_between,
    date_bitmask,
    in_term,
    week_start,
)
from termwatch.functions.numeric import round_half_up
from termwatch.operators import rollup
from termwatch.operators.joins import union_by_name
from termwatch.settings import DEFAULTS, Settings

COHORT_KEY = ("enrollment_week", "grade", "socioeconomic_band")


def compute_retention_windows(
    students: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULTS,
    traits: Sequence[str] = COHORT_KEY,
) -> DataFrame:
    """Count each learner's active days, in total and per retention window, keeping the `traits` columns.

    Windows are relative to the learner's enrollment date. Sessions are aggregated into date bitmasks before the
    roster join, and the window counts are computed from those bitmasks.
    """
    date_bitmasks = rollup.aggregate_by_learner_block(
        events.filter(col("event_date").isNotNull()),
        bit_or(date_bitmask("event_date")).alias("dates"),
    )
    active_days = {"term_active_days": bit_count("dates")}
    for name, (start_offset, end_offset, _) in settings.retention.windows.items():
        window_bounds = date_add("enrollment_date", start_offset), date_add(
            "enrollment_date", end_offset
        )
        active_days[f"{name}_days"] = count_block_days_between(
            "dates", "block", *window_bounds
        )
    return (
        students.withColumn("enrollment_week", week_start("enrollment_date"))
        .join(date_bitmasks, "student_id", "left")
        .groupBy("student_id", *traits)
        .agg(*[sum_or_zero(days).alias(name) for name, days in active_days.items()])
    )


def retention_cohorts(
    students: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each cohort's retention rate per window, excluding cohorts too small for a reliable rate."""
    retention_settings = settings.retention
    rates = {
        f"{name}_rate": round_half_up(
            fraction_where(col(f"{name}_days") >= min_active_days), 3
        )
        for name, (_, _, min_active_days) in retention_settings.windows.items()
    }
    avg_active_days = round_half_up(avg("term_active_days"), 1)
    return (
        compute_retention_windows(students, events, settings)
        .groupBy(*COHORT_KEY)
        .agg(
            *alias_columns(
                cohort_size=row_count(), **rates, avg_term_active_days=avg_active_days
            )
        )
        .filter(col("cohort_size") >= retention_settings.min_cohort)
        .orderBy(*map(asc_nulls_last, COHORT_KEY))
    )


def final_month_retention(
    schools: DataFrame,
    students: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the final-month retention rate overall and by region, grade and school.

    Small groups are kept and null keys form their own group, so the counts at every level sum to the program total.
    """
    *_, min_active_days = settings.retention.windows["final_month_retention"]
    counts = {
        "students": row_count(),
        "retained_students": count_if(
            col("final_month_retention_days") >= min_active_days
        ),
    }
    level_columns = {"region": "region", "grade": "grade", "school": "school_id"}
    level = case_when(
        [(grouping(column) == 0, name) for name, column in level_columns.items()],
        default="program",
    )
    retention_rate = round_half_up(col("retained_students") / col("students"), 3)
    return (
        compute_retention_windows(
            students, events, settings, traits=("school_id", "grade")
        )
        .groupBy("school_id", "grade")
        .agg(*alias_columns(**counts))
        .join(schools.select("school_id", "region"), "school_id", "left")
        .groupingSets(
            [[], *([column] for column in level_columns.values())],
            *level_columns.values(),
        )
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in counts])
        .select(
            "level",
            *level_columns.values(),
            *counts,
            retention_rate.alias("final_month_retention_rate"),
        )
    )


def outcomes_by_grade(learners: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute dropout and engagement rates per grade. `learners` must contain `active_days`."""
    return learners.groupBy("grade").agg(
        *alias_columns(
            students=row_count(),
            dropout_rate=non_null_fraction_where("dropped_out"),
            avg_engagement_rate=avg("active_days") / settings.term.days,
        )
    )


def outcomes_by_school_type(
    learners: DataFrame, schools: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute learner-weighted dropout and engagement rates per school type. `learners` must contain `active_days`."""
    school_totals = learners.groupBy("school_id").agg(
        *alias_columns(
            size=row_count(),
            left=count_if("dropped_out"),
            known=count("dropped_out"),
            active_days=F.sum("active_days"),
        )
    )
    return (
        school_totals.join(schools.filter(col("school_type").isNotNull()), "school_id")
        .groupBy("school_type")
        .agg(
            *alias_columns(
                schools=row_count(),
                students=F.sum("size"),
                dropout_rate=try_divide(F.sum("left"), F.sum("known")),
                avg_engagement_rate=F.sum("active_days")
                / F.sum("size")
                / settings.term.days,
            )
        )
    )


def connectivity_gap_by_grade(students: DataFrame) -> DataFrame:
    """Compute the difference in dropout rate between learners with poor and good internet, per grade."""
    has_poor_internet = col("internet_quality") == labels.POOR_INTERNET
    has_good_internet = col("internet_quality") == labels.GOOD_INTERNET
    return (
        students.groupBy("grade")
        .agg(
            *alias_columns(
                poor_students=count_if(has_poor_internet),
                good_students=count_if(has_good_internet),
                poor_dropout_rate=non_null_fraction_where(
                    "dropped_out", among=has_poor_internet
                ),
                good_dropout_rate=non_null_fraction_where(
                    "dropped_out", among=has_good_internet
                ),
            )
        )
        .withColumn("dropout_gap", col("poor_dropout_rate") - col("good_dropout_rate"))
    )


def activity_before_dropout(
    students: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active learners among dropouts, by grade and number of days before the dropout date.

    A learner is counted only on days within the term.
    """
    term = settings.term
    lookback_days = settings.retention.fade_days
    dropouts = students.filter(col("dropped_out") & col("dropout_date").isNotNull())
    observed_days = (
        dropouts.groupBy("grade", "dropout_date")
        .agg(row_count().alias("learners"))
        .withColumn("days_before", explode(sequence(lit(0), lit(lookback_days - 1))))
        .filter(in_term(date_sub("dropout_date", "days_before"), term))
    )
    daily_activity = (
        events.filter(in_term("event_date", term))
        .groupBy("student_id", "event_date")
        .agg(row_count().alias("sessions"))
        .join(dropouts, "student_id")
        .select(
            "grade",
            "sessions",
            datediff("dropout_date", "event_date").alias("days_before"),
        )
        .filter(col("days_before").between(0, lookback_days - 1))
    )
    return (
        union_by_name([observed_days, daily_activity])
        .groupBy("grade", "days_before")
        .agg(
            *alias_columns(
                learners=F.sum("learners"),
                active_learners=count("sessions"),
                sessions=sum_or_zero("sessions"),
            )
        )
        .withColumn("active_rate", col("active_learners") / col("learners"))
    )
