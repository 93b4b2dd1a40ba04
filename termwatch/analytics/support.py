"""Allocate support places to high-risk learners, subject to a program budget and each school's staffing capacity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, desc, greatest, lit, when

from termwatch.analytics.features import is_high_risk
from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import alias_columns
from termwatch.functions.numeric import clip
from termwatch.operators.allocation import ALLOCATED, GROUP_FULL, OVER_BUDGET, allocate
from termwatch.operators.joins import lookup_join
from termwatch.settings import DEFAULTS, Settings

SCHOOL_FULL = "school_full"


def budget(students: DataFrame, settings: Settings = DEFAULTS) -> int:
    """Return the total number of places: `support.budget_share` times the enrolled learner count, rounded down."""
    return math.floor(
        Fraction(str(settings.support.budget_share))
        * students.filter(~col("dropped_out")).count()
    )


def compute_school_capacities(
    schools: DataFrame, students: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute `school_capacity` for each known school with learners as teachers times `support.places_per_teacher`.

    The teacher count is the full roster size times the teacher-student ratio, rounded up, with a minimum of one. The
    product uses decimal arithmetic because 100 * 0.07 is slightly above 7 in floating point.
    """
    roster_sizes = students.groupBy("school_id").agg(
        row_count().cast("decimal(11, 0)").alias("roster")
    )
    ratio = clip("teacher_student_ratio", 0.0, 1.0).cast("decimal(26, 25)")
    teacher_count = greatest(ceil(col("roster") * ratio).cast("long"), lit(1))
    capacity = (teacher_count * settings.support.places_per_teacher).alias(
        "school_capacity"
    )
    return roster_sizes.join(schools, "school_id").select("school_id", capacity)


def allocate_support_places(
    schools: DataFrame,
    students: DataFrame,
    measures: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return every enrolled high-risk learner with their priority and allocation status.

    Learners are ranked by descending risk score, with ties broken by ID. If a learner's school is at capacity, they
    are skipped and the place goes to the next candidate. A null or unknown school has zero capacity.
    """
    candidates = measures.filter(~col("dropped_out") & is_high_risk(settings))
    candidates = candidates.select("student_id", "school_id", "grade", "risk_score")
    with_capacity = lookup_join(
        candidates, compute_school_capacities(schools, students, settings), "school_id"
    ).fillna(0, ["school_capacity"])
    priority_order = [desc("risk_score"), col("student_id")]
    allocations = allocate(
        with_capacity,
        priority_order,
        "school_id",
        "school_capacity",
        budget(students, settings),
    )
    relabeled = allocations.replace(GROUP_FULL, SCHOOL_FULL, "status")
    return relabeled.select(
        *candidates.columns, "priority", "school_capacity", "status", "place_no"
    )


def summarize_allocation(allocations: DataFrame) -> DataFrame:
    """Summarize places given, waitlist counts by reason and the highest waitlisted risk score per school and grade."""
    status = col("status")
    return allocations.groupBy("school_id", "grade").agg(
        *alias_columns(
            places_given=count_if(status == ALLOCATED),
            waiting=count_if(status != ALLOCATED),
            waiting_for_staff=count_if(status == SCHOOL_FULL),
            waiting_for_budget=count_if(status == OVER_BUDGET),
            highest_waiting_risk=F.max(when(status != ALLOCATED, col("risk_score"))),
        )
    )
