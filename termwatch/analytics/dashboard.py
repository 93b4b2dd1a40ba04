"""KPI cards, measures and scatter plot sample for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_number,
    lit,
    md5,
    struct,
    try_divide,
)

from termwatch.analytics.features import is_high_risk
from termwatch.analytics.slicers import (
    SCHOOL_SLICERS,
    SLICE_KEY,
    active_slicers_label,
    aggregate_by_slice,
    with_school_slicers,
)
from termwatch.functions.aggregates import (
    exact_mean,
    non_null_fraction_where,
    row_count,
    fraction_where,
    sum_or_zero,
)
from termwatch.functions.columns import alias_columns
from termwatch.functions.numeric import nan_to_null, format_percent
from termwatch.operators.joins import lookup_join, cross_join_totals
from termwatch.settings import DEFAULTS, Settings

MEASURES = (
    "students",
    "schools",
    "active_students",
    "active_day_rate",
    "dropout_rate",
    "high_risk_students",
    "avg_assessment_score",
    "engagement_index",
)


def overview_kpis(learners: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the three headline KPIs and their display labels. `learners` must have an `active_days` column."""
    kpis = learners.agg(
        *alias_columns(
            total_students=row_count(),
            avg_engagement_rate=avg("active_days") / settings.term.days,
            retention_rate=non_null_fraction_where(~col("dropped_out")),
        )
    )
    return kpis.withColumns(
        {
            "total_students_label": format_number("total_students", 0),
            "engagement_label": format_percent("avg_engagement_rate"),
            "retention_label": format_percent("retention_rate"),
        }
    )


def accuracy_vs_attempts(
    students: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return questions attempted and mean accuracy for a sample of all learners with sessions.

    Sampling takes the ids with the lowest seeded hash, so it is deterministic across clusters and row orders.
    """
    sample_hash = md5(concat(lit(f"{settings.sample.seed}:"), col("student_id")))
    sample = (
        events.filter(col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            *alias_columns(
                attempted_questions=sum_or_zero("attempted_questions"),
                accuracy_rate=exact_mean(nan_to_null("accuracy_rate")),
                draw=sample_hash,
            )
        )
        .orderBy("draw", "student_id")
        .limit(settings.sample.size)
    )
    return sample.drop("draw").join(
        students.select("student_id", "grade"), "student_id", "left"
    )


def _school_agg_exprs() -> list[Column]:
    return alias_columns(schools=row_count(), engagement_index=avg("engagement_index"))


def _with_engagement_index(schools: DataFrame, rankings: DataFrame) -> DataFrame:
    return schools.join(
        rankings.select("school_id", "engagement_index"), "school_id", "left"
    )


def compute_program_measures(
    features: DataFrame,
    activity: DataFrame,
    schools: DataFrame,
    rankings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the eight measures unfiltered. `activity` has one row per learner id with sessions, rostered or not."""
    learner_aggs = alias_columns(
        students=row_count(),
        active_day_rate=avg("engagement_rate"),
        dropout_rate=fraction_where("dropped_out"),
        high_risk_students=count_if(is_high_risk(settings)),
        avg_assessment_score=avg("avg_assessment_score"),
    )
    return cross_join_totals(
        features.agg(*learner_aggs),
        activity.agg(row_count().alias("active_students")),
        _with_engagement_index(schools, rankings).agg(*_school_agg_exprs()),
    ).select(*MEASURES)


def sliced_measures(
    features: DataFrame,
    schools: DataFrame,
    rankings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the eight measures for every combination of the six slicers that matches at least one learner.

    Filters propagate only from schools to learners, so only region and school type affect `schools` and
    `engagement_index`.
    """
    learner_aggs = {
        "students": row_count(),
        "active_students": count_if(col("total_sessions") > 0),
        "high_risk_students": count_if(is_high_risk(settings)),
        "dropouts": count_if("dropped_out"),
        "engagement": F.sum("engagement_rate"),
        "scores": F.sum("avg_assessment_score"),
        "scored": count("avg_assessment_score"),
    }
    enriched_features = with_school_slicers(features, schools)
    learner_slices = aggregate_by_slice(
        enriched_features,
        learner_aggs,
        school_slicers=active_slicers_label(SCHOOL_SLICERS),
    )
    school_slices = (
        _with_engagement_index(schools, rankings)
        .cube(*SCHOOL_SLICERS)
        .agg(
            active_slicers_label(SCHOOL_SLICERS).alias("school_slicers"),
            *_school_agg_exprs(),
        )
    )
    # Use a struct as the join key so that its fields are compared null-safely.
    join_key = struct("school_slicers", *SCHOOL_SLICERS).alias("setting")
    measure_exprs = {
        "schools": coalesce("schools", lit(0)),
        "active_day_rate": col("engagement") / col("students"),
        "dropout_rate": col("dropouts") / col("students"),
        "avg_assessment_score": try_divide("scores", "scored"),
    }
    joined = lookup_join(
        learner_slices.select("*", join_key),
        school_slices.select(join_key, "schools", "engagement_index"),
        "setting",
    )
    return joined.withColumns(measure_exprs).select(*SLICE_KEY, *MEASURES)
