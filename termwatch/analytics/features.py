"""The learner feature table: activity, assessments, recency, momentum and the continuous risk score.

All functions here take clean tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from termwatch import labels
from termwatch.functions.aggregates import (
    exact_mean,
    non_null_fraction_where,
    row_count,
    fraction_where,
)
from termwatch.functions.columns import to_indicator, alias_columns
from termwatch.functions.days import days_since
from termwatch.functions.numeric import (
    sum_columns,
    clip,
    round_for_comparison,
    double_lit,
)
from termwatch.operators import rollup
from termwatch.operators.joins import join_summaries, lookup_join
from termwatch.operators.quantiles import Span, exact_quantiles
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.schemas import SCHOOLS, STUDENT_FEATURES, STUDENTS
from termwatch.sources.scratch import materialize

# What the risk score needs of `event_features`.
RISK_ACTIVITY_COLUMNS = (
    "student_id",
    "active_days",
    "last_active_day",
    "engagement_momentum",
)


def event_features(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Volume, accuracy, recency and momentum of everyone who has sessions, on the roster or not.

    Momentum is the number of sessions in the term's recent window minus that in its early one.
    """
    day, term = col("day_number"), settings.term
    learners = rollup.aggregate_by_learner(
        events,
        active_days=rollup.distinct_days(),
        total_sessions=rollup.sessions(),
        total_minutes=rollup.decimal_sum_measure("minutes_spent"),
        avg_minutes_per_session=rollup.mean("minutes_spent"),
        total_content_completed=rollup.integer_sum("content_items_completed"),
        avg_accuracy=rollup.mean("accuracy_rate"),
        last_active_day=rollup.max_measure(day),
        recent_sessions=rollup.sessions(day.between(*term.recent_window)),
        early_sessions=rollup.sessions(day.between(*term.early_window)),
    )
    return learners.withColumn(
        "engagement_momentum", col("recent_sessions") - col("early_sessions")
    )


def engagement_momentum(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Early and recent session counts of everyone who was seen in either window."""
    return (
        event_features(events, settings)
        .filter(col("early_sessions") + col("recent_sessions") > 0)
        .select(
            "student_id", "early_sessions", "recent_sessions", "engagement_momentum"
        )
    )


def assessment_summary(assessments: DataFrame) -> DataFrame:
    """Each learner's sittings, mean score and both of the program's pass rates.

    `pass_rate_known` skips sittings without a pass flag, as the feature table does. `pass_rate_all` counts them
    as failed, as the outreach queue does.
    """
    return assessments.groupBy("student_id").agg(
        *alias_columns(
            assessments_taken=row_count(),
            avg_score=exact_mean("score"),
            pass_rate_known=non_null_fraction_where("passed"),
            pass_rate_all=fraction_where("passed"),
        )
    )


def risk_component_exprs(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """The five weighted terms of the risk score, over the columns of the feature table."""
    weights = settings.risk
    return {
        "activity": weights.activity * (1 - col("engagement_rate")),
        "inactivity": weights.inactivity
        * col("inactive_days_since_last_activity")
        / settings.term.days,
        "momentum": weights.momentum * to_indicator(col("engagement_momentum") < 0),
        "academic": weights.academic * (1 - col("pass_rate")),
        "access": weights.access
        * to_indicator(col("internet_quality") == labels.POOR_INTERNET),
    }


def is_high_risk(settings: Settings = DEFAULTS) -> Column:
    return col("risk_score") >= settings.risk.high_from


def with_active_days(students: DataFrame, events: DataFrame) -> DataFrame:
    """The roster with each learner's number of active dates."""
    activity = rollup.aggregate_by_learner(events, active_days=rollup.distinct_days())
    return join_summaries(students, activity).fillna(0, ["active_days"])


def with_assessment_results(students: DataFrame, assessments: DataFrame) -> DataFrame:
    """The roster with `assessments_taken`, `avg_assessment_score` and `pass_rate`."""
    results = assessment_summary(assessments).select(
        "student_id",
        "assessments_taken",
        *alias_columns(avg_assessment_score="avg_score", pass_rate="pass_rate_known"),
    )
    return join_summaries(students.select(*STUDENTS.columns), results).fillna(
        0, ["assessments_taken", "pass_rate"]
    )


def with_activity_and_risk(
    learners: DataFrame, activity: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `activity`, which is `event_features` or at least its `RISK_ACTIVITY`, and what follows from it.

    A learner without sessions has zeros throughout, but no accuracy.
    """
    term_days = settings.term.days
    counts = [
        name for name in activity.columns if name not in ("student_id", "avg_accuracy")
    ]
    recency = {
        "engagement_rate": col("active_days") / term_days,
        "inactive_days_since_last_activity": days_since(
            "last_active_day", lit(term_days)
        ),
    }
    risk = round_for_comparison(
        clip(sum_columns(risk_component_exprs(settings).values()), 0.0, 1.0)
    )
    return (
        join_summaries(learners, activity)
        .fillna(0, counts)
        .withColumns(recency)
        .withColumn("risk_score", risk)
    )


def compute_learner_measures(
    students: DataFrame,
    events: DataFrame,
    assessments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The features that follow from each learner's own rows; accuracy and score are null where unobserved.

    This is a lazy plan, so a report that needs only the risk score pays for nothing else.
    """
    assessed = with_assessment_results(students, assessments)
    return with_activity_and_risk(assessed, event_features(events, settings), settings)


def get_imputed_column_ranges(
    measures: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, Span]:
    """Those columns of `measures` that take a median where they are unobserved, with their usual ranges."""
    spans = {
        "avg_accuracy": settings.ranges.accuracy,
        "avg_assessment_score": settings.ranges.score,
    }
    return {name: span for name, span in spans.items() if name in measures.columns}


def compute_cohort_medians(
    measures: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, float | None]:
    """The exact medians of observed accuracy and score, as far as the stored `measures` have those columns."""
    quantiles = exact_quantiles(
        measures, get_imputed_column_ranges(measures, settings), [0.5]
    )
    return {name: median for name, (median,) in quantiles.items()}


def fill_medians(measures: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Put the medians where a learner has no value. Scores meet thresholds later, so they are made comparable."""
    filled = {
        name: coalesce(name, double_lit(median)) for name, median in medians.items()
    }
    if "avg_assessment_score" in filled:
        filled["avg_assessment_score"] = round_for_comparison(
            filled["avg_assessment_score"]
        )
    return measures.withColumns(filled)


def impute_medians(measures: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Give learners without an accuracy or a score the cohort's median. The result is cheap to read again."""
    stored = materialize(measures)
    return fill_medians(stored, compute_cohort_medians(stored, settings))


def completion_intensity(settings: Settings = DEFAULTS) -> Column:
    return col("total_content_completed") / settings.term.days


def with_volume_rates(measures: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the minutes per active day and the completed items per day of the term."""
    return measures.withColumns(
        {
            "minutes_per_active_day": coalesce(
                try_divide("total_minutes", "active_days"), lit(0.0)
            ),
            "completion_intensity": completion_intensity(settings),
        }
    )


def assemble_feature_table(
    imputed: DataFrame,
    schools: DataFrame,
    settings: Settings = DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Complete imputed measures to the columns of the feature table, followed by those to `keep`."""
    with_school = lookup_join(imputed, schools.select(*SCHOOLS.columns), "school_id")
    return with_volume_rates(with_school, settings).select(
        *STUDENT_FEATURES.names, *keep
    )


def student_features(
    schools: DataFrame,
    students: DataFrame,
    events: DataFrame,
    assessments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The full feature table, with one row for every learner on the roster."""
    measures = compute_learner_measures(students, events, assessments, settings)
    return assemble_feature_table(impute_medians(measures, settings), schools, settings)
