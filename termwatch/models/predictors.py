"""Point-in-time learner features for linear models, as of a given day of the term."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    log1p,
    lower,
    pmod,
    xxhash64,
)

from termwatch import labels
from termwatch.analytics import cleaning, features
from termwatch.analytics.intake import with_school_scores
from termwatch.functions.columns import ColumnOrName, to_indicator
from termwatch.functions.days import term_day
from termwatch.functions.numeric import clip
from termwatch.operators import rollup
from termwatch.operators.joins import join_summaries
from termwatch.settings import Settings

GRADE_RANGE = (6, 12)
SCHOOL_SCORE_RANGE = (0, 100)
_HOLDOUT_BUCKETS = 10_000


def is_held_out(settings: Settings) -> Column:
    """Return whether a learner is in the holdout set. The split hashes the id, so it is stable across runs."""
    bucket = pmod(
        xxhash64(lit(settings.models.seed), "student_id"), lit(_HOLDOUT_BUCKETS)
    )
    return bucket < settings.models.held_out_share * _HOLDOUT_BUCKETS


def to_double_array(values: Iterable[Column]) -> Column:
    """Combine the values into an array of doubles, replacing nulls with 0."""
    return array(*[coalesce(value.cast("double"), lit(0.0)) for value in values])


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the `features` vector that MLlib expects, built from the `predictors` array."""
    return df.withColumn("features", array_to_vector("predictors"))


def build_predictors_as_of(
    cutoff_day: int,
    schools: DataFrame,
    students: DataFrame,
    raw_events: DataFrame,
    raw_assessments: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add a `predictors` array to the roster, built from attributes and facts up to and including `cutoff_day`.

    Facts are filtered by date before cleaning, so later rows can't affect session deduplication. To prevent target
    leakage, dropout fields and final assessments (matched by case-insensitive substring) are not used as predictors.
    """
    cutoff_date = settings.term.date_of(cutoff_day)
    events = cleaning.clean_events(
        raw_events.filter(col("event_date") <= cutoff_date), settings
    )
    is_final = lower("assessment_name").contains(labels.FINAL.lower())
    assessments = raw_assessments.filter(
        (col("assessment_date") <= cutoff_date) & ~is_final
    )

    session_day = term_day("event_date", settings.term)
    activity_summary = rollup.aggregate_by_learner(
        events,
        active_days=rollup.distinct_days(),
        last_week_days=rollup.distinct_days(session_day > cutoff_day - 7),
        last_day=rollup.max_measure(session_day),
        sessions=rollup.sessions(),
        avg_minutes=rollup.mean("minutes_spent"),
        avg_accuracy=rollup.mean("accuracy_rate"),
    )
    assessment_summary = features.assessment_summary(
        cleaning.clean_assessments(assessments, settings)
    )
    learners = with_school_scores(
        join_summaries(students, activity_summary, assessment_summary), schools
    )
    return learners.select(
        *students.columns,
        to_double_array(_bounded_predictors(cutoff_day, settings)).alias("predictors"),
    )


def _bounded_predictors(cutoff_day: int, settings: Settings) -> Iterator[Column]:
    """Yield predictors, bounded so that outliers from shared logins or data entry errors can't distort a linear model."""

    def clip_and_flag_missing(
        value: ColumnOrName, bounds: tuple[float, float]
    ) -> tuple[Column, Column]:
        """Return the clipped value and a missing-value indicator, which lets the model learn an imputed value."""
        return clip(value, *bounds), to_indicator(isnull(value))

    days_enrolled = coalesce(
        clip(
            cutoff_day + 1 - term_day("enrollment_date", settings.term), 1, cutoff_day
        ),
        lit(cutoff_day),
    )
    yield days_enrolled
    yield clip(col("active_days") / days_enrolled, 0, 1)
    yield col("last_week_days")
    yield log1p("sessions")
    yield log1p("assessments_taken")
    yield col("pass_rate_all")
    yield from clip_and_flag_missing(cutoff_day - col("last_day"), (0, cutoff_day))
    yield from clip_and_flag_missing("avg_minutes", settings.ranges.minutes)
    yield from clip_and_flag_missing("avg_accuracy", settings.ranges.accuracy)
    yield from clip_and_flag_missing("avg_score", settings.ranges.score)
    yield from clip_and_flag_missing(
        "baseline_engagement_score", settings.ranges.baseline
    )
    yield from clip_and_flag_missing("digital_readiness_score", SCHOOL_SCORE_RANGE)
    yield from clip_and_flag_missing("implementation_quality", SCHOOL_SCORE_RANGE)
    yield from clip_and_flag_missing("grade", GRADE_RANGE)
    yield to_indicator(col("grade") >= settings.dropout.senior_from_grade)
    yield to_indicator(col("device_access") == labels.SHARED_PHONE)
    yield to_indicator(col("internet_quality") == labels.POOR_INTERNET)
    yield to_indicator(col("internet_quality") == labels.GOOD_INTERNET)
    yield to_indicator(col("socioeconomic_band") == labels.LOW_BAND)
