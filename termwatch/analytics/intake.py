"""Intake scores that require no activity data. Both use the program's hand-set formulas, not fitted models."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from termwatch import labels
from termwatch.functions.columns import to_indicator, map_labels
from termwatch.functions.numeric import sum_columns, clip, round_half_up, sigmoid
from termwatch.operators.joins import lookup_join
from termwatch.settings import DEFAULTS, Settings

# The propensity formula casts school scores to this decimal type, clipping them first to avoid overflow.
_SCORE_TYPE, _SCORE_LIMIT = "decimal(26, 18)", 1e7


def with_school_scores(students: DataFrame, schools: DataFrame) -> DataFrame:
    """Add school readiness and implementation quality scores to the roster. Both are null for unmatched schools."""
    scores = schools.select(
        "school_id", "digital_readiness_score", "implementation_quality"
    )
    return lookup_join(students, scores, "school_id")


def baseline_propensity(
    schools: DataFrame, students: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each learner's expected engagement, or null if an input is missing or has an unknown label.

    The terms partly cancel, so they are summed as decimals and rounded once to avoid floating-point error.
    """
    formula = settings.propensity

    def to_decimal(value: float) -> Decimal:
        return Decimal(repr(value))

    def school_score_term(score_column: str, weight: float) -> Column:
        return clip(score_column, -_SCORE_LIMIT, _SCORE_LIMIT).cast(_SCORE_TYPE) * (
            to_decimal(weight) / 100
        )

    def categorical_term(label_column: str, weights: dict[str, float]) -> Column:
        return map_labels(
            label_column,
            {label: to_decimal(weight) for label, weight in weights.items()},
        )

    grade_term_sum = F.sum("grade").cast("decimal(15, 0)") * to_decimal(
        formula.per_grade
    )
    mean_grade_term = students.agg(
        try_divide(grade_term_sum, count("grade")).cast("decimal(32, 22)")
    ).scalar()
    raw_propensity = (
        categorical_term("device_access", formula.device)
        + categorical_term("internet_quality", formula.internet)
        + categorical_term("socioeconomic_band", formula.band)
        + to_decimal(formula.intercept)
        + col("grade") * to_decimal(formula.per_grade)
        - mean_grade_term
        + school_score_term("digital_readiness_score", formula.digital_readiness)
        + school_score_term("implementation_quality", formula.implementation)
    )
    propensity = F.round(clip("expected", *map(to_decimal, formula.limits)), 3).cast(
        "double"
    )
    return (
        with_school_scores(students, schools)
        .withColumn("expected", raw_propensity)
        .select("student_id", "school_id", propensity.alias("propensity"))
    )


def dropout_term_exprs(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the feature expression for each dropout coefficient, to be evaluated on `with_school_scores` output."""
    return {
        "intercept": lit(1.0),
        "low_baseline": 1 - col("baseline_engagement_score"),
        "shared_phone": to_indicator(col("device_access") == labels.SHARED_PHONE),
        "poor_internet": to_indicator(col("internet_quality") == labels.POOR_INTERNET),
        "low_band": to_indicator(col("socioeconomic_band") == labels.LOW_BAND),
        "senior_grade": to_indicator(
            col("grade") >= settings.dropout.senior_from_grade
        ),
        "implementation": col("implementation_quality") / 100,
    }


def dropout_probability(
    schools: DataFrame, students: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each learner's dropout probability, or null if the baseline score or implementation quality is missing."""
    formula = settings.dropout
    log_odds = sum_columns(
        formula.coefficients[name] * feature
        for name, feature in dropout_term_exprs(settings).items()
    )
    probability = round_half_up(clip("chance", *formula.limits), 3)
    return (
        with_school_scores(students, schools)
        .withColumn("chance", sigmoid(log_odds))
        .select("student_id", "school_id", probability.alias("probability"))
    )
