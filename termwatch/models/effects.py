"""Estimate the effect of poor internet on dropout, adjusted for learner and school covariates.

The raw gap is confounded by other differences between the groups, such as rural schools and shared phones. This module
uses the cross-fitted, doubly robust estimator (Chernozhukov et al., 2018), which is consistent if either the propensity
model or the outcome models are correct. It can't adjust for unobserved confounders, so it doesn't prove causation.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zip_with,
)

from termwatch import labels
from termwatch.errors import SettingsError
from termwatch.functions.aggregates import (
    exact_mean,
    non_null_fraction_where,
    row_count,
)
from termwatch.functions.columns import (
    case_when,
    to_indicator,
    alias_columns,
    explode_records,
)
from termwatch.functions.numeric import clip, round_for_comparison, double_lit, sigmoid
from termwatch.models.logistic import fit_grouped_logistic
from termwatch.models.predictors import (
    SCHOOL_SCORE_RANGE,
    to_double_array,
    with_feature_vector,
)
from termwatch.operators.joins import lookup_join
from termwatch.plans.program import Program
from termwatch.session import run_concurrently
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize, scratch_scope
from termwatch.sources.store import TableStore

logger = logging.getLogger(__name__)

CATEGORICAL_COVARIATES = (
    "grade",
    "gender",
    "socioeconomic_band",
    "device_access",
    "region",
    "school_type",
    "urbanicity",
)
# Numeric covariates are clipped to these ranges so that a data entry error can't distort a model.
NUMERIC_COVARIATE_RANGES = {
    "teacher_student_ratio": (0.0, 0.1),
    "digital_readiness_score": SCHOOL_SCORE_RANGE,
    "implementation_quality": SCHOOL_SCORE_RANGE,
}
# Minimum fraction of learners for a category to be one-hot encoded. This caps each covariate at 200 indicators.
MIN_CATEGORY_SHARE = 0.005
# Regularization strength, roughly in pseudo-observations. It stabilizes small fits and has little effect on large ones.
PRIOR_LEARNERS = 20
_Z_975 = 1.959964


def predictor_terms(cohort: DataFrame) -> dict[str, Column]:
    """Return predictors in [0, 1] by name: one-hot frequent categories, scaled numerics and missing-value indicators."""
    values = cohort.select(
        explode_records(
            {"name": name, "value": col(name).cast("string")}
            for name in CATEGORICAL_COVARIATES
        )
    )
    frequent = (
        values.groupBy("name", "value")
        .count()
        .filter(col("count") >= MIN_CATEGORY_SHARE * cohort.count())
    )
    terms = {
        f"{name} missing" if value is None else f"{name}={value}": to_indicator(
            col(name).cast("string").eqNullSafe(value)
        )
        for name, value, _ in frequent.orderBy("name", "value").collect()
    }
    for name, (low, high) in NUMERIC_COVARIATE_RANGES.items():
        terms[name] = coalesce((clip(name, low, high) - low) / (high - low), lit(0.5))
        terms[f"{name} missing"] = to_indicator(isnull(name))
    return terms


def build_study_cohort(
    schools: DataFrame, students: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return learners with poor or good internet and a known outcome, along with their `fold` and covariates."""
    if settings.effects.folds < 2:
        raise SettingsError("effects.folds must be at least 2")
    internet = col("internet_quality")
    eligible = students.filter(
        internet.isin(labels.POOR_INTERNET, labels.GOOD_INTERNET)
        & isnotnull("dropped_out")
    )
    fold = (
        pmod(
            xxhash64(lit(settings.models.seed), "student_id"), settings.effects.folds
        ).cast("int")
        + 1
    )
    study_cols = alias_columns(
        poor_internet=internet == labels.POOR_INTERNET,
        dropped_out="dropped_out",
        fold=fold,
    )
    return lookup_join(eligible, schools, "school_id").select(
        "student_id", *study_cols, *CATEGORICAL_COVARIATES, *NUMERIC_COVARIATE_RANGES
    )


def effect_scores(
    cohort: DataFrame, terms: dict[str, Column], settings: Settings = DEFAULTS
) -> DataFrame:
    """Add three out-of-fold probabilities and `effect_score` to the materialized output of `build_study_cohort`.

    The probabilities are the `propensity` for poor internet and the dropout risks with poor and with good internet. The
    score is the risk difference, corrected by the inverse-propensity-weighted residual of the observed outcome (AIPW).
    """
    is_poor = col("poor_internet")
    dropped_out = col("dropped_out")
    folds = range(1, settings.effects.folds + 1)
    model_specs = {
        "propensity": (is_poor, lit(True)),
        "risk_if_poor": (dropped_out, is_poor),
        "risk_if_good": (dropped_out, ~is_poor),
    }
    learners = cohort.withColumn("predictors", to_double_array(terms.values()))
    patterns = materialize(
        learners.groupBy("fold", is_poor, dropped_out, "predictors").agg(
            row_count().alias("learners")
        )
    )
    fit_tasks = {
        (name, fold): partial(
            _fit_probability,
            patterns.filter(row_filter & (col("fold") != fold)),
            outcome,
            name,
        )
        for name, (outcome, row_filter) in model_specs.items()
        for fold in folds
    }
    fitted = dict(
        zip(fit_tasks, run_concurrently(cohort.sparkSession, fit_tasks.values()))
    )
    probabilities = {
        name: case_when((col("fold") == fold, fitted[name, fold]) for fold in folds)
        for name in model_specs
    }
    predicted = learners.withColumns(probabilities).drop("predictors")

    propensity, risk_if_poor, risk_if_good = map(col, model_specs)
    outcome = dropped_out.cast("double")
    correction = when(is_poor, (outcome - risk_if_poor) / propensity).otherwise(
        (risk_if_good - outcome) / (1 - propensity)
    )
    clipped = predicted.withColumn(
        "propensity", clip(propensity, *settings.effects.propensity_limits)
    )
    return clipped.withColumn("effect_score", risk_if_poor - risk_if_good + correction)


def _fit_probability(patterns: DataFrame, outcome: Column, name: str) -> Column:
    """Fit a logistic model as an expression over `predictors`, or return a smoothed rate if the outcome is constant."""
    training = patterns.withColumn("label", outcome.cast("double"))
    label_counts = dict(training.groupBy("label").sum("learners").collect())
    learner_count = sum(label_counts.values())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 0.5) / (learner_count + 1))
    vectors = with_feature_vector(training).select("features", "label", "learners")
    model = fit_grouped_logistic(
        vectors, learner_count, name, regParam=PRIOR_LEARNERS / learner_count, tol=1e-4
    )
    terms = zip_with(
        "predictors",
        lit(model.coefficients.toArray()),
        lambda value, coef: value * coef,
    )
    return sigmoid(
        aggregate(terms, lit(model.intercept), lambda log_odds, term: log_odds + term)
    )


def with_effect_estimate(scores: DataFrame) -> DataFrame:
    """Add `effect` (the mean score) and its `std_error` to every row of the materialized `effect_scores` output."""
    score = col("effect_score")
    variance = greatest(exact_mean(score**2) - exact_mean(score) ** 2, lit(0.0))
    effect, std_error = scores.agg(
        exact_mean(score), sqrt(try_divide(variance, row_count()))
    ).first()
    return scores.withColumns(
        {"effect": double_lit(effect), "std_error": double_lit(std_error)}
    )


def effect_summary(scores: DataFrame) -> DataFrame:
    """Return one row with the adjusted effect, its 95% confidence interval and the raw gap in dropout rates."""
    is_poor = col("poor_internet")
    effect = F.max("effect")
    margin = _Z_975 * F.max("std_error")
    poor_rate = non_null_fraction_where("dropped_out", is_poor)
    good_rate = non_null_fraction_where("dropped_out", ~is_poor)
    return scores.agg(
        *alias_columns(
            poor_learners=count_if(is_poor), good_learners=count_if(~is_poor)
        ),
        *alias_columns(
            poor_dropout_rate=poor_rate,
            good_dropout_rate=good_rate,
            raw_gap=poor_rate - good_rate,
        ),
        *alias_columns(
            effect=effect,
            std_error=F.max("std_error"),
            effect_low=effect - margin,
            effect_high=effect + margin,
        ),
    )


def covariate_balance(scores: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """Return each predictor's mean in both groups, before and after inverse propensity weighting.

    Gaps are standardized mean differences, using the unweighted pooled standard deviation, and are null for a constant
    predictor. By convention, a gap under 0.1 is negligible.
    """
    is_poor = col("poor_internet")
    value = col("value")
    weight = 1 / when(is_poor, col("propensity")).otherwise(1 - col("propensity"))
    values = explode_records(
        {"predictor": name, "value": term.cast("double")}
        for name, term in terms.items()
    )
    pooled_stddev = round_for_comparison(
        sqrt((var_pop(when(is_poor, value)) + var_pop(when(~is_poor, value))) / 2)
    )

    def build_metrics(stage: str, weight: Column) -> list[Column]:
        group_weights = when(is_poor, weight), when(~is_poor, weight)
        poor_mean, good_mean = (
            F.sum(group_weight * value) / F.sum(group_weight)
            for group_weight in group_weights
        )
        metrics = {
            "poor_mean": poor_mean,
            "good_mean": good_mean,
            "gap": try_divide(poor_mean - good_mean, pooled_stddev),
        }
        return [metric.alias(f"{name}_{stage}") for name, metric in metrics.items()]

    by_predictor = scores.select(is_poor, weight.alias("weight"), values).groupBy(
        "predictor"
    )
    return by_predictor.agg(
        *build_metrics("before", lit(1.0)), *build_metrics("after", col("weight"))
    )


@scratch_scope()
def connectivity_effect(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the excess dropout associated with poor internet, adjusted for learner and school covariates.

    Writes per-learner scores, a summary of the adjusted effect and raw gap, and a covariate balance table.
    """
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    cohort = materialize(
        build_study_cohort(program.schools, program.students, settings)
    )
    terms = predictor_terms(cohort)
    scores = with_effect_estimate(materialize(effect_scores(cohort, terms, settings)))
    outputs = store.write_all(
        {
            "connectivity_effect": scores.drop(
                *CATEGORICAL_COVARIATES, *NUMERIC_COVARIATE_RANGES
            ),
            "connectivity_effect_summary": effect_summary(scores),
            "connectivity_effect_balance": covariate_balance(scores, terms),
        }
    )
    logger.info(
        "Connectivity effect: %s",
        outputs["connectivity_effect_summary"].first().asDict(),
    )
    return outputs["connectivity_effect"]
