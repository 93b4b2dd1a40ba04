"""Logistic regression models of learner dropout."""

from __future__ import annotations

import logging
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, when

from termwatch.analytics import intake
from termwatch.functions.aggregates import (
    non_null_fraction_where,
    row_count,
    sum_or_zero,
)
from termwatch.functions.columns import null_to_false, alias_columns, explode_records
from termwatch.functions.numeric import double_lit
from termwatch.models.logistic import fit_logistic, fit_grouped_logistic
from termwatch.models.predictors import (
    is_held_out,
    build_predictors_as_of,
    to_double_array,
    with_feature_vector,
)
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize, scratch_scope
from termwatch.sources.store import TableStore

logger = logging.getLogger(__name__)

# Light L2 regularization keeps the early-warning fit stable with collinear predictors or a small cohort.
RIDGE_PENALTY = 1e-3


def fit_coefficients(
    schools: DataFrame, students: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the configured and maximum-likelihood coefficients for each term of the dropout formula.

    Learners with identical term values and outcome are aggregated into one weighted row. `fitted` is null if the
    data doesn't contain both outcomes, or if a school score is large enough to overflow.
    """
    terms = intake.dropout_term_exprs(settings)
    feature_names = [name for name in terms if name != "intercept"]
    patterns = materialize(
        intake.with_school_scores(students, schools)
        .dropna(
            subset=[
                "dropped_out",
                "baseline_engagement_score",
                "implementation_quality",
            ]
        )
        .groupBy(
            *alias_columns(
                label=col("dropped_out").cast("double"),
                **{name: terms[name] for name in feature_names},
            )
        )
        .agg(row_count().alias("learners"))
    )
    fitted = dict.fromkeys(terms)
    checks = count_distinct("label"), F.sum(col("implementation") ** 2)
    learner_count, class_count, sum_of_squares = patterns.agg(
        F.sum("learners"), *checks
    ).first()
    if class_count == 2 and math.isfinite(sum_of_squares):
        training = with_feature_vector(
            patterns.withColumn("predictors", to_double_array(map(col, feature_names)))
        )
        model = fit_grouped_logistic(
            training, learner_count, "the dropout formula", tol=1e-8
        )
        fitted = {
            "intercept": model.intercept,
            **dict(zip(feature_names, map(float, model.coefficients))),
        }
    return patterns.agg(sum_or_zero("learners").alias("total")).select(
        explode_records(
            {
                "term": name,
                "hand_set": settings.dropout.coefficients[name],
                "fitted": double_lit(fitted[name]),
                "learners": col("total"),
            }
            for name in terms
        )
    )


def early_warning(
    schools: DataFrame,
    students: DataFrame,
    raw_events: DataFrame,
    raw_assessments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the dropout probability of each learner with a known outcome who had not left by the warning day."""
    cutoff_day = settings.models.early_warning_day
    dropped_by_cutoff = col("dropped_out") & null_to_false(
        col("dropout_date") <= settings.term.date_of(cutoff_day)
    )
    eligible = students.filter(col("dropped_out").isNotNull() & ~dropped_by_cutoff)
    predictors = build_predictors_as_of(
        cutoff_day, schools, eligible, raw_events, raw_assessments, settings
    )
    output_cols = ["student_id", "dropped_out", "held_out"]
    learners = materialize(
        predictors.withColumn("held_out", is_held_out(settings)).select(
            *output_cols, "predictors"
        )
    )
    train_split = learners.filter(~col("held_out"))

    dropout_rate = train_split.agg(non_null_fraction_where("dropped_out")).first()[0]
    if dropout_rate in (None, 0.0, 1.0):
        return learners.select(
            *output_cols, double_lit(dropout_rate or 0.0).alias("probability")
        )
    training = with_feature_vector(train_split).select(
        "features", col("dropped_out").cast("double").alias("label")
    )
    model = fit_logistic(
        training,
        "the early warning",
        regParam=RIDGE_PENALTY,
        tol=1e-3,
        predictionCol="probability",
    )
    return model.transform(with_feature_vector(learners)).select(
        *output_cols, "probability"
    )


def early_warning_quality(scores: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: calibration and ROC AUC. `scores` should be materialized."""
    held_out = scores.filter("held_out").withColumn(
        "label", col("dropped_out").cast("double")
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(held_out)
    dropout_rate = non_null_fraction_where("dropped_out")
    return held_out.agg(
        *alias_columns(
            held_out_learners=row_count(),
            dropout_share=dropout_rate,
            mean_probability=avg("probability"),
            area_under_roc=when((dropout_rate > 0) & (dropout_rate < 1), auc),
        )
    )


def dropout_coefficients_fit(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the dropout formula to observed outcomes, for comparison with its configured coefficients."""
    program = Program(spark, data_dir, settings)
    return fit_coefficients(program.schools, program.students, settings)


@scratch_scope()
def dropout_early_warning(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict later dropout from the term's first month of data, and write the scores and holdout metrics."""
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    scores = store.write(
        "dropout_early_warning", early_warning(*program.reported_tables, settings)
    )
    metrics = store.write(
        "dropout_early_warning_quality", early_warning_quality(scores)
    )
    logger.info("Dropout early warning: %s", metrics.first().asDict())
    return scores
