"""Linear regression forecast of each learner's final assessment score."""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from termwatch import labels
from termwatch.analytics.cleaning import clean_assessments
from termwatch.functions.aggregates import exact_mean, row_count
from termwatch.functions.columns import alias_columns
from termwatch.functions.numeric import clip, double_lit
from termwatch.models.predictors import (
    is_held_out,
    build_predictors_as_of,
    with_feature_vector,
)
from termwatch.operators.joins import join_summaries
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize, scratch_scope
from termwatch.sources.store import TableStore

logger = logging.getLogger(__name__)

# Light L2 regularization keeps the fit stable with collinear predictors or a small cohort.
RIDGE_PENALTY = 0.01


def forecast(
    schools: DataFrame,
    students: DataFrame,
    raw_events: DataFrame,
    raw_assessments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each learner's predicted final score, and their actual score if they took the final.

    The normal equations are solved in one pass over the training set. If the training set is empty, the
    forecast falls back to the pass mark.
    """
    final_scores = (
        clean_assessments(raw_assessments, settings)
        .filter(col("assessment_name") == labels.FINAL)
        .groupBy("student_id")
        .agg(exact_mean("score").alias("actual_score"))
    )
    roster = join_summaries(students, final_scores).withColumn(
        "held_out", is_held_out(settings)
    )
    predictors = build_predictors_as_of(
        settings.models.forecast_day,
        schools,
        roster,
        raw_events,
        raw_assessments,
        settings,
    )
    output_cols = ["student_id", "actual_score", "held_out"]
    learners = with_feature_vector(
        materialize(predictors.select(*output_cols, "predictors"))
    )
    training = learners.filter(~col("held_out") & col("actual_score").isNotNull())

    min_score, max_score = training.agg(
        F.min("actual_score"), F.max("actual_score")
    ).first()
    if min_score == max_score:
        fallback_score = (
            settings.assessments.pass_mark if min_score is None else min_score
        )
        return learners.select(
            *output_cols, double_lit(fallback_score).alias("predicted_score")
        )
    model = LinearRegression(
        labelCol="actual_score", solver="normal", regParam=RIDGE_PENALTY
    ).fit(training)
    predicted_score = clip("prediction", *settings.ranges.score)
    return model.transform(learners).select(
        *output_cols, predicted_score.alias("predicted_score")
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the holdout RMSE of the materialized forecasts and of a training-mean baseline."""
    labeled = forecasts.filter(col("actual_score").isNotNull())
    training_mean = labeled.filter(~col("held_out")).agg(avg("actual_score")).scalar()
    rmse_exprs = {
        name: sqrt(avg((col("actual_score") - col(prediction_col)) ** 2))
        for name, prediction_col in (
            ("rmse", "predicted_score"),
            ("baseline_rmse", "training_mean"),
        )
    }
    held_out = labeled.filter("held_out").withColumn("training_mean", training_mean)
    return held_out.agg(*alias_columns(held_out_learners=row_count(), **rmse_exprs))


@scratch_scope()
def final_score_forecast(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast final scores from the term's first two months, and write the forecasts and holdout metrics."""
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    forecasts = store.write(
        "final_score_forecast", forecast(*program.reported_tables, settings)
    )
    metrics = store.write("final_score_forecast_quality", forecast_quality(forecasts))
    logger.info("Final score forecast: %s", metrics.first().asDict())
    return forecasts
