"""Helpers for fitting logistic regression models on all eligible learners."""

from __future__ import annotations

import warnings

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termwatch.errors import ConvergenceWarning
from termwatch.sources.scratch import cached

MAX_ITERATIONS = 50


def fit_logistic(
    rows: DataFrame, model_name: str, **options: object
) -> GeneralizedLinearRegressionModel:
    """Fit by reweighted least squares, with a `ConvergenceWarning` if the iterations run out first."""
    with cached(rows) as training:
        model = GeneralizedLinearRegression(
            family="binomial", maxIter=MAX_ITERATIONS, **options
        ).fit(training)
    if model.summary.numIterations >= MAX_ITERATIONS:
        message = f"The fit of {model_name} used all {MAX_ITERATIONS} iterations; a term may separate the outcomes"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return model


def fit_grouped_logistic(
    patterns: DataFrame, learner_count: int, model_name: str, **options: object
) -> GeneralizedLinearRegressionModel:
    """Run `fit_logistic` on pre-aggregated rows whose `learners` counts sum to `learner_count`.

    Weights are normalized to sum to 1. MLlib initializes a heavily weighted row at a probability close to 0 or 1,
    which can make the solver diverge.
    """
    return fit_logistic(
        patterns.withColumn("share", col("learners") / learner_count),
        model_name,
        weightCol="share",
        **options,
    )
