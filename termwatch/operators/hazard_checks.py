"""Diagnostics for the two assumptions of a `HazardFit`: proportional hazards and independence between subjects."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    exp,
    explode,
    from_json,
    lit,
    sequence,
    try_divide,
)

from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import to_indicator, alias_columns
from termwatch.operators.hazards import HazardFit

# Information below this threshold is rounding error and is treated as zero.
_MIN_INFORMATION = 1e-6


def proportional_hazards_test(fit: HazardFit) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's change in log hazard ratio per day and its chi-square statistic, or NaN if not estimable.

    This is the score test for adding a term-by-day interaction to the model (Grambsch and Therneau, 1994), and the slope
    is the first Newton step of that extended model. Both come from the fit's daily sums, so subjects are not rescanned.
    """
    daily = fit.daily
    centered_days = daily.days - daily.days @ daily.failures / max(
        1, daily.failures.sum()
    )
    scores = centered_days @ daily.residuals
    cross_information = np.tensordot(centered_days, daily.information, 1)
    score_variances = np.diag(
        np.tensordot(centered_days**2, daily.information, 1)
        - cross_information @ np.linalg.solve(fit.information, cross_information)
    )
    slopes = scores / np.where(
        score_variances > _MIN_INFORMATION, score_variances, np.nan
    )
    return slopes, slopes * scores


def cluster_robust_errors(
    subjects: DataFrame, cluster_col: str, fit: HazardFit
) -> np.ndarray:
    """Compute standard errors that are robust to correlated failures within a cluster (Lin and Wei, 1989).

    `subjects` must be the data the model was fitted on. Null is treated as its own cluster. The estimates are unreliable
    with fewer than about 30 clusters, and NaN with fewer than two. Influences are partially aggregated before the
    shuffle, so large clusters cause no skew, and only one row per term is collected.
    """
    covariance = np.linalg.inv(fit.information)
    by_cluster = _compute_dfbetas(subjects, cluster_col, fit, covariance).groupBy(
        cluster_col, "term"
    )
    squares_by_term = by_cluster.agg((F.sum("influence") ** 2).alias("square")).groupBy(
        "term"
    )
    variance_by_term = dict(
        squares_by_term.agg(
            F.sum("square") * try_divide(row_count(), row_count() - 1)
        ).collect()
    )
    data_variance = np.array(
        [variance_by_term.get(term) for term in range(len(covariance))], float
    )
    # Without the prior's contribution, a term with no information in the data would get a standard error of zero.
    prior_variance = np.diag(
        covariance @ (fit.information - fit.daily.information.sum(axis=0)) @ covariance
    )
    return np.sqrt(data_variance + prior_variance)


def _compute_dfbetas(
    subjects: DataFrame, cluster_col: str, fit: HazardFit, covariance: np.ndarray
) -> DataFrame:
    """Compute the `influence` (DFBETA) per subject and `term`: the subject's first-order effect on the coefficient.

    A subject's expected failures over their days at risk are computed as a difference of cumulative sums.
    """
    daily = fit.daily
    term = col("term")
    entry_index = col("first")
    exit_index = col("last")
    scaled_means = daily.means @ covariance

    def sum_over_terms(values: Column) -> Column:
        return aggregate(
            "terms", lit(0.0), lambda acc, term_index: acc + values[term_index]
        )

    def sum_over_days(values: np.ndarray) -> Column:
        prefix_sums = _array_literal(
            np.cumsum(
                np.vstack(
                    [np.zeros(len(covariance)), values * daily.baseline[:, None]]
                ),
                axis=0,
            )
        )
        return prefix_sums[exit_index + 1][term] - prefix_sums[entry_index][term]

    def day_index(day_col: str) -> Column:
        return (
            array_position(
                _array_literal(daily.days), col(day_col).cast("double")
            ).cast("int")
            - 1
        )

    hazard = exp(sum_over_terms(_array_literal(fit.coefficients)))
    derived_cols = alias_columns(
        first=day_index("entry_day"), last=day_index("exit_day"), hazard=hazard
    )
    indexed_df = subjects.filter("entry_day <= exit_day").select(
        cluster_col, "terms", "failed", *derived_cols
    )
    scaled_covariates = sum_over_terms(_array_literal(covariance)[term])
    observed = to_indicator("failed") * (
        scaled_covariates - _array_literal(scaled_means)[exit_index][term]
    )
    expected = col("hazard") * (
        scaled_covariates * sum_over_days(np.ones_like(scaled_means))
        - sum_over_days(scaled_means)
    )
    exploded_df = indexed_df.withColumn(
        "term", explode(sequence(lit(0), lit(len(covariance) - 1)))
    )
    return exploded_df.select(
        cluster_col, "term", (observed - expected).alias("influence")
    )


def _array_literal(values: np.ndarray) -> Column:
    """Build a nested array of doubles from one JSON string, since `lit` would send each number separately."""
    return from_json(
        lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )
