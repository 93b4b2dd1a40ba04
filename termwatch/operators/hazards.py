"""Cox proportional hazards model on whole days, with censoring and late entry, for binary predictors.

Subjects are scanned once and aggregated to at-risk counts per day and combination of predictors. Each Newton step is
then a single aggregation over those counts. Failures on the same day are ties, handled by Breslow's method (1974).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_append, col, exp, explode, lit

from termwatch.errors import ConvergenceError
from termwatch.functions.columns import alias_columns
from termwatch.operators.survival import build_risk_sets
from termwatch.sources.scratch import materialize, scratch_scope

# Each iteration collects one row per day and pair of terms, regardless of the number of subjects.
MAX_TERMS = 64
_MAX_ITERATIONS = 60
# Convergence tolerance and maximum step size, both applied to the largest change in any coefficient.
_SETTLED_STEP, _LONGEST_STEP = 1e-7, 2.0
# Relative decrease in log likelihood that is tolerated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class DailySums:
    """Per-day statistics for the ascending `days` with a non-empty risk set, including `failures` and `baseline` hazard.

    Per day and term, `means` is the expected fraction of failures from subjects with the term, and `residuals` is their
    observed minus expected failures. `information` holds each day's contribution to the fit's information matrix.
    """

    days: np.ndarray
    failures: np.ndarray
    baseline: np.ndarray
    means: np.ndarray
    residuals: np.ndarray
    information: np.ndarray


@dataclass(frozen=True)
class HazardFit:
    """Log hazard ratios, with the penalised partial log likelihood, gradient and negative Hessian evaluated at them."""

    coefficients: np.ndarray
    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray
    daily: DailySums

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(np.linalg.inv(self.information)))

    def newton_step(self) -> np.ndarray:
        step = np.linalg.solve(self.information, self.gradient)
        return step / max(1.0, np.abs(step).max() / _LONGEST_STEP)


def fit_cox_model(subjects: DataFrame, terms: int, prior_sd: float) -> HazardFit:
    """Fit a Cox model to subjects (see `build_risk_sets`) whose `terms` array holds distinct 0-based predictor indices.

    Each coefficient has a zero-mean normal prior. This keeps it finite for a term with no failures, and at 0 for a term
    that no subject or every subject has. The prior's effect diminishes as the number of failures grows.
    """
    if not 1 <= terms <= MAX_TERMS or not 0 < prior_sd < np.inf:
        raise ValueError(
            f"There must be from 1 to {MAX_TERMS} terms, and prior_sd must be positive and finite"
        )
    with scratch_scope():
        risk_sets = materialize(build_risk_sets(subjects, ["terms"]))
        fit = _evaluate_likelihood(risk_sets, np.zeros(terms), prior_sd)
        step = fit.newton_step()
        for _ in range(_MAX_ITERATIONS):
            if np.abs(step).max() < _SETTLED_STEP:
                return fit
            candidate = _evaluate_likelihood(
                risk_sets, fit.coefficients + step, prior_sd
            )
            if (
                candidate.log_likelihood
                >= fit.log_likelihood - _ROUNDING_TOLERANCE * abs(fit.log_likelihood)
            ):
                fit, step = candidate, candidate.newton_step()
            else:
                step = step / 2
    raise ConvergenceError(
        f"The hazard ratios hadn't settled after {_MAX_ITERATIONS} passes"
    )


def _evaluate_likelihood(
    risk_sets: DataFrame, coefficients: np.ndarray, prior_sd: float
) -> HazardFit:
    distinct_days, (hazards, failures) = _sums_by_term_pair(risk_sets, coefficients)
    daily_hazards = hazards[:, -1, -1]
    daily_failures = failures[:, -1, -1]
    observed = failures[:, :-1, -1].sum(axis=0)
    hazard_shares = hazards / daily_hazards[:, None, None]
    means = hazard_shares[:, :-1, -1]
    covariances = hazard_shares[:, :-1, :-1] - means[:, :, None] * means[:, None, :]
    daily = DailySums(
        distinct_days,
        daily_failures,
        baseline=daily_failures / daily_hazards,
        means=means,
        residuals=failures[:, :-1, -1] - daily_failures[:, None] * means,
        information=daily_failures[:, None, None] * covariances,
    )
    penalty_gradient = coefficients / prior_sd**2
    return HazardFit(
        coefficients,
        log_likelihood=(observed - penalty_gradient / 2) @ coefficients
        - daily_failures @ np.log(daily_hazards),
        gradient=daily.residuals.sum(axis=0) - penalty_gradient,
        information=daily.information.sum(axis=0)
        + np.eye(len(coefficients)) / prior_sd**2,
        daily=daily,
    )


def _sums_by_term_pair(
    risk_sets: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct days and, per day and term pair, the total relative hazard and failures of subjects with both.

    A constant term is appended to every subject, so the pairs that include it hold the per-term and per-day totals.
    """
    log_hazard = aggregate(
        "terms", lit(0.0), lambda acc, term: acc + lit(coefficients)[term]
    )
    derived_cols = alias_columns(
        hazard=col("at_risk") * exp(log_hazard),
        held=array_append("terms", len(coefficients)),
    )
    terms_df = risk_sets.select("day", "failures", *derived_cols).withColumn(
        "one", explode("held")
    )
    pairs_df = terms_df.withColumn("other", explode("held")).filter("one <= other")
    pair_sums = np.array(
        pairs_df.groupBy("day", "one", "other").sum("hazard", "failures").collect(),
        float,
    ).reshape(-1, 5)
    distinct_days, day_index = np.unique(pair_sums[:, 0], return_inverse=True)
    term_i, term_j = pair_sums[:, 1:3].T.astype(int)
    sums = np.zeros(
        (2, len(distinct_days), len(coefficients) + 1, len(coefficients) + 1)
    )
    sums[:, day_index, term_i, term_j] = sums[:, day_index, term_j, term_i] = pair_sums[
        :, 3:
    ].T
    return distinct_days, sums
