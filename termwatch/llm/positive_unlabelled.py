"""Positive-unlabelled (PU) learning of a linear classifier, with no labelled negatives.

Unlabelled rows are a mixture of positives and negatives. Given the class prior (the fraction of positives), the risk on
negatives is the risk on unlabelled rows minus the prior times the risk on positives. This unbiased estimate is clamped
at zero, since negative values would only reward overfitting (Kiryo, Niu, du Plessis and Sugiyama, 2017). The last
column of every feature matrix is an intercept column of ones.
"""

from __future__ import annotations

import numpy as np

_STEPS, _STEP_SIZE, _MOMENTUM = 200, 3.0, 0.9
# L2 regularisation strengths, which decay with the number of positives. The density ratio penalty has a floor to avoid
# overfitting to clusters of unlabelled rows that happen to be similar.
_RATIO_PENALTY = 0.5
_RATIO_FLOOR = 0.001
_RISK_PENALTY = 0.3


def fit_density_ratio(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit linear weights for the positive-to-unlabelled density ratio by least squares (Kanamori et al., 2009)."""
    num_positives = max(1, len(positives))
    penalty = np.diag(
        [
            *[_RATIO_FLOOR + _RATIO_PENALTY / num_positives] * (positives.shape[1] - 1),
            1e-9,
        ]
    )
    second_moments = unlabelled.T @ unlabelled / max(1, len(unlabelled))
    return np.linalg.solve(
        second_moments + penalty, positives.sum(axis=0) / num_positives
    )


def estimate_prior(
    scores: np.ndarray, positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the class prior from the positive and unlabelled row counts at each score (higher is more positive).

    In a score range with no negatives, the fraction of unlabelled rows equals the prior times the fraction of
    positives; elsewhere it is larger. The ratio is therefore taken over the top-scoring rows, at the threshold that
    minimises its upper confidence bound (best-bin estimation; Garg, Wu, Smola, Balakrishnan and Lipton, 2021).
    """
    order = np.argsort(-scores, kind="stable")
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[order]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    margin = sum(
        np.sqrt(np.log(4 / 0.1) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(1.0, unlabelled_tail[best_bin] / positive_tail[best_bin]))


def risk_and_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and gradient under sigmoid loss: 1 - score for positives, score for negatives."""

    def mean_score_and_gradient(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = (1 + np.tanh(features @ weights / 2)) / 2
        return scores.mean(), scores * (1 - scores) @ features / len(features)

    (positive_score, positive_grad), (unlabelled_score, unlabelled_grad) = (
        mean_score_and_gradient(positives),
        mean_score_and_gradient(unlabelled),
    )
    negative_risk = unlabelled_score - prior * positive_score
    return (
        prior * (1 - positive_score) + max(negative_risk, 0),
        (negative_risk > 0) * (unlabelled_grad - prior * positive_grad)
        - prior * positive_grad,
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit the log-odds weights by gradient descent with momentum.

    The risk is non-convex, so the weights are initialised from the prior times the density ratio, which estimates the
    probability that a row is positive.
    """
    weights = (4 * prior * fit_density_ratio(positives, unlabelled)).astype(
        positives.dtype
    )
    weights[-1] -= 2
    penalty = _RISK_PENALTY / len(positives) ** 1.5
    velocity = np.zeros_like(weights)
    weight_history = []
    for _ in range(_STEPS):
        gradient = risk_and_gradient(weights, positives, unlabelled, prior)[1]
        velocity = _MOMENTUM * velocity - _STEP_SIZE * (gradient + penalty * weights)
        weights = weights + velocity
        weight_history.append(weights)
    # The iterates oscillate where the risk is clamped, so average the second half of them.
    return np.mean(weight_history[_STEPS // 2 :], axis=0)
