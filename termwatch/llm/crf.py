"""A linear-chain conditional random field over categorical features, vectorised across sequences.

Sequences are *packed*: sorted by descending length and stored in time-major order. The tokens of each time step form
a contiguous slice, and those of the next step continue a prefix of that slice. No padding is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from termwatch.llm.arrays import expand_ranges

_EPOCHS = 6
_BATCH_SEQUENCES = 64
_STEP_SIZE = 0.5
_PENALTY = 0.002
_FORBIDDEN_SCORE = -50.0
# Chunk size in tokens. Sequences longer than two chunks are split for decoding, with at most one split per chunk.
STRETCH = 256
# Number of context tokens on each side of a split point used to prove that splitting preserves the best path.
_MIN_FEATURE_SUPPORT = 2


class PackedSequences:
    """The packed token `order` and the slice of each time step for concatenated, non-empty sequences."""

    def __init__(self, lengths: np.ndarray) -> None:
        longest_first = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[longest_first]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.order = (
            starts[expand_ranges(np.zeros_like(batch_sizes), batch_sizes)] + positions
        )
        self.steps = [
            slice(*bounds) for bounds in pairwise([0, *np.cumsum(batch_sizes).tolist()])
        ]

    def links(self) -> list[tuple[slice, slice]]:
        """Return the (previous tokens, current tokens) slices for each time step after the first."""
        return [
            (slice(prev.start, prev.start + step.stop - step.start), step)
            for prev, step in pairwise(self.steps)
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission scores indexed by (feature column, feature value, label) and label transition scores.

    Every sequence is scored as if it were preceded by label 0.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        num_values: int,
        allowed: np.ndarray,
    ) -> LinearChainCRF:
        """Maximise the L2-regularised conditional likelihood with AdaGrad, using only `allowed` transitions."""
        model = cls(
            np.zeros((features.shape[1], num_values, len(allowed))),
            np.where(allowed, 0.0, _FORBIDDEN_SCORE),
        )
        parameters = (model.emissions, model.transitions)
        trainable_masks = (True, allowed)
        sq_grad_sums = [np.full_like(weights, 1e-2) for weights in parameters]
        starts = np.cumsum(lengths) - lengths
        rng = np.random.default_rng(0)
        for _ in range(_EPOCHS):
            shuffled = rng.permutation(len(lengths))
            for batch_start in range(0, len(lengths), _BATCH_SEQUENCES):
                batch = shuffled[batch_start : batch_start + _BATCH_SEQUENCES]
                token_indices = expand_ranges(starts[batch], lengths[batch])
                gradients = model.gradients(
                    features[token_indices], labels[token_indices], lengths[batch]
                )
                for weights, gradient, sq_grad_sum, trainable in zip(
                    parameters, gradients, sq_grad_sums, trainable_masks
                ):
                    gradient = (gradient + _PENALTY * weights) * trainable
                    sq_grad_sum += gradient**2
                    weights -= _STEP_SIZE * gradient / np.sqrt(sq_grad_sum)
        return cls(
            model.emissions.astype(np.float32),
            np.where(allowed, model.transitions, -np.inf).astype(np.float32),
        )

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients: forward-backward expected counts minus observed counts."""
        packing = PackedSequences(lengths)
        features = features[packing.order]
        observed = np.eye(len(self.transitions))[labels[packing.order]]
        scores = self._token_scores(features)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)

        first_step = packing.steps[0]
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        forward[first_step] = _normalise_rows(
            potentials[first_step] * exp_transitions[0]
        )
        for prev, step in packing.links():
            forward[step] = _normalise_rows(
                forward[prev] @ exp_transitions * potentials[step]
            )
        transition_grad = np.zeros_like(exp_transitions)
        for prev, step in reversed(packing.links()):
            message = potentials[step] * backward[step]
            message /= (forward[prev] @ exp_transitions * message).sum(
                axis=1, keepdims=True
            )
            backward[prev] = message @ exp_transitions.T
            transition_grad += (
                forward[prev].T @ message * exp_transitions
                - observed[prev].T @ observed[step]
            )

        residuals = forward * backward - observed
        emission_grad = np.zeros_like(self.emissions)
        transition_grad[0] += residuals[first_step].sum(axis=0)
        for column_grad, column in zip(emission_grad, features.T):
            flat_indices = column[:, None] * len(exp_transitions) + np.arange(
                len(exp_transitions)
            )
            column_grad.flat = np.bincount(
                flat_indices.ravel(), residuals.ravel(), column_grad.size
            )
        return emission_grad, transition_grad

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the labels of each sequence's best path using Viterbi decoding. Ties resolve to the lower label.

        Long sequences are split after tokens where the best path provably has label 0, and the segments are decoded
        as a batch. This takes far fewer time steps and gives the same path.
        """
        if not len(features):
            return np.empty(0, np.intp)
        scores = self._token_scores(features)
        split_points = self._settled_tokens(scores, lengths)
        scores[split_points, 1:] = -np.inf
        packing = PackedSequences(
            np.diff(np.union1d(split_points + 1, np.cumsum(lengths)), prepend=0)
        )
        best_scores = scores.take(packing.order, axis=0)
        best_scores[packing.steps[0]] += self.transitions[0]
        step_pairs = packing.links()
        transitions = self.transitions[:, :, None]
        for prev, step in step_pairs:
            prev_scores = np.ascontiguousarray(best_scores[prev].T)
            best_scores[step] += (prev_scores[:, None] + transitions).max(axis=0).T

        incoming_transitions = np.ascontiguousarray(self.transitions.T)
        for prev, step in reversed(step_pairs):
            best_scores[prev] += incoming_transitions.take(
                best_scores[step].argmax(axis=1), axis=0
            )
        labels = np.empty(len(features), np.intp)
        labels[packing.order] = best_scores.argmax(axis=1)
        return labels

    def _settled_tokens(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Find split points: per chunk, the token with the largest label 0 margin, if label 0 wins in any context."""
        starts = np.cumsum(lengths) - lengths
        num_chunks = np.where(lengths > 2 * STRETCH, lengths // STRETCH, 0)
        if not num_chunks.any():
            return np.empty(0, np.intp)
        chunk_starts = np.repeat(starts, num_chunks) + STRETCH * expand_ranges(
            np.zeros_like(num_chunks), num_chunks
        )
        inner_scores = scores[
            chunk_starts[:, None]
            + np.arange(_MIN_FEATURE_SUPPORT, STRETCH - _MIN_FEATURE_SUPPORT - 1)
        ]
        candidates = (
            chunk_starts
            + _MIN_FEATURE_SUPPORT
            + (
                inner_scores[..., 0]
                - inner_scores[..., 1:].max(axis=2, initial=-np.inf)
            ).argmax(axis=1)
        )
        context_offsets = np.arange(_MIN_FEATURE_SUPPORT, 0, -1)
        left_margins = _max_label_margins(
            scores[candidates[:, None] - context_offsets], self.transitions
        )
        right_margins = _max_label_margins(
            scores[candidates[:, None] + context_offsets], self.transitions.T
        )
        upper_bounds = left_margins + scores[candidates] + right_margins
        return candidates[(upper_bounds[:, 1:] < upper_bounds[:, :1]).all(axis=1)]

    def _token_scores(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(features), len(self.transitions)), self.emissions.dtype)
        for weights, column in zip(self.emissions, features.T):
            scores += weights.take(column, axis=0)
        return scores


def _max_label_margins(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each label's maximum margin over label 0 after a run of tokens, across all possible preceding labels."""
    path_scores = transitions[None]
    for token_scores in scores.swapaxes(0, 1):
        path_scores = (
            (path_scores + token_scores[:, None])[..., None] + transitions
        ).max(axis=2)
    return (path_scores - path_scores[..., :1]).max(axis=1)


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
