"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The golden-ratio increment and the two finalising multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def find_run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal rows."""
    bounds = np.append(find_run_starts(*columns), len(columns[0]))
    return np.repeat(bounds[1:], np.diff(bounds))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges, in input order."""
    cumulative_lengths = np.cumsum(lengths)
    offsets = np.repeat(starts + lengths - cumulative_lengths, lengths)
    return offsets + np.arange(len(offsets))


def batch_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`. An oversized element gets its own slice."""
    cumulative_weights, start = np.cumsum(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights,
                    cumulative_weights[start] - weights[start] + max_weight,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sliding window minimum along the last axis, in O(log `window_size`) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[..., :-step], values[..., step:])
        current_size += step
    return values


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms along the last axis. The result is exact for integers."""
    return np.einsum("...i,...i->...", vectors, vectors)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash finaliser to unsigned 64-bit values, so that all output bits are well distributed."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(31))) * np.uint64(multiplier)
    return values


class RangeHashes:
    """Polynomial rolling hashes of arbitrary ranges, computed from prefix sums. Equal subsequences hash equally."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(values)))
        self._inverse_powers = np.cumprod(
            np.broadcast_to(np.uint64(pow(_HASH_BASE, -1, 1 << 64)), len(values))
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of `window_size` values."""
        return self.between(
            slice(max(0, len(self._sums) - window_size)), slice(window_size, None)
        )
