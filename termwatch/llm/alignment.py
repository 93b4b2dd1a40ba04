"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def compute_local_alignments(
    queries: np.ndarray, passages: np.ndarray, score_mask: np.ndarray | bool = True
) -> tuple[np.ndarray, ...]:
    """Return each pair's best local alignment score, with its start and exclusive end word offsets in the passage.

    `queries` and `passages` have one row per pair and must use different padding values. A match on a query word
    scores zero where `score_mask` is False.
    """
    num_pairs, width = passages.shape
    # Pack each alignment's start column into the low bits below its score, so that taking maxima propagates it.
    start_bits = width.bit_length()
    score_unit = (np.int32 if start_bits < 14 else np.int64)(1 << start_bits)
    match_bonuses = np.broadcast_to(
        np.where(score_mask, score_unit * (MATCH - MISMATCH), -score_unit * MISMATCH),
        queries.shape,
    )
    initial_row = np.arange(width + 1, dtype=score_unit.dtype)
    gap_costs = initial_row * score_unit * GAP
    cells = np.tile(initial_row, (num_pairs, 1))
    column_maxima = cells.copy()
    for query_words, match_bonus in zip(queries.T, match_bonuses.T):
        substitution_scores = (passages == query_words[:, None]) * match_bonus[
            :, None
        ] + score_unit * MISMATCH
        cells[:, 1:] = np.maximum(
            cells[:, :-1] + substitution_scores, cells[:, 1:] + score_unit * GAP
        )
        # The gap penalty is linear, so skipping passage words reduces to a running maximum over the row.
        cells = (
            np.maximum.accumulate(np.maximum(cells, initial_row) - gap_costs, axis=1)
            + gap_costs
        )
        np.maximum(column_maxima, cells, out=column_maxima)
    ends = np.argmax(column_maxima >> start_bits, axis=1)
    best_cells = column_maxima[np.arange(num_pairs), ends]
    return best_cells >> start_bits, best_cells & (score_unit - 1), ends
