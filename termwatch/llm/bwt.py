"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of strings.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the LCP array of Cox, Garofalo, Rosone and
Sciortino (2016). Going from the last column to the first, each step inserts one symbol of every string: it extends
the sorted suffixes by that symbol through the last-to-first (LF) mapping, and derives the new LCP values from
the previous ones. Suffixes are never compared directly.

The input strings are aligned, so only suffixes that start in the same column need to be sorted. Each column
therefore has its own BWT segment, which is appended once and never rewritten. This makes the total work
linear, whereas unaligned strings would require a pass over the whole BWT at each step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np

SYMBOL = np.dtype("u1")
PREFIX_LENGTH = np.dtype("<u2")
MAX_COLUMNS = np.iinfo(PREFIX_LENGTH).max

Segment = tuple[np.ndarray, np.ndarray]


def build_aligned_columns(
    strings: Sequence[bytes], offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a (`width`, number of strings) symbol matrix, with each string shifted by its offset and zero-padded."""
    padded_rows = b"".join(
        (bytes(offset) + string).ljust(width, b"\0")
        for string, offset in zip(strings, offsets.tolist())
    )
    return np.ascontiguousarray(np.frombuffer(padded_rows, SYMBOL).reshape(-1, width).T)


def build_segments(
    columns: Iterable[np.ndarray], num_strings: int
) -> Iterator[Segment]:
    """Yield the BWT segment and LCP segment of each column. `columns` must be ordered from last to first.

    The BWT segment holds the column's symbols, sorted by the suffixes that follow them. The LCP segment holds, for
    each sorted suffix starting in the column, the length of its common prefix with the previous one. Only one column
    and one segment are in memory at a time, so both input and output can be streamed through files.
    """
    suffix_order = np.arange(num_strings)
    lcp = np.zeros(num_strings + 1, PREFIX_LENGTH)
    for column in columns:
        bwt_symbols = column.take(suffix_order)
        sort_indices = np.argsort(bwt_symbols, kind="stable")
        first_symbols = bwt_symbols.take(sort_indices)
        # For adjacent suffixes with the same first symbol, the new LCP is 1 + the minimum old LCP between them.
        range_minima = np.minimum.reduceat(lcp, sort_indices + 1)[:-1]
        lcp = np.zeros(num_strings + 1, PREFIX_LENGTH)
        lcp[1:num_strings] = (range_minima + 1) * (
            first_symbols[1:] == first_symbols[:-1]
        )
        suffix_order = suffix_order.take(sort_indices)
        yield bwt_symbols, lcp[:num_strings]


def find_repeated_ranges(
    segments: Iterable[Segment],
    copy_counts: np.ndarray,
    first_columns: np.ndarray,
    last_columns_by_length: Mapping[int, np.ndarray],
    width: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Find repeated substrings of each length in `last_columns_by_length`, in a single pass over the segments.

    Each string is weighted by `copy_counts`. Its substrings count only if they start between its entries in
    `first_columns` and `last_columns_by_length`, inclusive. Suffixes that share a prefix of a given length form an LCP
    interval, and are repeats if its total weight is at least two. The BWT alone identifies the string that each suffix
    belongs to, so LCP values aren't needed for columns past the last start column.

    Yields each length with the string indices, start columns and exclusive end columns covered by the runs of repeats.
    """
    suffix_order = np.arange(len(copy_counts))
    num_columns = max(
        0, *(last_columns.max() + 1 for last_columns in last_columns_by_length.values())
    )
    repeat_masks = {
        length: np.zeros((num_columns, len(copy_counts)), bool)
        for length in last_columns_by_length
    }
    for column, (bwt_symbols, lcp) in zip(
        reversed(range(width)), segments, strict=True
    ):
        suffix_order = suffix_order.take(np.argsort(bwt_symbols, kind="stable"))
        for length in last_columns_by_length if column < num_columns else ():
            weights = (
                copy_counts
                * (
                    (first_columns <= column)
                    & (column <= last_columns_by_length[length])
                )
            ).take(suffix_order)
            interval_ids = np.cumsum(lcp < length)
            repeat_masks[length][column, suffix_order] = (
                np.bincount(interval_ids, weights).take(interval_ids) > 1
            ) & (weights > 0)
    for length, repeat_mask in repeat_masks.items():
        string_indices, run_bounds = np.nonzero(
            np.diff(repeat_mask.T, axis=1, prepend=False, append=False)
        )
        yield length, string_indices[::2], run_bounds[::2], run_bounds[
            1::2
        ] - 1 + length
