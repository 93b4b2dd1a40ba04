"""Minimizer-based text splitting, so that equal substrings always fall in pieces aligned on the same anchor.

The *anchor* (minimizer) of a sliding *window* is its fixed-length substring with the lowest hash. Equal windows have
the same anchor at the same offset. Consecutive windows that share an anchor form a *piece*, which owns their start
positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

from termwatch.llm.arrays import RangeHashes, find_run_starts, sliding_min
from termwatch.llm.execution import Batches, columns_to_numpy

_WINDOW_BATCH_SIZE = 1 << 15

# A segment is a document or a piece. Its key is a pair of hashes, which for a piece are the halves of its digest.
NAME = ("name_high", "name_low")
DIGEST = ("digest_high", "digest_low")
PIECES_SCHEMA = (
    "name_high long, name_low long, digest_high long, digest_low long, anchor long, "
    "start int, size int, owned int, lead int, copies long, stride int"
)


@dataclass(frozen=True)
class PieceLayout:
    """Splitting parameters for finding repeated substrings of the ascending `lengths`. The first is the window size."""

    lengths: tuple[int, ...]
    anchor: int

    @property
    def margin(self) -> int:
        """Maximum offset from the start of a piece to its anchor."""
        return self.lengths[0] - self.anchor

    @property
    def width(self) -> int:
        """Number of array columns needed to hold pieces aligned on their anchor."""
        return self.margin + self.lengths[-1]

    def finer(self) -> list[PieceLayout]:
        """Return the layouts for re-splitting a skewed anchor's pieces. In the finest, an anchor is a whole piece."""
        finer_layouts = [
            PieceLayout((length,), length - length // 16) for length in self.lengths
        ]
        return (
            [PieceLayout(self.lengths, self.lengths[0])]
            if finer_layouts == [self]
            else finer_layouts
        )

    def cut(self, segments: Batches) -> Iterator[tuple]:
        """Split each segment's `owned` positions into `PIECES_SCHEMA` rows, where `lead` is the anchor's offset.

        A piece extends for the longest length from its last position, up to the end of the segment. Periodic text
        produces long runs of identical pieces, so each run is collapsed into one row, with `stride` as the distance
        between the starts of its first and last pieces.
        """
        for batch in segments:
            texts, (*key_columns, owned, copies) = batch[
                "text"
            ].to_pylist(), columns_to_numpy(batch, *NAME, "owned", "copies")
            data, bounds = b"".join(texts), np.cumsum([0, *map(len, texts)])
            limits = np.minimum(bounds[:-1] + owned, bounds[1:] - self.lengths[0] + 1)
            chunk_starts = range(0, len(data) - self.lengths[0] + 1, _WINDOW_BATCH_SIZE)
            if not chunk_starts:
                continue
            chunk_pieces = [
                self._pieces_from(offset, data, bounds, limits)
                for offset in chunk_starts
            ]
            text_indices, starts, counts, anchor_offsets, anchors = map(
                np.concatenate, zip(*chunk_pieces)
            )
            ends = np.minimum(
                starts + counts - 1 + self.lengths[-1], bounds[text_indices + 1]
            )
            contents = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
            digests = (
                np.frombuffer(
                    b"".join(map(xxh3_128_digest, contents, counts.tolist())), "<i8"
                )
                .reshape(-1, 2)
                .T
            )

            run_bounds = np.append(
                find_run_starts(text_indices, *digests), len(text_indices)
            )
            run_first, run_last, text_indices = (
                run_bounds[:-1],
                run_bounds[1:] - 1,
                text_indices[run_bounds[:-1]],
            )
            yield (
                *(column[text_indices] for column in key_columns),
                *(
                    *digests[:, run_first],
                    anchors[run_first],
                    starts[run_first] - bounds[text_indices],
                    (ends - starts)[run_first],
                ),
                *(
                    counts[run_first],
                    anchor_offsets[run_first],
                    np.diff(run_bounds) * copies[text_indices],
                    starts[run_last] - starts[run_first],
                ),
            )

    def _pieces_from(
        self, offset: int, data: bytes, bounds: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each piece's text index, start, window count, anchor offset and hash for the chunk at `offset`."""
        chunk = np.frombuffer(
            data[offset : offset + _WINDOW_BATCH_SIZE + self.lengths[0] - 1], np.uint8
        )
        hashes = RangeHashes(chunk).sliding(self.anchor).view(np.int64)
        # Pack the position into the low 32 bits, so the minimum also gives the argmin and ties go to the leftmost.
        anchor_positions = (
            sliding_min(hashes & -(1 << 32) | np.arange(len(hashes)), self.margin + 1)
            & 0xFFFFFFFF
        )
        text_starts = (
            bounds[
                slice(
                    *np.searchsorted(bounds, [offset, offset + len(anchor_positions)])
                )
            ]
            - offset
        )
        starts = np.union1d(find_run_starts(anchor_positions), text_starts)
        text_indices = np.searchsorted(bounds, offset + starts, "right") - 1
        counts = (
            np.minimum(
                np.append(starts[1:], len(anchor_positions)),
                limits[text_indices] - offset,
            )
            - starts
        )
        text_indices, starts, counts = (
            column[counts > 0] for column in (text_indices, starts, counts)
        )
        return (
            text_indices,
            offset + starts,
            counts,
            anchor_positions[starts] - starts,
            hashes[anchor_positions[starts]],
        )
