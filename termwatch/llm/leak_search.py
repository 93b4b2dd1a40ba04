"""Seed-and-extend search for indexed items in texts: look up seeds, align the chunks around them and chain matches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from termwatch.llm.alignment import MATCH, compute_local_alignments
from termwatch.llm.arrays import expand_ranges, batch_by_weight
from termwatch.llm.characters import CharBuffer, decode_texts, iter_text_blocks
from termwatch.llm.item_index import CHUNK_WORDS, ItemIndex, LeakSettings, ngram_hashes

# Window size and overlap for searching long texts, in code points. The overlap is much longer than a passage.
WINDOW, _MARGIN = 1 << 19, 1 << 14
# Passages are padded by half a chunk on each side. Hits whose diagonals fall in the same half chunk share a passage.
_HALF = CHUNK_WORDS // 2
_PASSAGE_WORDS = 5 * _HALF
_HITS_AT_ONCE, _ALIGNMENTS_AT_ONCE = 1 << 18, 256
# Chaining limits, in code points: the maximum gap within one occurrence of an item, and its maximum span per item word.
_MAX_GAP, _MAX_WORD = 1000, 100


class Match(NamedTuple):
    """A local alignment of a text's code points `start` to `end` within the index's words `first` to `last`."""

    start: int
    end: int
    first: int
    last: int
    score: int


def find_in_texts(
    encoded: list[bytes], index: ItemIndex, settings: LeakSettings
) -> list[list[tuple]]:
    """Return, for each text, the (similarity, score, item id, start, end) of the best match for every item found."""
    texts = decode_texts(encoded)
    matches = defaultdict(list)
    for block, windows in iter_text_blocks(texts, WINDOW, _MARGIN):
        for window_idx, item_idx, start, end, *alignment in _find_chunk_matches(
            block, index, settings
        ):
            window = windows[window_idx]
            matches[window.owner, item_idx].append(
                Match(window.offset + start, window.offset + end, *alignment)
            )

    @cache
    def realign(passage: str, first: int, last: int) -> tuple[int, int, int]:
        words = CharBuffer([passage]).words()
        [score], [start], [end] = compute_local_alignments(
            index.words[None, first:last],
            words.hashes[None],
            index.own[None, first:last],
        )
        return score, words.starts[start], words.ends[end - 1]

    leaks = [[] for _ in texts]
    for (text_idx, item_idx), item_matches in matches.items():
        item_length = index.bounds[item_idx + 1] - index.bounds[item_idx]
        for chain in (
            _chain_matches(item_matches, item_length)
            if item_length > CHUNK_WORDS
            else ()
        ):
            score, start, end = realign(
                texts[text_idx][chain.start : chain.end], chain.first, chain.last
            )
            item_matches.append(
                chain._replace(
                    start=chain.start + start, end=chain.start + end, score=score
                )
            )
        best_match = max(sorted(item_matches), key=lambda match: match.score)
        similarity = best_match.score / (MATCH * index.own_counts[item_idx])
        leaks[text_idx].append(
            (
                similarity,
                best_match.score,
                index.item_ids[item_idx],
                best_match.start,
                best_match.end,
            )
        )
    return leaks


def _chain_matches(matches: list[Match], item_length: int) -> list[Match]:
    """Merge matches that are consecutive in both the text and the item, so each chain can be realigned as a whole."""
    chains = []
    for match in sorted(matches):
        chain = chains[-1] if chains else None
        extends_chain = (
            chain
            and match.start <= chain.end + _MAX_GAP
            and match.last >= chain.last - _HALF
        )
        if extends_chain and match.end - chain.start <= _MAX_WORD * item_length:
            merged_bounds = (
                max(chain.end, match.end),
                min(chain.first, match.first),
                max(chain.last, match.last),
            )
            chains[-1] = Match(chain.start, *merged_bounds, score=0)
        else:
            chains.append(match)
    return chains


def _find_chunk_matches(
    block: CharBuffer, index: ItemIndex, settings: LeakSettings
) -> Iterator[list[int]]:
    """Yield the text index, item index and `Match` fields of every chunk that meets the leak score threshold."""
    words = block.words()
    text_bounds = np.searchsorted(words.owners, np.arange(len(block.texts) + 1))
    for (
        text_indices,
        item_indices,
        chunk_starts,
        passage_starts,
    ) in _generate_candidates(words.hashes, text_bounds, index, settings.seed_words):
        chunk_ends = np.minimum(
            chunk_starts + CHUNK_WORDS, index.bounds[item_indices + 1]
        )
        chunk_positions = chunk_starts[:, None] + np.arange(
            max(chunk_ends - chunk_starts)
        )
        passage_positions = passage_starts[:, None] + np.arange(_PASSAGE_WORDS)
        chunks = np.where(
            chunk_positions < chunk_ends[:, None],
            index.words.take(chunk_positions, mode="clip"),
            0,
        )
        in_bounds = (passage_positions >= text_bounds[text_indices, None]) & (
            passage_positions < text_bounds[text_indices + 1, None]
        )
        passages = np.where(
            in_bounds, words.hashes.take(passage_positions, mode="clip"), 1
        )

        # Skip alignment for pairs that would miss the threshold even if all their shared words matched.
        scoring_mask = index.own.take(chunk_positions, mode="clip")
        min_scores = settings.needed_scores(index.own_counts[item_indices])
        is_viable = (
            MATCH
            * (
                scoring_mask & (chunks[:, :, None] == passages[:, None]).any(axis=2)
            ).sum(axis=1)
            >= min_scores
        )
        scores, starts, ends = alignments = np.zeros((3, len(item_indices)), np.int64)
        alignments[:, is_viable] = compute_local_alignments(
            chunks[is_viable], passages[is_viable], scoring_mask[is_viable]
        )
        char_spans = words.starts.take(
            passage_starts + starts, mode="clip"
        ), words.ends.take(passage_starts + ends - 1, mode="clip")
        matches = np.stack(
            [
                text_indices,
                item_indices,
                *(char_spans - block.bounds[text_indices]),
                chunk_starts,
                chunk_ends,
                scores,
            ],
            axis=1,
        )
        yield from matches[scores >= min_scores].tolist()


def _generate_candidates(
    word_hashes: np.ndarray, text_bounds: np.ndarray, index: ItemIndex, seed_words: int
) -> Iterator[np.ndarray]:
    """Join a block's n-grams to the seeds and yield bounded batches of (text, item, chunk start, passage start)."""
    ngram_starts, hashes = ngram_hashes(word_hashes, text_bounds, seed_words)
    matched_ngrams, seed_offsets, hit_counts = index.hits(hashes)
    for batch in batch_by_weight(hit_counts, _HITS_AT_ONCE):
        hit_positions = np.repeat(
            ngram_starts[matched_ngrams[batch]], hit_counts[batch]
        )
        seed_positions = index.seed_places[
            expand_ranges(seed_offsets[batch], hit_counts[batch])
        ]
        text_indices = np.searchsorted(text_bounds, hit_positions, "right") - 1
        item_indices = np.searchsorted(index.bounds, seed_positions, "right") - 1
        # Chunks have a stride of half a chunk. Assign each seed to the chunk with the nearest midpoint.
        item_starts = index.bounds[item_indices]
        max_chunk_starts = index.bounds[item_indices + 1] - CHUNK_WORDS
        chunk_starts = (
            item_starts + (seed_positions - item_starts - _HALF // 2) // _HALF * _HALF
        )
        chunk_starts = np.maximum(
            item_starts, np.minimum(chunk_starts, max_chunk_starts)
        )
        diagonals = (
            hit_positions - text_bounds[text_indices] - (seed_positions - chunk_starts)
        )
        passage_starts = text_bounds[text_indices] + (diagonals // _HALF - 1) * _HALF
        candidates = np.unique(
            np.stack([text_indices, item_indices, chunk_starts, passage_starts]), axis=1
        )
        yield from np.array_split(
            candidates, -(-candidates.shape[1] // _ALIGNMENTS_AT_ONCE), axis=1
        )
