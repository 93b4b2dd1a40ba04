"""Index of benchmark items: their words, a mask of the distinctive ones, and the rare n-grams used as search seeds.

N-gram frequency is measured over the items, not the corpus, so an item keeps its seeds however widely it has leaked.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from termwatch.llm.alignment import MATCH
from termwatch.llm.arrays import RangeHashes, expand_ranges

# Items are aligned in chunks of this many words around a seed.
CHUNK_WORDS = 64


@dataclass(frozen=True)
class LeakSettings:
    seed_words: int = 3
    # An alignment is a leak if it reaches both this fraction of a verbatim copy's score and the score of `min_words`
    # exact matches, or if it reaches that of `sure_words`. Items shorter than `min_words` must match verbatim.
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    # An n-gram is common if it occurs in more than this many items. Common n-grams of `min_words` are template text.
    max_holders: int = 3
    # Approximate maximum size in bytes of the items in one broadcast block. Their index is about six times as large.
    block_bytes: int = 1 << 24

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.seed_words
            <= self.min_words
            <= self.sure_words
            <= CHUNK_WORDS // 2
        ):
            raise ValueError(
                f"seed_words, min_words and sure_words must ascend from 1 to at most {CHUNK_WORDS // 2}"
            )

    def needed_scores(self, lengths: np.ndarray) -> np.ndarray:
        return MATCH * np.minimum(
            lengths,
            np.clip(self.min_similarity * lengths, self.min_words, self.sure_words),
        )


def ngram_hashes(
    words: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each `length`-word n-gram in each text. A shorter text is a single n-gram."""
    word_counts = np.diff(bounds)
    ngram_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    starts = expand_ranges(bounds[:-1], ngram_counts)
    return starts, RangeHashes(words).between(
        starts, starts + np.repeat(np.minimum(word_counts, length), ngram_counts)
    )


@dataclass(frozen=True)
class ItemIndex:
    """Concatenated item `words` delimited by `bounds`, with a distinctive-word mask (`own`) and its per-item counts.

    Seeds are stored as sorted `seed_hashes`, with their start positions in `seed_places`. `sieve` is a bitmap prefilter
    on the leading hash bits that rejects almost every corpus n-gram with a single lookup.
    """

    item_ids: list[int | None]
    bounds: np.ndarray
    words: np.ndarray
    own: np.ndarray
    own_counts: np.ndarray
    seed_hashes: np.ndarray
    seed_places: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(
        cls,
        item_ids: list,
        words: np.ndarray,
        bounds: np.ndarray,
        doc_freqs: np.ndarray,
        settings: LeakSettings,
    ) -> ItemIndex:
        """Build the index. `doc_freqs` holds item counts for the seed and template n-gram at each word, or 0 if rare.

        An item's seeds come from its n-grams with a distinctive word: all the rare ones, and at least the rarer half.
        """
        item_indices = np.repeat(np.arange(len(item_ids)), np.diff(bounds))
        is_distinctive = _distinctive_word_mask(
            item_indices, bounds, np.flatnonzero(doc_freqs[1]), settings
        )
        distinctive_cumsum = np.append(0, np.cumsum(is_distinctive))
        starts, hashes = ngram_hashes(words, bounds, settings.seed_words)
        eligible = (
            distinctive_cumsum[
                np.minimum(
                    starts + settings.seed_words, bounds[item_indices[starts] + 1]
                )
            ]
            > distinctive_cumsum[starts]
        )
        starts = starts[eligible]
        hashes = hashes[eligible]

        counts = doc_freqs[0, starts]
        ngram_bounds = np.searchsorted(starts, bounds)
        median_indices = (ngram_bounds[:-1] + ngram_bounds[1:]) // 2
        is_seed = (
            counts
            <= counts[np.lexsort((counts, item_indices[starts]))][
                median_indices[item_indices[starts]]
            ]
        )
        order = np.flatnonzero(is_seed)[np.argsort(hashes[is_seed], kind="stable")]
        prefilter = np.zeros(8 << len(order).bit_length(), bool)
        prefilter[_hash_prefixes(hashes[order], prefilter)] = True
        seed_fields = hashes[order], starts[order].astype(np.int32), prefilter
        return cls(
            item_ids,
            bounds,
            words,
            is_distinctive,
            np.diff(distinctive_cumsum[bounds]),
            *seed_fields,
        )

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of n-grams that match a seed, with the offset and count of their `seed_places` entries."""
        candidates = np.flatnonzero(self.sieve.take(_hash_prefixes(hashes, self.sieve)))
        starts, ends = (
            np.searchsorted(self.seed_hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        return (
            candidates[ends > starts],
            starts[ends > starts],
            (ends - starts)[ends > starts],
        )


def _hash_prefixes(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(prefilter).bit_length())).view(np.int64)


def _distinctive_word_mask(
    item_indices: np.ndarray,
    bounds: np.ndarray,
    template_starts: np.ndarray,
    settings: LeakSettings,
) -> np.ndarray:
    """Return a mask of the words outside any template, which identify their item and count towards alignment scores.

    A few words can match by chance, so an item with fewer than `min_words` distinctive words also includes adjacent
    words. An item with fewer than `seed_words` of them has nothing else to identify it, so all its words count.
    """
    mask = np.ones(len(item_indices), bool)
    words_remaining = bounds[item_indices[template_starts] + 1] - template_starts
    mask[
        expand_ranges(template_starts, np.minimum(settings.min_words, words_remaining))
    ] = False
    mask |= np.bincount(item_indices, mask)[item_indices] < settings.seed_words
    same_item = item_indices[1:] == item_indices[:-1]
    for _ in range(settings.min_words):
        is_adjacent = np.zeros_like(mask)
        is_adjacent[1:] |= mask[:-1] & same_item
        is_adjacent[:-1] |= mask[1:] & same_item
        mask |= is_adjacent & (
            np.bincount(item_indices, mask)[item_indices] < settings.min_words
        )
    return mask
