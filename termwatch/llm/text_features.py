"""Feature extraction for the quality classifier: surface signals, hashed words and hashed character n-grams.

The signals capture layout and repetition, and the n-grams distinguish natural language from noise. All features are uint8.
"""

from __future__ import annotations

import numpy as np

from termwatch.llm import characters
from termwatch.llm.characters import (
    NUM_CHAR_CLASSES,
    CharBuffer,
    Tokens,
    decode_texts,
    iter_text_blocks,
)

# Thresholds at which each signal reaches its second, third and fourth level. Each threshold yields one binary feature.
SIGNAL_LEVELS = {
    "words": (1, 10, 100),
    "mean_word_length": (3, 6.5, 10),
    "words_per_line": (4, 12, 400),
    "capitals_among_letters": (0.15, 0.4, 0.7),
    "digits_among_characters": (0.05, 0.2, 0.5),
    "symbols_per_word": (0.1, 0.3, 0.6),
    "punctuation_per_word": (0.02, 0.5, 1.1),
    "words_like_the_one_before": (0.1, 0.3, 0.6),
    "repeated_word_pairs": (0.25, 0.5, 0.75),
    "repeated_word_fives": (0.15, 0.4, 0.7),
}
# Log2 of the number of hash buckets for words, character bigrams and character trigrams.
BUCKET_BITS = (8, 9, 8)
FEATURE_COUNT = sum(map(len, SIGNAL_LEVELS.values())) + sum(
    1 << bits for bits in BUCKET_BITS
)
MAX_FEATURE_VALUE = 255

# Longer texts are processed in windows of this many code points. Repetition is only detected within a window.
WINDOW_SIZE = 1 << 17
_NUM_SIGNAL_COUNTS = NUM_CHAR_CLASSES + 4
# The 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def text_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text. Buckets hold the square root of their relative frequency, to normalise for length."""
    signal_counts, *bucket_counts = _compute_counts(texts)
    indicators = [
        values[:, None] >= SIGNAL_LEVELS[name]
        for name, values in _signals_from_counts(signal_counts).items()
    ]
    sqrt_frequencies = [
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        for counts in bucket_counts
    ]
    return np.rint(MAX_FEATURE_VALUE * np.hstack(indicators + sqrt_frequencies)).astype(
        np.uint8
    )


def text_signals(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Return the value of each signal for each text. A ratio of 0/0 is 0."""
    return _signals_from_counts(_compute_counts(texts)[0])


def _compute_counts(texts: list[bytes]) -> list[np.ndarray]:
    """Return the per-text signal counts, followed by the hash bucket counts for each n-gram type."""
    totals = [
        np.zeros((len(texts), width), np.int64)
        for width in (_NUM_SIGNAL_COUNTS, *(1 << bits for bits in BUCKET_BITS))
    ]
    for block, windows in iter_text_blocks(decode_texts(texts), WINDOW_SIZE):
        words = block.words()
        codes = block.codes.astype(np.uint32)
        window_indices = np.repeat(np.arange(len(windows)), np.diff(block.bounds))
        ngrams, hashes = [
            (words.owners, (words.hashes >> np.uint64(32)).astype(np.uint32))
        ], codes * _HASH_MULTIPLIER
        for _ in BUCKET_BITS[1:]:
            # One n-gram ends at each character. Reset the hash at text boundaries so that no n-gram spans two texts.
            previous = np.roll(hashes, 1)
            previous[block.bounds[:-1]] = 0
            hashes = (previous ^ previous >> np.uint32(15) ^ codes) * _HASH_MULTIPLIER
            ngrams.append((window_indices, hashes))
        bucket_counts = [
            np.bincount(
                rows << bits | hashes >> np.uint32(32 - bits),
                minlength=len(windows) << bits,
            )
            for (rows, hashes), bits in zip(ngrams, BUCKET_BITS)
        ]
        for total, counts in zip(
            totals, [_signal_counts(block, words), *bucket_counts]
        ):
            total[[window.owner for window in windows]] += counts.reshape(
                len(windows), -1
            )
    return totals


def _signal_counts(block: CharBuffer, words: Tokens) -> np.ndarray:
    is_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    text_indices = (
        words.owners,
        words.owners[1:][is_repeat],
        _repeated_ngram_text_indices(words, 2),
        _repeated_ngram_text_indices(words, 5),
    )
    return np.vstack(
        [
            block.kind_counts(),
            *(
                np.bincount(indices, minlength=len(block.texts))
                for indices in text_indices
            ),
        ]
    ).T


def _signals_from_counts(signal_counts: np.ndarray) -> dict[str, np.ndarray]:
    char_counts, (words, consecutive_repeats, repeated_bigrams, repeated_5grams) = (
        np.split(signal_counts.T, [NUM_CHAR_CLASSES])
    )

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    return {
        "words": words,
        "mean_word_length": safe_divide(
            char_counts[: characters.PUNCTUATION].sum(axis=0), words
        ),
        "words_per_line": safe_divide(words, char_counts[characters.LINE_END]),
        "capitals_among_letters": safe_divide(
            char_counts[characters.UPPER], char_counts[: characters.DIGIT].sum(axis=0)
        ),
        "digits_among_characters": safe_divide(
            char_counts[characters.DIGIT], char_counts[: characters.SPACE].sum(axis=0)
        ),
        "symbols_per_word": safe_divide(char_counts[characters.SYMBOL], words),
        "punctuation_per_word": safe_divide(char_counts[characters.PUNCTUATION], words),
        "words_like_the_one_before": safe_divide(consecutive_repeats, words),
        "repeated_word_pairs": safe_divide(repeated_bigrams, words),
        "repeated_word_fives": safe_divide(repeated_5grams, words),
    }


def _repeated_ngram_text_indices(words: Tokens, length: int) -> np.ndarray:
    """Return the text index of each n-gram that already occurred earlier in the same text."""
    hash_bits = np.uint64(48)
    starts, hashes = words.ngrams(length)
    keys = np.sort(
        words.owners[starts].astype(np.uint64) << hash_bits
        | hashes >> (np.uint64(64) - hash_bits)
    )
    return (keys[1:][keys[1:] == keys[:-1]] >> hash_bits).astype(np.intp)
