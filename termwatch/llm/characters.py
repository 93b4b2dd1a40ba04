"""Vectorized tokenization of a block of texts stored as a single array of code points."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from termwatch.llm.arrays import RangeHashes, batch_by_weight

# Character classes. Runs of classes up to and including DIGIT form words; each IDEOGRAPH is a separate word.
NUM_CHAR_CLASSES = 8
LOWER, UPPER, DIGIT, IDEOGRAPH, PUNCTUATION, SYMBOL, SPACE, LINE_END = range(
    NUM_CHAR_CLASSES
)

# Punctuation used in ordinary prose. All other punctuation is classified as SYMBOL.
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—¿、。，"
# Code points above the Basic Multilingual Plane are clamped to this one, which is classified as SYMBOL.
_MAX_BMP_CODE_POINT = 0xFFFF


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return LINE_END if character == "\n" else SPACE
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category[0] in "LM":
        return UPPER if character.isupper() else LOWER
    if category == "Nd":
        return DIGIT
    return PUNCTUATION if character in _PROSE_PUNCTUATION else SYMBOL


_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(_MAX_BMP_CODE_POINT + 1)], np.uint8
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(_MAX_BMP_CODE_POINT + 1)], np.uint16
)


@dataclass(frozen=True)
class Tokens:
    """A block's tokens in order, with their offsets in the block, text indices (`owners`) and case-insensitive hashes."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start token index and hash of every n-gram of `length` tokens that lies within a single text."""
        hashes = RangeHashes(self.hashes).sliding(length)
        start_indices = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[length - 1 :]
        )
        return start_indices, hashes[start_indices]


def decode_texts(texts: Sequence[bytes | str]) -> list[str]:
    """Return the texts as strings, decoding bytes as UTF-8. Malformed bytes become replacement characters."""
    return [
        text if isinstance(text, str) else text.decode(errors="replace")
        for text in texts
    ]


class CharBuffer:
    """A buffer of concatenated, newline-terminated texts. Processing it uses about 50 bytes per code point."""

    def __init__(self, texts: Sequence[bytes | str]) -> None:
        self.texts = decode_texts(texts)
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in self.texts)])
        utf32_bytes = "\n".join([*self.texts, ""]).encode("utf-32-le")
        self.codes = np.minimum(
            np.frombuffer(utf32_bytes, "<u4"), _MAX_BMP_CODE_POINT
        ).astype(np.intp)
        self.kinds = _CHAR_CLASS_TABLE.take(self.codes)

    def words(self) -> Tokens:
        """Tokenize into words: runs of letters and digits, or single ideographs."""
        return self._tokens(self.kinds == IDEOGRAPH)

    def words_and_signs(self) -> Tokens:
        """Tokenize into words, with each punctuation mark or symbol as a separate token."""
        return self._tokens((self.kinds >= IDEOGRAPH) & (self.kinds <= SYMBOL))

    def kind_counts(self) -> np.ndarray:
        """Return character counts with one row per character class and one column per text."""
        bin_offsets = np.repeat(
            np.arange(len(self.texts)) * NUM_CHAR_CLASSES, np.diff(self.bounds)
        )
        return (
            np.bincount(
                bin_offsets + self.kinds, minlength=len(self.texts) * NUM_CHAR_CLASSES
            )
            .reshape(-1, NUM_CHAR_CLASSES)
            .T
        )

    def _tokens(self, is_single_char_token: np.ndarray) -> Tokens:
        is_word_char = self.kinds <= DIGIT
        starts = np.flatnonzero(
            is_single_char_token | is_word_char & ~np.roll(is_word_char, 1)
        )
        ends = (
            np.flatnonzero(
                is_single_char_token | is_word_char & ~np.roll(is_word_char, -1)
            )
            + 1
        )
        text_indices = np.repeat(
            np.arange(len(self.texts)), np.diff(np.searchsorted(starts, self.bounds))
        )
        return Tokens(
            starts,
            ends,
            text_indices,
            RangeHashes(_LOWERCASE_TABLE.take(self.codes)).between(starts, ends),
        )


class TextWindow(NamedTuple):
    """A window beginning at `offset` in the text at index `owner`. It handles matches that start in [`start`, `end`)."""

    owner: int
    offset: int
    start: int
    end: int


def iter_text_blocks(
    texts: Sequence[str], block_size: int, overlap: int = 0
) -> Iterator[tuple[CharBuffer, list[TextWindow]]]:
    """Yield the texts in blocks of about `block_size` code points, to bound memory use regardless of text length.

    Longer texts are split into windows with `overlap` extra code points on each side. A block has at most one window per text.
    """
    windows = [
        TextWindow(
            text_index,
            max(0, start - overlap),
            start,
            min(start + block_size, len(text)),
        )
        for text_index, text in enumerate(texts)
        for start in range(0, max(1, len(text)), block_size)
    ]
    for batch in batch_by_weight(
        np.array([window.end - window.start for window in windows]), block_size
    ):
        yield CharBuffer(
            [
                texts[window.owner][window.offset : window.end + overlap]
                for window in windows[batch]
            ]
        ), windows[batch]
