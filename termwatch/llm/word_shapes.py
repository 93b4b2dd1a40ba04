"""Word-shape features: the orthographic patterns of a token and its neighbours, rather than the words themselves."""

from __future__ import annotations

import numpy as np

from termwatch.llm.characters import DIGIT, LINE_END, UPPER, CharBuffer

# Cue words that introduce or form part of PII. Each group maps to two dedicated shapes: capitalised and
# uncapitalised.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau monsieur madame señor señora",
    "title_or_word": "miss sir",
    "name": "name named surname",
    "approach": "contact dear regards sincerely signed attn",
    "street": "street avenue road lane boulevard ave rd blvd",
    "street_or_word": "drive way court place square",
    "call": "call phone tel telephone mobile fax",
    "ssn": "ssn security",
    "birth": "born birth birthday dob",
    "secret": "token key apikey secret bearer",
    "password": "password passwd pwd passphrase passcode",
    "month": "january february march april may june july august september october november december",
    "is": "is",
    "at": "at",
    "dot": "dot",
}
# Context window: the relative positions whose shapes form a token's features; 0 is the token itself.
OFFSETS = range(-4, 4)

# Shape ids are assigned in these groups. Numbers are distinguished by digit count, alphanumeric tokens by the length
# thresholds at which they start to resemble keys, and ASCII symbols by code point.
_MAX_DIGITS, _MIX_LENGTHS = 12, (6, 12, 20)
(
    _OUTSIDE,
    _LOWER_CASE,
    _CAPITALISED,
    _INITIAL,
    _UPPER_CASE,
    _MIXED_CASE,
    _FIRST_NUMBER,
) = range(7)
_MIXED_SHAPE_OFFSET = _FIRST_NUMBER + _MAX_DIGITS
_CUE_SHAPE_OFFSET = _MIXED_SHAPE_OFFSET + len(_MIX_LENGTHS) + 1
_SYMBOL_SHAPE_OFFSET = _CUE_SHAPE_OFFSET + 2 * len(CUE_WORDS)
# Each shape has two variants: preceded by whitespace, or directly adjacent to the previous token.
SHAPE_COUNT = 2 * (_SYMBOL_SHAPE_OFFSET + 128)


def _build_cue_table() -> tuple[np.ndarray, np.ndarray]:
    cues = CharBuffer([group.encode() for group in CUE_WORDS.values()]).words()
    order = np.argsort(cues.hashes)
    return cues.hashes[order], cues.owners[order]


_CUE_HASHES, _CUE_GROUPS = _build_cue_table()


class LineFeatures:
    """A block's `tokens`, one row of `features` per token, and the `lengths` in tokens of its non-empty lines."""

    def __init__(self, block: CharBuffer) -> None:
        self.block = block
        self.tokens = block.words_and_signs()
        num_tokens = len(self.tokens.starts)
        line_breaks = np.searchsorted(
            self.tokens.starts, np.flatnonzero(block.kinds == LINE_END)
        )
        self.lengths = np.diff(np.union1d([0], line_breaks))
        # Pad both ends of each line so that context windows never cross a line boundary.
        padding = max(map(abs, OFFSETS))
        positions = np.arange(num_tokens) + padding * np.repeat(
            np.arange(1, len(self.lengths) + 1), self.lengths
        )
        padded_shapes = np.full(
            num_tokens + padding * (len(self.lengths) + 1), _OUTSIDE, np.int32
        )
        padded_shapes[positions] = self._shapes()
        self.features = padded_shapes.take(positions[:, None] + np.array(OFFSETS))

    def _shapes(self) -> np.ndarray:
        starts = self.tokens.starts
        ends = self.tokens.ends
        char_classes = self.block.kinds

        def count_chars(char_class: int) -> np.ndarray:
            token_indices = (
                np.searchsorted(
                    starts, np.flatnonzero(char_classes == char_class), "right"
                )
                - 1
            )
            return np.bincount(token_indices, minlength=len(starts))

        lengths = ends - starts
        first_classes = char_classes[starts]
        capitals = count_chars(UPPER)
        digits = count_chars(DIGIT)
        cue_indices = np.minimum(
            np.searchsorted(_CUE_HASHES, self.tokens.hashes), len(_CUE_HASHES) - 1
        )
        rules = [
            (
                first_classes > DIGIT,
                _SYMBOL_SHAPE_OFFSET + np.minimum(self.block.codes[starts], 127),
            ),
            (digits == lengths, _FIRST_NUMBER + np.minimum(lengths, _MAX_DIGITS) - 1),
            (
                digits > 0,
                _MIXED_SHAPE_OFFSET
                + sum(lengths >= threshold for threshold in _MIX_LENGTHS),
            ),
            (
                _CUE_HASHES[cue_indices] == self.tokens.hashes,
                _CUE_SHAPE_OFFSET
                + 2 * _CUE_GROUPS[cue_indices]
                + (first_classes == UPPER),
            ),
            (capitals == 0, _LOWER_CASE),
            (lengths == 1, _INITIAL),
            (capitals == lengths, _UPPER_CASE),
            ((capitals == 1) & (first_classes == UPPER), _CAPITALISED),
        ]
        return 2 * np.select(*zip(*rules), _MIXED_CASE) + (starts == np.roll(ends, 1))
