"""PII detection and redaction using a conditional random field (CRF) over word shapes.

The tagger is trained on a small labelled table and applied to every line of every text. It detects PII that has no
fixed format or depends on context, such as names, local phone numbers and credentials. PII that can be validated is
also matched by `pii_patterns`, and those spans are always kept. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from termwatch.llm.characters import CharBuffer, decode_texts, iter_text_blocks
from termwatch.llm.crf import LinearChainCRF
from termwatch.llm.execution import collect_hash_sample, map_texts, text_bytes
from termwatch.llm.pii_patterns import Span, find_pattern_spans
from termwatch.llm.word_shapes import SHAPE_COUNT, LineFeatures

MAX_TRAINING_ROWS = 20_000
# Each Viterbi step is vectorised over all lines in a block, so larger blocks than usual are more efficient.
BLOCK_SIZE = 1 << 20
# Longer texts are tagged in overlapping windows, with this many code points of context on each side.
_WINDOW_MARGIN = 1 << 13
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, learned: boolean>>"


@dataclass(frozen=True)
class Tagger:
    """BIO sequence tagger: label 0 is outside any span, 2k + 1 begins a span of kind k, and 2k + 2 continues it."""

    kinds: tuple[str, ...]
    model: LinearChainCRF

    def tag(self, block: CharBuffer) -> list[list[Span]]:
        """Return the predicted spans for each text in the block, ordered by position."""
        lines = LineFeatures(block)
        labels = self.model.decode(lines.features, lines.lengths)
        tokens = lines.tokens
        has_continuation = np.append((labels[1:] > 0) & (labels[1:] % 2 == 0), False)
        spans = [[] for _ in block.texts]
        for first, last in zip(
            np.flatnonzero(labels % 2),
            np.flatnonzero((labels > 0) & ~has_continuation),
            strict=True,
        ):
            text_index = tokens.owners[first]
            start = tokens.starts[first] - block.bounds[text_index]
            end = tokens.ends[last] - block.bounds[text_index]
            spans[text_index].append(
                (self.kinds[labels[first] // 2], int(start), int(end))
            )
        return spans


def train_tagger(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Tagger:
    """Train on at most `max_rows` distinct rows of `text` and `spans` (`kind`, `start`, `end` in code points).

    Null spans and spans with a null field are ignored. If the input has no spans, the tagger predicts none.
    """
    sample = collect_hash_sample(
        labelled.select(text_bytes().alias("text"), "spans"), max_rows
    )
    lines = LineFeatures(CharBuffer(sample["text"].to_pylist()))
    spans = [
        (
            span["kind"],
            min(offset + span["start"], limit),
            min(offset + span["end"], limit),
        )
        for offset, limit, row_spans in zip(
            lines.block.bounds, lines.block.bounds[1:], sample["spans"].to_pylist()
        )
        for span in row_spans or []
        if span and None not in span.values()
    ]
    kinds = tuple(sorted({kind for kind, _, _ in spans}))
    labels = np.zeros(len(lines.features), np.intp)
    is_start = np.zeros(len(lines.features), bool)
    for kind, start, end in spans:
        first, last = np.searchsorted(lines.tokens.starts, (start, end))
        labels[first:last], is_start[first:last][:1] = 2 * kinds.index(kind) + 2, True
    # A span that crosses a line break, or resumes after a nested span, restarts with a begin label.
    is_start[np.cumsum(lines.lengths) - lines.lengths] = True
    labels -= (labels > 0) & (is_start | (labels != np.roll(labels, 1)))

    prev_label, next_label = np.indices((2 * len(kinds) + 1,) * 2)
    allowed_transitions = (
        (next_label == 0)
        | (next_label % 2 == 1)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )
    return Tagger(
        kinds,
        LinearChainCRF.fit(
            lines.features, labels, lines.lengths, SHAPE_COUNT, allowed_transitions
        ),
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and exclusive `end`, in code points, of the PII in each `text`.

    Validated pattern matches come first, in `find_pattern_spans` order. Tagger spans follow, sorted by kind and start
    and flagged as `learned`, except those fully covered by pattern matches. Null texts have no spans, and long texts
    are not truncated. Only `text` is read, and all rows are preserved, including duplicates. An existing `spans` column
    is overwritten. Empty input produces empty output.
    """
    spans = map_texts(
        "text",
        lambda texts: detect_spans(decode_texts(texts), tagger),
        _SPANS_SCHEMA,
        BLOCK_SIZE,
    )
    return docs.withColumn("spans", spans)


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Mask each `find_personal_data` span with its kind, e.g. [EMAIL]. Overlaps are merged and nulls are preserved."""

    def redact_batch(encoded_texts: list[bytes]) -> list[str]:
        texts = decode_texts(encoded_texts)
        return list(map(_mask_spans, texts, detect_spans(texts, tagger)))

    return docs.withColumn(
        "text",
        when(isnotnull("text"), map_texts("text", redact_batch, "string", BLOCK_SIZE)),
    )


def detect_spans(
    texts: list[str], tagger: Tagger, window_size: int = BLOCK_SIZE
) -> list[list[tuple]]:
    """Return the PII spans for a batch of texts, as described in `find_personal_data`."""
    spans_by_text, results = [[] for _ in texts], []
    for block, windows in iter_text_blocks(texts, window_size, _WINDOW_MARGIN):
        for window, spans in zip(windows, tagger.tag(block)):
            shifted_spans = (
                (kind, window.offset + start, window.offset + end)
                for kind, start, end in spans
            )
            spans_by_text[window.owner] += [
                span for span in shifted_spans if window.start <= span[1] < window.end
            ]
    for text, tagger_spans in zip(texts, spans_by_text):
        pattern_spans, covered = find_pattern_spans(text), np.zeros(len(text), bool)
        for _, start, end in pattern_spans:
            covered[start:end] = True
        learned_spans = sorted(
            (kind, start, end, True)
            for kind, start, end in tagger_spans
            if not covered[start:end].all()
        )
        results.append([(*span, False) for span in pattern_spans] + learned_spans)
    return results


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
