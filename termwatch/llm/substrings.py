"""Exact substring deduplication using a multi-string Burrows-Wheeler transform (BWT).

A single BWT of the whole corpus can't be built in parallel, so the corpus is partitioned without losing any match:

1. Texts are split into `pieces`, keeping those whose anchor occurs more than once. Identical pieces are deduplicated
   and counted.
2. Pieces that share an anchor are aligned on it in a bounded-size collection, which is written to a file column by column.
3. Each construction step reads the next column, inserts that symbol of every string, and appends the new segments
   of the BWT and the longest common prefix (LCP) array to a second file.
4. One sequential scan of that file finds the repeats, which are joined back to every occurrence of each piece.

If an anchor has too many pieces for one collection, they are searched recursively with longer anchors, so even very
frequent passages can be partitioned. All files are written to shared storage, so they survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    get,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    zip_with,
)

from termwatch.functions.columns import alias_columns
from termwatch.llm import bwt
from termwatch.llm.arrays import batch_by_weight
from termwatch.llm.execution import (
    Batches,
    document_key,
    join_packed_rows,
    map_batches,
    columns_to_numpy,
    operator_scope,
    text_bytes,
    unpack_rows,
    rebatch_by_group,
)
from termwatch.llm.pieces import DIGEST, NAME, PIECES_SCHEMA, PieceLayout
from termwatch.operators.dedupe import first_per_key
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.sources.scratch import materialize, scratch_scope

# An anchor with more distinct pieces than this is treated as skewed, and its pieces are split again.
MAX_VARIANTS = 256
_SYMBOLS_PER_COLLECTION = 1 << 22
_ROWS_PER_WRITE = 128

_VARIANTS_SCHEMA = "name_high long, name_low long, owned int, copies long, lead int, anchor long, crowded boolean, text binary"
# The first row of a collection also stores its `directory`, with one record of these fields per string.
_DIRECTORY_DTYPE = np.dtype(
    [(field, "<i8") for field in (*NAME, "copies", "owned", "indent", "size")]
)
_COLUMNS = "directory binary, symbols binary"
_SEGMENTS = "directory binary, transform binary, common binary"
# Pads a segment file to its full row count. Belongs to no collection.
_PADDING_ROW = (None, None, None)
_SPANS_SCHEMA = "name_high long, name_low long, length int, start int, end int"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    report_bytes: int | None = None,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Add `removed`, the maximal repeated byte ranges (`start`, `end`), and `kept`, the remaining bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs at another position, in
    the same text or another. All occurrences are removed, including the first. `kept` is binary because a range boundary
    may split a character. If `report_bytes` is set, the ranges that this lower threshold would remove are computed from
    the same LCP array and added as `repeated`. `max_variants` only affects performance, not the result.

    Null texts are treated as empty, and long texts are not truncated. Every row counts as a document, even with a null
    id, so duplicate rows are repeats of each other. The added columns replace any of the same name, and empty input
    produces empty output.
    """
    lengths = {"removed": min_bytes} | (
        {} if report_bytes is None else {"repeated": report_bytes}
    )
    if not 1 <= lengths.get("repeated", 1) <= min_bytes <= bwt.MAX_COLUMNS // 2:
        raise ValueError(
            f"report_bytes and min_bytes must ascend from 1 to at most {bwt.MAX_COLUMNS // 2}"
        )
    frame = PieceLayout(
        tuple(sorted({*lengths.values()})), max(1, min(lengths.values()) // 4)
    )
    with operator_scope(docs.sparkSession) as persist:
        key, text = document_key(), text_bytes()
        source_columns = alias_columns(
            name_high=key.id_hash,
            name_low=key.text_hash,
            owned=F.length(text),
            copies=lit(1),
            text=text,
        )
        spans = _find_repeat_spans(docs.select(source_columns), frame, max_variants)
        repeats = persist(_merge_spans(spans, lengths))

    full_text = text_bytes("row.text")
    ranges = {name: coalesce(name, array()) for name in lengths}
    kept_bytes = coalesce(
        _remove_byte_ranges(when(F.size("removed") > 0, full_text), ranges["removed"]),
        full_text,
    )
    return unpack_rows(
        join_packed_rows(docs, document_key(), repeats), **ranges, kept=kept_bytes
    )


def _find_repeat_spans(
    source_texts: DataFrame, frame: PieceLayout, max_variants: int
) -> DataFrame:
    """Return the spans of each source text that are covered by repeats of `frame.lengths`, as `_SPANS_SCHEMA` rows."""
    with scratch_scope() as persist:
        pieces = materialize(
            map_batches(
                source_texts.select(*NAME, "owned", "copies", "text"),
                frame.cut,
                PIECES_SCHEMA,
            )
        )
        repeated_anchors = (
            pieces.groupBy("anchor")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 1")
            .select("anchor")
        )
        candidates = persist(
            lookup_join(pieces, repeated_anchors, "anchor", "left_semi")
        )
    with scratch_scope() as persist:
        variants = materialize(
            _deduplicate_pieces(source_texts, candidates, frame, max_variants),
            compression="zstd",
        )
        skewed = variants.filter("crowded")
        span_dfs = (
            [_find_repeat_spans(skewed, finer, max_variants) for finer in frame.finer()]
            if skewed.count()
            else []
        )
        span_dfs.append(
            map_batches(
                _segments(variants.filter("NOT crowded"), frame),
                partial(_scan, frame),
                _SPANS_SCHEMA,
            )
        )
        spans = collect_list(struct("length", "start", "end")).alias("spans")
        spans_by_piece = persist(
            union_by_name(span_dfs).groupBy(_digest_struct(NAME)).agg(spans)
        )

    occurrences = lookup_join(
        candidates.select(*NAME, "start", "stride", _digest_struct(DIGEST)),
        spans_by_piece,
        "digest",
        "inner",
    )
    source_span_exprs = (
        "span.length",
        "start + span.start AS start",
        "start + stride + span.end AS end",
    )
    return occurrences.withColumn("span", explode("spans")).selectExpr(
        *NAME, *source_span_exprs
    )


def _digest_struct(column_names: tuple[str, str]) -> Column:
    return struct(*alias_columns(high=column_names[0], low=column_names[1])).alias(
        "digest"
    )


def _deduplicate_pieces(
    source_texts: DataFrame,
    candidates: DataFrame,
    frame: PieceLayout,
    max_variants: int,
) -> DataFrame:
    """Return each distinct piece as a source text of its own, flagged as `crowded` if its anchor is skewed."""
    # These values all come from the same first row. Any row will do, because duplicates have identical text.
    first_values = [
        first(name).alias(name) for name in (*NAME, "start", "size", "owned", "lead")
    ]
    distinct = materialize(
        candidates.groupBy("anchor", *DIGEST).agg(
            F.sum("copies").alias("copies"), *first_values
        )
    )
    is_skewed = (count("*") > max_variants) & lit(frame.anchor < frame.lengths[-1])
    flagged = lookup_join(
        distinct, distinct.groupBy("anchor").agg(is_skewed.alias("crowded")), "anchor"
    )
    piece = struct(
        "start", "size", *DIGEST, "owned", "copies", "lead", "anchor", "crowded"
    )
    # Sort by position: consecutive pieces mostly overlap, so they compress well.
    pieces_by_source = flagged.groupBy(_digest_struct(NAME)).agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    joined = lookup_join(
        source_texts.select(_digest_struct(NAME), "text"),
        pieces_by_source,
        "digest",
        "inner",
    )
    return map_batches(
        first_per_key(joined, ["digest"], "digest"), _extract_pieces, _VARIANTS_SCHEMA
    )


def _extract_pieces(batches: Batches) -> Iterator[tuple]:
    """Slice the listed pieces out of their source texts, in batches of bounded byte size."""
    for batch in batches:
        texts, pieces = batch["text"].to_pylist(), pa.RecordBatch.from_struct_array(
            batch["pieces"].flatten()
        )
        text_indices = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths())
        starts, sizes, *metadata = columns_to_numpy(pieces, *pieces.column_names)
        for chunk in batch_by_weight(sizes, _SYMBOLS_PER_COLLECTION):
            ranges = zip(
                text_indices[chunk].tolist(),
                starts[chunk].tolist(),
                sizes[chunk].tolist(),
            )
            yield *(column[chunk] for column in metadata), [
                texts[index][start : start + size] for index, start, size in ranges
            ]


def _segments(variants: DataFrame, frame: PieceLayout) -> DataFrame:
    """Write each collection's symbol columns to a file, then build and write its BWT segments from that file."""
    # Each file holds whole collections in a single row group, so no input split starts in the middle of a collection.
    write_options = {"maxRecordsPerFile": frame.width, "parquet.block.size": 1 << 29}
    write_options |= {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.enable.dictionary": False,
    }
    with scratch_scope() as persist:
        partitioned = (
            variants.drop("crowded")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        columns = materialize(
            map_batches(partitioned, partial(_build_collections, frame), _COLUMNS),
            **write_options,
        )
        return persist(
            map_batches(columns, partial(_construct_segments, frame), _SEGMENTS),
            **write_options,
        )


def _build_collections(frame: PieceLayout, batches: Batches) -> Iterator[tuple]:
    """Group pieces into collections without splitting an anchor, and yield each collection's columns in reverse order.

    A full collection has one row per column. A task's last collection may be much smaller, and packs several columns per row.
    """
    target_size = max(1, _SYMBOLS_PER_COLLECTION // frame.width)
    for pieces in _coalesce_batches(target_size, rebatch_by_group(batches, "anchor")):
        *fields, leads, texts = columns_to_numpy(
            pieces, *NAME, "copies", "owned", "lead", "text"
        )
        directory = np.rec.fromarrays(
            [*fields, frame.margin - leads, list(map(len, texts))], _DIRECTORY_DTYPE
        )
        columns = bwt.build_aligned_columns(texts, directory["indent"], frame.width)[
            ::-1
        ]
        columns_per_row = max(1, target_size // len(texts))
        rows = [
            columns[offset : offset + columns_per_row].tobytes()
            for offset in range(0, frame.width, columns_per_row)
        ]
        yield [directory.tobytes(), *[None] * (len(rows) - 1)], rows


def _coalesce_batches(rows: int, batches: Batches) -> Batches:
    """Concatenate batches so that all but the last have at least `rows` rows."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= rows:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _read_collections(
    frame: PieceLayout, batches: Batches
) -> Iterator[tuple[np.ndarray, int, Iterator[tuple]]]:
    """Yield each collection's directory, columns per row, and rows, reading files in the order they were written."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for first_row in rows:
        if first_row == _PADDING_ROW:
            continue
        if first_row[0] is None:
            raise RuntimeError("A collection was split among tasks; lower max_variants")
        directory = np.frombuffer(first_row[0], _DIRECTORY_DTYPE)
        columns_per_row = len(first_row[1]) // len(directory)
        yield directory, columns_per_row, chain(
            [first_row], islice(rows, (frame.width - 1) // columns_per_row)
        )


def _decode_columns(data: bytes, kind: np.dtype, num_strings: int) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(-1, num_strings)


def _construct_segments(frame: PieceLayout, batches: Batches) -> Iterator[tuple]:
    """Yield one row of BWT segments per row of symbols. LCP values are stored only where a piece can own a position.

    The writer starts a new file every `frame.width` rows, and different tasks may scan those files. A file is therefore
    padded if the next collection doesn't fit in the rows left over by smaller collections.
    """

    def generate_segment_rows() -> Iterator[tuple]:
        remaining_rows = 0
        for directory, columns_per_row, rows in _read_collections(frame, batches):
            offsets = range(0, frame.width, columns_per_row)
            if len(offsets) > remaining_rows:
                yield from repeat(_PADDING_ROW, remaining_rows)
                remaining_rows = frame.width
            remaining_rows -= len(offsets)
            columns = (
                column
                for _, symbols in rows
                for column in _decode_columns(symbols, bwt.SYMBOL, len(directory))
            )
            segments = bwt.build_segments(columns, len(directory))
            for offset in offsets:
                transform, lcp = map(b"".join, zip(*islice(segments, columns_per_row)))
                is_owned = frame.width - offset - columns_per_row <= frame.margin
                yield None if offset else directory.tobytes(), transform, (
                    lcp if is_owned else b""
                )

    pending = generate_segment_rows()
    while buffered := list(islice(pending, _ROWS_PER_WRITE)):
        yield tuple(zip(*buffered))


def _scan(frame: PieceLayout, batches: Batches) -> Iterator[tuple]:
    for directory, _, rows in _read_collections(frame, batches):
        high, low, copies, owned, indents, sizes = (
            directory[field].copy() for field in _DIRECTORY_DTYPE.names
        )
        segments = chain.from_iterable(
            zip_longest(
                _decode_columns(transform, bwt.SYMBOL, len(sizes)),
                _decode_columns(lcp, bwt.PREFIX_LENGTH, len(sizes)),
            )
            for _, transform, lcp in rows
        )
        last_starts = {
            length: indents + np.minimum(owned - 1, sizes - length)
            for length in frame.lengths
        }
        for length, indices, starts, ends in bwt.find_repeated_ranges(
            segments, copies, indents, last_starts, frame.width
        ):
            yield high[indices], low[indices], np.full(
                len(indices), length
            ), starts - indents[indices], ends - indents[indices]


def _merge_spans(spans: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Merge overlapping and adjacent spans per document `key`, returning one column of maximal ranges per length.

    Starts and ends are sorted independently. A merged range ends wherever the next start is greater than the current end.
    """
    packed = shiftleft(col("start").cast("long"), 32) + col("end")
    span_sets = {
        name: collect_set(when(col("length") == length, packed))
        for name, length in lengths.items()
    }
    key = struct(*alias_columns(id_hash=NAME[0], text_hash=NAME[1])).alias("key")
    merged = spans.groupBy(key).agg(*alias_columns(**span_sets))
    for name in lengths:
        starts = sort_array(
            F.transform(name, lambda span: shiftright(span, 32).cast("int"))
        )
        ends = sort_array(
            F.transform(name, lambda span: span.bitwiseAND((1 << 32) - 1).cast("int"))
        )
        merged_starts = F.filter(
            "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1))
        )
        merged_ends = F.filter(
            "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
        )
        ranges = zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(*alias_columns(start=start, end=end)),
        )
        merged = merged.withColumns({"starts": starts, "ends": ends}).withColumn(
            name, ranges
        )
    return merged.select("key", *lengths)


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Remove the sorted byte ranges from the text. Uses a vectorised UDF because Spark would copy the text per range."""

    def remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        filled = texts.fill_null(b"").cast(pa.large_binary())
        offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset :][
            : len(texts) + 1
        ]
        range_counts = ranges.value_lengths().to_numpy()
        starts, ends = (
            field.to_numpy() + np.repeat(offsets[:-1], range_counts)
            for field in ranges.flatten().flatten()
        )
        run_lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=offsets[-1]
        )
        kept_bytes = np.frombuffer(filled.buffers()[2], np.uint8, offsets[-1])[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        cumulative_removed = np.append(0, np.cumsum(ends - starts))[
            np.append(0, np.cumsum(range_counts))
        ]
        buffers = [
            None,
            pa.py_buffer(offsets - cumulative_removed),
            pa.py_buffer(kept_bytes),
        ]
        results = pa.Array.from_buffers(filled.type, len(texts), buffers)
        return pc.if_else(texts.is_valid(), results, None).cast(texts.type)

    return arrow_udf(remove_ranges, "binary")(text, ranges)
