from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm import bwt, queries, substrings
from termwatch.llm.substrings import remove_repeats
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, spark_conf


def reference_repeated_runs(
    texts: list[bytes], length: int
) -> list[tuple[tuple, bytes]]:
    """Return, for each text, the spans covered by repeated `length`-byte windows and the remaining bytes."""
    counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"x" * length
        runs = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        results.append(
            (
                runs,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_reference_runs(result_df, rows, length, report_length=None):
    ids = [row[0] for row in rows]
    texts = [(text or "").encode() for _, text in rows]
    actual_rows = result_df.collect()
    expected = Counter(zip(ids, reference_repeated_runs(texts, length)))
    assert (
        Counter(
            (row.doc_id, (tuple(map(tuple, row.removed)), bytes(row.kept)))
            for row in actual_rows
        )
        == expected
    )
    if report_length:
        expected = Counter(
            (doc_id, runs)
            for doc_id, (runs, _) in zip(
                ids, reference_repeated_runs(texts, report_length)
            )
        )
        assert (
            Counter(
                (row.doc_id, tuple(map(tuple, row.repeated))) for row in actual_rows
            )
            == expected
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", max_size=6), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    )
)
def test_bwt_and_lcp_match_naive_suffix_sort(texts_with_offsets):
    texts, offsets = zip(*texts_with_offsets)
    columns = bwt.build_aligned_columns(
        [text.encode() for text in texts], np.array(offsets), 8
    )
    rows = columns.T.tolist()
    segments = bwt.build_segments(iter(columns[::-1]), len(texts))
    for column, (transform, lcp) in zip(reversed(range(8)), segments, strict=True):
        assert transform.tolist() == [
            row[column] for row in sorted(rows, key=lambda row: row[column + 1 :])
        ]
        suffixes = sorted(row[column:] for row in rows)
        expected_lcp = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
        assert lcp.tolist() == [0, *expected_lcp]


def test_removes_duplicate_documents_shared_passages_and_periodic_text(spark, random):
    passage = generate_text(random, 150)
    original = generate_text(random, 600)
    at_threshold = "".join(random.choices("abcdef", k=400))
    below_threshold = "".join(random.choices("abcdef", k=399))
    texts = [
        original,
        original,
        replace_random_words(random, original, 6),
        generate_text(random, 300),
        passage + generate_text(random, 9) + passage,
    ]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        below_threshold,
        below_threshold,
    ]
    texts += ["z" * 400, "y" * 401, "start " + "again " * 300 + "end"]
    texts += [f"é{at_threshold[::-1]}é", f"ĩ{at_threshold[::-1]}è"]
    # The two slices of `original` would form a long enough repeat if matches could cross document boundaries.
    texts += [
        original[:300],
        original[300:600],
        generate_text(random, 30_000) + passage[:500] + generate_text(random, 5_000),
    ]
    rows = list(enumerate(texts))
    with spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert_matches_reference_runs(
            remove_repeats(make_documents_df(spark, rows), 400, 200), rows, 400, 200
        )


def test_passage_shared_by_many_documents_is_split_further(spark, random, scattered):
    passage = generate_text(random, 40)
    rows = [
        (
            doc_id,
            generate_text(random, 12)
            + passage[doc_id % 50 :]
            + generate_text(random, 12),
        )
        for doc_id in range(200)
    ]
    assert_matches_reference_runs(
        remove_repeats(make_documents_df(spark, rows), 64, 17, max_variants=3),
        rows,
        64,
        17,
    )


def test_small_collections_built_by_one_task_are_not_split_across_scan_tasks(
    spark, random, monkeypatch
):
    # Each of the five collections fills about a third of a file's rows. One task builds them all; several scan them.
    texts = ["".join(random.choices("abcdefgh", k=400)) for _ in range(9000)]
    rows = list(enumerate(texts * 2))
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionBytes": "128m",
    }
    original_segments = substrings._segments

    def build_segments_with_task_per_file(variants, frame):
        segments = original_segments(variants, frame)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
        return segments

    monkeypatch.setattr(substrings, "_segments", build_segments_with_task_per_file)
    with spark_conf(spark, partition_conf):
        result_df = remove_repeats(make_documents_df(spark, rows), 400).selectExpr(
            "doc_id", "inline(removed)"
        )
        assert_same_rows(result_df, [(doc_id, 0, 400) for doc_id, _ in rows])


@pytest.mark.parametrize("length", [1, 14])
def test_matches_reference_on_random_two_letter_texts(spark, random, length):
    rows = [
        (doc_id, "".join(random.choices("ab", k=random.randrange(90))))
        for doc_id in range(60)
    ] + [(60, "c")]
    assert_matches_reference_runs(
        remove_repeats(make_documents_df(spark, rows), length), rows, length
    )


def test_handles_null_and_duplicate_ids(spark, random):
    text_a, text_b, text_c = (generate_text(random, 30) for _ in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (None, text_b[:60]),
        (2, None),
        (3, ""),
        (4, text_a[5:70]),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows), 40)
    assert_matches_reference_runs(result_df, rows, 40)
    assert_other_columns_preserved(result_df, "removed", "kept")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_removes_nothing_when_lcp_scan_finds_no_matches(spark, random, monkeypatch):
    monkeypatch.setattr(substrings, "_scan", lambda frame, batches: iter(()))
    assert (
        remove_repeats(make_documents_df(spark, [(1, generate_text(random, 200))] * 2))
        .filter("size(removed) > 0")
        .isEmpty()
    )


def test_report_matches_brute_force_window_counts(spark, small):
    rows = read_stored_rows(small, "documents", "doc_id", "text")
    ids = [row[0] for row in rows]
    texts = [(text or "").encode() for _, text in rows]
    removals = reference_repeated_runs(texts, 400)
    repeats = reference_repeated_runs(texts, 200)
    expected = []
    for (
        doc_id,
        text,
        (removed_runs, kept_bytes),
        (repeated_runs, unrepeated_bytes),
    ) in zip(ids, texts, removals, repeats):
        size, start = max(
            ((end - start, start) for start, end in repeated_runs), default=(0, 0)
        )
        word_count = len(text[start : start + size].split())
        removal_stats = (
            len(text),
            len(text) - len(kept_bytes),
            len(removed_runs),
            sha256(kept_bytes).hexdigest(),
        )
        expected.append(
            (
                doc_id,
                *removal_stats,
                len(text) - len(unrepeated_bytes),
                word_count,
                bool(removed_runs) or word_count >= 50,
            )
        )
    assert_same_rows(queries.repeated_substrings(spark, small), expected)
