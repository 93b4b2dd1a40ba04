from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm.alignment import GAP, MATCH, MISMATCH, compute_local_alignments
from termwatch.llm.characters import CharBuffer
from termwatch.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    build_item_indexes,
)
from termwatch.llm.item_index import ngram_hashes
from termwatch.llm.leak_search import WINDOW, find_in_texts
from termwatch.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    measure_peak_memory,
    generate_text,
    read_stored_rows,
    make_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, index_by


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_word in enumerate(item):
        for column, passage_word in enumerate(passage):
            diagonal = scores[row, column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[row + 1, column + 1] = max(
                0,
                diagonal,
                scores[row, column + 1] + GAP,
                scores[row + 1, column] + GAP,
            )
    return scores.max()


@settings(deadline=None)
@given(
    st.lists(st.integers(2, 5), min_size=1, max_size=12),
    st.lists(st.integers(2, 5), min_size=1, max_size=25),
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    [score], [start], [end] = compute_local_alignments(
        np.array([[*item, 0, 0]]), np.array([[*passage, 1]])
    )
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_verbatim_and_edited_copies_but_not_clean_texts(spark, random, scattered):
    items = [words(random, count) for count in (40, 40, 40, 300, 5, 40)]
    reworded = [word if i % 4 else "other" for i, word in enumerate(items[1])]
    copies = [
        items[0],
        reworded,
        [*items[2][:9], "well", "then", *items[2][9:20], *items[2][23:]],
        items[3][140:160],
    ]
    copies += [items[4], items[5][:7], random.sample(items[5], 40)]
    reformatted = [
        ", ".join(copy).replace("a", "A").replace("é", "É") for copy in copies
    ]
    texts = [
        f"{generate_text(random, 50)}\n{copy} {generate_text(random, 50)}"
        for copy in reformatted
    ]
    texts += [
        generate_text(random, 60_000) + " " + " ".join(items[0]),
        generate_text(random, 200),
    ]
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    rows_by_id = index_by(
        "doc_id",
        find_leaks(
            make_documents_df(spark, enumerate(texts)),
            benchmark_df,
            LeakSettings(block_bytes=1000),
        ),
    )
    assert [
        [leak.item_id for leak in rows_by_id[doc_id].leaks] for doc_id in range(9)
    ] == [
        *([0], [1], [2], [3], [4]),
        *([], [], [0], []),
    ]
    [leak] = rows_by_id[7].leaks
    assert (leak.similarity, leak.score, texts[7][leak.start : leak.end]) == (
        1,
        80,
        " ".join(items[0]),
    )
    assert (
        0.5 < rows_by_id[1].leaks[0].similarity < rows_by_id[2].leaks[0].similarity < 1
    )


def test_widely_leaked_item_keeps_its_seed_ngrams(spark, random):
    item = " ".join(words(random, 30))
    common_prefix = "which of the following is"
    texts = [
        f"{common_prefix} {generate_text(random, 20)} {item if i % 2 else ''}"
        for i in range(300)
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (2, f"{common_prefix} {generate_text(random, 20)}")]
    )
    clean_df = drop_contaminated(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 300, 2))
    assert_other_columns_preserved(clean_df)


@pytest.mark.parametrize(("verbatim", "edited"), [(0, 1000), (1000, 1)])
def test_finds_edited_copies_of_widely_leaked_item(spark, random, verbatim, edited):
    # The item and its edits are synthetic. The edits leave at most three consecutive words unchanged.
    item = words(random, 30)
    reworded = [word if i % 4 else "other" for i, word in enumerate(item)]
    copies = [item] * verbatim + [reworded] * edited + [item[::-1]] * 10
    texts = [
        f"{generate_text(random, 20)} {' '.join(copy)} {generate_text(random, 20)}"
        for copy in copies
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, " ".join(item))]),
    )
    expected_scores = (
        [[30 * MATCH]] * verbatim + [[22 * MATCH + 7 * MISMATCH]] * edited + [[]] * 10
    )
    assert_same_rows(
        leaks_df.select("doc_id", "leaks.score"), list(enumerate(expected_scores))
    )


def test_edited_passage_matches_all_items_that_share_it(spark, random):
    # The items and the edits are synthetic.
    passage = words(random, 30)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (item_id, " ".join([*passage, f"question{item_id}"]))
            for item_id in range(100)
        ],
    )
    reworded = " ".join(word if i % 4 else "other" for i, word in enumerate(passage))
    [row] = find_leaks(
        make_documents_df(spark, [(1, reworded)]), benchmark_df
    ).collect()
    assert sorted(leak.item_id for leak in row.leaks) == list(range(100))


def test_shared_instruction_alone_is_not_a_leak(spark, random):
    instruction = " ".join(words(random, 14))
    questions = [" ".join(words(random, count)) for count in [4, 10, *[40] * 18]]
    benchmark_df = make_benchmark_df(
        spark, enumerate(f"{instruction} {question}" for question in questions)
    )
    copies = [
        instruction,
        questions[0],
        f"{instruction} {questions[0]}",
        questions[1],
        f"{instruction} {questions[2]}",
    ]
    docs_df = make_documents_df(
        spark,
        enumerate(
            f"{generate_text(random, 30)} {copy} {generate_text(random, 30)}"
            for copy in copies
        ),
    )
    leaks_df = find_leaks(docs_df, benchmark_df, LeakSettings(block_bytes=4000))
    expected = [
        (0, [], []),
        (1, [], []),
        (2, [0], [1.0]),
        (3, [1], [1.0]),
        (4, [2], [1.0]),
    ]
    assert_same_rows(
        leaks_df.select("doc_id", "leaks.item_id", "leaks.similarity"), expected
    )


def test_phrase_shared_by_many_items_is_excluded_from_seeds(spark, random):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (item_id, f"Which of the following {generate_text(random, 15)}")
            for item_id in range(2000)
        ],
    )
    [index] = build_item_indexes(benchmark_df, LeakSettings())
    _, hashes = ngram_hashes(
        CharBuffer(["which of the following"]).words().hashes, np.array([0, 4]), 3
    )
    assert (
        index.hits(hashes)[2].sum() == 0
        and 2000 * 14 <= len(index.seed_hashes) <= 2000 * 15
    )


def test_reports_full_span_of_long_item_across_windows_in_bounded_memory(spark, random):
    item = words(random, 300)
    [index] = build_item_indexes(
        make_benchmark_df(spark, [(1, " ".join(item))]), LeakSettings()
    )
    filler = (generate_text(random, 20_000) + " ") * 100
    copies = [
        " ".join(tokens)
        for tokens in (item, item[:64], [*item[:100], *words(random, 20), *item[100:]])
    ]
    texts = [f"{filler[: WINDOW - 900]} {copy} {filler[:5000]}" for copy in copies]
    leaks = [
        leak
        for [leak] in find_in_texts(
            [text.encode() for text in texts], index, LeakSettings()
        )
    ]
    assert [text[start:end] for text, (*_, start, end) in zip(texts, leaks)] == copies
    assert [leak[0] for leak in leaks] == pytest.approx([1, 64 / 300, 580 / 600])
    assert measure_peak_memory(
        find_in_texts, [filler.encode()], index, LeakSettings()
    ) < 6 * len(filler)


def test_recall_against_brute_force_alignment(spark, random):
    def to_text_rows(token_lists: list[list[int]]) -> list[tuple[int, str]]:
        return list(enumerate(" ".join(map(str, tokens)) for tokens in token_lists))

    def sample_zipf_tokens(count: int) -> list[int]:
        return random.choices(range(300), [1 / rank for rank in range(1, 301)], k=count)

    items = [sample_zipf_tokens(random.randint(14, 60)) for _ in range(40)]
    texts = []
    for item in items * 8:
        edit_rate = random.uniform(0, 0.5)
        copy = [
            token
            for word in item
            for token in (
                sample_zipf_tokens(random.randrange(3))
                if random.random() < edit_rate
                else [word]
            )
        ]
        texts.append((sample_zipf_tokens(20) + copy + sample_zipf_tokens(120))[:120])
    expected = set()
    for item_id, item in enumerate(items):
        scores = compute_local_alignments(
            np.tile(item, (len(texts), 1)), np.array(texts)
        )[0]
        min_score = LeakSettings().needed_scores(len(item))
        expected |= {
            (doc_id, item_id, score)
            for doc_id, score in enumerate(scores)
            if score >= min_score
        }

    docs_df = make_documents_df(spark, to_text_rows(texts))
    benchmark_df = make_benchmark_df(spark, to_text_rows(items))
    leaks_df = find_leaks(docs_df, benchmark_df).selectExpr("doc_id", "inline(leaks)")
    actual = set(map(tuple, leaks_df.select("doc_id", "item_id", "score").collect()))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 200


def test_report_flags_sample_documents_containing_benchmark_items(spark, medium):
    def normalize_text(text: str | None) -> str:
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [
        normalize_text(text)
        for (text,) in read_stored_rows(medium, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize_text(text))
        for doc_id, text in read_stored_rows(medium, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert_same_rows(
        benchmark_leaks(spark, medium).select("doc_id", "contaminated"), expected
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark, random):
    item = generate_text(random, 20)
    null_id_item = generate_text(random, 20)
    cjk_item = "天地玄黄宇宙洪荒日月盈昃"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (7, item),
            (3, item),
            (None, null_id_item),
            (4, None),
            (5, "two words"),
            (6, cjk_item),
        ],
    )
    rows = [
        (1, item),
        (1, item),
        (1, "two words more"),
        (None, null_id_item),
        (None, None),
        (2, ""),
        (4, "Two words!"),
    ]
    rows.append((3, f"序{cjk_item}跋"))
    leaks_df = find_leaks(make_documents_df(spark, rows), benchmark_df)
    expected = [
        (1, [3]),
        (1, [3]),
        (1, []),
        (None, [None]),
        (None, []),
        (2, []),
        (3, [6]),
        (4, [5]),
    ]
    assert_same_rows(leaks_df.select("doc_id", "leaks.item_id"), expected)
    assert_other_columns_preserved(leaks_df, "leaks")


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a b c d")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c d")])
        ).count()
        == 0
    )
