from __future__ import annotations

import math
import re
from string import ascii_lowercase

import numpy as np
import pytest

from termwatch.llm import quality, queries
from termwatch.llm.positive_unlabelled import risk_and_gradient
from termwatch.llm.text_features import text_features, text_signals
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    measure_peak_memory,
    generate_text,
    read_stored_rows,
    make_df,
    words,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def corpus(random) -> list[tuple]:
    """Return (doc_id, text) rows: prose for IDs 0-699 and three kinds of synthetic low-quality text for IDs 700-999."""
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " $$ "),
        lambda text: f"{words(random, 1)[0]} " * 80,
    )
    texts = [generate_text(random, random.randint(30, 200)) for _ in range(1000)]
    return [
        (doc_id, text if doc_id < 700 else corruptions[doc_id % 3](text))
        for doc_id, text in enumerate(texts)
    ]


def make_trusted_ids_df(spark, ids):
    return make_df(spark, "doc_id long", zip(ids))


def test_signals_match_hand_computed_values():
    signals = text_signals(["Go go, GO\n42 # é".encode(), b""])
    assert {name: values[0] for name, values in signals.items()} == pytest.approx(
        {
            "words": 5,
            "mean_word_length": 9 / 5,
            "words_per_line": 5 / 2,
            "capitals_among_letters": 3 / 7,
            "digits_among_characters": 2 / 11,
            "symbols_per_word": 1 / 5,
            "punctuation_per_word": 1 / 5,
            "words_like_the_one_before": 2 / 5,
            "repeated_word_pairs": 1 / 5,
            "repeated_word_fives": 0,
        }
    )
    assert not any(values[1] for values in signals.values())


def test_features_are_batch_independent_and_use_bounded_memory(random):
    texts = [
        generate_text(random, 50).encode(),
        b"",
        (generate_text(random, 20_000) + " ").encode() * 50,
        b"x",
    ]
    assert np.array_equal(
        text_features(texts), np.vstack([text_features([text]) for text in texts])
    )
    assert measure_peak_memory(text_features, texts) < 6 * len(texts[2])


@pytest.mark.parametrize("prior", [0.3, 0.99], ids=["unbiased", "clamped"])
def test_risk_and_gradient_match_per_document_reference(prior):
    rng = np.random.default_rng(1)
    positives = rng.normal(1, 1, (9, 3))
    unlabelled = rng.normal(0, 1, (14, 3))
    weights = np.ones(3)

    def reference_risks(weights: np.ndarray) -> tuple[float, float]:
        def mean_loss(rows: np.ndarray, label: int) -> float:
            return sum(
                1 / (1 + math.exp(label * sum(row * weights))) for row in rows
            ) / len(rows)

        negative_risk = mean_loss(unlabelled, -1) - prior * mean_loss(positives, -1)
        return prior * mean_loss(positives, 1) + max(0, negative_risk), negative_risk

    (expected, negative_risk), (risk, gradient) = reference_risks(
        weights
    ), risk_and_gradient(weights, positives, unlabelled, prior)
    assert risk == pytest.approx(expected) and (negative_risk < 0) == (prior > 0.5)
    assert gradient == pytest.approx(
        [
            (reference_risks(weights + step)[0] - risk) / 1e-7
            for step in 1e-7 * np.eye(3)
        ],
        abs=1e-5,
    )


def test_rejects_good_documents_after_randomizing_letters(spark, medium, random):
    texts = dict(read_stored_rows(medium, "documents", "doc_id", "text"))
    good_ids = [
        doc_id
        for doc_id, label in read_stored_rows(medium, "labels", "doc_id", "quality")
        if label
    ]
    noisy_texts = {
        -1
        - doc_id: re.sub(
            "[a-z]", lambda _: random.choice(ascii_lowercase), texts[doc_id]
        )
        for doc_id in good_ids[:100]
    }
    scores = dict(
        quality.score_quality(
            make_documents_df(spark, (texts | noisy_texts).items()),
            make_trusted_ids_df(spark, good_ids[60:]),
        ).collect()
    )
    assert np.mean([scores[doc_id] < 0.3 for doc_id in noisy_texts]) >= 0.95
    assert np.mean([scores[doc_id] >= 0.3 for doc_id in good_ids[:60]]) >= 0.95


def test_estimates_class_prior_from_positive_labels_only(spark, corpus):
    features_df = quality.extract_features(
        make_documents_df(spark, corpus + [corpus[-1]] * 500)
    )
    assert quality.fit_quality_model(
        features_df, make_trusted_ids_df(spark, range(0, 700, 4))
    ).prior == pytest.approx(0.7, abs=0.04)


def test_drops_low_quality_and_keeps_unlabelled_prose_without_shuffle(spark, corpus):
    filtered_df = quality.drop_low_quality(
        make_documents_df(spark, corpus),
        make_trusted_ids_df(spark, range(0, 700, 4)),
        threshold=0.3,
    )
    ids = [row.doc_id for row in filtered_df.collect()]
    assert max(ids) < 700 and len(ids) >= 693
    assert_other_columns_preserved(filtered_df)
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_trusted_ids_define_positive_class(spark, corpus):
    uppercase_ids = range(702, 1000, 3)
    scores_df = quality.score_quality(
        make_documents_df(spark, corpus), make_trusted_ids_df(spark, uppercase_ids[::2])
    )
    assert (
        len(
            {row.doc_id for row in scores_df.filter("score >= 0.3").collect()}
            ^ set(uppercase_ids)
        )
        <= 3
    )


def test_edge_case_rows_are_scored_by_text_only(spark, corpus, random):
    edge_case_rows = [
        (None, corpus[0][1]),
        corpus[0],
        (2000, None),
        (2001, ""),
        (2002, generate_text(random, 100_000)),
    ]
    trusted_ids_df = make_trusted_ids_df(spark, [None, 5000, *range(200)] * 2)
    rows = quality.score_quality(
        make_documents_df(spark, corpus + edge_case_rows), trusted_ids_df
    ).collect()
    scores = dict(rows)
    assert len(rows) == 1005 and all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[0] and scores[2000] == scores[2001]


def test_score_defaults_to_half_without_training_data(spark):
    assert_same_rows(
        quality.score_quality(
            make_documents_df(spark, [(1, "text")]), make_trusted_ids_df(spark, [])
        ),
        [(1, 0.5)],
    )
    assert (
        quality.score_quality(
            make_documents_df(spark, []), make_trusted_ids_df(spark, [1])
        ).collect()
        == []
    )


def test_accuracy_on_held_out_labels(spark, medium):
    assert (
        queries.trusted_documents(spark, medium).filter(queries.is_held_out()).isEmpty()
    )
    labelled_df = queries.quality_scores(spark, medium).join(
        queries.read_table(spark, medium, "labels"), "doc_id"
    )
    held_out = labelled_df.filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.95
        )
