"""All names, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm import pii, queries
from termwatch.llm.characters import CharBuffer
from termwatch.llm.crf import LinearChainCRF
from termwatch.llm.pii_examples import generate_training_examples
from termwatch.llm.pii_patterns import find_pattern_spans
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    generate_text,
    make_df,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
PATTERN_FRAGMENTS = [
    *"@._-+ ()é0a٣",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "0001",
    "4111111111111111",
    "+1 555",
]
SEQUENCE_LENGTHS = np.array([2, 4, 1, 3])


@pytest.fixture(scope="module")
def tagger(spark) -> pii.Tagger:
    return pii.train_tagger(generate_training_examples(spark))


@pytest.fixture
def toy() -> tuple[LinearChainCRF, np.ndarray]:
    """Return a random three-label CRF and token features for sequences with lengths `SEQUENCE_LENGTHS`."""
    rng = np.random.default_rng(5)
    return LinearChainCRF(
        rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3))
    ), rng.integers(0, 4, (10, 2))


def score_all_paths(
    model: LinearChainCRF, features: np.ndarray
) -> list[dict[tuple, float]]:
    def score_path(tokens: np.ndarray, path: tuple) -> float:
        emission_score = sum(
            model.emissions[[0, 1], token, label].sum()
            for token, label in zip(tokens, path)
        )
        return emission_score + model.transitions[(0, *path[:-1]), path].sum()

    sequences = np.split(features, np.cumsum(SEQUENCE_LENGTHS)[:-1])
    return [
        {
            path: score_path(tokens, path)
            for path in product(range(3), repeat=len(tokens))
        }
        for tokens in sequences
    ]


def test_viterbi_finds_highest_scoring_path(toy):
    expected = [
        label
        for scores in score_all_paths(*toy)
        for label in max(scores, key=scores.get)
    ]
    assert toy[0].decode(toy[1], SEQUENCE_LENGTHS).tolist() == expected


@pytest.mark.parametrize("stickiness", [0, 3, 30])
def test_chunked_decoding_matches_unchunked_for_any_self_transition_weight(
    monkeypatch, stickiness
):
    rng = np.random.default_rng(5)
    lengths = np.array([900, 3, 17, 64, 1001])
    model = LinearChainCRF(
        rng.normal(size=(2, 400, 3)), rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    )
    features = rng.integers(0, 400, (lengths.sum(), 2))
    monkeypatch.setattr("termwatch.llm.crf.STRETCH", lengths.max())
    unchunked_labels = model.decode(features, lengths)
    monkeypatch.setattr("termwatch.llm.crf.STRETCH", 8)
    assert np.array_equal(model.decode(features, lengths), unchunked_labels)


def test_gradients_match_finite_differences(toy):
    (model, features), labels = toy, np.arange(10) % 3

    def compute_loss() -> float:
        pairs = zip(
            score_all_paths(model, features),
            np.split(labels, np.cumsum(SEQUENCE_LENGTHS)[:-1]),
        )
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(path)]
            for scores, path in pairs
        )

    for weights, gradient in zip(
        (model.emissions, model.transitions),
        model.gradients(features, labels, SEQUENCE_LENGTHS),
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def is_luhn_valid(match: str) -> bool:
        doubled = "".join(
            str(int(digit) * (1 + i % 2))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PATTERN_FRAGMENTS)))
def test_linear_time_search_matches_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_pattern_search_scales_to_very_long_words_and_numbers():
    assert find_pattern_spans("a" * 1_000_000 + " @ " + "1" * 300_000 + ".1.1.1") == []


def test_accuracy_on_held_out_lines(spark, tagger):
    held_out = generate_training_examples(spark, rows=500, seed=1).collect()
    tagged = tagger.tag(CharBuffer([row.text.encode() for row in held_out]))
    predicted = {(i, *span) for i, spans in enumerate(tagged) for span in spans}
    expected = {(i, *span) for i, row in enumerate(held_out) for span in row.spans}
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_accuracy_on_lines_written_independently_of_training_data(tagger):
    annotated_lines = [
        "For refunds please contact «Maria Gonzalez» before noon.",
        "login: admin, password: «hunter2!»",
        "Dear «Tomas Berg», thank you for your letter.",
        "Kind regards, «Priya Nair»",
        "My name is «Odile Marchand» and I teach chemistry.",
        "The lecture by Prof. «Ken Adeyemi» was cancelled.",
        "Ask Miss «Clara Voss» in the office.",
        "Deliveries go to «221 Birch Avenue» on Mondays.",
        "She lives at «14 Maple Drive» with two cats.",
        "You can phone «555-0142» after six.",
        "Our desk is on «(202) 555-0175», ask for billing.",
        "He was born on «3 July 1984» in a small town.",
        "SSN: «078-05-1120» was on the form.",
        'export API_KEY="«4be1a09c77d2e6f3a1b8»"',
        "The wifi password is «sunflower88» for guests.",
        "Write to «jo [at] example [dot] org» for a copy.",
        *(
            "We miss New York in the spring.",
            "It comes with 2 Hard Drive bays.",
            "Contact us for a quote.",
        ),
        *(
            "The password is too short.",
            "Wall Street closed higher on 12 March 2020.",
            "The key point is simple.",
        ),
        *(
            "Chapter 3 Getting Started",
            "Version 10.4.2 fixes 128 bugs.",
            "Dear reader, the road goes on.",
        ),
    ]
    texts = [re.sub("[«»]", "", line) for line in annotated_lines]
    tagged = zip(texts, tagger.tag(CharBuffer(texts)))
    predicted = {
        (text, text[start:end]) for text, spans in tagged for _, start, end in spans
    }
    expected = {
        (text, entity)
        for text, line in zip(texts, annotated_lines)
        for entity in re.findall("«(.*?)»", line)
    }
    assert predicted == expected


def test_window_size_does_not_change_detected_spans(spark, tagger):
    lines = [
        row.text
        for row in generate_training_examples(spark, rows=600, seed=3).collect()
    ]
    texts = ["\n".join(lines), "", " ".join(lines)]
    assert pii.detect_spans(texts, tagger, window_size=5000) == pii.detect_spans(
        texts, tagger
    )


def test_chunked_tagging_of_long_line_matches_unchunked(spark, tagger, monkeypatch):
    line = CharBuffer(
        [
            " ".join(
                row.text
                for row in generate_training_examples(spark, rows=400, seed=2).collect()
            ).encode()
        ]
    )
    chunked_spans = tagger.tag(line)
    monkeypatch.setattr("termwatch.llm.crf.STRETCH", 10**9)
    assert chunked_spans == tagger.tag(line) and len(chunked_spans[0]) > 200


def test_redact_masks_pattern_and_tagger_spans(spark, tagger):
    redaction_cases = {
        "😀 Ask Dr. Ada Quill at ada@example.org or (555) 010-4477.": "😀 Ask Dr. [NAME] at [EMAIL] or [TELEPHONE].",
        "I was born on 12 March 1990 and live at 48 Alder Road.": "I was born on [BIRTHDATE] and live at [ADDRESS].",
        "password=9f3b1c77aa02d4e6 from 10.0.0.1\n4111 1111 1111 1111": "password=[SECRET] from [IP]\n[CARD]",
        "Ring +1 (555) 010-4477 or 10.0.0.1@example.org": "Ring [PHONE] or [EMAIL]",
    }
    clean_texts = [
        "In 2019 the City Council paid $12.50 for version 3.11.2.",
        "Order 4111111111111112 left on 2024-05-06.",
    ]
    redacted_df = pii.redact(
        make_documents_df(spark, enumerate([*redaction_cases, *clean_texts, None])),
        tagger,
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        *redaction_cases.values(),
        *clean_texts,
        None,
    ]


def test_handles_duplicate_null_blank_and_long_rows(spark, tagger, random):
    long_text = generate_text(random, 30_000) + " a@b.cd"
    rows = [
        (1, "a@b.cd"),
        (1, "a@b.cd"),
        (None, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
    ]
    result_df = pii.find_personal_data(make_documents_df(spark, rows), tagger)
    expected = [(1, [6]), (1, [6]), (None, []), (2, []), (3, []), (4, [len(long_text)])]
    assert_same_rows(
        result_df.selectExpr("doc_id", "filter(spans, span -> NOT span.learned).end"),
        expected,
    )
    assert_other_columns_preserved(result_df, "spans")
    assert pii.find_personal_data(make_documents_df(spark, []), tagger).collect() == []


def test_learns_custom_entity_types_from_custom_training_data(spark):
    rows = [
        (f"seen {number}/{number} today", [("badge", 5, 12), (None, 0, 1), None])
        for number in range(100, 400)
    ]
    tagger = pii.train_tagger(
        make_df(spark, LABELLED_SCHEMA, [*rows, (None, None), ("plain words", [])]),
        max_rows=200,
    )
    assert tagger.tag(CharBuffer([b"found 987/654 here", b""])) == [
        [("badge", 6, 13)],
        [],
    ]
    assert pii.train_tagger(make_df(spark, LABELLED_SCHEMA, [])).tag(
        CharBuffer([b"987/654"])
    ) == [[]]


def test_sample_documents_without_digits_or_emails_have_no_spans(spark, medium):
    docs_df = queries.read_table(spark, medium, "documents")
    rows = queries.personal_data(spark, medium).join(docs_df, "doc_id").collect()
    assert not any(row.spans for row in rows if not re.search("[0-9@]", row.text))
    assert all(
        row.spans.count("secret") == row.text.lower().count('token = "') for row in rows
    )
    for row in rows:
        assert row.spans.startswith(
            ",".join(":".join(map(str, span)) for span in reference_spans(row.text))
        )
