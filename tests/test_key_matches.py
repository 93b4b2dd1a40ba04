"""Test the edit-distance join against a brute-force baseline, and the suggested matches for orphan keys."""

from __future__ import annotations

from random import Random

import pytest

from termwatch.operators import fuzzy
from termwatch.plans.deliveries import orphan_key_matches
from tests.support import (
    assert_same_rows,
    make_event,
    make_df,
    school,
    make_assessment,
    make_student,
    write_delivery,
)


def edit_distance(left: str, right: str) -> int:
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(rng: Random, key: str, alphabet: str) -> str:
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(key))
        key = (
            key[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + key[position + rng.randint(0, 1) :]
        )
    return key


def keys(spark, values):
    return make_df(spark, "domain int, key string", [(1, value) for value in values])


def brute_force_matches(query_keys, known_keys, max_distance):
    return [
        (1, left, right, distance)
        for left in query_keys
        for right in known_keys
        if (distance := edit_distance(left, right)) <= max_distance
    ]


@pytest.mark.parametrize(("most", "max_block"), [(1, 64), (2, 64), (2, 1), (3, 64)])
def test_fuzzy_join_matches_brute_force_for_varied_lengths_and_unicode(
    spark, most, max_block
):
    rng, alphabet = Random(most), "aA é学𝒜"
    known_keys = {
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 3, 5, 11, 12, 13, 30])))
        for _ in range(120)
    }
    query_keys = {add_typos(rng, key, alphabet) for key in sorted(known_keys) * 2} | {
        ""
    }
    matches_df = fuzzy.find_close_pairs(
        keys(spark, [*query_keys, None]),
        keys(spark, [*known_keys, None]),
        most,
        max_block,
    )
    assert_same_rows(matches_df, brute_force_matches(query_keys, known_keys, most))


def test_oversized_blocks_are_split_to_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = Random(1)
    original_compare = fuzzy._compare
    comparison_counts = []

    def compare_spy(query_df, candidate_df, max_distance):
        comparison_counts.append(query_df.join(candidate_df, "block").count())
        return original_compare(query_df, candidate_df, max_distance)

    def pad_key(key):
        return f"{'x' * 210}{key}{'y' * 290}"

    known_keys = ["".join(rng.choices("0123456789abcdef", k=12)) for _ in range(600)]
    query_keys = [f"{key[:4]}{key[5:]}!" for key in known_keys]
    monkeypatch.setattr(fuzzy, "_compare", compare_spy)
    matches_df = fuzzy.find_close_pairs(
        keys(spark, map(pad_key, query_keys)),
        keys(spark, map(pad_key, known_keys)),
        2,
        max_block=8,
    )
    assert_same_rows(
        matches_df,
        [
            (1, pad_key(left), pad_key(right), 2)
            for left, right in zip(query_keys, known_keys)
        ],
    )
    assert len(comparison_counts) > 1 and sum(comparison_counts) < 0.1 * len(
        query_keys
    ) * len(known_keys)


def test_orphan_key_matches_returns_candidates_with_supporting_row_counts(
    spark, tmp_path
):
    students = [
        make_student("L100", "North"),
        make_student("L101", "South"),
        make_student("L102", None),
        make_student("L222", "North"),
    ]
    events = [
        make_event("L10", 1, school_id=school_id)
        for school_id in ("North", "North", "South", "Nort")
    ]
    events += [
        make_event("L100", 1, school_id="Nouth"),
        make_event("L102", 1, school_id="Nouth"),
    ]
    events.append(make_event("Nort", 1, school_id="North"))
    assessments = [
        make_assessment("L10", 50.0, school_id=None),
        make_assessment("l222 ", 50.0, school_id="North"),
    ]
    delivery = write_delivery(
        tmp_path, map(school, ["North", "South"]), students, events, assessments
    )
    expected = [
        ("event_student", "L10", "L100", 1, 3, 4, 2),
        ("event_student", "L10", "L101", 1, 3, 4, 1),
        ("event_student", "L10", "L102", 1, 3, 4, 0),
        ("event_student", "Nort", None, None, 0, 1, 0),
        ("event_school", "Nort", "North", 1, 1, 1, 0),
        ("event_school", "Nouth", "North", 1, 2, 2, 1),
        ("event_school", "Nouth", "South", 1, 2, 2, 0),
        *(
            ("assessment_student", "L10", candidate, 1, 3, 1, 0)
            for candidate in ("L100", "L101", "L102")
        ),
        ("assessment_student", "l222 ", "L222", 2, 1, 1, 1),
    ]
    assert_same_rows(orphan_key_matches(spark, delivery), expected)
