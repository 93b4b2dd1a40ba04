"""Test school histories against hand-calculated results, and the as-of join against a nested-loop join."""

from __future__ import annotations

from random import Random

import pytest

from termwatch.jobs.history import school_mobility, sessions_by_school_at_the_time
from termwatch.operators.temporal import as_of_join, build_validity_intervals
from termwatch.sources import tables
from termwatch.sources.store import TableStore
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    day,
    make_event,
    get_physical_plan,
    make_df,
    school,
    make_assessment,
    spark_conf,
    make_student,
    write_delivery,
)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    # Day 3 is a one-off visit, day 6 has two conflicting schools, and the unknown school on day 8 is ignored.
    observations = [
        (-9, "B"),
        (1, "A"),
        (2, "A"),
        (3, "B"),
        (4, "A"),
        (5, "A"),
        (6, "A"),
        (6, "B"),
        (7, "?"),
        (8, "B"),
    ]
    observations += [(8, "?"), (20, "B"), (95, "A"), (96, "A")]
    events = [
        make_event("mover", day_number, school_id=school_id)
        for day_number, school_id in observations
    ]
    events += [
        make_event("seen once", 1, school_id="A"),
        make_event("off the roster", 1, school_id="A"),
    ]
    assessments = [
        make_assessment("mover", 70.0, assessment_date=date)
        for date in (day(7), day(8), day(8), day(94), None)
    ]
    students = [
        make_student("mover", "B"),
        make_student("seen once", None),
        make_student("never seen", "B"),
    ]
    return write_delivery(
        tmp_path_factory.mktemp("moves"),
        map(school, "AB"),
        students,
        events,
        assessments,
    )


def test_builds_school_intervals_and_attributes_facts_to_them(
    spark, delivery, tmp_path, empty
):
    expected = [
        ("mover", 1, "A", "B", None, day(7), 9, 4, 1),
        ("mover", 2, "B", "B", day(8), day(94), 3, 1, 3),
        ("mover", 3, "A", "B", day(95), None, 2, 0, 0),
        ("seen once", 1, None, None, None, None, 1, 1, 0),
        ("never seen", 1, "B", "B", None, None, 0, 0, 0),
    ]
    assert_same_rows(
        sessions_by_school_at_the_time(spark, delivery, tmp_path), expected
    )
    store = TableStore(spark, tmp_path)
    assert_same_rows(store.read(tables.SCHOOL_HISTORY), [row[:6] for row in expected])
    assessments_df = store.read(tables.RESULTS_BY_SCHOOL).select(
        "assessment_date", "school_id", "school_at_the_time"
    )
    assert_same_rows(
        assessments_df,
        [
            (day(7), "S1", "A"),
            (day(8), "S1", "B"),
            (day(8), "S1", "B"),
            (day(94), "S1", "B"),
        ],
    )
    assert store.read(tables.SESSIONS_BY_SCHOOL).count() == 15

    sessions_by_school_at_the_time(spark, empty, tmp_path)
    assert (
        store.read(tables.SCHOOL_HISTORY).isEmpty()
        and store.read(tables.SESSIONS_BY_SCHOOL).isEmpty()
    )


def test_school_mobility(spark, delivery):
    assert_same_rows(
        school_mobility(spark, delivery),
        [("A", 0, 0, 1, 1, 1, 1), ("B", 2, 1, 1, 1, 1, 1)],
    )


def test_validity_intervals_treat_null_as_a_value(spark):
    observations_df = make_df(
        spark,
        "id int, on date, value string",
        [(1, day(0), None), (1, day(1), None), (1, day(2), "a")],
    )
    assert_same_rows(
        build_validity_intervals(observations_df, "id", "on", "value"),
        [(1, 1, None, None, day(1)), (1, 2, "a", day(2), None)],
    )


def test_as_of_join_matches_nested_loop_join(spark):
    rng, versions = Random(5), []
    for key, count in {"hot": 700, "two": 2, "five": 5, "one": 1, None: 3}.items():
        starts = sorted(rng.sample(range(3000), count))
        ends = [
            rng.choice([next_start - 1, rng.randrange(start, next_start)])
            for start, next_start in zip(starts, starts[1:])
        ]
        start_dates = [rng.choice([None, day(starts[0])]), *map(day, starts[1:])]
        end_dates = [*map(day, ends), rng.choice([None, day(2999)])]
        versions += [
            (key, valid_from, valid_to, f"{key} {valid_from}")
            for valid_from, valid_to in zip(start_dates, end_dates)
        ]
    facts = [("hot", day(day_number)) for day_number in range(-2, 3002)] + [
        ("hot", None),
        ("one", None),
    ] * 2
    keys = ["two", "five", "one", "none", None]
    facts += [(rng.choice(keys), day(rng.randrange(-9, 3100))) for _ in range(900)]
    expected = [
        (key, date, label)
        for key, date in facts
        for version_key, valid_from, valid_to, label in versions
        if key
        and key == version_key
        and date
        and (valid_from or date) <= date <= (valid_to or date)
    ]
    history_df = make_df(
        spark, "key string, valid_from date, valid_to date, label string", versions
    )
    with spark_conf(spark, FORCE_SHUFFLE_CONF):
        joined_df = as_of_join(
            make_df(spark, "key string, on date", facts), history_df, "key", "on"
        )
        assert_same_rows(joined_df, expected)
    assert (
        len(get_physical_plan(joined_df)) < 20_000
    ), "each step of the search should stand in the plan once"
