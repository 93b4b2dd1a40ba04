"""Test frequent path mining against brute-force enumeration of each student's paths."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from termwatch import DEFAULTS, labels
from termwatch.errors import SettingsError
from termwatch.plans.journeys import paths_before_dropout
from tests.support import (
    assert_same_rows,
    day,
    make_event,
    make_student,
    write_delivery,
)


def enumerate_paths(events: list[dict], last_day: int) -> set[tuple[str, ...]]:
    paths = {()}
    for day_number in range(last_day - 27, last_day + 1):
        day_activities = {
            row["activity_type"] for row in events if row["day_number"] == day_number
        } & set(labels.ACTIVITY_TYPES)
        paths |= {(*path, activity) for path in paths for activity in day_activities}
    return paths - {()}


def test_path_support_matches_brute_force_enumeration(spark, tmp_path):
    rng = Random(2)
    activity_types = [*labels.ACTIVITY_TYPES, labels.LESSON, "Lesson_View", None]
    # With 140 dropouts, the 5% minimum support is exactly 7. The lower median dropout date is day 20.
    outcomes = (
        [(True, 20)] * 70
        + [(True, 99)] * 70
        + [(False, 50)] * 40
        + [(True, None), (None, 20)] * 20
    )
    students = []
    events = []
    support_by_outcome = {True: Counter(), False: Counter()}
    for i, (dropped_out, dropout_day) in enumerate(outcomes):
        students.append(
            make_student(
                str(i),
                dropped_out=dropped_out,
                dropout_date=dropout_day and day(dropout_day),
            )
        )
        last_day = dropout_day if dropped_out and dropout_day else 20
        event_days = [
            last_day - rng.choice([-1, 0, 0, 1, 9, 26, 27, 28])
            for _ in range(rng.randrange(12))
        ]
        student_events = [
            make_event(str(i), day_number, activity_type=rng.choice(activity_types))
            for day_number in event_days
        ]
        events += student_events
        if dropped_out is not None and dropout_day:
            support_by_outcome[dropped_out].update(
                enumerate_paths(student_events, last_day)
            )
    expected = [
        (
            ">".join(path),
            len(path),
            dropouts,
            retained,
            dropouts / 140,
            retained / 40,
            dropouts / 3.5 / retained if retained else None,
        )
        for path, dropouts, retained in (
            (path, dropouts, support_by_outcome[False][path])
            for path, dropouts in support_by_outcome[True].items()
        )
        if dropouts >= 7
    ]
    assert max(row[1] for row in expected) >= 3 and any(row[2] == 7 for row in expected)
    assert_same_rows(
        paths_before_dropout(spark, write_delivery(tmp_path, [], students, events)),
        expected,
    )


def test_path_can_span_full_window_without_retained_students(spark, tmp_path):
    students = [
        make_student(str(i), dropped_out=True, dropout_date=day(10)) for i in range(5)
    ]
    events = [
        make_event(str(i), day_number) for i in range(5) for day_number in range(1, 12)
    ]
    events += [make_event(str(i), 9, activity_type=labels.QUIZ) for i in range(4)]
    delivery = write_delivery(tmp_path, [], students, events)
    settings = DEFAULTS.updated({"paths": {"window_days": 6}})
    expected = [
        (">".join([labels.LESSON] * length), length, 5, 0, 1.0, None, None)
        for length in range(1, 7)
    ]
    assert_same_rows(paths_before_dropout(spark, delivery, settings), expected)


def test_rejects_window_exceeding_bitmap_size(spark, empty):
    with pytest.raises(SettingsError, match="from 1 to 63"):
        paths_before_dropout(
            spark, empty, DEFAULTS.updated({"paths": {"window_days": 64}})
        )
