"""Tests for change point detection in school trends, checked against a brute-force search of all segmentations."""

from __future__ import annotations

import math
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from termwatch import DEFAULTS
from termwatch.operators.breaks import with_periods
from termwatch.plain_sql import build_sql
from termwatch.plans.schools import school_trend_breaks
from tests.support import (
    assert_same_rows,
    day,
    make_event,
    make_df,
    run_sql,
    make_student,
    write_delivery,
)


def enumerate_segmentations(start: int, end: int, min_length: int):
    yield start, end
    for split in range(start + min_length, end - min_length + 1):
        yield from (
            (start, *rest) for rest in enumerate_segmentations(split, end, min_length)
        )


def find_optimal_segmentation(
    values: np.ndarray, min_length: int, penalty: float
) -> tuple[int, ...]:
    end_indices = range(len(values) + 1)
    segment_sse = {
        (start, end): values[start:end].var() * (end - start)
        for end in end_indices
        for start in range(end)
    }
    break_penalty = penalty * math.log(len(values)) * values.var()
    costs = {
        bounds: sum(map(segment_sse.get, pairwise(bounds)))
        + break_penalty * (len(bounds) - 2)
        for bounds in enumerate_segmentations(0, len(values), min_length)
    }
    min_cost = min(costs.values())
    return min(
        (bounds for bounds, cost in costs.items() if cost <= min_cost + 1e-10),
        key=lambda b: (len(b), b),
    )


@pytest.mark.parametrize(("min_length", "penalty"), [(1, 0.0), (2, 0.3), (3, 1.0)])
def test_periods_match_brute_force_with_many_ties(spark, min_length, penalty):
    rng, expected = Random(min_length), []
    for series_id in range(150):
        # At the smallest scale, many segmentations have costs within the tie tolerance.
        scale = rng.choice([1.0, 0.1, 1.23e-5])
        values = scale * np.array(rng.choices([0, 1, 1, 3], k=rng.randint(1, 11)))
        for period_no, (start, end) in enumerate(
            pairwise(find_optimal_segmentation(values, min_length, penalty)), start=1
        ):
            expected += [
                (series_id, position, values[position], period_no)
                for position in range(start, end)
            ]
    points_df = make_df(
        spark, "name int, place int, value double", rng.sample(expected, len(expected))
    )
    assert_same_rows(
        with_periods(points_df, "name", "place", "value", min_length, penalty), expected
    )


def test_sample_data_matches_brute_force_over_short_term(spark, medium):
    school_ids = run_sql(medium, build_sql("clean_students")).df().school_id.dropna()
    rates_by_school = {school_id: np.zeros(40) for school_id in school_ids}
    expected = []
    for school_id, event_date, _, _, rate, _ in run_sql(
        medium, build_sql("school_trend")
    ).fetchall():
        if day(1) <= event_date <= day(40):
            rates_by_school[school_id][(event_date - day(1)).days] = rate
    for school_id, rates in rates_by_school.items():
        residuals = rates - [rates[offset % 7 :: 7].mean() for offset in range(40)]
        prev_level = None
        for period_no, (start, end) in enumerate(
            pairwise(find_optimal_segmentation(residuals, 7, 3)), start=1
        ):
            level = residuals[start:end].mean()
            shift = None if prev_level is None else level - prev_level
            prev_level = level
            expected.append(
                (
                    school_id,
                    period_no,
                    day(start + 1),
                    day(end),
                    rates[start:end].mean(),
                    shift,
                )
            )
    assert len(expected) > len(rates_by_school)
    assert_same_rows(
        school_trend_breaks(spark, medium, DEFAULTS.updated({"term": {"days": 40}})),
        expected,
    )


def test_detects_activity_drop_and_ignores_weekly_seasonality(spark, tmp_path):
    students = [
        make_student(name, name) for name in ("slump", "weekdays", "silent")
    ] + [make_student("no school", None)]
    events = [
        make_event("slump", day_number)
        for day_number in range(-5, 99)
        if not 29 <= day_number <= 56
    ]
    events += [
        make_event("weekdays", day_number)
        for day_number in range(1, 91)
        if day(day_number).weekday() < 5
    ]
    periods_df = school_trend_breaks(
        spark, write_delivery(tmp_path, [], students, events)
    )
    expected = [
        ("slump", 1, day(1), day(28), 1.0, None),
        ("slump", 2, day(29), day(56), 0.0, -1.0),
        ("slump", 3, day(57), day(90), 1.0, 1.0),
        ("weekdays", 1, day(1), day(90), 64 / 90, None),
        ("silent", 1, day(1), day(90), 0.0, None),
    ]
    assert_same_rows(
        periods_df.selectExpr(*periods_df.columns[:-1], "round(shift, 2)"), expected
    )
