"""Test half-up rounding in reports against exact fractions, using data with many rounding ties."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from statistics import mean

import pytest

from termwatch import DEFAULTS
from termwatch.plans import learners, outreach, schools
from tests.support import (
    index_by,
    make_event,
    school,
    make_assessment,
    make_student,
    write_delivery,
)

SCHOOL_COUNT, SCHOOL_SIZE = 400, 2


def to_exact_fraction(value: float) -> Fraction:
    """Convert a double's shortest decimal representation to an exact fraction."""
    return Fraction(repr(value))


def assert_rounded(
    actual: list[float], exact_values: list[Fraction], decimal_places: int
) -> None:
    scaled = [value * 10**decimal_places for value in exact_values]
    assert (
        sum(value.denominator == 2 for value in scaled) >= 5
    ), "the data should hold exact halves"
    half_up = [
        int(abs(value) + Fraction(1, 2)) * (-1 if value < 0 else 1) for value in scaled
    ]
    assert actual == [value / 10**decimal_places for value in half_up]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(11)
    school_rows = [
        school(
            str(i),
            digital_readiness_score=rng.randrange(41) * 2.5,
            implementation_quality=rng.randrange(80) * 1.25,
        )
        for i in range(SCHOOL_COUNT)
    ]
    roster = [
        make_student(str(i), str(i // SCHOOL_SIZE), grade=9 + i % 2)
        for i in range(SCHOOL_COUNT * SCHOOL_SIZE)
    ]
    events = [
        make_event(
            student["student_id"],
            rng.randint(1, 2),
            minutes_spent=rng.randrange(-300, 1200) / 10,
            accuracy_rate=rng.randrange(1000) / 1000,
        )
        for student in roster
        for _ in range(rng.randint(1, 3))
    ]
    assessments = [
        make_assessment(student["student_id"], rng.randrange(-10, 1000) / 10)
        for student in roster
        for _ in range(2)
    ]
    return school_rows, roster, events, assessments


@pytest.fixture(scope="module")
def delivery(tables, tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("halves"), *tables)


@pytest.fixture(scope="module")
def mean_scores(tables):
    assessments_by_student = group_rows(tables[3], "student_id")
    return {
        student_id: mean(to_exact_fraction(row["score"]) for row in rows)
        for student_id, rows in assessments_by_student.items()
    }


def test_queue_scores_round_half_up(spark, delivery, mean_scores):
    queue = index_by("student_id", outreach.at_risk_queue(spark, delivery))
    assert_rounded(
        [queue[student_id].avg_score for student_id in mean_scores],
        list(mean_scores.values()),
        1,
    )


def test_school_minutes_and_accuracy_round_half_up(spark, delivery, tables):
    students_by_school = group_rows(tables[1], "school_id")
    events_by_student = group_rows(tables[2], "student_id")
    report = schools.school_engagement(spark, delivery).collect()

    def compute_school_means(metric_fn):
        return [
            mean(
                metric_fn(events_by_student[student["student_id"]])
                for student in students_by_school[row.school_id]
            )
            for row in report
        ]

    def compute_mean_daily_accuracy(rows):
        return mean(
            mean(to_exact_fraction(row["accuracy_rate"]) for row in daily_rows)
            for daily_rows in group_rows(rows, "event_date").values()
        )

    minutes = compute_school_means(
        lambda rows: sum(to_exact_fraction(row["minutes_spent"]) for row in rows)
    )
    assert_rounded([row.minutes_per_student for row in report], minutes, 1)
    assert_rounded(
        [row.avg_accuracy for row in report],
        compute_school_means(compute_mean_daily_accuracy),
        3,
    )


def test_ranking_points_round_half_up(spark, delivery, tables, mean_scores):
    schools_by_id = group_rows(tables[0], "school_id")
    students_by_school = group_rows(tables[1], "school_id")
    report = schools.school_ranking(
        spark, delivery, DEFAULTS.updated({"ranking": {"min_students": 1}})
    ).collect()
    scores = [
        mean(
            mean_scores[student["student_id"]]
            for student in students_by_school[row.school_id]
        )
        for row in report
    ]
    quality = [
        to_exact_fraction(schools_by_id[row.school_id][0]["implementation_quality"])
        for row in report
    ]
    assert_rounded([row.avg_assessment_score for row in report], scores, 1)
    assert_rounded(
        [row.assessment_points for row in report], [score / 5 for score in scores], 2
    )
    assert_rounded(
        [row.implementation_points for row in report],
        [value / 10 for value in quality],
        2,
    )


def test_propensity_rounds_half_up(spark, delivery, tables):
    schools_by_id = group_rows(tables[0], "school_id")
    report = learners.baseline_propensity(spark, delivery).collect()

    def compute_expected_propensity(row):
        (school_row,) = schools_by_id[row.school_id]
        school_effect = 18 * to_exact_fraction(
            school_row["digital_readiness_score"]
        ) + 22 * to_exact_fraction(school_row["implementation_quality"])
        centered_grade = int(row.student_id) % 2 - Fraction(1, 2)
        # The intercept and the terms for a tablet, good internet and the middle socioeconomic band sum to 0.74.
        return min(
            to_exact_fraction(0.74)
            + school_effect / 10_000
            - to_exact_fraction(0.015) * centered_grade,
            to_exact_fraction(0.98),
        )

    assert_rounded(
        [row.propensity for row in report],
        list(map(compute_expected_propensity, report)),
        3,
    )


@pytest.mark.parametrize(
    ("score", "rounded"),
    [(59.949999999999, 59.9), (59.94999999999999, 59.9), (59.95, 60.0)],
)
def test_values_just_below_midpoint_round_down(spark, tmp_path, score, rounded):
    events = [
        make_event(
            "A",
            1,
            minutes_spent=score,
            accuracy_rate=float(to_exact_fraction(score) / 100),
        )
    ]
    delivery = write_delivery(
        tmp_path,
        [school("S1")],
        [make_student("A")],
        events,
        [make_assessment("A", score)],
    )
    assert outreach.at_risk_queue(spark, delivery).first().avg_score == rounded
    report = schools.school_engagement(spark, delivery).first()
    assert (report.minutes_per_student, report.avg_accuracy) == (
        rounded,
        float(to_exact_fraction(rounded) / 100),
    )
    ranking_df = schools.school_ranking(
        spark, delivery, DEFAULTS.updated({"ranking": {"min_students": 1}})
    )
    assert ranking_df.first().avg_assessment_score == rounded


def test_score_and_propensity_rounding_uses_full_double_precision(spark, tmp_path):
    # S1 is exactly on a rounding tie: 0.74 + 0.18 * 2.5 / 100 + 0.22 * 50 / 100 = 0.8545.
    school_rows = [
        school("S1", digital_readiness_score=2.5),
        school("S2", digital_readiness_score=2.4999999999999996),
    ]
    roster = [make_student("A", "S1"), make_student("B", "S2")]
    assessments = [make_assessment("B", 59.949999999999996)]
    delivery = write_delivery(tmp_path, school_rows, roster, assessments=assessments)
    propensities = index_by("student_id", learners.baseline_propensity(spark, delivery))
    assert (propensities["A"].propensity, propensities["B"].propensity) == (
        0.855,
        0.854,
    )
    assert (
        index_by("student_id", outreach.at_risk_queue(spark, delivery))["B"].avg_score
        == 59.9
    )


def test_school_mean_and_points_rounding_uses_full_double_precision(spark, tmp_path):
    # Every learner's mean is a non-terminating decimal, but the school means are exactly 59.95 and 60.025, or just below.
    boundary_scores = {
        "half": 59.9,
        "under half": 59.89999999999999,
        "points": 60.35,
        "under points": 60.349999999999994,
    }
    roster = [
        make_student(f"{school_id} {i}", school_id)
        for school_id in boundary_scores
        for i in range(20)
    ]
    assessments = [
        make_assessment(f"{school_id} {i}", score)
        for school_id, boundary_score in boundary_scores.items()
        for i in range(20)
        for score in (
            60.0,
            60.0,
            59.8 if i % 2 else round(boundary_score, 2) if i else boundary_score,
        )
    ]
    delivery = write_delivery(
        tmp_path, map(school, boundary_scores), roster, assessments=assessments
    )
    ranking = index_by("school_id", schools.school_ranking(spark, delivery))
    assert [
        ranking[school_id].avg_assessment_score for school_id in ("half", "under half")
    ] == [60.0, 59.9]
    assert [
        ranking[school_id].assessment_points for school_id in ("points", "under points")
    ] == [12.01, 12.0]
    assert [
        ranking[school_id].engagement_index for school_id in ("points", "under points")
    ] == [37.01, 37.0]


@pytest.mark.parametrize("value", [-2.5e7, 1e300, float("inf")])
def test_values_that_overflow_decimal_are_still_reported(spark, tmp_path, value):
    events = [make_event("A", 1, minutes_spent=value, accuracy_rate=value)]
    delivery = write_delivery(
        tmp_path,
        [school("S1")],
        [make_student("A")],
        events,
        [make_assessment("A", value)],
    )
    report = schools.school_engagement(spark, delivery).first()
    ranking = schools.school_ranking(
        spark, delivery, DEFAULTS.updated({"ranking": {"min_students": 1}})
    ).first()
    assert (
        report.minutes_per_student,
        report.avg_accuracy,
        ranking.avg_assessment_score,
    ) == (value, value, value)
    assert ranking.engagement_index == pytest.approx(value / 5 + 25)
