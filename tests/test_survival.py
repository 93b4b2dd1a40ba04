"""Test dropout survival curves against hand-calculated risk sets and a published clinical trial."""

from __future__ import annotations

import math

import pytest

from termwatch.operators import survival
from termwatch.plans.journeys import dropout_survival, dropout_survival_summary
from tests.support import index_by, day, make_df, make_student, write_delivery

# Weeks in remission in the textbook trial of Freireich et al. (1963). Negative values mark censored times.
TREATED = [
    6,
    6,
    6,
    -6,
    7,
    -9,
    10,
    -10,
    -11,
    13,
    16,
    -17,
    -19,
    -20,
    22,
    23,
    -25,
    -32,
    -32,
    -34,
    -35,
]
UNTREATED = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]


def make_learner(
    name: str,
    internet_quality: str | None,
    enrolled: int,
    left: int | None = None,
    **overrides,
) -> dict:
    outcome = {
        "dropped_out": left is not None,
        "dropout_date": None if left is None else day(left),
    }
    return (
        make_student(
            name,
            internet_quality=internet_quality,
            enrollment_date=day(enrolled),
            **outcome,
        )
        | overrides
    )


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    students = [
        make_learner("early", "Poor", -200, left=3),
        make_learner("tied", "Poor", 1, left=3),
        make_learner("stays", "Poor", 1, dropout_date=day(2)),
        make_learner("late", "Poor", 4, left=6),
        make_learner("leaves after the term", "Good", 1, left=91),
        make_learner("leaves on the last day", "Good", 3, left=90),
        make_learner("here for a day", None, 6, left=6),
        make_learner("after a gap", None, 89),
        make_learner("gone before the term", "Good", -20, left=0),
        make_learner("gone before enrolling", "Good", 10, left=9),
        make_learner("enrolls after the term", "Good", 91),
        make_learner("undated", "Good", 1, dropped_out=True),
        make_learner("unknown status", "Good", 1, dropped_out=None),
        make_learner("unknown start", "Good", 1, enrollment_date=None),
    ]
    return write_delivery(tmp_path_factory.mktemp("spans"), students=students)


@pytest.fixture(scope="module")
def curves(spark, delivery):
    return index_by(
        ("attribute", "attribute_value", "term_day"), dropout_survival(spark, delivery)
    )


def test_risk_sets_with_ties_late_entry_and_censoring(curves):
    poor_rows = [
        curves["internet_quality", "Poor", term_day] for term_day in (2, 3, 4, 6, 7, 90)
    ]
    assert [(row.at_risk, row.dropouts) for row in poor_rows] == [
        (3, 0),
        (3, 2),
        (2, 0),
        (2, 1),
        (1, 0),
        (1, 0),
    ]
    assert [row.survival for row in poor_rows] == pytest.approx(
        [1, 1 / 3, 1 / 3, 1 / 6, 1 / 6, 1 / 6]
    )
    assert (poor_rows[0].std_error, poor_rows[-1].std_error) == (
        0,
        pytest.approx(math.sqrt(2 / 3 + 1 / 2) / 6),
    )
    good_rows = [
        curves["internet_quality", "Good", term_day] for term_day in (2, 3, 90)
    ]
    assert [(row.at_risk, row.dropouts) for row in good_rows] == [
        (1, 0),
        (2, 0),
        (2, 1),
    ]


def test_curve_skips_days_with_empty_risk_set_and_stays_at_zero(curves):
    null_group_rows = [
        row for key, row in curves.items() if key[:2] == ("internet_quality", None)
    ]
    assert {
        row.term_day: (row.survival, row.std_error) for row in null_group_rows
    } == dict.fromkeys([6, 89, 90], (0.0, None))


def test_log_rank_statistic_matches_hand_calculation(curves):
    # The "Poor" group is 3 of 5 at risk on day 3 (2 dropouts), 2 of 5 on day 6 (2) and 1 of 4 on day 90 (1).
    expected_dropouts = 6 / 5 + 4 / 5 + 1 / 4
    variance = 0.36 + 0.36 + 3 / 16
    assert curves["internet_quality", "Poor", 1].logrank_chi2 == round(
        (3 - expected_dropouts) ** 2 / variance, 9
    )
    assert curves["grade", "9", 1].logrank_chi2 is None


def test_survival_summary(spark, delivery):
    summary = index_by(
        "attribute_value",
        dropout_survival_summary(spark, delivery).filter(
            "attribute = 'internet_quality'"
        ),
    )
    poor_row = summary["Poor"]
    assert (
        poor_row.learner_days,
        poor_row.dropouts,
        poor_row.alert_day,
        poor_row.differs,
    ) == (99, 3, 3, False)
    assert poor_row.dropout_ratio == pytest.approx(3 / 2.25)
    assert 0 < poor_row.survival_low < poor_row.survival < poor_row.survival_high < 1
    assert (summary[None].survival_low, summary[None].survival_high) == (None, None)


def test_estimates_match_published_trial_results(spark):
    arms = {"treated": TREATED, "untreated": UNTREATED}
    patients = [
        ("trial", arm, 1, abs(weeks), weeks > 0)
        for arm, times in arms.items()
        for weeks in times
    ]
    subjects_df = make_df(
        spark,
        "study string, arm string, entry_day int, exit_day int, failed boolean",
        patients,
    )
    log_rank_df = survival.with_log_rank(
        survival.build_risk_sets(subjects_df, ["study", "arm"]), "study", "arm"
    )
    ci_lower, ci_upper = survival.survival_confidence_interval(0.95)
    estimates = index_by(
        ("arm", "day"),
        survival.with_kaplan_meier(log_rank_df, ["arm"]).withColumns(
            {"low": ci_lower, "high": ci_upper}
        ),
    )
    row = estimates["treated", 23]
    assert (row.survival, row.std_error) == pytest.approx((0.448, 0.135), abs=5e-4)
    assert (row.low, row.high) == pytest.approx((0.188, 0.680), abs=5e-4)
    assert (row.expected, row.chi2) == pytest.approx((19.25, 16.79), abs=5e-3)
