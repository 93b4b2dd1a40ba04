"""Test the business rules on small deliveries with hand-calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from termwatch import DEFAULTS
from termwatch.errors import OrphanKeyError, QualityError
from termwatch.jobs import refresh
from termwatch.plans import deliveries, journeys, learners, outreach, overview, schools
from tests.support import (
    assert_same_rows,
    index_by,
    day,
    make_event,
    school,
    make_assessment,
    make_student,
    write_delivery,
)

NAN = float("nan")


@pytest.fixture(scope="module")
def four_learners(tmp_path_factory):
    """Write a delivery where A performs well, B is disengaging, C has no activity and D has dropped out."""
    active_days = {"A": [1, 61, 77, 77], "B": [1, 2, 76], "D": [7, 30, 31]}
    scores = {"A": [80.0, 90.0], "B": [40.0, 59.9], "D": [60.0]}
    return write_delivery(
        tmp_path_factory.mktemp("four_learners"),
        [school("S1"), school("S2")],
        [
            make_student("A"),
            make_student(
                "B",
                socioeconomic_band="Low",
                device_access="Shared phone",
                internet_quality="Poor",
            ),
            make_student(
                "C",
                "S2",
                grade=11,
                socioeconomic_band="High",
                internet_quality="Moderate",
            ),
            make_student(
                "D",
                "S2",
                grade=11,
                socioeconomic_band="Low",
                dropped_out=True,
                dropout_date=day(32),
            ),
        ],
        [
            make_event(student_id, day_number)
            for student_id, day_numbers in active_days.items()
            for day_number in day_numbers
        ],
        [
            make_assessment(student_id, score)
            for student_id, student_scores in scores.items()
            for score in student_scores
        ],
    )


def test_features_and_segments(spark, four_learners):
    assert_same_rows(
        refresh.student_segments(spark, four_learners),
        [
            ("A", "S1", 3 / 90, 2, 85.0, 0.360444444, "High Performers", 4),
            ("B", "S1", 3 / 90, -1, 49.95, 0.802888889, "Needs Re-engagement", 1),
            # C's missing score is imputed with the median of the other three.
            ("C", "S2", 0.0, 0, 60.0, 0.72, "Needs Re-engagement", 1),
            ("D", "S2", 3 / 90, -2, 60.0, 0.652888889, "Needs Re-engagement", 1),
        ],
    )


def test_queue_lists_enrolled_students_most_urgent_first(spark, four_learners):
    columns = [
        "student_id",
        "inactive_days",
        "avg_score",
        "risk_score_100",
        "risk_band",
        "recommended_action",
    ]
    assert list(
        map(
            tuple,
            outreach.at_risk_queue(spark, four_learners).select(columns).collect(),
        )
    ) == [
        ("B", 14, 50.0, 100, "Critical", "Call or message guardian within 48 hours"),
        ("C", 90, 0.0, 45, "High", "Call or message guardian within 48 hours"),
        ("A", 13, 85.0, 0, "Low", "Monitor"),
    ]


def test_day_76_is_recent_in_ranking_but_not_in_engagement_report(spark, four_learners):
    settings = DEFAULTS.updated({"ranking": {"min_students": 1}})
    ranking_row = index_by(
        "school_id", schools.school_ranking(spark, four_learners, settings)
    )["S1"]
    assert (
        index_by("school_id", schools.school_engagement(spark, four_learners))[
            "S1"
        ].recent_active_rate
        == 0.5
    )
    assert ranking_row.recent_active_rate == 1.0
    # 35 * 3/90 + 15 + 20 * 0.67475 + 20 + 5, where the assessment points (13.495) are an exact rounding tie.
    assert (
        ranking_row.assessment_points,
        ranking_row.engagement_index,
        ranking_row.school_rank,
    ) == (13.5, 54.66, 1)


def test_three_component_engagement_index(spark, four_learners):
    rankings = refresh.school_engagement_rankings(spark, four_learners).collect()
    assert [
        (row.school_id, row.high_risk_students, row.engagement_index)
        for row in rankings
    ] == [
        ("S1", 1, approx(45 * 3 / 90 + 30 * 0.67475 + 25)),
        ("S2", 2, approx(45 * 1.5 / 90 + 30 * 0.6 + 12.5)),
    ]


def test_intake_scores(spark, four_learners):
    # B: 0.52 + 0.09 + 0.11 - 0.18 - 0.18 - 0.12 + 0.015, one grade below the mean.
    assert (
        index_by("student_id", learners.baseline_propensity(spark, four_learners))[
            "B"
        ].propensity
        == 0.255
    )
    # B: the logistic function of -2.35 + 1.6 - 0.29 + 0.55 + 0.46 + 0.38.
    assert (
        index_by(
            "student_id", learners.dropout_probability_score(spark, four_learners)
        )["B"].probability
        == 0.587
    )


def test_term_settings_shift_all_activity_windows(spark, four_learners):
    settings = DEFAULTS.updated(
        {"term": {"days": 80, "window_days": 5, "lapse_days": 4}}
    )
    queue = index_by(
        "student_id", outreach.at_risk_queue(spark, four_learners, settings)
    )
    columns = [
        "early_active_days",
        "recent_active_days",
        "inactive_days",
        "inactive_14_day_flag",
    ]
    assert [[queue[student_id][name] for name in columns] for student_id in "AB"] == [
        [1, 1, 3, 0],
        [2, 1, 4, 1],
    ]


def test_activity_history_filters_by_configured_risk_bands(spark, four_learners):
    settings = DEFAULTS.updated({"queue": {"urgent_bands": ["Low"]}})
    history_df = outreach.learner_activity_history(spark, four_learners, settings)
    assert_same_rows(
        history_df.select(
            "student_id", "event_date", "sessions", "days_since_previous"
        ),
        [("A", day(1), 1, None), ("A", day(61), 1, 60), ("A", day(77), 2, 16)],
    )


def test_top_and_bottom_lists_overlap_with_few_schools(spark, four_learners):
    rows = schools.school_comparison(spark, four_learners).collect()
    assert [(row.school_id, row.side, row.place) for row in rows] == [
        ("S2", "bottom", 1),
        ("S2", "top", 2),
        ("S1", "bottom", 2),
        ("S1", "top", 1),
    ]


def test_rolling_rate_window_spans_seven_rows_not_seven_days(spark, four_learners):
    trend = index_by("event_date", overview.engagement_trend(spark, four_learners))
    assert len(trend) == 8
    assert (
        trend[day(76)].rolling_active_rate,
        trend[day(77)].rolling_active_rate,
    ) == approx((8 / 28, 7 / 28))


def test_strict_quality_gate_passes_delivery_within_thresholds(spark, four_learners):
    settings = DEFAULTS.updated(
        {"quality": {"students": 4, "schools": 2, "min_school_size": 2}}
    )
    report = (
        deliveries.quality_gate(spark, four_learners, settings, strict=True)
        .orderBy("check_no")
        .collect()
    )
    assert [row.observed for row in report] == [4, 2, 2, 2, 0, 0, 0, 0, 0.25]
    assert deliveries.referential_integrity(spark, four_learners, strict=True).isEmpty()


def test_strict_quality_gate_reports_first_failed_check(spark, four_learners):
    with pytest.raises(QualityError, match="Check 2, school_count, failed: observed 2"):
        deliveries.quality_gate(
            spark,
            four_learners,
            DEFAULTS.updated({"quality": {"students": 4}}),
            strict=True,
        )


def test_strict_referential_integrity_reports_orphan_key(spark, tmp_path):
    write_delivery(tmp_path, [school("S1")], [make_student("A")], [make_event("a", 1)])
    with pytest.raises(OrphanKeyError, match="event_student lacks 1, such as 'a'"):
        deliveries.referential_integrity(spark, tmp_path, strict=True)


def test_deduplication_keeps_first_complete_record(spark, tmp_path):
    records = [
        make_event(None, 1, event_id="resent"),
        make_event("A", 2, event_id="resent", minutes_spent=500.0, accuracy_rate=NAN),
        make_event("A", 3, event_id="resent"),
        make_event("", 4, event_id="once", minutes_spent=-5.0, accuracy_rate=1.5),
    ]
    cleaned_df = deliveries.clean_events(
        spark, write_delivery(tmp_path, events=records)
    )
    assert_same_rows(
        cleaned_df.select("event_id", "day_number", "minutes_spent", "accuracy_rate"),
        [("resent", 2, 180.0, None), ("once", 4, 0.0, 1.0)],
    )


def test_ranking_filters_small_schools_first_and_sorts_null_quality_last(
    spark, tmp_path
):
    sizes = {"tied 1": 20, "tied 2": 20, "third": 20, "unrated": 20, "too small": 19}
    quality = {"third": 10.0, "unrated": None, "too small": 100.0}
    write_delivery(
        tmp_path,
        [
            school(name, implementation_quality=quality.get(name, 50.0))
            for name in sizes
        ],
        [
            make_student(f"{name} {i}", name)
            for name, size in sizes.items()
            for i in range(size)
        ],
    )
    ranks = [
        (row.school_id, row.school_rank)
        for row in schools.school_ranking(spark, tmp_path).collect()
    ]
    assert ranks == [("tied 1", 1), ("tied 2", 1), ("third", 3), ("unrated", 4)]


def test_cohorts_require_25_students_and_windows_are_relative_to_enrollment(
    spark, tmp_path
):
    sunday, monday = day(3), day(4)
    students = [make_student(f"early {i}", enrollment_date=sunday) for i in range(24)]
    students += [make_student(f"late {i}", enrollment_date=monday) for i in range(25)]
    # Boundary cases: the day before enrollment, the last day of week 1 and the first day of week 2.
    events = [
        make_event("late 0", 3),
        make_event("late 1", 10),
        make_event("late 2", 11),
        make_event("late 3", 11),
    ]
    cohorts_df = journeys.retention_cohorts(
        spark, write_delivery(tmp_path, students=students, events=events)
    )
    assert_same_rows(
        cohorts_df, [(date(2025, 8, 4), 9, "Middle", 25, 0.04, 0.08, 0.0, 0.0, 0.2)]
    )


def test_funnel_stages_are_independent_and_null_final_rate_sorts_last(spark, tmp_path):
    students = [
        make_student("idle", grade=6),
        make_student("submits", grade=7),
        make_student("unknown", grade=7, dropped_out=None),
    ]
    students += [make_student(name, grade=8) for name in ("regular", "also regular")]
    events = [
        make_event(name, day_number)
        for name in ("regular", "also regular", "unknown")
        for day_number in range(1, 22)
    ]
    events += [
        make_event(name, 1, activity_type="assignment_submit")
        for name in ("submits", "regular")
    ]
    write_delivery(tmp_path, students=students, events=events)
    final_rates_df = journeys.dropoff_funnel(spark, tmp_path).select(
        "grade", "assignment_to_retained_rate"
    )
    assert list(map(tuple, final_rates_df.collect())) == [(7, 0.0), (8, 2.0), (6, None)]
    assert (
        index_by("stage", journeys.overall_funnel(spark, tmp_path))["Retained"].learners
        == 3
    )
