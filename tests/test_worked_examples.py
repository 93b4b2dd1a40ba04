"""Tests for report queries on two small synthetic term datasets, checked against hand-computed values.

The first dataset has four learners in two schools:

    learner  school  grade  internet  active days    scores  engagement  risk   queue  segment
    A        S1      9      Good      46..90         80      0.5         0.17   Low    High Performers
    B        S1      9      Good      1..9, 82..90   40, 70  0.2         0.352  Low    Assessment Strugglers
    C        S2      10     Poor      1..9           30      0.1         0.944  left   Needs Re-engagement
    D        S2      10     Poor      none           none    0           0.82   High   Needs Re-engagement

C drops out on day 72, and D's missing score is imputed with the median of 55. The engagement index is
15.75 + 20.25 + 25 = 61 for S1 and 2.25 + 12.75 + 12.5 = 27.5 for S2. The second dataset covers ties and nulls.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from inspect import signature

import pytest

from termwatch import DEFAULTS
from termwatch.catalog import get_all_queries
from termwatch.errors import MissingStageError
from termwatch.jobs.exports import learner_drillthrough
from termwatch.labels import (
    ASSESSMENT_STRUGGLERS,
    ASSIGNMENT,
    HIGH_PERFORMERS,
    NEEDS_REENGAGEMENT,
)
from tests.support import (
    assert_same_rows,
    day,
    make_event,
    get_physical_plan,
    school,
    make_assessment,
    make_student,
    make_upload_lines,
    write_delivery,
)

SETTINGS = DEFAULTS.updated({"ranking": {"min_students": 1}})

# Query name -> (filter condition, columns to select, expected rows).
FOUR_LEARNERS_EXPECTED = {
    "accuracy_vs_attempts": (
        "true",
        "*",
        [("A", 90, 0.5, 9), ("B", 36, 0.5, 9), ("C", 32, 0.5, 10)],
    ),
    "assessment_difficulty": (
        "true",
        "*",
        [
            (9, "Diagnostic", 2, 1, 60, 60, 0.5, 1, 30, 1),
            (10, "Diagnostic", 1, 0.5, 30, 30, 0, 0, None, 0),
        ],
    ),
    "assessment_field_audit": (
        "true",
        "*",
        [("B", "Diagnostic", day(10), day(4), 70, 100, True, True, True, False, False)],
    ),
    "assessment_summary": (
        "true",
        "*",
        [("A", 1, 80, 1, 1), ("B", 2, 55, 0.5, 0.5), ("C", 1, 30, 0, 0)],
    ),
    "assignment_dropoff_by_grade": ("true", "*", [(9, 1, 0, 0), (10, 1, 1, 1)]),
    "bottom_quartile_schools": (
        "true",
        "*",
        [("S2", "Dale", 2, 0.5, 0.05, 2, 27.5, 35.875)],
    ),
    "chart_tables_export": (
        "true",
        "row_count control_total",
        [(1, 4), (54, 72), (4, 177.0), (7, 16), (3, 158)],
    ),
    "clean_csv_export": (
        "true",
        "row_count filled_cells",
        [(3, 23), (4, 45), (72, 792), (4, 28)],
    ),
    "connectivity_gap_by_grade": (
        "true",
        "*",
        [(9, 0, 2, None, 0, None), (10, 2, 0, 0.5, None, None)],
    ),
    "dashboard_measures": ("true", "*", [(4, 3, 3, 0.2, 0.25, 2, 55, 44.25)]),
    "dataset_summary": ("true", "value", [(4,), (3,), (72,), (4,), (0.25,)]),
    "dropout_by_connectivity": (
        "true",
        "*",
        [("poor_internet", 2, 0.5), ("good_internet", 2, 0)],
    ),
    "dropout_by_momentum": ("true", "*", [("declining", 1, 1), ("improving", 1, 0)]),
    "engagement_momentum": (
        "true",
        "*",
        [("A", 0, 30, 30), ("B", 9, 9, 0), ("C", 9, 0, -9)],
    ),
    "engagement_windows": (
        "school_id = 'S2'",
        "*",
        [("C", "S2", 9, 0, 9, 0.5, 90), ("D", "S2", 0, 0, None, None, 0)],
    ),
    "event_features": (
        "student_id = 'B'",
        "*",
        [("B", 18, 18, 180, 10, 18, 0.5, 90, 9, 9, 0)],
    ),
    "event_field_audit": (
        "true",
        "*",
        [
            (1, "E1", 47, 46, 0.5, 0.5, True, False),
            (64, "E64", 1, 1, 0.5, 0.063, False, True),
        ],
    ),
    "final_month_retention": (
        "level <> 'school'",
        "level region grade students retained_students final_month_retention_rate",
        [
            ("program", None, None, 4, 2, 0.5),
            ("region", "North", None, 2, 2, 1),
            ("region", "South", None, 2, 0, 0),
            ("grade", None, 9, 2, 2, 1),
            ("grade", None, 10, 2, 0, 0),
        ],
    ),
    "funnel_by_grade": (
        "grade = 10",
        "*",
        [(10, 2, 1, 1, 1, 0, 1, 0, 0.5, 1, 1, 0, None, 0)],
    ),
    "funnel_flags": (
        "student_id = 'A'",
        "*",
        [("A", "S1", 9, 45, 45, 44, 0, 1, 1, 1, 1, 1, 0, 1, 1)],
    ),
    "funnel_time_to_stage": (
        "grade = 9",
        "stage learners median_days p90_days",
        [
            ("activated", 2, 22.5, 40.5),
            ("reached_three_active_days", 2, 24.5, 42.5),
            ("consumed_core_lessons", 2, 27, 45.4),
            ("submitted_assignment", 1, 49, 49),
        ],
    ),
    "high_risk_by_access": (
        "true",
        "*",
        [("Good", "Tablet", 2, 0, 0), ("Poor", "Tablet", 2, 2, 1)],
    ),
    "implementation_review": (
        "true",
        "*",
        [
            ("S2", "implementation_quality", "Public", 40, 2, 60, 0, True),
            ("S2", "digital_readiness_score", "Public", 70, 2, 60, 0.5, False),
            ("S2", "teacher_student_ratio", "Public", None, 1, 0.03, None, False),
            ("S2", "completion_intensity", "Public", 0.05, 2, 0.2, 0, True),
        ],
    ),
    "index_by_region": ("true", "*", [("North", 1, 61), ("South", 1, 27.5)]),
    "key_findings": (
        "true",
        "*",
        [
            (
                4,
                2,
                0.25,
                0.5,
                1,
                0,
                0.5,
                0,
                0,
                0.35,
                0.5,
                0.05,
                NEEDS_REENGAGEMENT,
                2,
                0.5,
                "Hill",
                61,
                "Dale",
                27.5,
            )
        ],
    ),
    "late_assessment_merge": (
        "student_id <> 'B'",
        "student_id assessment_date score line_id",
        [("A", day(4), 80, None), ("C", day(4), 30, None), ("C", None, 90, 11)],
    ),
    "late_event_merge": (
        "inserted_events + ignored_events > 0",
        "*",
        [(day(90), 2, 1, 0, 3, 30), (day(20), 0, 0, 1, 0, 0)],
    ),
    "outcomes_by_grade": ("true", "*", [(9, 2, 0, 0.35), (10, 2, 0.5, 0.05)]),
    "outcomes_by_school_type": ("true", "*", [("Public", 2, 4, 0.25, 0.2)]),
    "overview_kpis": ("true", "*", [(4, 0.2, 0.75, "4", "20.0%", "75.0%")]),
    "program_summary": ("true", "*", [(2, 4, 0.25, 0.5, NEEDS_REENGAGEMENT, 2, 0.5)]),
    "queue_backtest": (
        "review_day IN (62, 90)",
        "*",
        [
            (62, "Critical", 1, 1, 1, 4, 1, 10),
            (62, "High", 2, 0, 0, 0, 1, None),
            (62, "Low", 1, 0, 0, 0, 1, None),
            (90, "High", 1, 0, 0, None, None, None),
            (90, "Low", 2, 0, 0, None, None, None),
        ],
    ),
    "queue_band_transitions": (
        "review_day = 90",
        "*",
        [
            (90, "Low", "Low", 1, 2),
            (90, "Low", "Moderate", 1, 2),
            (90, "High", "High", 1, 1),
        ],
    ),
    "retention_by_school_type": ("true", "*", [("Public", 2, 1, 0.5)]),
    "risk_band_by_grade": ("true", "*", [(9, "Low", 2), (10, "High", 1)]),
    "risk_equity_review": (
        "attribute = 'internet_quality'",
        "*",
        [
            ("internet_quality", "Poor", 2, 1, 2, 1, 1),
            ("internet_quality", "Good", 2, 0, 0, None, 0),
        ],
    ),
    "risk_score_agreement": (
        "true",
        "*",
        [("Low", False, 2, 1, 0, 0.261, 0), ("High", True, 1, 1, 60, 0.82, 0)],
    ),
    "risk_score_breakdown": (
        "student_id = 'C'",
        "*",
        [("C", 0.306, 0.198, 0.18, 0.16, 0.1, 0.944, True, "activity")],
    ),
    "risk_threshold_sweep": (
        "threshold_pct IN (82, 83, 95)",
        "*",
        [
            (82, 2, 0.5, False, 0.5, 1),
            (83, 1, 0.25, False, 1, 1),
            (95, 0, 0, False, None, 0),
        ],
    ),
    "school_engagement": (
        "school_id = 'S1'",
        "*",
        [("S1", "Hill", "North", "Public", 2, 0.35, 1, 31.5, 315, 31.5, 0.5)],
    ),
    "school_extremes": (
        "true",
        "*",
        [("top_school", "Hill", 61), ("bottom_school", "Dale", 27.5)],
    ),
    "school_metrics": (
        "true",
        "school_id recent_active_rate avg_assessment_score minutes_per_student pass_rate",
        [("S1", 1, 67.5, 315, 0.75), ("S2", 0, 15, 45, 0)],
    ),
    "school_profile": (
        "true",
        "active_day_rate coaching_priority",
        [(0.35, False), (0.05, True)],
    ),
    "school_quartile_comparison": (
        "true",
        "*",
        [("top_quartile", 1, 0, 0.35), ("bottom_quartile", 1, 0.5, 0.05)],
    ),
    "school_segment_mix": (
        "true",
        "*",
        [
            ("S1", HIGH_PERFORMERS, 1, 0.5),
            ("S1", ASSESSMENT_STRUGGLERS, 1, 0.5),
            ("S2", NEEDS_REENGAGEMENT, 2, 1),
        ],
    ),
    "school_trend": (
        f"event_date = '{day(82)}'",
        "*",
        [("S1", day(82), 2, 2, 1, 4 / 7)],
    ),
    "school_upsert": (
        "true",
        "school_id implementation_quality change_type",
        [("S1", 80, "unchanged"), ("S2", 90, "updated"), ("S3", 50, "unchanged")],
    ),
    "segment_summary": (
        "true",
        "segment_order students dropout_rate avg_assessment_score avg_risk_score",
        [(1, 2, 0.5, 42.5, 0.882), (2, 1, 0, 55, 0.352), (4, 1, 0, 80, 0.17)],
    ),
    "segment_thresholds": (
        "true",
        "cutoff population members",
        [(0.09, 4, 1), (0.23, 4, 1), (35.875, 2, 1), (52.625, 2, 1)],
    ),
    "sliced_engagement_trend": (
        f"slicers IN ('', 'grade') AND event_date = '{day(82)}'",
        "grade students active_students sessions active_rate rolling_active_rate",
        [(None, 4, 2, 2, 0.5, 2 / 7), (9, 2, 2, 2, 1, 4 / 7)],
    ),
    "sliced_funnel": (
        "slicers = 'region'",
        "*",
        [
            ("region", "North", *[None] * 5, 2, 2, 2, 2, 0, 1, 1, 1, 1, 1, 0, None, 1),
            (
                "region",
                "South",
                *[None] * 5,
                2,
                1,
                1,
                1,
                0,
                1,
                0,
                0.5,
                1,
                1,
                0,
                None,
                0,
            ),
        ],
    ),
    "sliced_measures": (
        "slicers = 'region' AND region = 'North'",
        "*",
        [("region", "North", *[None] * 5, 2, 2, 2, 0.35, 0, 0, 67.5, 61)],
    ),
    "stream_school_daily_activity": (
        f"event_date = '{day(82)}'",
        "*",
        [("S1", day(82), "North", 2, 2)],
    ),
    "student_retention_windows": (
        "student_id = 'B'",
        "*",
        [("B", date(2025, 7, 28), 9, "Middle", 18, 7, 2, 9, 9)],
    ),
    "student_term_engagement": (
        "school_id = 'S2'",
        "*",
        [("C", "S2", 9, 9, 90, 9, 0.1), ("D", "S2", 0, None, 0, 0, 0)],
    ),
    "support_load": ("true", "*", [("S1", 9, 2, 0, 0), ("S2", 10, 2, 2, 1)]),
    # After merging the uploads, C passes a retake, D has a session on day 90, E joins S1, and the median score is 60.
    "term_restatement": (
        "student_id > 'B'",
        "*",
        [
            (
                "C",
                "S2",
                "S2",
                9,
                2,
                0.944,
                0.864,
                NEEDS_REENGAGEMENT,
                NEEDS_REENGAGEMENT,
                27.5,
                33,
            ),
            (
                "D",
                "S2",
                "S2",
                1,
                0,
                0.82,
                0.596222222,
                NEEDS_REENGAGEMENT,
                NEEDS_REENGAGEMENT,
                27.5,
                33,
            ),
            ("E", None, "S1", 0, 0, None, 0.72, None, NEEDS_REENGAGEMENT, None, 55),
        ],
    ),
    "upload_quarantine": (
        "true",
        "*",
        [("schools", "schools.csv", 3, 3, "cell_count", None, "")],
    ),
}

# X and Z have a constant index of 30. Y has 20 until a session on day 90 adds 15.39. W's index is null.
TIES_AND_NULLS_EXPECTED = {
    "activity_before_dropout": (
        "true",
        "*",
        [(None, 0, 1, 0, 0, 0), (None, 1, 1, 1, 3, 1), (None, 2, 1, 0, 0, 0)],
    ),
    "daily_student_activity": (
        "student_id = 'w'",
        "*",
        [
            ("w", "W", day(2), 2, 20, 2, 0.75),
            ("w", "X", day(2), 1, None, 1, 0.25),
            ("w", "W", None, 1, 10, 1, None),
        ],
    ),
    "learner_assessment_history": (
        "true",
        "sitting_no passed",
        [(1, False), (2, False), (3, True), (4, None)],
    ),
    "ranking_weight_sensitivity": (
        "left_out = 'recency'",
        "school_id scenario_index scenario_rank base_rank rank_shift",
        [
            ("X", 30 / 0.85, 1, 2, 1),
            ("Z", 30 / 0.85, 1, 2, 1),
            ("Y", (20 + 35 / 90) / 0.85, 3, 1, -2),
        ],
    ),
    "school_rank_movement": (
        "true",
        "*",
        [("X", 1, 2, -1), ("Z", 1, 2, -1), ("Y", 3, 1, 2), ("W", 4, 4, 0)],
    ),
    "segment_thresholds": (
        "threshold_name = 'low_engagement'",
        "cutoff population members",
        [(0.2 / 90, 5, 2)],
    ),
    "sliced_funnel": (
        "slicers IN ('', 'region') AND region IS NULL",
        "slicers enrolled activated retained",
        [("", 5, 3, 1), ("region", 1, 1, 1)],
    ),
    "stream_quality_monitor": (
        f"received_date = '{day(2)}'",
        "*",
        [(day(2), 5, 1, 0, 1, 1, 0)],
    ),
    "student_activity_rollup": (
        "student_id IN ('w', 'x')",
        "student_id active_days total_sessions total_minutes content_completed avg_accuracy last_active_date",
        [("w", 2, 4, 30, 4, 0.5, day(2)), ("x", 0, 0, 0, 0, None, None)],
    ),
}
EXAMPLES = {
    "four_learners": FOUR_LEARNERS_EXPECTED,
    "ties_and_nulls": TIES_AND_NULLS_EXPECTED,
}


@pytest.fixture(scope="module")
def four_learners(tmp_path_factory):
    south_school_fields = {
        "region": "South",
        "digital_readiness_score": 70.0,
        "teacher_student_ratio": None,
    }
    schools = [
        school("S1", school_name="Hill", implementation_quality=80.0),
        school(
            "S2", school_name="Dale", implementation_quality=40.0, **south_school_fields
        ),
        school("S3", school_type="Charter"),
    ]
    poor_internet_fields = {"school_id": "S2", "grade": 10, "internet_quality": "Poor"}
    dropout_student = make_student(
        "C", dropped_out=True, dropout_date=day(72), **poor_internet_fields
    )
    active_days = {
        "A": range(46, 91),
        "B": [*range(1, 10), *range(82, 91)],
        "C": range(1, 10),
    }
    event_overrides = {
        ("A", 46): {"day_number": 47},
        ("A", 50): {"activity_type": ASSIGNMENT},
        ("C", 1): {"attempted_questions": 16},
        ("C", 9): {"activity_type": ASSIGNMENT},
    }
    events = [
        make_event(
            student_id, day_number, **event_overrides.get((student_id, day_number), {})
        )
        for student_id, days in active_days.items()
        for day_number in days
    ]
    assessments = [
        make_assessment("A", 80.0),
        make_assessment("B", 40.0),
        make_assessment("B", 70.0, assessment_date=day(10)),
        make_assessment("C", 30.0),
    ]
    uploads = [
        *make_upload_lines(
            "schools", "schools.csv", ["S2,Dale,South,Public,Urban,,70,90", ""]
        ),
        *make_upload_lines(
            "students",
            "roster.csv",
            ["E,S1,9,Female,Middle,Tablet,Good,2025-08-01,0.5,0.2,false,,"],
        ),
        *make_upload_lines(
            "engagement_events",
            "late.csv",
            [f"late,D,S2,{day(90)},90,,10,,,,", f"E1,D,S2,{day(20)},,,,,,,"],
        ),
        *make_upload_lines(
            "assessments",
            "results.csv",
            [f"A,S9,Diagnostic,{day(4)},8e1,50,0", *["C,S2,Diagnostic,,90,,1"] * 2],
        ),
    ]
    students = [
        make_student("A"),
        make_student("B"),
        dropout_student,
        make_student("D", **poor_internet_fields),
    ]
    return write_delivery(
        tmp_path_factory.mktemp("four"), schools, students, events, assessments, uploads
    )


@pytest.fixture(scope="module")
def ties_and_nulls(tmp_path_factory):
    quality_by_school = {"W": None, "X": 100.0, "Y": 0.0, "Z": 100.0}
    schools = [
        school(school_id, implementation_quality=quality)
        for school_id, quality in quality_by_school.items()
    ]
    students = [make_student(school_id.lower(), school_id) for school_id in "XYZ"]
    students += [
        make_student("w", "W", grade=None, dropped_out=True, dropout_date=day(3))
    ]
    students += [make_student("unplaced", None, dropped_out=None)]
    events = [
        make_event("y", 90),
        make_event("w", 2, school_id="W"),
        make_event("w", 2, school_id="W", accuracy_rate=1.0),
        make_event(
            "w", 2, school_id="X", accuracy_rate=0.25, minutes_spent=float("nan")
        ),
        make_event("w", 2, school_id="W", accuracy_rate=None, event_date=None),
        *(make_event("unplaced", day_number) for day_number in range(1, 22)),
    ]
    assessments = [
        make_assessment("x", 0.0, passed=passed)
        for passed in (None, False, True, False)
    ]
    return write_delivery(
        tmp_path_factory.mktemp("ties"), schools, students, events, assessments
    )


@pytest.fixture(scope="module")
def worked(request, spark):
    """Yield a future for each selected example, run concurrently because one small query leaves most cores idle."""

    def check_query(term, query_name, delivery):
        query, (condition, columns, expected) = (
            get_all_queries()[query_name],
            EXAMPLES[term][query_name],
        )
        query_kwargs = (
            {"settings": SETTINGS} if "settings" in signature(query).parameters else {}
        )
        result_df = query(spark.newSession(), delivery, **query_kwargs)
        assert_same_rows(result_df.filter(condition).select(*columns.split()), expected)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "worked" in item.fixturenames
    ]
    cases = [(params["term"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        case: pool.submit(check_query, *case, request.getfixturevalue(case[0]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("term", "name"),
    [(term, name) for term, examples in EXAMPLES.items() for name in examples],
)
def test_query_matches_hand_computed_values(worked, term, name):
    worked[term, name].result()


def test_learner_drillthrough_reads_requested_learners_from_stored_timelines(
    spark, four_learners, tmp_path
):
    with pytest.raises(MissingStageError):
        learner_drillthrough(spark, None, tmp_path, learners=["B"])
    assert learner_drillthrough(spark, four_learners, tmp_path).count() == 76
    timelines_df = learner_drillthrough(
        spark, None, tmp_path, learners=["C", "B", "D", "nobody"]
    )
    assert "PushedFilters: [In(student_id" in get_physical_plan(timelines_df)
    entries = timelines_df.collect()
    assert [entry.entry_no for entry in entries] == [*range(1, 21), *range(1, 11)]
    assert entries[3] == (
        "B",
        4,
        "Low",
        "activity",
        day(4),
        1,
        10,
        1,
        0.5,
        4,
        None,
        None,
        None,
    )
    assert entries[4] == (
        "B",
        5,
        "Low",
        "assessment",
        day(4),
        *[None] * 5,
        "Diagnostic",
        40,
        False,
    )
    assert [entry.active_days_7 for entry in entries[9:13]] == [7, None, 1, 2]
    assert entries[-1].risk_band is None
