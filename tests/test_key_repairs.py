"""Test orphan key repairs on a delivery with synthetic typos."""

from __future__ import annotations

import pytest

from termwatch.analytics.key_repairs import select_unambiguous_matches
from termwatch.errors import OrphanKeyError
from termwatch.jobs.repairs import orphan_key_repairs
from termwatch.sources import tables
from tests.support import (
    assert_same_rows,
    make_event,
    make_df,
    school,
    make_assessment,
    make_student,
    write_delivery,
)

REPAIRS_SCHEMA = "relation string, missing_key string, candidate_key string"


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    events = [
        make_event("alder", 1),
        make_event("aldre", 2),
        make_event("aldre", 3, school_id="5l"),
        make_event("stranger", 4),
    ]
    students = [make_student("alder"), make_student("birch")]
    assessments = [
        make_assessment("aldre", 70.0),
        *[make_assessment("brich", 50.0)] * 2,
    ]
    return write_delivery(
        tmp_path_factory.mktemp("mistyped"),
        [school("S1")],
        students,
        events,
        assessments,
    )


def test_unambiguous_match_requires_majority_support_and_no_competing_candidate(spark):
    candidates = [
        ("sole", "a", 3),
        ("sole", "b", 0),
        ("half", "a", 2),
        ("rivals", "a", 3),
        ("rivals", "b", 1),
    ]
    rows = [("event_student", *row, 4) for row in [*candidates, ("alone", None, 0)]]
    matches_df = make_df(
        spark, f"{REPAIRS_SCHEMA}, supporting_rows long, orphan_rows long", rows
    )
    assert_same_rows(
        select_unambiguous_matches(matches_df), [("event_student", "sole", "a")]
    )


def test_approved_repairs_apply_per_relation_and_preserve_all_rows(
    spark, delivery, tmp_path
):
    repairs = [("event_student", "aldre", "alder"), ("event_school", "5l", "S1")]
    repairs += [("assessment_student", "brich", "birch")] * 2
    report_df = orphan_key_repairs(
        spark, delivery, tmp_path, approved=make_df(spark, REPAIRS_SCHEMA, repairs)
    )
    unrepaired = [
        ("event_student", "stranger", None, 1),
        ("assessment_student", "aldre", None, 1),
    ]
    assert_same_rows(
        report_df,
        [(*repair, row_count) for repair, row_count in zip(repairs, (2, 1, 2))]
        + unrepaired,
    )
    events_df = spark.read.parquet(str(tmp_path / tables.EVENTS_REPAIRED))
    assert_same_rows(
        events_df.select(
            "day_number",
            "student_id",
            "school_id",
            "replaced_student_id",
            "replaced_school_id",
        ),
        [
            (1, "alder", "S1", None, None),
            (2, "alder", "S1", "aldre", None),
            (3, "alder", "S1", "aldre", "5l"),
            (4, "stranger", "S1", None, None),
        ],
    )


def test_invalid_repairs_are_reported_and_nothing_is_written(spark, delivery, tmp_path):
    key_pairs = [
        ("aldre", "alder"),
        ("aldre", "birch"),
        ("birch", "alder"),
        ("stranger", "S1"),
        (None, "alder"),
    ]
    approved_df = make_df(
        spark,
        REPAIRS_SCHEMA,
        [
            ("event_school", "5l", "S1"),
            *(("event_student", *pair) for pair in key_pairs),
        ],
    )
    error_pattern = "None is no missing.*'aldre' has several.*'birch' is no missing.*'stranger' has an unknown replacement$"
    with pytest.raises(OrphanKeyError, match=f"are: event_student {error_pattern}"):
        orphan_key_repairs(spark, delivery, tmp_path, approved=approved_df)
    assert not list(tmp_path.iterdir())
