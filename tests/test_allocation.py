"""Test support place allocation against a sequential greedy reference implementation."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import desc

from termwatch import DEFAULTS
from termwatch.analytics.support import compute_school_capacities
from termwatch.jobs.exports import support_allocation
from termwatch.operators.allocation import allocate
from termwatch.plans.program import Program
from termwatch.sources import tables
from termwatch.sources.store import TableStore
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    make_df,
    school,
    make_assessment,
    spark_conf,
    make_student,
    write_delivery,
)

CAPACITIES = {
    "hot": 150,
    "small": 3,
    "closed": 0,
    "unknown": None,
    None: 20,
    "roomy": 10_000,
}


def reference_greedy_allocation(candidates, budget):
    allocated_counts = Counter()
    for priority, candidate in enumerate(
        sorted(candidates, key=lambda candidate: (-candidate[1], candidate[0])), start=1
    ):
        *_, group, capacity = candidate
        if allocated_counts.total() >= budget:
            yield *candidate, priority, "over_budget", None
        elif allocated_counts[group] >= (capacity or 0):
            yield *candidate, priority, "group_full", None
        else:
            allocated_counts[group] += 1
            yield *candidate, priority, "allocated", allocated_counts.total()


@pytest.mark.parametrize("budget", [0, 260, 10_000])
def test_allocation_matches_greedy_reference_with_many_ties(spark, budget):
    rng = Random(3)
    groups = rng.choices(list(CAPACITIES), [5, 2, 1, 1, 1, 2], k=1500)
    candidates = [
        (i, rng.choice([0.72, 0.72, rng.random()]), group, CAPACITIES[group])
        for i, group in enumerate(groups)
    ]
    with spark_conf(spark, FORCE_SHUFFLE_CONF):
        candidates_df = make_df(
            spark, "id int, urgency double, team string, room int", candidates
        )
        assert_same_rows(
            allocate(candidates_df, [desc("urgency"), "id"], "team", "room", budget),
            reference_greedy_allocation(candidates, budget),
        )


def test_teacher_count_uses_decimal_arithmetic_and_is_at_least_one(spark, tmp_path):
    teachers_by_ratio = {
        0.07: 7,
        0.07000000000000002: 8,
        0.0: 1,
        -3.0: 1,
        None: 1,
        float("nan"): 1,
        40.0: 100,
    }
    school_rows = [
        school(str(ratio), teacher_student_ratio=ratio) for ratio in teachers_by_ratio
    ]
    roster = [
        make_student(f"{ratio} {i}", str(ratio), dropped_out=i % 2 == 0)
        for ratio in teachers_by_ratio
        for i in range(100)
    ]
    program = Program(spark, write_delivery(tmp_path, school_rows, roster))
    capacities_df = compute_school_capacities(program.schools, program.students)
    assert_same_rows(
        capacities_df,
        [(str(ratio), 3 * count) for ratio, count in teachers_by_ratio.items()],
    )


def test_job_writes_allocation_decisions_and_summary(spark, tmp_path):
    # A learner with no sessions and no passed assessment has a risk of 0.72, or 0.82 with poor internet.
    high_risk = [
        make_student("nowhere", "unknown", internet_quality="Poor"),
        make_student("z", "A", internet_quality="Poor"),
    ]
    tied = [
        make_student("B", "A"),
        make_student("a", "A"),
        make_student("é", "C"),
        make_student("ﬁ", "C"),
        make_student("𝒜", "A"),
    ]
    ineligible = [
        make_student("passed", "A"),
        make_student("left", "A", dropped_out=True),
        make_student("unsure", "A", dropped_out=None),
    ]
    delivery = write_delivery(
        tmp_path / "in",
        map(school, "AC"),
        high_risk + tied + ineligible,
        [],
        [make_assessment("passed", 90.0)],
    )
    settings = DEFAULTS.updated(
        {"support": {"budget_share": 0.49, "places_per_teacher": 2}}
    )
    decisions = (
        support_allocation(spark, delivery, tmp_path / "out", settings)
        .orderBy("priority")
        .collect()
    )
    assert [(row.student_id, row.status, row.place_no) for row in decisions] == [
        ("nowhere", "school_full", None),
        ("z", "allocated", 1),
        ("B", "allocated", 2),
        ("a", "school_full", None),
        ("é", "allocated", 3),
        ("ﬁ", "over_budget", None),
        ("𝒜", "over_budget", None),
    ]
    summary_df = TableStore(spark, tmp_path / "out").read(tables.ALLOCATION_SUMMARY)
    expected = [
        ("unknown", 9, 0, 1, 1, 0, 0.82),
        ("A", 9, 2, 2, 1, 1, 0.72),
        ("C", 9, 1, 1, 0, 1, 0.72),
    ]
    assert_same_rows(summary_df, expected)
