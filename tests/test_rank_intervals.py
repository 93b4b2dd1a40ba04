"""Test confidence intervals for school indexes and ranks against a large reference bootstrap."""

from __future__ import annotations

import math

import numpy as np
import pytest

from termwatch import DEFAULTS
from termwatch.operators.bootstrap import poisson_draws
from termwatch.plain_sql import build_sql
from termwatch.plans.schools import school_rank_intervals, school_ranking
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    index_by,
    run_sql,
    school,
    spark_conf,
    make_student,
    write_delivery,
)

NUM_DRAWS = 20_000


def get_learner_points_by_school(delivery) -> dict[str, list[float]]:
    def load_table(name):
        return run_sql(delivery, build_sql(name)).df()

    students_pdf = load_table("clean_students").merge(
        load_table("student_term_engagement").drop(columns="school_id")
    )
    students_pdf = students_pdf.merge(
        load_table("delivered_results"), how="left"
    ).merge(load_table("clean_schools"), on="school_id")
    points = (
        35 * students_pdf.active_days / 90
        + 15 * (students_pdf.last_active_day.fillna(0) >= 76)
        + students_pdf.avg_score.fillna(0) / 5
        + 20 * ~students_pdf.dropped_out.astype("boolean").fillna(False)
        + students_pdf.implementation_quality / 10
    )
    return points.groupby(students_pdf.school_id).agg(list).to_dict()


def assert_within_true_percentiles(intervals, delivery):
    rng = np.random.default_rng(0)
    points = get_learner_points_by_school(delivery)
    bootstrap_indexes = np.array(
        [
            rng.choice(points[school_id], (NUM_DRAWS, len(points[school_id]))).mean(
                axis=1
            )
            for school_id in intervals
        ]
    )
    for row, school_indexes in zip(intervals.values(), bootstrap_indexes):
        ranks = 1 + (bootstrap_indexes.round(9) > school_indexes.round(9)).sum(axis=0)
        index_bounds = [
            (row.index_low, school_indexes, 2, 0.01),
            (row.index_high, school_indexes, 90, 0.01),
        ]
        for estimate, samples, percentile, tolerance in [
            *index_bounds,
            (row.rank_best, ranks, 2, 1),
            (row.rank_worst, ranks, 90, 1),
        ]:
            assert (
                np.percentile(samples, percentile) - tolerance
                <= estimate
                <= np.percentile(samples, percentile + 8) + tolerance
            )
        assert row.bottom_quartile_chance == pytest.approx(
            (ranks > 0.75 * len(intervals)).mean(), abs=0.06
        )
        assert 1 <= row.rank_best <= row.rank_worst <= len(intervals)


def test_intervals_approximate_reference_bootstrap(spark, medium):
    intervals = index_by("school_id", school_rank_intervals(spark, medium))
    assert_within_true_percentiles(intervals, medium)
    ranking_df = school_ranking(spark, medium).select(
        "school_id", "student_count", "engagement_index", "school_rank"
    )
    assert_same_rows(ranking_df.dropna(), [row[:4] for row in intervals.values()])


def test_intervals_on_edge_case_data_are_independent_of_partitioning(spark, awkward):
    intervals = index_by("school_id", school_rank_intervals(spark, awkward))
    assert_within_true_percentiles(intervals, awkward)
    with spark_conf(spark, FORCE_SHUFFLE_CONF):
        assert index_by("school_id", school_rank_intervals(spark, awkward)) == intervals


def test_single_student_schools_have_zero_width_intervals_and_equal_schools_tie(
    spark, tmp_path
):
    quality_by_school = {"A": 90.0, "B": 90.0, "C": 10.0, "no index": None}
    schools = [
        school(school_id, implementation_quality=quality)
        for school_id, quality in quality_by_school.items()
    ]
    delivery = write_delivery(
        tmp_path,
        schools,
        [make_student(school_id, school_id) for school_id in quality_by_school],
    )
    intervals_df = school_rank_intervals(
        spark, delivery, DEFAULTS.updated({"ranking": {"min_students": 1}})
    )
    top_ranked = [(school_id, 1, 29.0, 1, 29.0, 29.0, 1, 1, 0.0) for school_id in "AB"]
    assert_same_rows(
        intervals_df, [*top_ranked, ("C", 1, 21.0, 3, 21.0, 21.0, 3, 3, 1.0)]
    )


def test_empty_input_returns_no_rows(spark, empty):
    assert school_rank_intervals(spark, empty).collect() == []


def test_draws_follow_the_poisson_distribution(spark):
    counts = dict(spark.range(10**6).groupBy(poisson_draws("id")).count().collect())
    for k in range(6):
        assert counts[k] / 10**6 == pytest.approx(
            math.exp(-1) / math.factorial(k), abs=0.002
        )
