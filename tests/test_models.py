"""Test the ML jobs for holdout accuracy, agreement with reference implementations and data leakage."""

from __future__ import annotations

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from termwatch.errors import ConvergenceError, ConvergenceWarning
from termwatch.models.clusters import (
    FEATURE_COLUMNS,
    cluster_learners,
    learner_clusters,
)
from termwatch.models.dropout import dropout_coefficients_fit, dropout_early_warning
from termwatch.models.final_score import final_score_forecast
from termwatch.models.logistic import fit_grouped_logistic
from termwatch.models.predictors import with_feature_vector
from termwatch.plain_sql import build_sql
from termwatch.plans.program import Program
from termwatch.sources.store import TableStore
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    index_by,
    day,
    make_event,
    make_df,
    run_sql,
    school,
    make_assessment,
    spark_conf,
    make_student,
    write_delivery,
)

MODELS = [
    dropout_coefficients_fit,
    dropout_early_warning,
    final_score_forecast,
    learner_clusters,
]


@pytest.fixture(scope="module")
def large(data_root):
    """Return the path to a delivery with 20,000 students."""
    return data_root / "sf0.1"


def rewrite_table(delivery, table_name, transform):
    rows = pq.read_table(delivery / f"{table_name}.parquet").to_pylist()
    pq.write_table(
        make_arrow_table(table_name, filter(None, map(transform, rows))),
        delivery / f"{table_name}.parquet",
    )


@pytest.mark.parametrize("name", ["small", "medium", "awkward"])
def test_fitted_coefficients_match_maximum_likelihood_estimate(spark, request, name):
    delivery = request.getfixturevalue(name)
    design_sql = f"""
        SELECT dropped_out, 1, 1 - baseline_engagement_score, device_access IS NOT DISTINCT FROM 'Shared phone',
            internet_quality IS NOT DISTINCT FROM 'Poor', socioeconomic_band IS NOT DISTINCT FROM 'Low',
            (grade >= 10) IS TRUE, implementation_quality / 100
        FROM ({build_sql("student_features")})
        WHERE (dropped_out::INT + baseline_engagement_score + implementation_quality) IS NOT NULL
    """
    data = np.array(run_sql(delivery, design_sql).fetchall(), dtype=float)
    y = data[:, 0]
    X = data[:, 1:]
    coefficients = np.zeros(7)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-X @ coefficients))
        coefficients += np.linalg.solve(
            X.T * (probabilities * (1 - probabilities)) @ X, X.T @ (y - probabilities)
        )
    rows = dropout_coefficients_fit(spark, delivery).collect()
    assert [row.fitted for row in rows] == approx(list(coefficients), rel=1e-6)
    assert [row.hand_set for row in rows] == [-2.35, 3.2, 0.55, 0.46, 0.38, 0.22, -0.58]
    assert {row.learners for row in rows} == {len(data)}


def test_early_warning_meets_holdout_auc_and_calibration_thresholds(
    spark, large, tmp_path
):
    scores_df = dropout_early_warning(spark, large, tmp_path)
    eligible_sql = f"""
        SELECT student_id, dropped_out FROM ({build_sql("clean_students")})
        WHERE NOT dropped_out OR (dropped_out AND (dropout_date <= DATE '2025-08-30') IS NOT TRUE)
    """
    assert_same_rows(
        scores_df.select("student_id", "dropped_out"),
        run_sql(large, eligible_sql).fetchall(),
    )
    scores_pdf = scores_df.toPandas()
    holdout_pdf = scores_pdf[scores_pdf.held_out]
    ranks = holdout_pdf.probability.rank()
    num_dropouts = holdout_pdf.dropped_out.sum()
    auc = (ranks[holdout_pdf.dropped_out].mean() - (num_dropouts + 1) / 2) / (
        len(holdout_pdf) - num_dropouts
    )
    assert scores_pdf.probability.between(
        0, 1
    ).all() and scores_pdf.held_out.mean() == approx(0.2, abs=0.02)
    assert auc >= 0.68
    assert holdout_pdf.probability.mean() == approx(
        holdout_pdf.dropped_out.mean(), abs=0.03
    )
    assert TableStore(spark, tmp_path).read(
        "dropout_early_warning_quality"
    ).first().area_under_roc == approx(auc)


def test_forecast_rmse_beats_mean_baseline(spark, medium, tmp_path):
    forecasts_df = final_score_forecast(spark, medium, tmp_path)
    final_scores_sql = f"""
        SELECT student_id, avg(score) FILTER (assessment_name = 'Final')
        FROM ({build_sql("clean_students")}) LEFT JOIN ({build_sql("clean_assessments")}) USING (student_id)
        GROUP BY student_id
    """
    assert_same_rows(
        forecasts_df.select("student_id", "actual_score"),
        run_sql(medium, final_scores_sql).fetchall(),
    )
    forecasts_pdf = forecasts_df.toPandas()
    holdout_pdf = forecasts_pdf[forecasts_pdf.held_out].dropna()
    rmse = np.sqrt(
        ((holdout_pdf.actual_score - holdout_pdf.predicted_score) ** 2).mean()
    )
    baseline_rmse = np.sqrt(
        (
            (
                holdout_pdf.actual_score
                - forecasts_pdf.actual_score[~forecasts_pdf.held_out].mean()
            )
            ** 2
        ).mean()
    )
    assert forecasts_pdf.predicted_score.between(0, 100).all()
    assert len(holdout_pdf) >= 200 and rmse <= 0.8 * baseline_rmse
    reported_metrics = (
        TableStore(spark, tmp_path).read("final_score_forecast_quality").first()
    )
    assert tuple(reported_metrics) == approx((len(holdout_pdf), rmse, baseline_rmse))


@pytest.mark.parametrize(
    ("job", "last_day"), [(dropout_early_warning, 30), (final_score_forecast, 60)]
)
def test_predictions_ignore_future_rows_undated_rows_and_outcome_fields(
    spark, awkward, tmp_path, job, last_day
):
    def is_within_cutoff(row_date):
        return row_date is not None and row_date <= day(last_day)

    def mask_outcome(row):
        overrides = {"dropout_probability": 0.9, "dropout_day": 5}
        return (
            row
            | overrides
            | (
                {"dropped_out": None, "dropout_date": None}
                if job is final_score_forecast
                else {}
            )
        )

    masked_delivery = shutil.copytree(awkward, tmp_path / "blind")
    rewrite_table(masked_delivery, "students", mask_outcome)
    rewrite_table(
        masked_delivery,
        "engagement_events",
        lambda row: is_within_cutoff(row["event_date"]) and row,
    )
    rewrite_table(
        masked_delivery,
        "assessments",
        lambda row: (
            row | {"assessment_date": day(2)}
            if row["assessment_name"] in ("Final", "final")
            else is_within_cutoff(row["assessment_date"]) and row
        ),
    )
    expected = {row.student_id: row[-1] for row in job(spark, awkward).collect()}
    assert {
        row.student_id: row[-1] for row in job(spark, masked_delivery).collect()
    } == approx(expected, abs=1e-6)


@pytest.mark.parametrize("job", [dropout_early_warning, final_score_forecast])
def test_holdout_labels_do_not_leak_into_training(spark, awkward, tmp_path, job):
    original_rows = index_by("student_id", job(spark, awkward))
    holdout_ids = {
        student_id for student_id, row in original_rows.items() if row.held_out
    }

    def flip_dropout_label(row):
        overrides = {"dropped_out": not row["dropped_out"], "dropout_date": None}
        return row | overrides if row["student_id"] in holdout_ids else row

    def override_final_score(row):
        return (
            row | {"score": 1.0}
            if row["student_id"] in holdout_ids and row["assessment_name"] == "Final"
            else row
        )

    modified_delivery = shutil.copytree(awkward, tmp_path / "changed")
    rewrite_table(modified_delivery, "students", flip_dropout_label)
    rewrite_table(modified_delivery, "assessments", override_final_score)
    predictions = {
        row.student_id: row[-1] for row in job(spark, modified_delivery).collect()
    }
    assert predictions == approx(
        {student_id: row[-1] for student_id, row in original_rows.items()}, abs=1e-6
    )


@pytest.mark.parametrize("name", ["medium", "awkward"])
def test_clustering_converges_and_is_deterministic(spark, request, name):
    delivery = request.getfixturevalue(name)
    clusters_df = learner_clusters(spark, delivery)
    students_pdf = (
        run_sql(delivery, build_sql("student_features"))
        .df()
        .merge(clusters_df.toPandas(), validate="1:1")
    )
    features_pdf = students_pdf[
        [
            "engagement_rate",
            "avg_minutes_per_session",
            "avg_accuracy",
            "avg_assessment_score",
        ]
    ]
    features_pdf = features_pdf.assign(
        inactive=students_pdf.inactive_days_since_last_activity.clip(0, 90)
    )
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    centroids = scaled_pdf.groupby(students_pdf.cluster_no).mean()
    distances = np.linalg.norm(
        scaled_pdf.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.engagement_rate.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == students_pdf.cluster_no).mean() >= 0.99
    assert students_pdf.distance.to_numpy() == approx(
        distances[range(len(scaled_pdf)), students_pdf.cluster_no - 1]
    )
    if name == "medium":
        assert (students_pdf.distance**2).sum() <= 0.55 * (
            scaled_pdf**2
        ).to_numpy().sum()
    with spark_conf(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(learner_clusters(spark, delivery), clusters_df)


@pytest.mark.parametrize(
    ("active_days", "idle_learners"), [([1, 2, 80], 300), ([5], 1), ([5, 9], 2)]
)
def test_up_to_four_distinct_points_each_get_a_cluster(
    spark, tmp_path, active_days, idle_learners
):
    day_counts = [0] * idle_learners + active_days
    events = [
        make_event(str(i), day_number)
        for i, count in enumerate(day_counts)
        for day_number in range(1, count + 1)
    ]
    students = [make_student(str(i)) for i in range(len(day_counts))]
    clusters = index_by(
        "student_id",
        learner_clusters(
            spark, write_delivery(tmp_path, students=students, events=events)
        ),
    )
    assignments = [clusters[str(i)].cluster_no for i in range(len(day_counts))]
    assert assignments == [1] * idle_learners + list(range(2, len(active_days) + 2))


@pytest.mark.parametrize("job", MODELS)
@pytest.mark.parametrize("size", [0, 1, 12])
def test_models_handle_degenerate_training_data(spark, tmp_path, job, size):
    """Cover empty input, a single student, and students with identical features but different labels."""
    students = [make_student(str(i), dropped_out=i % 2 == 0) for i in range(size)]
    final_assessments = [
        make_assessment(str(i), 50.0 + i, assessment_name="Final") for i in range(size)
    ]
    rows = job(
        spark,
        write_delivery(
            tmp_path, [school("S1")], students, assessments=final_assessments
        ),
    ).collect()
    assert len(rows) == (7 if job is dropout_coefficients_fit else size)
    assert all(0 <= row[-1] <= 100 for row in rows)


def test_clustering_with_poor_initialization_converges_or_raises(
    spark, medium, monkeypatch
):
    segments_df = Program(spark, medium).segments("student_id", *FEATURE_COLUMNS)
    monkeypatch.setattr("termwatch.models.clusters.STARTING_POINTS", 40)
    monkeypatch.setattr("termwatch.models.clusters.SETTLED_SHARE", 0.03)
    assert cluster_learners(segments_df).select("cluster_no").distinct().count() == 4
    monkeypatch.setattr("termwatch.models.clusters.MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        cluster_learners(segments_df)


@pytest.mark.parametrize("job", [dropout_coefficients_fit, dropout_early_warning])
def test_fit_warns_when_max_iterations_is_reached(spark, small, monkeypatch, job):
    monkeypatch.setattr("termwatch.models.logistic.MAX_ITERATIONS", 1)
    with pytest.warns(ConvergenceWarning, match="used all 1 iterations"):
        job(spark, small)


def test_grouped_logistic_fit_converges_with_large_weights(spark):
    weighted_rows = [
        ([0.0], 0.0, 9 * 10**9),
        ([0.0], 1.0, 10**9),
        ([1.0], 0.0, 10**9),
        ([1.0], 1.0, 10**9),
    ]
    grouped_df = with_feature_vector(
        make_df(
            spark,
            "predictors array<double>, label double, learners long",
            weighted_rows,
        )
    )
    model = fit_grouped_logistic(grouped_df, 12 * 10**9, "a test")
    assert (model.intercept, model.coefficients[0]) == approx((-np.log(9), np.log(9)))
