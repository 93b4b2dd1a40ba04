"""K-means clustering of learner behavior, for comparison with the rule-based segments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
)

from termwatch.errors import ConvergenceError
from termwatch.functions.aggregates import exact_mean, row_count, fraction_where
from termwatch.functions.columns import alias_columns
from termwatch.functions.numeric import sum_columns, clip
from termwatch.models.predictors import to_double_array
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize

# Clustering features. Clusters are numbered in ascending order of the first one.
FEATURE_COLUMNS = (
    "engagement_rate",
    "avg_minutes_per_session",
    "avg_accuracy",
    "avg_assessment_score",
    "inactive_days_since_last_activity",
)

# K-means has converged once at most this fraction of learners is closer to another cluster's centroid.
SETTLED_SHARE = 0.005
MAX_PASSES = 300
# Initialize from the best of several runs on a sample of about this many distinct points, then fit on all learners.
STARTING_POINTS = 10_000
STARTS = 4
STARTING_PASSES = 50


def cluster_learners(segments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each learner's cluster and distance to its centroid. `segments` should be materialized.

    Features are standardized to z-scores; null or constant features become 0. Clusters are numbered from 1 by
    ascending engagement. Initialization uses hashed ids and the means are exact, so the result is independent of
    partitioning and row order. Raises `ConvergenceError` if k-means does not converge.
    """
    points = _standardize_features(segments, settings)
    centroids = _init_centroids(points, settings)
    cluster_count = len(centroids)
    if cluster_count < 2:
        return points.select(
            "student_id",
            "engagement_segment",
            *alias_columns(cluster_no=lit(1), distance=lit(0.0)),
        )
    centroid_expr = array(
        *[exact_mean(col("point")[i]) for i in range(len(FEATURE_COLUMNS))]
    )
    for _ in range(MAX_PASSES):
        assigned = points.withColumn("squares", _squared_distances(centroids))
        assigned = assigned.withColumn(
            "cluster", array_position("squares", array_min("squares")).cast("int") - 1
        )
        centroids = [
            centroid
            for _, centroid in sorted(
                assigned.groupBy("cluster").agg(centroid_expr).collect()
            )
        ]
        if len(centroids) < cluster_count:
            # Reinitialize an empty cluster at the point farthest from its nearest centroid.
            centroids.append(
                assigned.orderBy(array_min("squares").desc(), "student_id")
                .first()
                .point
            )
            continue
        rescored = assigned.withColumn("squares", _squared_distances(centroids))
        assigned_sq_dist = col("squares")[col("cluster")]
        if (
            rescored.agg(
                fraction_where(assigned_sq_dist > array_min("squares"))
            ).first()[0]
            <= SETTLED_SHARE
        ):
            cluster_numbers = lit(
                [sorted(centroids).index(centroid) + 1 for centroid in centroids]
            )
            cluster_cols = alias_columns(
                cluster_no=cluster_numbers[col("cluster")],
                distance=sqrt(assigned_sq_dist),
            )
            return rescored.select("student_id", "engagement_segment", *cluster_cols)
    raise ConvergenceError(
        f"The learner clusters hadn't settled after {MAX_PASSES} passes"
    )


def _squared_distances(centroids: list[list[float]]) -> Column:
    """Return an array of squared Euclidean distances from `point` to each centroid."""
    diffs_by_centroid = [
        [col("point")[i] - value for i, value in enumerate(centroid)]
        for centroid in centroids
    ]
    return array(
        *[sum_columns(diff * diff for diff in diffs) for diffs in diffs_by_centroid]
    )


def _init_centroids(points: DataFrame, settings: Settings) -> list[list[float]]:
    """Run k-means++ on the distinct points with the lowest learner id hashes, weighted by learner count."""
    sample_key = (
        F.min(xxhash64(lit(settings.models.seed), "student_id")) / 2.0**64 + 0.5
    )
    distinct_points = points.groupBy("point").agg(
        *alias_columns(learners=row_count(), draw=sample_key)
    )
    candidates = distinct_points.filter(
        col("draw") <= STARTING_POINTS / max(1, distinct_points.count())
    )
    rows = candidates.orderBy("draw").take(STARTING_POINTS)
    if len(rows) <= settings.models.clusters:
        return [row.point for row in rows]
    sample = np.array([row.point for row in rows])
    weights = np.array([row.learners for row in rows])
    rng = np.random.default_rng(settings.models.seed)

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((sample[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = sample[:0], weights
        while len(centroids) < settings.models.clusters:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(sample, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * sq_distances(centroids).min(axis=1)
        for _ in range(STARTING_PASSES):
            member_weights = (
                sq_distances(centroids).argmin(axis=1)
                == np.arange(len(centroids))[:, None]
            ) * weights
            cluster_sizes = member_weights.sum(axis=1, keepdims=True)
            centroids = np.divide(
                member_weights @ sample,
                cluster_sizes,
                out=centroids,
                where=cluster_sizes > 0,
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(STARTS)),
        key=lambda centroids: weights @ sq_distances(centroids).min(axis=1),
    ).tolist()


def _standardize_features(segments: DataFrame, settings: Settings) -> DataFrame:
    """Return each learner with their standardized features in a `point` array."""
    features = [
        *map(col, FEATURE_COLUMNS[:-1]),
        clip(FEATURE_COLUMNS[-1], 0, settings.term.days),
    ]
    # Round away floating-point noise that depends on task completion order.
    moments = [
        struct(F.round(avg(feature), 12), F.round(stddev_pop(feature), 12))
        for feature in features
    ]
    stats = segments.agg(*moments).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return materialize(
        segments.select(
            "student_id", "engagement_segment", to_double_array(scaled).alias("point")
        )
    )


def learner_clusters(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster learners by behavior and return each learner's cluster alongside their rule-based segment."""
    return cluster_learners(
        Program(spark, data_dir, settings).segments("student_id", *FEATURE_COLUMNS),
        settings,
    )
