"""K-means clustering of embeddings, using a vantage-point tree for nearest-centroid search.

The tree is rebuilt and broadcast on every iteration. All arithmetic uses integers, so the result exactly matches a
brute-force comparison of every vector with every centroid. Vectors are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, sha2

from termwatch.llm import lloyd
from termwatch.llm.execution import operator_scope, with_derived_columns
from termwatch.llm.vantage_tree import VantageTree
from termwatch.sources.scratch import materialize


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids, with one row of `points` per cluster, quantised to `scale` steps per unit."""

    points: np.ndarray
    scale: int


def fit_centroids(
    vectors_df: DataFrame,
    num_clusters: int,
    dimension: int,
    num_iterations: int = 5,
    seed: int = 0,
    scale: int = 256,
) -> Centroids:
    """Fit centroids to all valid vectors, i.e. the `embedding` arrays for which `lloyd.quantise_vector` is not null.

    Centroids are initialised to the vectors with the smallest SHA-256 of `seed:vec_id`, in that order. Null ids sort
    last, and rows with the same id are ordered by vector. Duplicate rows are not removed, so two initial centroids may
    be equal; the centroid of an empty cluster is left unchanged. With fewer than `num_clusters` vectors, there is one
    centroid per vector, so empty input yields none. Extra columns are ignored.
    """
    with operator_scope(vectors_df.sparkSession):
        point = lloyd.quantise_vector("embedding", scale, dimension)
        points_df = materialize(
            vectors_df.select("vec_id", point.alias("point"))
        ).filter(isnotnull("point"))
        sample_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        centroids = lloyd.collect_initial_points(
            points_df, sample_hash, num_clusters, dimension
        )
        if len(centroids):
            (centroids,) = lloyd.refine_centroids(
                points_df, centroids[None], VantageTree.over, num_iterations
            )
    return Centroids(centroids, scale)


def assign_clusters(vectors_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the `cluster` of each row's nearest centroid and the squared `distance` to it, in quantised units.

    Ties resolve to the lower cluster index. All rows are returned, including duplicates and regardless of id. Both
    columns are null if the vector is invalid or there are no centroids. Existing columns with the same names are
    overwritten, and empty input returns no rows.
    """
    num_clusters, dimension = centroids.points.shape
    nearest = lit(None).cast(lloyd.NEAREST_SCHEMA)
    if num_clusters:
        point = lloyd.quantise_vector("embedding", centroids.scale, dimension)
        nearest = lloyd.nearest_centroids(
            vectors_df.sparkSession, point, VantageTree.over(centroids.points[None])
        )
    return with_derived_columns(
        vectors_df,
        nearest,
        cluster=lambda result: result.numbers[0],
        distance=lambda result: result.distance,
    )
