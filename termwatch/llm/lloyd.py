"""Lloyd's algorithm (k-means) on integer-quantised vectors, shared by clustering and vector compression.

Vectors are scaled and floored to integers, so distances, sums and ties are exact. Results are therefore deterministic
regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, forall, size, transform, when

from termwatch.functions.columns import ColumnOrName, alias_columns
from termwatch.llm.execution import (
    Batches,
    broadcast_fields,
    broadcast_for_lazy_plan,
    map_batches,
)

# Maximum total number of components across all centroids, which bounds the data collected and broadcast.
MAX_MODEL_COMPONENTS = 1 << 23
# Upper bound on squared distances, chosen so that four times a distance still fits in 64 bits.
_DISTANCE_LIMIT = 1 << 60
# Maximum number of vector components and of point-centroid pairs in one nearest-centroid search batch.
_COMPONENTS_AT_ONCE = 1 << 17
_PAIRS_AT_ONCE = 1 << 22

NEAREST_SCHEMA = "struct<numbers: array<int>, distance: long>"


class CentroidIndex(Protocol):
    """A centroid index, as a dataclass of arrays. Points are split into equal subspaces with separate centroids."""

    @property
    def centres(self) -> np.ndarray:
        """Centroid components, indexed by subspace and centroid."""

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's id and squared distance per point and subspace. Ties go to the lower id."""


def quantise_vector(vector: ColumnOrName, scale: int, dimension: int) -> Column:
    """Multiply each component by `scale` and floor it to a long.

    Returns null unless the vector has `dimension` components, all finite and small enough for squared distances to fit
    in 64 bits. For 64 components at a scale of 256, this allows values up to 262,144.
    """
    limit = math.isqrt(_DISTANCE_LIMIT // max(1, dimension)) // 2
    in_range = forall(
        vector, lambda component: F.abs(component.cast("double") * scale) <= limit
    )
    floored = transform(
        vector, lambda component: floor(component.cast("double") * scale)
    )
    return when((size(vector) == dimension) & in_range, floored)


def collect_initial_points(
    points_df: DataFrame, sort_key: Column, count: int, dimension: int
) -> np.ndarray:
    """Collect the `point` of the first `count` rows by `sort_key`. Nulls sort last; ties go to the smaller point."""
    if not 1 <= count <= MAX_MODEL_COMPONENTS // max(1, dimension):
        raise ValueError(
            f"There must be a centre, and at most {MAX_MODEL_COMPONENTS:,} components in all centres"
        )
    rows = (
        points_df.orderBy(sort_key.asc_nulls_last(), "point")
        .select("point")
        .take(count)
    )
    return np.array([row.point for row in rows], np.int64).reshape(len(rows), dimension)


def refine_centroids(
    points_df: DataFrame,
    centroids: np.ndarray,
    build_index: Callable[[np.ndarray], CentroidIndex],
    max_iterations: int,
) -> np.ndarray:
    """Update each centroid to the floored mean of its assigned subvectors, up to `max_iterations` times.

    Centroids of empty clusters are left unchanged. Each iteration rebuilds and broadcasts the index, then scans the
    materialized `points_df` once. Tasks emit only partial sums, so a dominant cluster does not cause skew.
    """
    for _ in range(max_iterations):
        with broadcast_fields(
            points_df.sparkSession, build_index(centroids)
        ) as get_index:
            means = _compute_cluster_means(points_df, get_index).toArrow()
        updated_centroids = centroids.copy()
        updated_centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
        if np.array_equal(updated_centroids, centroids):
            break
        centroids = updated_centroids
    return centroids


def nearest_centroids(
    spark: SparkSession, point: Column, index: CentroidIndex
) -> Column:
    """Return the nearest centroid id per subspace (`numbers`) and total squared `distance`; null for a null point."""
    get_index = broadcast_for_lazy_plan(spark, index)

    def find_nearest(points: pa.Array) -> pa.Array:
        num_subspaces = len(get_index().centres)
        centroid_ids = np.zeros((len(points), num_subspaces), np.int32)
        distances = np.zeros(len(points), np.int64)
        for row_indices, matrix in _iter_point_blocks(points, get_index()):
            centroid_ids[row_indices], subspace_distances = get_index().nearest(matrix)
            distances[row_indices] = subspace_distances.sum(axis=1)
        id_lists = pa.ListArray.from_arrays(
            np.arange(len(points) + 1, dtype=np.int32) * num_subspaces,
            centroid_ids.ravel(),
        )
        return pa.StructArray.from_arrays(
            [id_lists, distances], ["numbers", "distance"], mask=points.is_null()
        )

    # Mark the UDF nondeterministic so the optimizer evaluates it once instead of copying it into pushed-down filters.
    return arrow_udf(find_nearest, NEAREST_SCHEMA).asNondeterministic()(point)


def _iter_point_blocks(
    points: pa.Array, index: CentroidIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of the non-null points in bounded batches."""
    num_subspaces, num_centroids, subspace_dim = index.centres.shape
    row_indices = np.flatnonzero(points.is_valid().to_numpy(zero_copy_only=False))
    matrix = (
        points.flatten()
        .to_numpy()
        .reshape(len(row_indices), num_subspaces * subspace_dim)
    )
    batch_size = max(
        1,
        min(
            _COMPONENTS_AT_ONCE // max(1, subspace_dim), _PAIRS_AT_ONCE // num_centroids
        )
        // num_subspaces,
    )
    return (
        (row_indices[start : start + batch_size], matrix[start : start + batch_size])
        for start in range(0, len(row_indices), batch_size)
    )


def _compute_cluster_means(
    points_df: DataFrame, get_index: Callable[[], CentroidIndex]
) -> DataFrame:
    """Return the floored `mean` for each `cell` (index into the flattened centroids), skipping empty clusters."""

    def compute_partial_sums(batches: Batches) -> Iterator[tuple]:
        index = get_index()
        num_subspaces, num_centroids, subspace_dim = index.centres.shape
        sums = np.zeros((num_subspaces * num_centroids, subspace_dim), np.int64)
        cluster_sizes = np.zeros(num_subspaces * num_centroids, np.int64)
        for batch in batches:
            for _, matrix in _iter_point_blocks(batch["point"], index):
                assignments = (
                    index.nearest(matrix)[0] + np.arange(num_subspaces) * num_centroids
                ).ravel()
                np.add.at(
                    sums, assignments, matrix.reshape(len(assignments), subspace_dim)
                )
                cluster_sizes += np.bincount(assignments, minlength=len(cluster_sizes))
        cells = np.flatnonzero(np.repeat(cluster_sizes, subspace_dim))
        yield cells, sums.ravel()[cells], np.repeat(cluster_sizes, subspace_dim)[cells]

    partial_sums_df = map_batches(
        points_df.select("point"),
        compute_partial_sums,
        "cell long, total long, members long",
    )
    agg_exprs = alias_columns(
        total=F.sum(col("total").cast("decimal(20, 0)")), members=F.sum("members")
    )
    return (
        partial_sums_df.groupBy("cell")
        .agg(*agg_exprs)
        .selectExpr("cell", "(total - pmod(total, members)) div members AS mean")
    )
