from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm import queries
from termwatch.llm.clustering import assign_clusters, fit_centroids
from termwatch.llm.vantage_tree import BestFirstSearch, VantageTree
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    assert_other_columns_preserved,
    assert_report_matches,
    make_embeddings_df,
    write_table,
)
from tests.llm.full_search import (
    INFINITY,
    NAN,
    nearest,
    quantize_vector,
    refine_centroids,
)
from tests.support import assert_same_rows


def assert_tree_is_exact(centroids, points):
    indices, distances = VantageTree.over(np.array([centroids])).nearest(
        np.array(points)
    )
    assert list(zip(indices.ravel(), distances.ravel())) == [
        nearest(point, centroids) for point in points
    ]


def assert_matches_brute_force(spark, rows, num_clusters, dimension, passes):
    def get_sort_key(vec_id):
        return (
            "null comes last"
            if vec_id is None
            else sha256(f"7:{vec_id}".encode()).hexdigest()
        )

    quantized = [
        (vec_id, quantize_vector(vector, dimension)) for vec_id, vector in rows
    ]
    points = [
        point
        for _, point in sorted(
            (get_sort_key(vec_id), point) for vec_id, point in quantized if point
        )
    ]
    expected = refine_centroids(points, points[:num_clusters], passes)
    vectors_df = make_embeddings_df(spark, rows)
    centroids = fit_centroids(vectors_df, num_clusters, dimension, passes, seed=7)
    assert centroids.points.tolist() == expected
    result_df = assign_clusters(vectors_df, centroids)
    assignments = [
        (vec_id, *(nearest(point, expected) if point else (None, None)))
        for vec_id, point in quantized
    ]
    assert_same_rows(result_df.select("vec_id", "cluster", "distance"), assignments)
    return result_df


GRID_POINTS_STRATEGY = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=50
)


@settings(deadline=None)
@given(GRID_POINTS_STRATEGY, GRID_POINTS_STRATEGY, st.sampled_from([1, 7, 100_000_003]))
def test_tree_is_exact_with_ties_and_duplicate_centroids(centroids, points, scale):
    assert_tree_is_exact(
        *(
            [[scale * coord for coord in point] for point in point_set]
            for point_set in (centroids, points)
        )
    )


def test_tree_finds_tie_on_pruning_radius(random):
    # Points on a diagonal make every distance bound both tight and irrational.
    coords = random.sample(range(0, 400, 2), 200)
    assert_tree_is_exact(
        [[coord] * 3 for coord in coords], [[coord] * 3 for coord in range(-1, 402)]
    )


def test_tree_prunes_most_centroids_on_low_dimensional_data():
    rng = np.random.default_rng(1)
    centroids, points = rng.integers(-1000, 1000, (2, 2000, 3))
    search = BestFirstSearch(VantageTree.over(centroids[None]), points)
    search.run()
    assert search.best.tolist() == [
        ((centroids - point) ** 2).sum(axis=1).argmin() for point in points
    ]
    assert search.distances_taken < 0.02 * len(points) * len(centroids)


def test_clusters_match_brute_force_on_skewed_data(spark, random, scattered):
    vectors = [
        [random.randint(-900, 900) / 1024 for _ in range(6)] for _ in range(400)
    ] + [[0.5] * 6] * 200
    assert_matches_brute_force(spark, list(enumerate(vectors)), 25, 6, passes=4)


def test_positive_and_negative_means_are_floored(spark):
    rows = [
        (1, [-1 / 256, 1 / 256]),
        (2, [-2 / 256, 2 / 256]),
        (3, [-1 / 1024, 5 / 512]),
    ]
    assert fit_centroids(make_embeddings_df(spark, rows), 1, 2).points.tolist() == [
        [-2, 1]
    ]


@pytest.mark.parametrize("clusters", [3, 40])
def test_handles_edge_case_rows_and_fewer_vectors_than_clusters(spark, clusters):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [NAN, 1.0],
        [1.0, -INFINITY],
        [3e38, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (None, [0.0, 0.0]),
        (20, [2.0, 0.5]),
        (20, [-2.0, 0.5]),
    ]
    rows += [(21, [90_000.0, -90_000.0]), *[(22, [0.25, 0.25])] * 3]
    assert_other_columns_preserved(
        assert_matches_brute_force(spark, rows, clusters, 2, passes=2),
        "cluster",
        "distance",
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most"):
        fit_centroids(make_embeddings_df(spark, []), 10**6, 64)


def test_empty_table_returns_empty_report(spark, tmp_path):
    assert (
        queries.embedding_clusters(
            spark, write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )


def test_report_matches_reference_sql(spark, medium):
    report_df = queries.embedding_clusters(spark, medium)
    assert_report_matches(
        report_df, queries.EMBEDDING_CLUSTERS_SQL, medium, "embeddings"
    )
