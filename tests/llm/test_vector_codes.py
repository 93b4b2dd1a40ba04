from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm import queries
from termwatch.llm.orchard import OrchardIndex
from termwatch.llm.vector_codes import decode_vector, encode_vectors, train_codebooks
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
from tests.support import index_by


def assert_matches_brute_force(spark, rows, dimension, parts, entries, passes):
    subvector_dim = -(-dimension // parts)

    def split_subvectors(point):
        return [
            (point + [0] * parts)[part * subvector_dim : (part + 1) * subvector_dim]
            for part in range(parts)
        ]

    def encode(point):
        indices, distances = zip(
            *map(nearest, split_subvectors(point), expected_codebooks)
        )
        return bytes(indices), sum(distances)

    quantized_rows = [
        (vec_id, quantize_vector(vector, dimension)) for vec_id, vector in rows
    ]
    sorted_rows = sorted(
        (INFINITY if vec_id is None else vec_id, point)
        for vec_id, point in quantized_rows
        if point
    )
    expected_codebooks = [
        refine_centroids(subvectors, subvectors[:entries], passes)
        for subvectors in zip(*(split_subvectors(point) for _, point in sorted_rows))
    ]
    vectors_df = make_embeddings_df(spark, rows)
    codebooks = train_codebooks(vectors_df, dimension, parts, entries, passes)
    assert codebooks.entries.tolist() == expected_codebooks
    result_df = encode_vectors(vectors_df, codebooks)
    expected = Counter(
        (vec_id, *(encode(point) if point else (None, None)))
        for vec_id, point in quantized_rows
    )
    assert (
        Counter(map(tuple, result_df.select("vec_id", "code", "error").collect()))
        == expected
    )
    return result_df


GRID_POINTS_STRATEGY = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=50
)


@settings(deadline=None)
@given(GRID_POINTS_STRATEGY, GRID_POINTS_STRATEGY, st.sampled_from([1, 100_000_003]))
def test_search_is_exact_with_ties_and_duplicate_entries(entries, points, scale):
    entries, points = (scale * np.array(coords) for coords in (entries, points))
    indices, distances = OrchardIndex.over(entries[None]).nearest(points)
    assert list(zip(indices.flat, distances.flat)) == [
        nearest(point, entries.tolist()) for point in points.tolist()
    ]


def test_entry_at_exactly_twice_the_distance_still_wins_tie():
    index = OrchardIndex.over(np.array([[[-2], [0], [2]]]))
    assert index.starts.tolist() == [1]
    assert index.nearest(np.array([[-1], [1]]))[0].tolist() == [[0], [1]]


def test_search_prunes_most_entries():
    rng = np.random.default_rng(1)
    index = OrchardIndex.over(rng.integers(-1000, 1000, (3, 256, 2)))
    *_, visited = index.walk(rng.integers(-1000, 1000, (500, 6)))
    assert visited.mean() < 0.15


def test_codes_match_brute_force_with_heavily_duplicated_vector(
    spark, random, scattered
):
    vectors = [
        [random.randint(-900, 900) / 1024 for _ in range(6)] for _ in range(400)
    ] + [[0.5] * 6] * 200
    random.shuffle(vectors)
    assert_matches_brute_force(
        spark, list(enumerate(vectors)), 6, parts=2, entries=256, passes=3
    )


@pytest.mark.parametrize("entries", [1, 3, 64])
def test_handles_edge_case_rows_and_dimension_not_divisible_by_parts(spark, entries):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None, 1.0, 1.0],
        [NAN, 1.0, 1.0],
        [1.0, 1.0, INFINITY],
        [3e38, 0.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0, -1.0]),
        (20, [2.0, 0.5, 0.0]),
        (20, [-2.0, 0.5, 1.5]),
    ]
    rows += [(21, [90_000.0, -90_000.0, 0.0]), *[(22, [0.25, 0.25, 0.25])] * 3]
    assert_other_columns_preserved(
        assert_matches_brute_force(spark, rows, 3, 2, entries, passes=2),
        "code",
        "error",
    )


def test_reconstruction_error_matches_reported_error(spark, random):
    rows = [
        (vec_id, [random.uniform(-1, 1) for _ in range(7)]) for vec_id in range(300)
    ] + [(300, None)]
    codebooks = train_codebooks(
        make_embeddings_df(spark, rows), 7, parts=4, entries=200
    )
    decoded_df = encode_vectors(make_embeddings_df(spark, rows), codebooks).withColumn(
        "again", decode_vector("code", codebooks)
    )
    *valid_rows, invalid_row = decoded_df.orderBy("vec_id").collect()
    assert all(
        nearest(quantize_vector(row.embedding, 7), [quantize_vector(row.again, 7)])[1]
        == row.error
        for row in valid_rows
    )
    assert invalid_row.again is None


def test_report_includes_all_dimensions_and_aggregates_null_labels(
    spark, tmp_path, random
):
    rows = [
        (vec_id, [random.random() for _ in range(32)], (None, 1)[vec_id % 2])
        for vec_id in range(200)
    ]
    rows += [(200, [0.5] * 5, None), (201, [], 2), (202, None, 1)]
    report = index_by(
        "vec_id",
        queries.embedding_codes(
            spark, write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, rows)
        ),
    )
    assert sorted(report) == list(range(202))
    assert report[200][1:3] == report[201][1:3] == ("00" * 16, 0)
    assert (
        report[200].label_error
        == sum(report[vec_id].error for vec_id in range(0, 200, 2))
        > 0
    )
    assert len({row.codebooks_sha256 for row in report.values()}) == 3


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert (
        queries.embedding_codes(
            spark, write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )


def test_report_matches_reference_sql(spark, medium):
    assert_report_matches(
        queries.embedding_codes(spark, medium),
        queries.EMBEDDING_CODES_SQL,
        medium,
        "embeddings",
    )
