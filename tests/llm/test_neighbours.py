from __future__ import annotations

import numpy as np
import pytest

from termwatch.llm import neighbours
from termwatch.llm.neighbours import (
    BinaryEncoder,
    IndexSettings,
    MultiIndex,
    nearest_neighbours,
)
from termwatch.llm.queries import embedding_neighbours
from tests.llm.corpora import read_stored_rows, make_df, with_conflicting_columns
from tests.support import assert_same_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )


@pytest.mark.parametrize("wanted", [1, 30, 500, 5000])
def test_probing_retrieves_all_codes_within_hamming_radius(wanted):
    codes = np.random.default_rng(1).integers(0, 1 << 9, (2000, 5)).astype(np.uint16)
    index = MultiIndex(codes, substring_bits=9)
    for code in codes[:20] ^ np.uint16(5):
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        radius = np.sort(distances)[:wanted][-1]
        assert (
            sorted(index.nearest(code, wanted))
            == np.flatnonzero(distances <= radius).tolist()
        )


@pytest.mark.parametrize("bits", [1, 6, 13, 16])
def test_each_hash_table_returns_exactly_the_rows_within_each_radius(bits):
    codes = np.random.default_rng(4).integers(0, 1 << bits, (130, 3)).astype(np.uint16)
    probes = np.ascontiguousarray(list(MultiIndex(codes, bits).probe(codes[0])))
    actual_mask = np.unpackbits(probes.view(np.uint8), axis=2, bitorder="little")
    expected_mask = (
        np.bitwise_count(codes ^ codes[0]).T <= np.arange(bits + 1)[:, None, None]
    )
    assert np.array_equal(np.argwhere(actual_mask), np.argwhere(expected_mask))


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(12, 32))[rng.integers(0, 12, 1000)] + rng.normal(
        0, 0.2, (1000, 32)
    )
    encoder = BinaryEncoder.fit(vectors, IndexSettings(substrings=4, substring_bits=8))
    centred = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - encoder.centre
    assert np.allclose(encoder.rotation @ encoder.rotation.T, np.eye(32), atol=1e-4)
    random_rotation = np.linalg.qr(rng.normal(size=(32, 32)))[0]
    assert (
        np.abs(centred @ encoder.rotation).mean()
        > 1.1 * np.abs(centred @ random_rotation).mean()
    )


@pytest.mark.parametrize(
    ("shift", "spread"), [(0, 0), (1, 0), (0, 0.3)], ids=["uniform", "cone", "lengths"]
)
def test_recall_against_brute_force(spark, shift, spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(shift, 1, (20_000, 48))
    vectors *= rng.lognormal(0, spread, (20_000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors = vectors.astype(np.float32)
    vectors_df = make_embeddings_df(spark, enumerate(vectors))
    results = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 200 = 0"),
        10,
        IndexSettings(query_block_rows=40),
    ).collect()
    scores = vectors[::200].astype(float) @ vectors.astype(float).T
    scores[np.arange(100), np.arange(100) * 200] = -np.inf
    top_k = np.argsort(-scores, axis=1)[:, :10]
    assert len(results) == 1000
    assert all(
        row.score == pytest.approx(scores[row.query_id // 200, row.vec_id], rel=1e-12)
        for row in results
    )
    assert (
        np.mean([row.vec_id in top_k[row.query_id // 200] for row in results]) >= 0.95
    )


def test_prunes_low_norm_bands_without_losing_recall(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(3000, 8)) * rng.lognormal(0, 1, (3000, 1))).astype(
        np.float32
    )
    original_cells = neighbours._cells
    pair_counts = []

    def spy_cells(*args):
        cells = original_cells(*args)
        pair_counts.append(cells[0].join(cells[1], ["band", "shard", "block"]).count())
        return cells

    monkeypatch.setattr(neighbours, "_cells", spy_cells)
    vectors_df = make_embeddings_df(spark, enumerate(vectors))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 60"), 10
    ).select("query_id", "rank", "vec_id")
    scores = vectors[:60].astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores, axis=1)[:, :10]
    assert_same_rows(
        result_df,
        [
            (query_id, position + 1, int(vec_id))
            for (query_id, position), vec_id in np.ndenumerate(top_k)
        ],
    )
    assert sum(pair_counts) < 0.15 * 60 * 3000


def test_low_norm_vector_can_rank_first_on_ties_and_negative_scores(spark):
    high_norm_rows = [(vec_id, [2, 100]) for vec_id in range(10, 20)]
    vectors_df = make_embeddings_df(
        spark, [*high_norm_rows, (1, [2, 0]), (2, [0.25, 0])]
    )
    result_df = nearest_neighbours(
        vectors_df, make_embeddings_df(spark, [(50, [1, 0]), (51, [-1, -1])]), 2
    )
    assert_same_rows(
        result_df,
        [(50, 1, 1, 2.0), (50, 2, 10, 2.0), (51, 1, 2, -0.25), (51, 2, 1, -2.0)],
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (4, [1, 1]),
        (4, [1, 1]),
        (3, [1, 1]),
        (2, [-2, 0]),
        (2, [1, 0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [np.nan, 1]),
        (9, [np.inf, 1]),
        (10, []),
    ]
    vectors_df = make_embeddings_df(spark, [*valid_rows, *invalid_rows, (None, [1, 9])])
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4"), 9
    )
    expected_matches = [(2, 1.0), (3, 1.0), (4, 1.0), (4, 1.0), (None, 1.0), (2, -2.0)]
    assert_same_rows(
        result_df,
        [(1, rank, *match) for rank, match in enumerate(expected_matches, start=1)],
    )


def test_searches_mixed_dimensions_and_matches_query_to_its_duplicate(spark):
    vectors_df = make_embeddings_df(
        spark,
        [
            (0, [1, 2]),
            (0, [1, 2]),
            (7, [9, 0]),
            (7, [0, -5]),
            (40, [1, 1, 1]),
            (41, [0, 0, 2]),
        ],
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"), 2)
    assert_same_rows(
        result_df, [(0, 1, 7, 9.0), (0, 2, 0, 5.0)] * 2 + [(40, 1, 41, 2.0)]
    )


def test_report_matches_brute_force_on_sample_data(spark, medium):
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in read_stored_rows(
            medium, "embeddings", "vec_id", "embedding"
        )
    }
    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        top_k = sorted(
            (-vector @ vectors[query_id], neighbour_id)
            for neighbour_id, vector in vectors.items()
            if neighbour_id != query_id
        )[:20]
        expected += [
            (query_id, rank, neighbour_id, -score)
            for rank, (score, neighbour_id) in enumerate(top_k, start=1)
        ]
    assert_same_rows(embedding_neighbours(spark, medium), expected)


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    vectors_df = make_embeddings_df(
        spark, ((vec_id, [0.3, 0.7, 0.1]) for vec_id in range(900))
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, IndexSettings(shard_rows=200)
    )
    assert_same_rows(result_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1, 0])])
    empty_df = make_embeddings_df(spark, [])
    for vectors_df, queries_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df, 3).collect() == []
