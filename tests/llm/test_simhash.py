from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from termwatch.llm import simhash
from termwatch.llm.components import find_component_roots
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_text,
    reference_connected_components,
    make_df,
)
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(1, len(words) - 3))
        if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_all_pairs_comparison(spark, random, scattered):
    originals = [generate_text(random, 300) for _ in range(6)]
    texts = [
        replace_random_words(random, text, num_edits)
        for text in originals
        for num_edits in (0, 0, 1, 1, 2, 3, 5, 40)
    ]
    texts += [
        "One two",
        "ONE\ttwo\r\n",
        "É x",
        "é x",
        "a b",
        "a b c d e",
        generate_text(random, 40_000),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    similar_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if distance(*(fingerprints[doc_id] for doc_id in pair)) <= 4
    ]
    roots = reference_connected_components(range(len(texts)), similar_pairs)
    assert any(
        fingerprints[left] != fingerprints[right] for left, right in similar_pairs
    )
    groups_df = simhash.near_duplicate_groups(
        make_documents_df(spark, enumerate(texts))
    )
    assert_same_rows(
        groups_df,
        [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in range(len(texts))],
    )


@settings(deadline=None)
@given(st.integers(0, 5), st.sets(st.integers(0, 63), max_size=7))
def test_ring_filter_accepts_exactly_the_pairs_within_max_distance(max_distance, bits):
    ring = simhash.Ring(max_distance)
    xor_diff = sum(1 << bit for bit in bits)
    for chain_length in range(1, ring.segments + 1):
        matching_starts = {
            start for start, mask in ring.probes(chain_length) if not xor_diff & mask
        }
        accepted = any(
            len(ring.viable(np.array([xor_diff], np.uint64), start))
            for start in matching_starts
        )
        assert accepted == (len(bits) <= max_distance)


def test_chain_over_distance_threshold_is_pruned_before_full_check():
    four_bits_in_third_segment = np.array([0b1111 << 14], np.uint64)
    assert not len(simhash.Ring(4).viable(four_bits_in_third_segment, start=0))
    assert len(simhash.Ring(4).viable(four_bits_in_third_segment, start=3))


def test_bucket_key_length_grows_with_corpus_size():
    assert [
        simhash.Ring(4).chain_length_for(10**power) for power in (5, 7, 9, 11)
    ] == [2, 4, 6, 8]


@pytest.mark.parametrize(("chain_length", "block_size"), [(2, 512), (2, 7), (6, 20)])
def test_splitting_skewed_bucket_preserves_connected_components(
    spark, random, scattered, chain_length, block_size
):
    base_fingerprint = random.getrandbits(64)
    bit_flips = (random.sample(range(30, 64), random.randint(3, 6)) for _ in range(250))
    fingerprints = sorted(
        {
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    )
    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints))
    edges = simhash.spanning_links(
        fingerprints_df, simhash.Ring(4), chain_length, block_size
    ).collect()
    expected = reference_connected_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 4),
    )
    assert reference_connected_components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_connected_components_of_long_paths_and_large_stars(spark, random, scattered):
    shuffled_nodes = random.sample(range(300), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(300, 600)),
    ]
    edges += [(node, 1000) for node in range(700, 1000)] * 2
    roots_df = find_component_roots(
        make_df(
            spark, "node long, parent long", ((max(edge), min(edge)) for edge in edges)
        )
    )
    assert_same_rows(
        roots_df,
        [
            pair
            for pair in reference_connected_components(range(1001), edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, "same text"),
        (5, "same text"),
        (None, "Same text"),
        (9, None),
        (8, ""),
        (10, " \n"),
    ]
    docs_df = make_documents_df(
        spark,
        [*rows, (None, "only null ids"), (None, "only null ids"), (5, "id used again")],
    )
    groups_df = simhash.near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_same_rows(
        groups_df,
        [(5, 5)] * 3 + [(None, 5), (9, 8), (8, 8), (10, 8)] + [(None, None)] * 2,
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected = [
        (5, "same text"),
        (8, ""),
        (None, "only null ids"),
        (5, "id used again"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_other_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []
