from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from termwatch.errors import ConvergenceWarning
from termwatch.llm import queries
from termwatch.llm.sharding import (
    ShardQuotas,
    assign_shards,
    equal_text_links,
    shared_passage_links,
    write_shards,
)
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    generate_text,
    make_df,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.filterwarnings("ignore::termwatch.errors.ConvergenceWarning")


def get_relative_shard_sizes(rows, num_shards: int) -> np.ndarray:
    """Return shard sizes relative to their mean, after asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = np.zeros(num_shards)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += len((row.text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes / sizes.mean()


def test_label_propagation_cuts_far_fewer_edges_than_initial_assignment(spark, random):
    docs_df = make_documents_df(spark, [(doc_id, "text") for doc_id in range(1200)])
    edges = [
        (node, node // 10 * 10 + random.randrange(10))
        for node in range(1200)
        for _ in range(4)
    ]

    def count_cut_edges(passes: int) -> int:
        edges_df = make_df(spark, "src long, dst long", edges)
        rows = assign_shards(
            docs_df, edges_df, 4, slack=0.05, max_passes=passes
        ).collect()
        assert np.abs(get_relative_shard_sizes(rows, 4) - 1).max() <= 0.05 + 1e-9
        shard_by_id = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges)

    assert count_cut_edges(6) < count_cut_edges(0) / 5


def test_matches_unconstrained_label_propagation_with_large_slack(spark, random):
    docs_df = make_documents_df(spark, [(doc_id, "text") for doc_id in range(150)])
    edges = [(node, node // 5 * 5 + random.randrange(5)) for node in range(150)]
    edges += [(node, node + 1) for node in range(0, 150, 2)]
    edges_df = make_df(spark, "src long, dst long", edges)
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src] |= {dst} - {src}
        neighbours[dst] |= {src} - {dst}
    with pytest.warns(ConvergenceWarning):
        shard_by_id = dict(
            assign_shards(docs_df, edges_df, 3, slack=9, max_passes=0)
            .select("doc_id", "shard")
            .collect()
        )

    def choose_shard(node: int, direction: int) -> int:
        neighbour_counts = Counter(
            shard_by_id[neighbour] for neighbour in neighbours[node]
        )
        eligible_shards = {
            shard_by_id[neighbour]
            for neighbour in neighbours[node]
            if (node - neighbour) * direction > 0
        }
        best = max(
            set(range(3)) - {shard_by_id[node]},
            key=lambda shard: (
                neighbour_counts[shard],
                shard in eligible_shards,
                -shard,
            ),
        )
        return (
            best
            if best in eligible_shards
            and neighbour_counts[best] > neighbour_counts[shard_by_id[node]]
            else shard_by_id[node]
        )

    cut_sizes = []
    while len(cut_sizes) < 3 or cut_sizes[-1] < cut_sizes[-3]:
        shard_by_id = (
            {
                node: choose_shard(node, (-1) ** (len(cut_sizes) - 1))
                for node in shard_by_id
            }
            if cut_sizes
            else shard_by_id
        )
        cut_sizes.append(
            sum(
                shard_by_id[node] != shard_by_id[neighbour]
                for node in shard_by_id
                for neighbour in neighbours[node]
            )
        )
    assert (
        dict(
            assign_shards(docs_df, edges_df, 3, slack=9)
            .select("doc_id", "shard")
            .collect()
        )
        == shard_by_id
    )


def test_links_documents_with_shared_long_lines_or_identical_text(spark):
    long_line, short_line = "é" * 50, "x" * 99
    rows = [
        (5, f"{long_line}\n{short_line}"),
        (3, f"a\n{long_line}"),
        (7, f"b\n{short_line}"),
        (None, long_line),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    assert_same_rows(
        shared_passage_links(make_documents_df(spark, rows)), [(5, 3), (9, 8)]
    )


def test_oversized_group_is_split_across_shards(spark, random, scattered):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(random, 10) if doc_id % 3 else "same " * 12)
            for doc_id in range(1500)
        ],
    )
    rows = assign_shards(docs_df, equal_text_links(docs_df), 8, max_passes=3).collect()
    assert np.abs(get_relative_shard_sizes(rows, 8) - 1).max() < 0.025
    assert (
        max(Counter(row.shard for row in rows if row.doc_id % 3 == 0).values())
        > 2 * 500 / 8
    )


@pytest.mark.parametrize("crowded_id", [None, 1])
def test_skewed_id_is_split_independently_of_input_partitioning(
    spark, random, scattered, crowded_id
):
    rows = [(doc_id, generate_text(random, 10)) for doc_id in range(3, 800)] + [
        (2, "one"),
        (2, "two"),
        (2, "three"),
    ]
    rows += [(crowded_id, generate_text(random, 10)) for _ in range(300)] + [
        (crowded_id, rows[0][1])
    ] * 500

    def shard_documents(docs_df):
        return assign_shards(docs_df, equal_text_links(docs_df), 8, max_passes=1)

    result_df = shard_documents(make_documents_df(spark, rows))
    assignments = result_df.select("doc_id", "text", "shard", "slot").collect()
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert np.abs(get_relative_shard_sizes(assignments, 8) - 1).max() <= 0.01
    assert len({row.shard for row in assignments if row.doc_id == 2}) == 1
    assert_other_columns_preserved(result_df, "shard", "slot")
    repartitioned_result_df = shard_documents(
        make_documents_df(spark, rows[::-1]).repartition(3, "text")
    )
    assert Counter(
        repartitioned_result_df.select("doc_id", "text", "shard", "slot").collect()
    ) == Counter(assignments)


def test_splitting_duplicate_id_depends_on_total_size(spark, random):
    rows = (
        [(1, "short")] * 17
        + [(2, generate_text(random, 1000))] * 16
        + [(-1, "x" * 169)] * 16
        + [(-2, "y" * 159)] * 17
    )
    rows += [(doc_id, generate_text(random, 20)) for doc_id in range(3, 1000)]
    docs_df = make_documents_df(spark, rows)
    assignments = assign_shards(
        docs_df, equal_text_links(docs_df), 4, max_passes=0
    ).collect()
    assert len({row.shard for row in assignments if row.doc_id == 1}) == 1
    assert np.diff(sorted(row.slot for row in assignments if row.doc_id == 1)).min() > 1
    assert all(
        len({row.shard for row in assignments if row.doc_id == doc_id}) > 2
        for doc_id in (-1, -2)
    )
    assert np.abs(get_relative_shard_sizes(assignments, 4) - 1).max() <= 0.01


def test_duplicate_texts_are_colocated_despite_skewed_ids(spark, random):
    rows = [(doc_id, generate_text(random, 10)) for doc_id in range(1000, 3000)]
    groups = [
        [0] * 30 + [*range(10, 20)],
        [0, *range(20, 30)],
        [0] * 30,
        [*range(30, 40)] + [9999] * 40,
    ]
    groups += [[0, 9999] * 20, [None] * 40 + [*range(40, 50)]]
    for ids in groups:
        text = generate_text(random, 10)
        rows += [(doc_id, text, f"source{i % 3}") for i, doc_id in enumerate(ids)]
    docs_df = make_documents_df(spark, rows)
    assignments = assign_shards(docs_df, equal_text_links(docs_df), 4).collect()
    assert Counter(row[:2] for row in assignments) == Counter(row[:2] for row in rows)
    assert len({(row.text, row.shard) for row in assignments}) == len(
        {row.text for row in assignments}
    )
    assert np.abs(get_relative_shard_sizes(assignments, 4) - 1).max() <= 0.01


def test_edges_between_ids_colocate_all_rows_of_skewed_id(spark, random):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(random, 10))
            for doc_id in [0, 1] * 30 + [*range(2, 1000)]
        ],
    )
    assignments = assign_shards(
        docs_df, make_df(spark, "src long, dst long", [(0, 2), (3, 1)]), 4
    ).collect()
    for ids in ((0, 2), (1, 3)):
        assert len({row.shard for row in assignments if row.doc_id in ids}) == 1


def test_duplicate_texts_are_colocated_in_balanced_shards(spark, medium):
    manifest_df = queries.shard_manifest(spark, medium)
    rows = manifest_df.join(
        queries.read_table(spark, medium, "documents"), "doc_id"
    ).collect()
    assert np.abs(get_relative_shard_sizes(rows, 16) - 1).max() <= 0.01
    assert (
        len({(row.text, row.shard) for row in rows})
        == len({row.text for row in rows})
        < len(rows)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(1, 3), st.integers(0, 2), st.integers(0, 10)
        ),
        max_size=10,
    ),
    st.integers(0, 40),
)
def test_granted_moves_respect_quotas(requests, free_size):
    moves = [
        Row(shard=shard, target=(shard + offset) % 4, gain_level=gain, lot=i, size=size)
        for i, (shard, offset, gain, size) in enumerate(requests)
    ]
    quotas = ShardQuotas(np.full(4, 100.0), free_size, slack=0.05)
    granted = quotas.grant(moves)
    load_deltas = [
        sum(
            move.size * ((move.target == shard) - (move.shard == shard))
            for move in granted
        )
        for shard in range(4)
    ]
    assert (quotas.loads - 100).tolist() == load_deltas
    final_loads = quotas.loads + quotas.room_for_free_documents()
    assert (
        np.isclose(final_loads.sum(), 400 + free_size)
        and np.abs(final_loads / final_loads.mean() - 1).max() <= 0.05 + 1e-9
    )


def test_full_shards_can_swap_documents():
    moves = [
        Row(shard=shard, target=1 - shard, gain_level=0, lot=0, size=50)
        for shard in (0, 1)
    ]
    assert ShardQuotas(np.full(2, 100.0), free_size=0, slack=0).grant(moves) == moves


def test_edge_case_inputs_are_sharded_independently_of_input_partitioning(
    spark, tmp_path
):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "b"),
        (None, "c"),
        (2, None),
        (3, ""),
        (4, "x" * 1_000_000),
        (5, "é"),
    ]
    edges_df = make_df(
        spark,
        "src long, dst long",
        [(1, 1), (1, None), (1, 99), (2, 3), (3, 2), (2, 3)],
    )
    result_df = assign_shards(make_documents_df(spark, rows), edges_df, 3)
    assignments = result_df.collect()
    assert (
        len(assignments) == len(rows)
        and len({(row.doc_id, row.shard) for row in assignments}) == 6
    )
    get_relative_shard_sizes(assignments, 3)
    assert_other_columns_preserved(result_df, "shard", "slot")
    repartitioned_result_df = assign_shards(
        make_documents_df(spark, rows[::-1]).repartition(3, "text"), edges_df, 3
    )
    assert_same_rows(
        repartitioned_result_df.select("doc_id", "shard", "slot"),
        [(row.doc_id, row.shard, row.slot) for row in assignments],
    )

    write_shards(result_df, tmp_path / "shards")
    for shard, count in Counter(row.shard for row in assignments).items():
        assert pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist() == list(range(count))


def test_single_shard_contains_all_rows(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")])
    assert_same_rows(
        assign_shards(docs_df, equal_text_links(docs_df), 1).select("shard", "slot"),
        [(0, 0), (0, 1), (0, 2)],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert assign_shards(docs_df, equal_text_links(docs_df), 4).collect() == []
