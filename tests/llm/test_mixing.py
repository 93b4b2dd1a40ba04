from __future__ import annotations

from functools import reduce

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg
from xxhash import xxh64_intdigest

from termwatch.llm import queries
from termwatch.llm.mixing import Mixture, mix_sources, plan_mixture, source_targets
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    read_stored_rows,
)
from tests.support import assert_same_rows, index_by


def test_redistributes_shortfall_from_capped_sources(spark):
    # Of the 300-word budget, "B" is capped at 20 and "é" at 80. The other 200 are split 1:3 until the null source hits its cap of 140.
    source_sizes = {"a": 80, None: 70, "é": 40, "B": 10}
    docs_df = make_documents_df(
        spark, [(1, "word " * size, source) for source, size in source_sizes.items()]
    )
    targets_df = source_targets(docs_df, Mixture((3, 1, 2), total=1.5, max_epochs=2))
    expected = [
        ("B", 10, 3.0, 20.0),
        ("a", 80, 1.0, 60.0),
        ("é", 40, 2.0, 80.0),
        (None, 70, 3.0, 140.0),
    ]
    assert_same_rows(targets_df, expected)


def test_named_weights_with_total_exceeding_available_data(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b", "web"), (2, "a b c", None), (3, "a", "unnamed")]
    )
    targets_df = source_targets(
        docs_df, Mixture({"web": 1, None: 5}, total=10, max_epochs=3)
    ).select("source", "target")
    assert_same_rows(targets_df, [("web", 6.0), (None, 9.0), ("unnamed", 0.0)])


def test_copy_counts_use_stochastic_rounding_independent_of_partitioning(
    spark, scattered
):
    docs_df = make_documents_df(
        spark, [(doc_id, "x y", "ab"[doc_id % 2]) for doc_id in range(8000)]
    )
    mixture = Mixture({"a": 9, "b": 1}, total=1.25)
    planned_df = plan_mixture(docs_df, mixture)
    copy_stats = index_by(
        "source",
        planned_df.groupBy("source").agg(
            F.min("copies"), F.max("copies"), avg("copies")
        ),
    )
    assert copy_stats["a"][1:] == (2, 3, pytest.approx(2.25, abs=0.025))
    assert copy_stats["b"][1:] == (0, 1, pytest.approx(0.25, abs=0.025))
    mixed_df = mix_sources(docs_df.repartition(3, "text", "doc_id"), mixture)
    assert_same_rows(
        mixed_df.groupBy("doc_id").count(),
        planned_df.filter("copies > 0").select("doc_id", "copies"),
    )
    assert_other_columns_preserved(mixed_df)
    assert_other_columns_preserved(planned_df, "source_size", "target", "copies")


@pytest.mark.parametrize("shared_id", [None, 1])
def test_meets_target_with_null_or_duplicate_ids(spark, shared_id):
    docs_df = make_documents_df(
        spark, [(shared_id, f"text {i}", "web") for i in range(4000)]
    )
    assert mix_sources(docs_df, Mixture((1,), total=1.5)).count() == pytest.approx(
        6000, rel=0.02
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "silent"),
        (2, " \t", "silent"),
        (None, "a b", "web"),
        (3, "", "web"),
    ]
    rows += [(4, "word " * 200_000, "web")] * 2
    planned_df = plan_mixture(
        make_documents_df(spark, rows), Mixture((1,), total=2)
    ).select("doc_id", "source_size", "copies")
    assert_same_rows(
        planned_df,
        [(1, 0, 0), (2, 0, 0), *((doc_id, 400_001, 2) for doc_id in (None, 3, 4, 4))],
    )


def test_empty_table_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, []), queries.MIXTURE).collect() == []


def test_targets_match_reference_sql(spark, medium):
    connection = duckdb.connect()
    connection.read_parquet(str(medium / "documents.parquet")).create_view("documents")
    targets_df = (
        queries.source_mixture(spark, medium)
        .select("source", "source_size", "target")
        .distinct()
    )
    assert_same_rows(targets_df, connection.sql(queries.SOURCE_TARGETS_SQL).fetchall())


def test_copy_and_word_counts_match_reference_sampling(spark, medium):
    def xxhash64(*parts: bytes) -> int:
        return reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42)

    rows_by_id = index_by("doc_id", queries.source_mixture(spark, medium))
    for doc_id, text, source in read_stored_rows(
        medium, "documents", "doc_id", "text", "source"
    ):
        row, text_bytes = rows_by_id[doc_id], (text or "").encode()
        key_hashes = (
            xxhash64(field).to_bytes(8, "little")
            for field in (doc_id.to_bytes(8, "little"), text_bytes)
        )
        uniform_sample = (
            xxhash64(bytes(4), source.encode(), *key_hashes) >> 11
        ) / 2**53
        base_copies, fraction = divmod(row.target / row.source_size, 1)
        copies = base_copies + (uniform_sample < fraction)
        assert (row.copies, row.taken) == (copies, copies * len(text_bytes.split()))
