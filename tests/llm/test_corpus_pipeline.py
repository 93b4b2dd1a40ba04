from __future__ import annotations

from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termwatch.session import get_checkpoint_dir
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    generate_text,
    make_df,
)


def write_corpus(
    spark, corpus_dir: Path, rows, high_quality_ids, benchmark_items
) -> Path:
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": make_df(
            spark,
            "doc_id long, quality int",
            ((doc_id, 1) for doc_id in high_quality_ids),
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", enumerate(benchmark_items)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return corpus_dir


def test_each_stage_consumes_previous_stage_output(spark, random, tmp_path):
    item = generate_text(random, 25)
    clean_rows = [
        (i, generate_text(random, 150), ("books", "web", None)[i % 3])
        for i in range(240)
    ]
    spam_rows = [(300 + i, "BUY!!! " * (50 + i), "web") for i in range(40)]
    duplicate_rows = [
        (400, *clean_rows[0][1:]),
        clean_rows[1],
        (None, clean_rows[2][1].replace(" ", "  "), "web"),
    ]
    contaminated_row = (
        500,
        f"{generate_text(random, 70)} {item} {generate_text(random, 70)}",
        "web",
    )
    corpus_dir = write_corpus(
        spark,
        tmp_path / "in",
        [*clean_rows, *spam_rows, *duplicate_rows, contaminated_row],
        range(0, 240, 2),
        [item],
    )
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).iterdir())

    result_df = corpus_pipeline.run(spark, corpus_dir, tmp_path / "out")

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(table["doc_id"].to_pylist()) for table in stage_outputs
    )
    assert filtered == Counter([*range(240), 400, 1, None, 500])
    assert deduplicated == Counter([*range(240), 500])
    assert decontaminated == Counter(range(240))
    assert mixed.total() == pytest.approx(360, abs=15) and max(mixed.values()) == 2
    assert (
        sharded == mixed
        and result_df.select("shard", "slot").distinct().count() == mixed.total()
    )
    assert all(
        table.column_names == make_documents_df(spark, []).columns
        for table in stage_outputs[:-1]
    )
    assert_other_columns_preserved(result_df, "shard", "slot")
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == checkpoints_before


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "web")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, rows, [], [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.filter_quality, [1, 1, None, 2, 3, 4]),
        (corpus_pipeline.deduplicate, [1, 2, 4]),
        (corpus_pipeline.decontaminate, [1, 1, None, 2, 3]),
        (corpus_pipeline.shard, [1, 1, None, 2, 3, 4]),
    ],
)
def test_standalone_stage_handles_edge_case_rows(
    spark, random, tmp_path, stage, kept_ids
):
    text = generate_text(random, 80)
    item = generate_text(random, 25)
    rows = [
        (1, text, "web"),
        (1, text, "web"),
        (None, text, None),
        (2, None, None),
        (3, "", "web"),
    ]
    rows.append((4, f"{generate_text(random, 50_000)} {item}", "books"))
    result_df = stage(
        spark,
        make_documents_df(spark, rows),
        write_corpus(spark, tmp_path, [], [None], [item, None, ""]),
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept_ids)
    assert_other_columns_preserved(
        result_df, *(("shard", "slot") if stage is corpus_pipeline.shard else ())
    )


def test_sharding_colocates_shared_passages_and_spaces_out_duplicates(
    spark, random, tmp_path
):
    passages = [generate_text(random, 25) for _ in range(100)]
    rows = [
        (i, f"{i} {'word ' * 25}\n{passages[i % 100] * (i < 300)}") for i in range(9000)
    ]
    sharded_df = corpus_pipeline.shard(
        spark, make_documents_df(spark, rows + rows[::3]), tmp_path
    )
    ids_by_slot = {
        (shard, slot): doc_id
        for doc_id, shard, slot in sharded_df.select(
            "doc_id", "shard", "slot"
        ).collect()
    }
    assert (
        len(
            {
                (doc_id % 100, shard)
                for (shard, _), doc_id in ids_by_slot.items()
                if doc_id < 300
            }
        )
        == 100
    )
    assert len(ids_by_slot) == 12_000
    assert not any(
        ids_by_slot.get((shard, slot + gap)) == doc_id
        for (shard, slot), doc_id in ids_by_slot.items()
        for gap in range(1, 100)
    )


def test_standalone_mix_stage_handles_edge_case_rows(spark, random, tmp_path):
    small_source_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", None),
        (2, None, None),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *small_source_rows,
            (3, "", "wordless"),
            (4, generate_text(random, 50_000), "books"),
        ],
    )
    result_df = corpus_pipeline.mix(spark, docs_df, tmp_path)
    copy_counts = Counter(row.doc_id for row in result_df.collect())
    assert copy_counts.pop(4) in (1, 2) and copy_counts == {1: 4, None: 2, 2: 2}
    assert_other_columns_preserved(result_df)


def test_resume_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    executed_stages, failing_stages = [], {"second"}

    def fake_stage(name, spark, docs, sf_dir):
        if name in failing_stages:
            raise InterruptedError(name)
        executed_stages.append(name)
        return docs

    def run_pipeline(resume: bool = True) -> list[str]:
        executed_stages.clear()
        assert (
            corpus_pipeline.run(spark, corpus_dir, tmp_path / "out", resume).count()
            == 1
        )
        return executed_stages

    stage_names = ["first", "second", "third"]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(fake_stage, name)) for name in stage_names],
    )
    corpus_dir = write_corpus(spark, tmp_path / "in", [(1, "a", "web")], [], [])
    with pytest.raises(InterruptedError):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == stage_names[1:]
    assert run_pipeline() == []
    make_documents_df(spark, [(1, "edited", "web")]).write.mode("overwrite").parquet(
        str(tmp_path / "out" / "second")
    )
    assert run_pipeline() == stage_names[1:]
    make_df(spark, "item_id long, text string", [(1, "a")]).write.parquet(
        str(corpus_dir / "benchmark.parquet"), "append"
    )
    assert run_pipeline() == stage_names
    assert run_pipeline(resume=False) == stage_names
