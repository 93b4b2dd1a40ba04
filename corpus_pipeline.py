"""From raw documents to a sharded training mix: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables. All stages except
the last preserve the input columns, regardless of their names. Every stage processes text of any length without
truncation, treats null text as empty, and returns an empty DataFrame for empty input. Usage:

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from termwatch.llm import decontamination, mixing, quality, queries, sharding, simhash
from termwatch.llm.execution import operator_scope
from termwatch.session import create_cluster_session
from termwatch.sources.files import FolderPath, Location
from termwatch.sources.store import TableStore

CORPUS_TABLES = ("documents", "labels", "benchmark")


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: FolderPath
) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    The score depends only on the text, so duplicate rows are kept or dropped together. The threshold is inclusive. Null
    ids and labels are ignored in training. If no document has a positive label, all documents are kept.
    """
    return quality.drop_low_quality(
        docs, queries.trusted_documents(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: FolderPath) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each group of near duplicates.

    Exact duplicate rows are reduced to one row. All texts with no words count as duplicates of each other.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def decontaminate(
    spark: SparkSession, docs: DataFrame, sf_dir: FolderPath
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item.

    Each row is checked independently, even if its id is null or duplicated. Null and empty items never match.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: FolderPath) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Copies keep the original id.

    Null is treated as its own source, and sources with no words are excluded. Duplicate rows get the same copy count.
    """
    return mixing.mix_sources(docs, queries.MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: FolderPath) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, overwriting any existing columns with those names.

    Every row gets a unique slot, including duplicates and rows with null ids. Documents that share a passage go to the
    same shard where capacity allows, and upsampled copies of a document are spaced far apart within the shard.
    """
    return sharding.assign_shards(
        docs, sharding.shared_passage_links(docs), queries.SHARDS
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: FolderPath,
    output_dir: FolderPath | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on `documents` and return a DataFrame that reads the final stage's output.

    Each stage writes a Parquet table named after the stage, which the next stage reads. Without `output_dir`, the
    tables are written to the cluster's shared directory and last for the lifetime of the application.

    With `output_dir`, each completed stage writes a manifest with the signatures of the corpus tables and all outputs
    so far. With `resume`, stages whose manifest still matches are skipped, so an interrupted run continues where it
    stopped. Code changes do not invalidate manifests.
    """
    store = TableStore(spark, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    table_paths = [
        Location(spark, sf_dir) / f"{name}.parquet" for name in CORPUS_TABLES
    ]
    for name, stage in STAGES:
        table_paths.append(store.folder / name)
        manifest_path = store.folder / "_receipts" / f"{name}.json"
        if resume and manifest_path.read_note() == _serialize_table_signatures(
            table_paths
        ):
            docs = store.read(name)
            continue
        with operator_scope(spark):
            docs = store.write(name, stage(spark, docs, sf_dir))
        if output_dir is not None:
            manifest_path.write_note(_serialize_table_signatures(table_paths))
    return docs


def _serialize_table_signatures(table_paths: list[Location]) -> str:
    return json.dumps(
        {table.path: table.signature() for table in table_paths}, indent=2
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the table of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier run has finished",
    )
    arguments = parser.parse_args()
    run(create_cluster_session(), arguments.input, arguments.output, arguments.resume)
