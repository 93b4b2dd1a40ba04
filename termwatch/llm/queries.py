"""Audit reports that run each operator with production settings over the corpus tables in a directory.

The tables are `documents`, `labels`, `benchmark`, `embeddings` and `conversations`, each stored as `<name>.parquet`.
"""

from __future__ import annotations

from hashlib import sha256
from importlib.resources import files

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    crc32,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    lpad,
    md5,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_sum,
    unhex,
    when,
)

from termwatch.functions.columns import alias_columns
from termwatch.llm import (
    chat,
    clustering,
    decontamination,
    licenses,
    lines,
    mixing,
    neighbours,
    pii,
    quality,
    sharding,
    simhash,
    substrings,
    vector_codes,
)
from termwatch.llm.execution import document_key, text_bytes
from termwatch.llm.pii_examples import generate_training_examples
from termwatch.llm.pii_patterns import PATTERN_KINDS
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.sources.files import FolderPath, Location
from termwatch.sources.scratch import materialize

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
QUERY_EVERY, NEIGHBOURS = 20, 20
QUALITY_FOLDS, QUALITY_THRESHOLD = 5, 0.3
MIXTURE = mixing.Mixture(weights=(3, 1, 2), total=1.5, max_epochs=2)
REPEAT_BYTES = 400
# Repeats under REPEAT_BYTES aren't removed. These are the minimum lengths to report one and to count it as a passage.
REPORTED_REPEAT_BYTES, PASSAGE_WORDS = 200, 50
SHARDS = 16
LINE_DOCUMENTS, LINE_CHARS = 5, 40
CLUSTERS = 40
CLUSTER_PASSES = 5
CLUSTER_SEED = 2
DIMENSION = 64
CODE_PARTS, CODE_ENTRIES, CODE_PASSES = 16, 64, 2


def _load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


# Independent DuckDB reference queries for the sizes and targets of `source_mixture`, and for three full reports.
SOURCE_TARGETS_SQL = _load_sql("source_targets")
COMMON_LINES_SQL = _load_sql("common_lines")
EMBEDDING_CLUSTERS_SQL = _load_sql("embedding_clusters")
EMBEDDING_CODES_SQL = _load_sql("embedding_codes")


def read_table(spark: SparkSession, data_dir: FolderPath, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").path)


def is_held_out() -> Column:
    """Return whether a document is in the held-out fold, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % QUALITY_FOLDS == 0


def trusted_documents(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not held out."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )


def simhash_groups(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return each document's SimHash fingerprint in hex, and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def chat_digests(
    events: DataFrame,
    template: chat.ChatTemplate = chat.CHAT_ML,
    per_section: int = chat.MESSAGES_PER_SECTION,
) -> DataFrame:
    """Format an event log, parse the turns and loss-masked text back from the output, and hash both per conversation.

    Single-part conversations are hashed in the row where they were rendered. SHA-256 digests can't be merged, so the
    parts of longer conversations must be collected into one row. Only this audit requires that.
    """

    def build_digests(turns_text: Column, loss_text: Column) -> Column:
        loss_metrics = alias_columns(
            loss_chars=length(loss_text).cast("long"), loss_sha256=sha2(loss_text, 256)
        )
        return struct(sha2(turns_text, 256).alias("turns_sha256"), *loss_metrics)

    multipart_ids = (
        events.filter(chat.part_number(col("turn")) != 0).select("conv_id").distinct()
    )
    continuation_flags = multipart_ids.withColumns(
        {"part": lit(0).cast("long"), "goes_on": lit(True)}
    )
    rendered = chat.format_chats(events, template, messages_per_section=per_section)
    parts = rendered.join(continuation_flags, ["conv_id", "part"], "left")
    turn_lines = transform(
        "parsed", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    is_only_section = (col("section") == 0) & (size("parsed") < per_section)
    parsed = parts.withColumn("parsed", template.parse(col("text"))).withColumns(
        {
            "turns": array_join(turn_lines, ""),
            "loss": array_join(
                chat.extract_loss_texts(col("text"), col("loss_spans"), template), ""
            ),
            "whole": (col("part") == 0)
            & is_only_section
            & isnull("goes_on")
            & isnotnull("conv_id"),
        }
    )
    section_struct = struct("part", "section", "turns", "loss")
    conversations = parsed.groupBy("conv_id").agg(
        F.max(when(col("whole"), build_digests(col("turns"), col("loss")))).alias(
            "digests"
        ),
        sort_array(collect_list(when(~col("whole"), section_struct))).alias("parts"),
        *alias_columns(
            n_turns=F.sum(size("parsed")), formatted_chars=F.sum(length("text"))
        ),
    )
    digests = coalesce(
        "digests",
        build_digests(array_join("parts.turns", ""), array_join("parts.loss", "")),
    )
    return conversations.withColumn("digests", digests).select(
        "conv_id", "n_turns", "digests.*", "formatted_chars"
    )


def embedding_neighbours(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Score each document's quality, using only the positive labels outside the held-out fold for training."""
    scores = quality.score_quality(
        read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        *alias_columns(held_out=is_held_out(), score="score", predicted=predicted),
    )


def source_mixture(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Report how many words each document contributes to the mixture, along with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            *alias_columns(size=mixing.word_count(), identity=document_key()),
        )
    )
    plan = mixing.plan_mixture(sizes, MIXTURE, "size", "identity")
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def repeated_substrings(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Remove repeated 400-byte substrings, and report per-document removal counts and a digest of the remaining text.

    A 50-word passage is often under 400 bytes, so the report also covers repeats of at least 200 bytes: `n_repeated`
    counts their bytes, and `repeated_words` counts the words in the longest repeated span.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = transform(
        "repeated",
        lambda span: struct(
            *alias_columns(size=span.end - span.start, start=span.start)
        ),
    )
    longest_repeat = substring(
        text_bytes(), array_max(spans).start + 1, array_max(spans).size
    )
    report_cols = alias_columns(
        n_bytes=length(text_bytes()).cast("long"),
        n_removed=(length(text_bytes()) - length("kept")).cast("long"),
        n_spans=size("removed").cast("long"),
        kept_sha256=sha2("kept", 256),
        n_repeated=aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.size
        ),
        repeated_words=mixing.word_count(longest_repeat.cast("string")),
    )
    report = substrings.remove_repeats(
        docs, REPEAT_BYTES, REPORTED_REPEAT_BYTES
    ).select("doc_id", *report_cols)
    has_passage = (col("n_removed") > 0) | (col("repeated_words") >= PASSAGE_WORDS)
    return report.withColumn("has_repeated_passage", has_passage)


def shard_manifest(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating duplicate texts where capacity allows."""
    text = text_bytes()
    metric_cols = alias_columns(
        size=length(text).cast("long") + 1,
        text_crc32=crc32(text),
        digest=unhex(md5(text)),
    )
    docs = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", *metric_cols)
    )
    assigned = sharding.assign_shards(
        docs, sharding.equal_text_links(docs, "digest"), SHARDS, "size", digest="digest"
    )
    shard_cols = alias_columns(
        law=lit("bytes"), shard="shard", slot="slot", grown_shard=lit(None).cast("int")
    )
    return assigned.select("doc_id", "size", "text_crc32", *shard_cols)


def benchmark_leaks(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the position of the closest match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_with_leaks = decontamination.find_leaks(
        docs, read_table(spark, data_dir, "benchmark")
    )
    best_match = get("leaks", 0)
    report_cols = alias_columns(
        contaminated=size("leaks") > 0,
        n_items=size("leaks").cast("long"),
        item_id=best_match.item_id,
    )
    match_cols = alias_columns(
        similarity=best_match.similarity,
        leak_start=best_match.start,
        leak_end=best_match.end,
    )
    return docs_with_leaks.select("doc_id", *report_cols, *match_cols)


def document_licenses(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """List the known licences that each document reproduces or declares, and the most restrictive category."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    license_cols = alias_columns(
        n_licenses=size("licenses").cast("long"), licenses=array_join("licenses", ",")
    )
    return scanned.select(
        "doc_id", *license_cols, "category", "is_license_text", "digest"
    )


def personal_data(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Count and hash each document's validated PII matches, and list them together with the tagger's detections."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tagged = pii.find_personal_data(
        docs, pii.train_tagger(generate_training_examples(spark))
    )
    pattern_spans = F.filter("spans", lambda span: ~span.learned)

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    span_cols = alias_columns(
        base_sha256=sha2(format_spans(pattern_spans), 256),
        spans=format_spans(col("spans")),
    )
    span_count = size("spans").cast("long")
    total_cols = alias_columns(
        n_learned=span_count - size(pattern_spans),
        n_spans=span_count,
        has_personal_data=span_count > 0,
    )
    return tagged.select(
        "doc_id", *map(count_matches, PATTERN_KINDS), *span_cols, *total_cols
    )


def common_lines(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Drop long lines shared by at least five documents from all but the last, and hash each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    count_cols = alias_columns(
        n_lines=col("n_lines").cast("long"),
        n_dropped=size("dropped_lines").cast("long"),
    )
    cleaned = lines.drop_common_lines(docs, LINE_DOCUMENTS, LINE_CHARS)
    return cleaned.select(
        "doc_id", *count_cols, sha2(text_bytes(), 256).alias("kept_sha256")
    )


def embedding_clusters(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Assign valid embeddings to 40 clusters, and report each cluster's inertia and centroid digest."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    centroids = clustering.fit_centroids(
        vectors, CLUSTERS, DIMENSION, CLUSTER_PASSES, CLUSTER_SEED
    )
    assignments = materialize(
        clustering.assign_clusters(vectors, centroids)
        .drop("embedding")
        .dropna(subset="cluster")
    )
    digests = lit([_array_digest(point) for point in centroids.points]).cast(
        "array<string>"
    )
    summary_cols = {
        "inertia": assignments.agg(try_sum("distance")).scalar(),
        "centroid_sha256": digests[col("cluster")],
    }
    clusters = (
        assignments.groupBy("cluster")
        .agg(try_sum("distance").alias("cluster_inertia"))
        .withColumns(summary_cols)
    )
    return assignments.join(broadcast(clusters), "cluster").select(
        *assignments.columns, *clusters.columns[1:]
    )


def embedding_codes(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Quantise valid embeddings to 16-byte codes, and report the error per vector and per label.

    If the table contains vectors of different dimensions, separate codebooks are trained for each dimension.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", struct("label").alias("label")
    )

    def train_and_encode(dimension: int) -> DataFrame:
        codebooks = vector_codes.train_codebooks(
            vectors, dimension, CODE_PARTS, CODE_ENTRIES, CODE_PASSES
        )
        encoded = (
            vector_codes.encode_vectors(vectors, codebooks)
            .drop("embedding")
            .dropna(subset="code")
        )
        return encoded.withColumn(
            "codebooks_sha256", lit(_array_digest(codebooks.entries))
        )

    dimensions = vectors.agg(collect_set(array_size("embedding"))).first()[0]
    codes = materialize(union_by_name(map(train_and_encode, dimensions or [DIMENSION])))
    with_label_error = lookup_join(
        codes,
        codes.groupBy("label").agg(try_sum("error").alias("label_error")),
        "label",
    )
    return with_label_error.select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        "codebooks_sha256",
    )


def _array_digest(values: np.ndarray) -> str:
    return sha256(",".join(map(str, values.ravel().tolist())).encode()).hexdigest()
