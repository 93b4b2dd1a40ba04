"""Detect benchmark test items in training text, including edited or paraphrased copies.

Word n-grams are counted across all items. Rare n-grams become seeds, while long common ones identify template text,
such as instructions, which is excluded from scoring. The corpus is scanned for seeds, and the passage around each hit
is aligned with the item using Smith-Waterman. Word matching ignores case and punctuation.

Items are indexed and broadcast in blocks of bounded size, with one corpus scan per block, so the search never shuffles
the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from termwatch.functions.aggregates import sum_or_zero
from termwatch.functions.columns import alias_columns
from termwatch.llm.characters import CharBuffer
from termwatch.llm.execution import (
    broadcast_fields,
    document_key,
    join_packed_rows,
    map_texts,
    columns_to_numpy,
    operator_scope,
    text_bytes,
    unpack_rows,
)
from termwatch.llm.item_index import ItemIndex, LeakSettings, ngram_hashes
from termwatch.llm.leak_search import WINDOW, find_in_texts
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.sources.scratch import materialize

# Per-item overhead added to the text size when sizing blocks.
_BYTES_PER_ITEM = 16
_LEAKS_SCHEMA = (
    "array<struct<similarity: double, score: int, item_id: long, start: int, end: int>>"
)


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a `leaks` column with the best alignment of each item found in the text, by descending similarity.

    Each leak has the `item_id`, the alignment `score`, its `similarity` (1 for a verbatim copy of the whole item), and
    its `start` and exclusive `end` in code points. Template text is excluded from all of these. A copy is detected if
    it meets the score threshold and contains at least one of the item's seeds, independently of other documents.

    `benchmark_df` has a long `item_id` and a `text`. Items are deduplicated by text, keeping the smallest id. An item
    shorter than a seed would match everywhere, so it only matches texts with no other words. Null texts are treated as
    empty, long texts are searched in full, and both inputs may have null ids. Duplicate rows are preserved, and an
    existing `leaks` column is overwritten. An empty benchmark yields no leaks, and an empty corpus returns no rows.
    """
    joined_df = join_packed_rows(
        docs_df, document_key(), _leaks_by_document(docs_df, benchmark_df, settings)
    )
    return unpack_rows(joined_df, leaks=coalesce("leaks", array().cast(_LEAKS_SCHEMA)))


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows for which `find_leaks` finds no leaks, preserving all columns."""
    contaminated_keys_df = _leaks_by_document(docs_df, benchmark_df, settings).select(
        "key"
    )
    return unpack_rows(
        join_packed_rows(docs_df, document_key(), contaminated_keys_df, "left_anti")
    )


def _leaks_by_document(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings
) -> DataFrame:
    with operator_scope(docs_df.sparkSession) as persist_result:
        leaks_df = union_by_name(
            _search_index(docs_df, index, settings)
            for index in build_item_indexes(benchmark_df, settings)
        )
        return persist_result(
            leaks_df.groupBy("key").agg(
                sort_array(collect_set("leak"), asc=False).alias("leaks")
            )
        )


def build_item_indexes(
    benchmark_df: DataFrame, settings: LeakSettings
) -> Iterator[ItemIndex]:
    """Yield one index per block of items. N-gram frequencies are counted across all blocks."""
    deduplicated_df = benchmark_df.groupBy(text_bytes().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    hashes = map_texts(
        "text",
        partial(_hash_texts, settings),
        "words array<long>, ngrams array<array<long>>",
    )
    item_cols = alias_columns(
        item=xxhash64("text"), size=F.length("text") + _BYTES_PER_ITEM, hashes=hashes
    )
    items_df = materialize(deduplicated_df.select("item_id", *item_cols))

    by_kind_df = items_df.select(
        "item", posexplode("hashes.ngrams").alias("kind", "ngrams")
    )
    ngrams_df = by_kind_df.select(
        "item", "kind", posexplode("ngrams").alias("place", "ngram")
    )
    counts_df = ngrams_df.groupBy("ngram").agg(count_distinct("item").alias("holders"))
    common_df = materialize(
        lookup_join(
            ngrams_df,
            counts_df.filter(col("holders") > settings.max_holders),
            "ngram",
            "inner",
        )
    )

    num_blocks = max(
        1,
        math.ceil(items_df.agg(sum_or_zero("size")).first()[0] / settings.block_bytes),
    )
    for block_id in range(num_blocks):
        in_block = pmod("item", lit(num_blocks)) == block_id
        block = (
            items_df.filter(in_block)
            .select("item", "item_id", "hashes.words")
            .toArrow()
            .sort_by("item")
        )
        yield _build_block_index(
            block, common_df.filter(in_block).drop("ngram").toArrow(), settings
        )


def _hash_texts(settings: LeakSettings, texts: list[bytes]) -> list[tuple]:
    """Return each text's word hashes and its n-gram hashes at the seed length and the minimum template length."""
    words = CharBuffer(texts).words()
    bounds = np.searchsorted(words.owners, np.arange(len(texts) + 1))

    def split_by_text(starts: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
        return np.split(hashes.view(np.int64), np.searchsorted(starts, bounds[1:-1]))

    ngram_lengths = settings.seed_words, settings.min_words
    ngrams = zip(
        *(
            split_by_text(*ngram_hashes(words.hashes, bounds, length))
            for length in ngram_lengths
        )
    )
    return list(zip(split_by_text(np.arange(bounds[-1]), words.hashes), ngrams))


def _build_block_index(
    block: pa.Table, common_ngrams: pa.Table, settings: LeakSettings
) -> ItemIndex:
    word_lists = block["words"].combine_chunks()
    words = word_lists.flatten().to_numpy().view(np.uint64)
    bounds = np.append(0, np.cumsum(word_lists.value_lengths().to_numpy()))
    item_hashes, kinds, positions, counts = columns_to_numpy(
        common_ngrams, "item", "kind", "place", "holders"
    )
    doc_freqs = np.zeros((2, len(words)), np.int64)
    doc_freqs[
        kinds,
        bounds[np.searchsorted(block["item"].to_numpy(), item_hashes)] + positions,
    ] = counts
    return ItemIndex.of(
        block["item_id"].to_pylist(), words, bounds, doc_freqs, settings
    )


def _search_index(
    docs_df: DataFrame, index: ItemIndex, settings: LeakSettings
) -> DataFrame:
    """Return one (`key`, `leak`) row for each indexed item found in each document."""
    with broadcast_fields(docs_df.sparkSession, index) as get_index:
        leaks = map_texts(
            "text",
            lambda texts: find_in_texts(texts, get_index(), settings),
            _LEAKS_SCHEMA,
            WINDOW,
        )
        leaks_df = docs_df.select(*alias_columns(key=document_key(), leaks=leaks))
        return materialize(leaks_df.select("key", explode("leaks").alias("leak")))
