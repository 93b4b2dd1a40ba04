"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

A rotation learned by iterative quantisation (Gong and Lazebnik, 2011) encodes vectors as binary codes, with one hash
table for each of a code's m substrings. A code within m * (r + 1) - 1 bits of the query code is within r bits of it in
at least one substring, so probing every table at radius r retrieves all such codes (Norouzi, Punjani and Fleet, 2012).
The radius grows until it contains enough candidates, which are then reranked using their original vectors.

Codes capture direction only, so the index is partitioned into bands by vector norm, within which direction dominates
the inner product, and then by id into shards of bounded size. Every query first searches the highest-norm bands. An
inner product is at most the product of the two norms, so bands that cannot match the first-pass results are pruned.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    expr,
    hypot,
    lit,
    log,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from termwatch.functions.columns import to_indicator, alias_columns
from termwatch.llm.execution import collect_hash_sample, literal_table, operator_scope
from termwatch.operators.joins import union_by_name
from termwatch.operators.ranking import nulls_last_key
from termwatch.sources.scratch import materialize

# Maximum ratio between the norms of two vectors in the same shard.
LENGTH_RATIO = 1.1
# Minimum fraction of the vectors searched in the first pass. Does not affect the result.
_FIRST_PASS_FRACTION = 0.1
# Pruning tolerance, measured in bands. Much larger than the rounding error of a norm or a score.
_BAND_MARGIN = 1e-6
_ROTATION_STEPS = 15
_BITMAP_WORD_DTYPE = np.dtype("<u8")
_MATCHES_SCHEMA = (
    "query_no long, query_id long, vec_id long, score double, is_equal boolean"
)


@dataclass(frozen=True)
class IndexSettings:
    substrings: int = 20
    substring_bits: int = 13
    # Minimum number of candidates each shard reranks per requested neighbour. Higher values improve recall.
    candidates_per_neighbour: int = 40
    # Maximum sample size for learning the rotation; all vectors are still indexed.
    training_rows: int = 8192
    # A shard is shuffled and indexed once per block, and a block is shuffled once per shard; equal sizes shuffle least.
    shard_rows: int = 16_384
    query_block_rows: int = 16_384


@dataclass(frozen=True)
class BinaryEncoder:
    centre: np.ndarray
    rotation: np.ndarray
    substring_bits: int

    @classmethod
    def fit(cls, vectors: np.ndarray, settings: IndexSettings) -> BinaryEncoder:
        """Fit the encoder by alternately updating the codes and the rotation that minimises quantisation error."""
        directions = _unit_vectors(vectors)
        centre = directions.mean(axis=0)
        centred = directions - centre
        shape = (vectors.shape[1], settings.substrings * settings.substring_bits)
        cross_covariance = np.random.default_rng(0).standard_normal(shape, np.float32)
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            # Adding the current rotation preserves it in directions that the sample doesn't span.
            cross_covariance = centred.T @ np.sign(centred @ rotation) + rotation
        return cls(centre, rotation, settings.substring_bits)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of integer substrings."""
        bits = (_unit_vectors(vectors) - self.centre) @ self.rotation > 0
        bit_weights = (1 << np.arange(self.substring_bits)).astype(np.uint16)
        return bits.reshape(len(vectors), -1, self.substring_bits) @ bit_weights


class MultiIndex:
    """One lookup table per substring, mapping a value and a Hamming radius to a bitmap of the rows within that radius.

    Each table indexes the high and low halves of its substring separately. A probe then combines a few bitmaps, one for
    each way of splitting the radius between the halves, instead of looking up thousands of individual values.
    """

    def __init__(self, codes: np.ndarray, substring_bits: int) -> None:
        self._rows, self._tables = codes.shape
        self._words = _pack_codes(codes).T.copy()
        self._high_bits = (substring_bits + 1) // 2
        self._low_bits = substring_bits // 2
        highs, lows = np.divmod(codes, 1 << self._low_bits)
        self._highs, self._lows = _hamming_ball_bitmaps(
            highs, self._high_bits
        ), _hamming_ball_bitmaps(lows, self._low_bits)

    def nearest(self, code: np.ndarray, min_rows: int) -> np.ndarray:
        """Return the rows in the smallest Hamming ball around `code` with `min_rows` rows, or all rows if too few."""
        min_rows = min(min_rows, self._rows)
        query_words = _pack_codes(code[None]).T
        seen = np.zeros(self._highs.shape[-1], _BITMAP_WORD_DTYPE)
        rows = np.empty(0, np.intp)
        distances = np.empty(0, np.uint16)
        radius = self._tables * (self._high_bits + self._low_bits)
        for probe_radius, table_bitmaps in enumerate(self.probe(code)):
            # Probing one more table at this radius makes the search exhaustive for one more bit of total distance.
            hits = np.bitwise_or.reduce(
                table_bitmaps[: radius + 1 - self._tables * probe_radius]
            )
            new_rows = np.flatnonzero(
                np.unpackbits((hits & ~seen).view(np.uint8), bitorder="little").view(
                    bool
                )
            )
            seen |= hits
            new_distances = np.bitwise_count(
                self._words.take(new_rows, axis=1) ^ query_words
            ).sum(axis=0, dtype=np.uint16)
            rows = np.concatenate([rows, new_rows])
            distances = np.concatenate([distances, new_distances])
            if len(rows) >= min_rows:
                radius = int(np.partition(distances, min_rows - 1)[min_rows - 1])
                within_radius = np.flatnonzero(distances <= radius)
                rows = rows.take(within_radius)
                distances = distances.take(within_radius)
            if radius < self._tables * (probe_radius + 1):
                break
        return rows

    def probe(self, code: np.ndarray) -> Iterator[np.ndarray]:
        """For each radius from 0, yield every table's bitmap of the rows within that radius of the code's substring."""
        tables, (high, low) = np.arange(self._tables), np.divmod(
            code, 1 << self._low_bits
        )
        highs = self._highs[:, tables, high]
        lows = self._lows[:, tables, low]
        for radius in range(self._high_bits + self._low_bits + 1):
            high_radii = range(
                max(0, radius - self._low_bits), min(radius, self._high_bits) + 1
            )
            yield reduce(
                np.bitwise_or,
                (
                    highs[high_radius] & lows[radius - high_radius]
                    for high_radius in high_radii
                ),
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and the exact inner product `score`.

    Both inputs need a long `vec_id` and an array `embedding`; other columns are ignored. Rows whose vector is null,
    zero, or contains a null or non-finite value are dropped. Rows with null or duplicate ids are kept, so a duplicated
    query gets its results twice. A query is compared with vectors of the same dimension, excluding its self-match: one
    row with the same id and vector. Ties are broken by ascending id, nulls last. If either input is empty, the result
    is empty.
    """
    if k < 1 or not 1 <= settings.substring_bits <= 16:
        raise ValueError(
            "k must be positive, and a substring must have from 1 to 16 bits"
        )
    spark = vectors.sparkSession
    dimension = F.size("embedding")
    with operator_scope(spark) as keep:
        indexed = materialize(_prepare_vectors(vectors).drop("length"))
        asked = materialize(_prepare_vectors(queries).drop("band"))
        matches = [
            _find_matches(
                indexed.filter(dimension == size),
                asked.filter(dimension == size),
                k,
                settings,
            )
            for (size,) in indexed.select(dimension)
            .intersect(asked.select(dimension))
            .collect()
        ]
        return keep(
            _rank_top_k(
                union_by_name(matches or [literal_table(spark, [], _MATCHES_SCHEMA)]), k
            )
        )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid vectors and add the L2 norm as `length`, its `band`, and a `row_no` to distinguish duplicates."""
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    with_norm = rows.select(
        col("vec_id").cast("long"), "embedding", norm.alias("length")
    )
    derived_columns = alias_columns(
        band=F.round(log(LENGTH_RATIO, "length")).cast("int"),
        row_no=monotonically_increasing_id(),
    )
    return with_norm.filter((col("length") > 0) & (col("length") < math.inf)).select(
        "*", *derived_columns
    )


def _find_matches(
    indexed: DataFrame, asked: DataFrame, k: int, settings: IndexSettings
) -> DataFrame:
    """For one dimension, return each query's top `k` + 1 matches per searched shard, allowing for a self-match."""
    encoder = BinaryEncoder.fit(
        _embedding_matrix(
            collect_hash_sample(indexed.select("embedding"), settings.training_rows)
        ),
        settings,
    )
    # Cap duplicates at k + 1: no result can use more, and they would all hash to the same shard and skew it.
    duplicate_rank = row_number().over(
        Window.partitionBy("vec_id", xxhash64("embedding")).orderBy("row_no")
    )
    indexed = materialize(
        indexed.withColumn("repeat", duplicate_rank)
        .filter(col("repeat") <= k + 1)
        .drop("repeat", "row_no")
    )

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            shard, block, encoder, k + 1, k * settings.candidates_per_neighbour
        )

    def search_bands(queries: DataFrame, rows_by_band: Mapping[int, int]) -> DataFrame:
        cells = _cells(indexed, queries, rows_by_band, settings)
        shards, blocks = (df.groupBy("band", "shard", "block") for df in cells)
        return shards.cogroup(blocks).applyInArrow(search_cell, _MATCHES_SCHEMA)

    first_pass_bands, remaining_bands = _split_bands(indexed, k + 1)
    matches = search_bands(
        asked.withColumn("lowest_band", lit(-math.inf)), first_pass_bands
    )
    if not remaining_bands:
        return matches
    matches = materialize(matches)
    return matches.unionByName(
        search_bands(
            materialize(_with_lowest_band(asked, matches, k + 1)), remaining_bands
        )
    )


def _split_bands(
    indexed: DataFrame, min_rows: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Return row counts by band for the highest-norm bands, covering at least `min_rows` rows, and for the rest."""
    # The range of a double spans about 15,000 bands, which bounds the collect here and in `_cells`.
    band_counts = sorted(indexed.groupBy("band").count().collect(), reverse=True)
    cumulative_counts = np.cumsum([count for _, count in band_counts])
    split_index = (
        np.searchsorted(
            cumulative_counts,
            max(min_rows, _FIRST_PASS_FRACTION * cumulative_counts[-1]),
        )
        + 1
    )
    return dict(band_counts[:split_index]), dict(band_counts[split_index:])


def _with_lowest_band(asked: DataFrame, matches: DataFrame, top_n: int) -> DataFrame:
    """Add `lowest_band`, the lowest band whose norms are large enough to tie with a query's match at rank `top_n`."""
    rank = row_number().over(Window.partitionBy("query_no").orderBy(desc("score")))
    is_valid_bound = col("score").between(sys.float_info.min, sys.float_info.max)
    cutoffs = matches.withColumn("place", rank).filter(
        (col("place") == top_n) & is_valid_bound
    )
    with_cutoff = asked.join(
        cutoffs.select(*alias_columns(row_no="query_no", score="score")),
        "row_no",
        "left",
    )
    lowest_band = (
        log(LENGTH_RATIO, "score") - log(LENGTH_RATIO, "length") - 0.5 - _BAND_MARGIN
    )
    return with_cutoff.select(
        *asked.columns, coalesce(lowest_band, lit(-math.inf)).alias("lowest_band")
    )


def _cells(
    indexed: DataFrame,
    asked: DataFrame,
    rows_by_band: Mapping[int, int],
    settings: IndexSettings,
) -> tuple[DataFrame, DataFrame]:
    """Replicate both inputs across the cogroup keys (`band`, `shard`, `block`), pairing shards with query blocks.

    A band's block count depends on how many queries search it, so a band with no queries is never shuffled.
    """
    bands = explode(lit(np.array(list(rows_by_band), np.int32)))
    band_queries = (
        asked.withColumn("band", bands)
        .filter("band >= lowest_band")
        .drop("length", "lowest_band")
    )
    num_shards = _band_partition_count(rows_by_band, settings.shard_rows)
    num_blocks = _band_partition_count(
        dict(band_queries.groupBy("band").count().collect()), settings.query_block_rows
    )
    shard_ids, block_ids = (
        explode(sequence(lit(0), count - 1)) for count in (num_shards, num_blocks)
    )
    return (
        indexed.select(
            "*",
            *alias_columns(shard=pmod(F.hash("vec_id"), num_shards), block=block_ids),
        ),
        band_queries.select(
            "*",
            *alias_columns(shard=shard_ids, block=pmod(F.hash("row_no"), num_blocks)),
        ),
    )


def _band_partition_count(
    rows_by_band: Mapping[int, int], rows_per_partition: int
) -> Column:
    """Return the number of partitions needed for each row's `band`, or null if the band is not in `rows_by_band`."""
    partition_counts = [
        math.ceil(row_count / rows_per_partition) for row_count in rows_by_band.values()
    ]
    counts_by_band = map_from_arrays(
        *(
            lit(np.array(values, np.int32))
            for values in (list(rows_by_band), partition_counts)
        )
    )
    return try_element_at(counts_by_band, col("band"))


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    encoder: BinaryEncoder,
    top_n: int,
    num_candidates: int,
) -> pa.Table:
    matches = [tuple(np.empty(0, dtype) for dtype in (np.intp, np.intp, float, bool))]
    shard = shard.sort_by("vec_id")
    if len(shard) and len(block):
        vectors = _embedding_matrix(shard)
        queries = _embedding_matrix(block)
        index = MultiIndex(encoder.encode(vectors), encoder.substring_bits)
        for query_index, (query, code) in enumerate(
            zip(queries, encoder.encode(queries))
        ):
            rows = index.nearest(code, num_candidates + 1)
            # Unlike a matrix product, this sums every row in the same order, so identical vectors tie exactly.
            scores = (vectors.take(rows, axis=0) * query).sum(axis=1)
            best = np.lexsort((rows, -scores))[:top_n]
            is_equal = (vectors[rows[best]] == query).all(axis=1)
            matches.append(
                (np.full(len(best), query_index), rows[best], scores[best], is_equal)
            )
    query_indices, vector_indices, scores, is_equal = map(np.concatenate, zip(*matches))
    query_columns = {
        "query_no": block["row_no"].take(query_indices),
        "query_id": block["vec_id"].take(query_indices),
    }
    return pa.table(
        query_columns
        | {
            "vec_id": shard["vec_id"].take(vector_indices),
            "score": scores,
            "is_equal": is_equal,
        }
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Rank each query's matches and keep the top `k`, excluding the first self-match."""
    query_window = Window.partitionBy("query_no")
    rank = col("place")
    ranked = matches.withColumn(
        "place",
        row_number().over(
            query_window.orderBy(desc("score"), nulls_last_key("vec_id"))
        ),
    )
    self_match_rank = F.min(
        when(expr("is_equal AND query_id <=> vec_id"), rank).otherwise(k + 1)
    ).over(query_window)
    neighbours = (
        ranked.filter(rank <= k + 1)
        .withColumn("own_place", self_match_rank)
        .filter("place != own_place")
    )
    return neighbours.select(
        "query_id",
        (rank - to_indicator(rank > col("own_place"))).alias("rank"),
        "vec_id",
        "score",
    )


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _hamming_ball_bitmaps(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Build bitmaps, indexed by radius, column and value, of the rows within that Hamming radius of the value."""
    rows, columns = np.indices(values.shape)
    exact_matches = np.zeros(
        (values.shape[1], 1 << num_bits, math.ceil(len(values) / 64)),
        _BITMAP_WORD_DTYPE,
    )
    np.bitwise_or.at(
        exact_matches,
        (columns, values, rows // 64),
        1 << (rows % 64).astype(_BITMAP_WORD_DTYPE),
    )
    bitmaps = np.repeat(exact_matches[None], num_bits + 1, axis=0)
    for column_bitmaps in bitmaps.swapaxes(0, 1):
        for bit in range(num_bits):
            column_bitmaps[1:] |= column_bitmaps[:-1].take(
                np.arange(1 << num_bits) ^ (1 << bit), axis=1
            )
    return bitmaps


def _pack_codes(codes: np.ndarray) -> np.ndarray:
    """Pack four substrings into each 64-bit word for computing Hamming distances."""
    padded = np.zeros((len(codes), 4 * math.ceil(codes.shape[1] / 4)), np.uint16)
    padded[:, : codes.shape[1]] = codes
    return padded.view(np.uint64)
