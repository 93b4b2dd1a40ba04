"""Near-duplicate detection by SimHash fingerprints and pigeonring filtering.

Split two fingerprints that differ in at most d bits into m segments, arranged in a ring. Then some segment
starts a chain whose first n segments differ in at most n * d / m bits, for every n (Qin and Xiao, "Pigeonring",
2018). The chain's prefix determines which fingerprints share a bucket, and the remaining segments prune each
bucket's candidate pairs before the full Hamming distance is computed. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
)
from xxhash import xxh64_intdigest

from termwatch.functions.columns import ColumnOrName, alias_columns
from termwatch.llm.arrays import expand_ranges, find_run_ends, batch_by_weight
from termwatch.llm.components import find_component_roots, build_star_forest
from termwatch.llm.execution import (
    Batches,
    document_key,
    join_packed_rows,
    map_batches,
    map_texts,
    columns_to_numpy,
    operator_scope,
    unpack_rows,
    rebatch_by_group,
)
from termwatch.operators.joins import lookup_join
from termwatch.operators.ranking import nulls_last_key
from termwatch.sources.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
# Bucket keys are sized so that a fingerprint collides with about this many unrelated ones.
TARGET_BUCKET_SIZE = 32
# Larger buckets are split into blocks of about this size, and each pair of blocks is compared independently.
BLOCK_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null texts and texts without
    words have fingerprint 0 and are matched like any other; long texts are not truncated. Duplicate rows are all
    returned. A row with a null id still connects its neighbours, and `component_id` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    with operator_scope(docs.sparkSession) as persist:
        members = persist(_component_members(docs, shingle_words, max_distance))
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each of the `near_duplicate_groups`, with all its columns.

    Ties are broken by the lower text hash, and rows with the same id and text are deduplicated. The set of dropped
    keys grows with the corpus, so it is never broadcast. Texts are shuffled once for the join, without a sort.
    """
    with operator_scope(docs.sparkSession) as persist:
        members = materialize(_component_members(docs, shingle_words, max_distance))
        aggregates = alias_columns(
            winner=min_by("key", nulls_last_key("doc_id", "key")), rows=count("*")
        )
        duplicates = lookup_join(
            members,
            members.groupBy("root").agg(*aggregates).filter("rows > 1"),
            "root",
            "inner",
        )
        key_stats = duplicates.groupBy("key").agg(
            *alias_columns(wins=bool_or(col("key") == col("winner")), rows=count("*"))
        )
        affected_keys = persist(key_stats.filter("NOT wins OR rows > 1").drop("rows"))
    deduplicated = join_packed_rows(
        docs, document_key(), affected_keys.hint("shuffle_hash"), "left_anti"
    )
    if not (repeated_keys := affected_keys.filter("wins")).isEmpty():
        deduplicated = deduplicated.unionByName(
            join_packed_rows(
                docs, document_key(), repeated_keys, "left_semi"
            ).dropDuplicates(["key"])
        )
    return unpack_rows(deduplicated)


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a long: a bit is set if it is set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    is a single shingle.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


@dataclass(frozen=True)
class Ring:
    """Pigeonring segment layout and per-chain distance budgets for a given maximum Hamming distance."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )

    @property
    def segments(self) -> int:
        """Number of segments, chosen so that a chain's budget is 0 for the first two, then grows by one bit every two."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: Sequence[int]) -> int:
        """Return the bitmask of the segments at the given offsets from `start`."""
        boundaries = [
            1 << (FINGERPRINT_BITS * segment // self.segments)
            for segment in range(self.segments + 1)
        ]
        selected = [(start + offset) % self.segments for offset in offsets]
        return sum(
            boundaries[segment + 1] - boundaries[segment] for segment in selected
        )

    def probes(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask of matching bits) for every way a chain of `length` segments can stay within budget."""
        matching_offsets = [
            [offset for offset in range(length) if offset not in differing]
            for differing in combinations(range(length), self.budget(length))
            if all(
                mismatches <= self.budget(offset + 1)
                for mismatches, offset in enumerate(differing, start=1)
            )
        ]
        return [
            (start, self.mask(start, offsets))
            for start in range(self.segments)
            for offsets in matching_offsets
        ]

    def chain_length_for(self, num_fingerprints: int) -> int:
        """Return the shortest chain length that keeps buckets small. Longer chains replicate each fingerprint more."""
        for length in range(2, self.segments, 2):
            key_bits = (
                (length - self.budget(length)) * FINGERPRINT_BITS // self.segments
            )
            if num_fingerprints <= TARGET_BUCKET_SIZE << key_bits:
                return length
        return self.segments

    def viable(self, differences: np.ndarray, start: int) -> np.ndarray:
        """Return the indices of the XORed pairs whose chain from `start` stays within budget around the whole ring.

        Each step checks only the pairs that passed the previous one, and the last step is the full Hamming check.
        """
        candidates = np.arange(len(differences))
        for length in (*range(4, self.segments, 2), self.segments):
            within_budget = np.bitwise_count(
                differences & np.uint64(self.mask(start, range(length)))
            ) <= self.budget(length)
            candidates = candidates[within_budget]
            differences = differences[within_budget]
        return candidates


def spanning_links(
    fingerprints: DataFrame, ring: Ring, chain_length: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (`node`, `parent`) over distinct fingerprints, with the same connectivity as all matching pairs.

    `chain_length` and `block_size` only affect performance, not the connected components.
    """
    starts, masks = zip(*ring.probes(chain_length))
    signed_masks = lit(np.array(masks, np.uint64).view(np.int64))
    probed = fingerprints.select(
        "fingerprint", posexplode(signed_masks).alias("probe", "mask")
    )
    bucket = struct("probe", col("fingerprint").bitwiseAND(col("mask")).alias("bits"))
    entries = probed.select(bucket.alias("bucket"), "fingerprint")

    block_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / block_size).cast("int").alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1))
    replicated = lookup_join(
        entries, materialize(block_counts.filter("blocks > 1")), "bucket"
    ).select(
        "bucket.*",
        "fingerprint",
        *alias_columns(
            own=pmod(F.hash("fingerprint"), num_blocks),
            other=explode(sequence(lit(0), num_blocks - 1)),
        ),
    )
    tiles = replicated.withColumns(
        {"low": least("own", "other"), "high": greatest("own", "other")}
    ).drop("other")
    tile_keys = ("probe", "bits", "low", "high")
    sorted_tiles = tiles.repartition(*tile_keys).sortWithinPartitions(*tile_keys, "own")

    def find_edges(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_group(batches, *tile_keys):
            probe, bits, low, high, block_ids, hashes = columns_to_numpy(
                batch, *tile_keys, "own", "fingerprint"
            )
            # Within a block, compare each row with the rows after it. Across two blocks, compare it with the other block.
            pair_starts = np.where(
                low == high,
                np.arange(1, len(batch) + 1),
                find_run_ends(probe, bits, low, high, block_ids),
            )
            pair_counts = find_run_ends(probe, bits, low, high) - pair_starts
            chain_starts = np.array(starts)[probe]
            for start in np.unique(chain_starts).tolist():
                row_indices = np.flatnonzero(chain_starts == start)
                for chunk in (
                    row_indices[part]
                    for part in batch_by_weight(
                        pair_counts[row_indices], _PAIR_BATCH_SIZE
                    )
                ):
                    left = np.repeat(hashes[chunk], pair_counts[chunk])
                    right = hashes[
                        expand_ranges(pair_starts[chunk], pair_counts[chunk])
                    ]
                    matches = ring.viable((left ^ right).view(np.uint64), start)
                    yield build_star_forest(left[matches], right[matches])

    return map_batches(sorted_tiles, find_edges, "node long, parent long")


def _component_members(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `fingerprint` and `root`, the representative fingerprint of its component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    ring = Ring(max_distance)
    columns = alias_columns(
        key=document_key(), fingerprint=fingerprint("text", shingle_words)
    )
    fingerprints = materialize(docs.select("doc_id", *columns))
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    edges = spanning_links(distinct, ring, ring.chain_length_for(distinct.count()))
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    return lookup_join(fingerprints, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    hashes = [_shingle_hashes(text, shingle_words) for text in texts]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    # Building a histogram of byte values and expanding it to bits takes an eighth of the steps of counting bits directly.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
