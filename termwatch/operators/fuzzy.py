"""Fuzzy joins by edit distance, using blocking to find every match without comparing all pairs.

Each reference key is split into segments. Since k edits affect at most k segments, the remaining segments appear
unchanged in the mistyped key, shifted only by earlier insertions and deletions. Both sides therefore mask every
combination of k segments, the *gaps*, and keys that agree on the remainder form a block. Keys are compared only within
a block.

Because everything outside the gaps must agree, a prefix shared by all keys does not inflate block sizes, and long keys
produce no more blocks than short ones. If many keys still differ only inside the gaps, the gaps are split into segments
recursively, down to single characters.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    right,
    sequence,
    struct,
    substring,
    xxhash64,
)

from termwatch.functions.columns import alias_columns
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.sources.scratch import materialize, scratch_scope

# Approximate total number of segments that a key's gaps are split into.
NUM_SEGMENTS = 12
# Blocks with more query keys than this are split.
MAX_BLOCK_SIZE = 64

_MEMBER_COLUMNS = ("domain", "key", "length", "gaps")


def find_nearest_keys(
    queries: DataFrame,
    known: DataFrame,
    max_distance: int,
    max_block: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return the `find_close_pairs` matches at each query key's smallest nonzero distance, including ties.

    Distances are tried in ascending order, so a key with a close match never generates its many more distant ones.
    """
    if max_distance < 1:
        raise ValueError("max_distance must be at least 1")
    match_dfs = []
    for distance in range(1, max_distance + 1):
        match_dfs.append(
            find_close_pairs(queries, known, distance, max_block).filter(
                col("distance") == distance
            )
        )
        queries = queries.join(match_dfs[-1], ["domain", "key"], "left_anti")
    return union_by_name(match_dfs)


def find_close_pairs(
    queries: DataFrame,
    known: DataFrame,
    max_distance: int,
    max_block: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Pair each query `key` with every known `match` in its `domain` whose `distance` is at most `max_distance`.

    Both inputs need `domain` and `key` columns, and should be materialized because they are read several times. Rows
    with a null in either column never match. Distance is the Levenshtein distance over code points, without
    normalisation. `max_block` affects performance only, not the result.
    """
    with scratch_scope() as persist_result:
        reference_df = known.select("domain", "key", length("key").alias("length"))
        candidate_lengths = sequence(
            length("key") - max_distance, length("key") + max_distance
        )
        query_df = queries.select(
            "domain", "key", explode(candidate_lengths).alias("length")
        )
        query_df = query_df.join(
            reference_df.select("domain", "length").distinct(),
            ["domain", "length"],
            "left_semi",
        )
        key_bounds = struct(*alias_columns(start=lit(0), end="length"))
        initial_gaps = array(
            *[
                _segment_bounds(key_bounds, lit(i), max_distance)
                for i in range(max_distance)
            ]
        )
        query_df, reference_df, pair_dfs = (
            query_df.withColumn("gaps", initial_gaps),
            reference_df.withColumn("gaps", initial_gaps),
            [],
        )

        while True:
            query_blocks = materialize(
                _with_blocking_keys(
                    query_df, max_distance, _length_deltas(max_distance)
                ).distinct()
            )
            reference_blocks = _with_blocking_keys(
                reference_df, max_distance, lit([[0] * max_distance])
            )
            splittable_df = query_blocks.filter(
                exists("gaps", lambda gap: gap.end - gap.start > 1)
            )
            oversized_blocks = materialize(
                splittable_df.groupBy("block")
                .count()
                .filter(col("count") > max_block)
                .select("block")
            )
            pair_dfs.append(
                _compare(
                    lookup_join(query_blocks, oversized_blocks, "block", "left_anti"),
                    reference_blocks,
                    max_distance,
                )
            )
            if oversized_blocks.isEmpty():
                return persist_result(union_by_name(pair_dfs).distinct())
            reference_df = materialize(
                lookup_join(
                    reference_blocks, oversized_blocks, "block", "left_semi"
                ).distinct()
            )
            query_df = lookup_join(
                query_blocks,
                reference_df.select("block").distinct(),
                "block",
                "left_semi",
            )


def _segment_bounds(gap: Column, place: Column, num_segments: int) -> Column:
    """Split a gap into near-equal segments and return the `start` and exclusive `end` of the one at index `place`."""

    def boundary_at(index: Column) -> Column:
        return gap.start + floor(
            (gap.end - gap.start).cast("long") * index / num_segments
        ).cast("int")

    return struct(*alias_columns(start=boundary_at(place), end=boundary_at(place + 1)))


def _length_deltas(max_edits: int) -> Column:
    """Return all combinations of per-gap length changes, within `max_edits`, that turn `length` into that of `key`."""
    delta_range = range(-max_edits, max_edits + 1)
    valid_deltas = [
        list(deltas)
        for deltas in product(delta_range, repeat=max_edits)
        if sum(map(abs, deltas)) <= max_edits
    ]
    deltas_by_total = lit(
        [
            [deltas for deltas in valid_deltas if sum(deltas) == total]
            for total in delta_range
        ]
    )
    return deltas_by_total[length("key") - col("length") + max_edits]


def _with_blocking_keys(
    members: DataFrame, max_edits: int, length_deltas: Column
) -> DataFrame:
    """Narrow each row's `gaps` to every combination of `max_edits` segments, and hash the rest of the key as `block`.

    Gaps are positions in a reference key of the row's `length`. In the row's own key, their lengths are adjusted by one
    of the `length_deltas`.
    """
    segments_per_gap = max(2, NUM_SEGMENTS // max_edits)
    segment_combinations = lit(
        [
            list(segments)
            for segments in combinations(range(max_edits * segments_per_gap), max_edits)
        ]
    )
    segments = [col("choice")[i] for i in range(max_edits)]
    narrowed_gaps = array(
        *[
            _segment_bounds(
                col("gaps")[(segment / segments_per_gap).cast("int")],
                segment % segments_per_gap,
                segments_per_gap,
            )
            for segment in segments
        ]
    )
    narrowed_df = members.select(
        *_MEMBER_COLUMNS, explode(segment_combinations).alias("choice")
    ).withColumn("gaps", narrowed_gaps)
    variants_df = narrowed_df.select(
        *_MEMBER_COLUMNS, explode(length_deltas).alias("growth")
    )

    substrings, start, shift = [], lit(0), lit(0)
    for i in range(max_edits):
        gap, delta = col("gaps")[i], col("growth")[i]
        variants_df = variants_df.filter(gap.end - gap.start + delta >= 0)
        substrings.append(substring("key", start + shift + 1, gap.start - start))
        start, shift = gap.end, shift + delta
    substrings.append(right("key", col("length") - start))
    return variants_df.select(
        *_MEMBER_COLUMNS,
        xxhash64("domain", "length", "gaps", *substrings).alias("block"),
    )


def _compare(asked: DataFrame, offered: DataFrame, max_distance: int) -> DataFrame:
    reference_df = offered.select(
        "block", *alias_columns(match="key", match_domain="domain")
    )
    candidates_df = lookup_join(
        reference_df, asked.select("block", "domain", "key"), "block", "inner"
    ).filter("domain = match_domain")
    # `levenshtein` stops early and returns -1 when the distance exceeds the threshold.
    distances_df = candidates_df.select(
        "domain",
        "key",
        "match",
        levenshtein("key", "match", max_distance).alias("distance"),
    )
    return distances_df.filter(col("distance") >= 0)
