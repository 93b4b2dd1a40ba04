"""Sharding by balanced label propagation (after Ugander and Backstrom, 2013).

Linked documents are initially distributed evenly. Each pass uses joins to count every document's neighbours by shard,
and proposes moving the document to the shard with the most neighbours. Moves are approved in batches, subject to
shard quotas. Unlinked documents can go anywhere, so they are assigned last to balance the shard sizes.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    broadcast,
    coalesce,
    col,
    inline,
    isnull,
    least,
    lit,
    log2,
    md5,
    octet_length,
    pmod,
    posexplode,
    row_number,
    shiftright,
    spark_partition_id,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from termwatch.errors import ConvergenceWarning
from termwatch.functions.aggregates import sum_or_zero
from termwatch.functions.columns import ColumnOrName, as_column, alias_columns
from termwatch.llm.execution import (
    literal_table,
    operator_scope,
    text_bytes,
    unpack_rows,
)
from termwatch.operators.joins import lookup_join, with_membership_flag
from termwatch.operators.ranking import with_exclusive_prefix_sum
from termwatch.sources.files import FolderPath, Location
from termwatch.sources.scratch import materialize

# Proposed moves are batched by source and target shard, log2 gain (up to _GAIN_LEVELS levels) and hash bucket (`lot`).
# At most _GAIN_LEVELS * max(_TOTAL_MOVE_BATCHES, shards^2) batches are collected and broadcast, for any corpus size.
_GAIN_LEVELS = 4
_TOTAL_MOVE_BATCHES = 8192
_MOVE_BATCH_KEY = ("shard", "target", "gain_level", "lot")
# Prefix sums are computed over 2^14 hash ranges globally, or 2^10 per shard.
_RANGE_BITS, _SHARD_RANGE_BITS = 14, 10
# Rows that share an id are shuffled to one task, so they form a single node only up to this size, for any shard size.
MAX_NODE_SIZE = 1 << 28
# Propagation has converged once two passes reduce the number of cut links by no more than this fraction.
_CONVERGENCE_TOLERANCE = 0.001
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def equal_text_links(docs: DataFrame, digest: ColumnOrName | None = None) -> DataFrame:
    """Link (`src`, `dst`) each document to the smallest id with the same text, or with the same text `digest`.

    A link's `text_digest` identifies which rows of the two ids it applies to. Null text is treated as empty, and a
    null id is never the smallest.
    """
    doc_digests = docs.select(
        *alias_columns(src="doc_id", text_digest=_text_digest(digest))
    )
    id_aggs = alias_columns(
        dst=F.min("src"), last=F.max("src"), nameless=bool_or(isnull("src"))
    )
    duplicate_groups = (
        doc_digests.groupBy("text_digest")
        .agg(*id_aggs)
        .filter("dst < last OR nameless")
    )
    return (
        lookup_join(doc_digests, duplicate_groups, "text_digest", "inner")
        .filter("NOT src <=> dst")
        .select("src", "dst", "text_digest")
    )


def shared_passage_links(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Link (`src`, `dst`) each document to the smallest id with which it shares its whole text or a long line.

    These links survive deduplication, and co-locate quotations and near duplicates. Null ids are never linked.
    """
    text = coalesce("text", lit(""))
    passages = docs.select(
        "doc_id",
        posexplode(array_prepend(split(text, "\n"), text)).alias("place", "passage"),
    )
    candidates = passages.filter(
        (col("place") == 0) | (octet_length("passage") >= min_bytes)
    )
    with operator_scope(docs.sparkSession) as retain:
        passage_hashes = materialize(
            candidates.select(*alias_columns(src="doc_id", passage=xxhash64("passage")))
        )
        shared = (
            passage_hashes.groupBy("passage")
            .agg(*alias_columns(dst=F.min("src"), last=F.max("src")))
            .filter("dst < last")
        )
        return retain(
            lookup_join(passage_hashes, shared, "passage", "inner")
            .filter("src != dst")
            .select("src", "dst")
            .distinct()
        )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    size: ColumnOrName | None = None,
    slack: float = 0.01,
    max_passes: int | None = None,
    digest: ColumnOrName | None = None,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous `slot` within it, keeping few `links` (`src`, `dst`) across shards.

    Shards are balanced by `size`, which defaults to the text's byte length plus 1. Moves keep them within `slack` of
    the mean, and assignment by cumulative size is accurate to one document. Null text has zero bytes, and a null size
    counts as 0.

    Rows with the same id, including null, go to one shard, in widely spaced slots so that they aren't read
    consecutively. If their total size exceeds a shard's slack or `MAX_NODE_SIZE`, they move individually, following
    the links of their own text, and are co-located where capacity allows. If `equal_text_links` was given a `digest`,
    pass the same one here. Links without a `text_digest` apply to all rows of an id, but never to a null id.

    Duplicate links count once; self-links and links to unknown ids don't attract a document. Ties go to the lower
    shard, and the result is deterministic. The added columns overwrite any of the same name, and empty input gives
    empty output.

    Passes continue until the number of cut links stops decreasing. Every pass produces a valid assignment, so
    `max_passes` can stop early, with a `ConvergenceWarning`.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError("There must be a shard, and slack can't be negative")
    size = (
        F.length(text_bytes()).cast("long") + 1
        if size is None
        else as_column(size).cast("long")
    )
    if "text_digest" not in links.columns:
        digest = lit(0)
        links = links.filter("src != dst").withColumn("text_digest", digest)
    links = links.select(
        *alias_columns(src=_node_key("src"), dst=_node_key("dst")), "text_digest"
    )
    node_cols = alias_columns(node=_node_key("doc_id"), size=size, row=struct("*"))
    with operator_scope(docs.sparkSession) as retain:
        rows = docs.select(*node_cols)
        weights = materialize(_node_weights(rows))
        oversized = retain(_find_oversized_nodes(weights, num_shards, slack))
        if not oversized.isEmpty():
            rows_with_digest = docs.select(
                *node_cols, _text_digest(digest).alias("text_digest")
            )
            row_nodes = retain(
                _split_into_row_nodes(
                    lookup_join(rows_with_digest, oversized, "node", "left_semi")
                )
            )
            rows = lookup_join(rows, oversized, "node", "left_anti").unionByName(
                row_nodes.drop("text_digest")
            )
            weights = lookup_join(weights, oversized, "node", "left_anti").unionByName(
                _node_weights(row_nodes)
            )
            links = _remap_links_to_pieces(links, row_nodes)
        both_directions = [
            struct(*alias_columns(node=src, neighbour=dst))
            for src, dst in (("src", "dst"), ("dst", "src"))
        ]
        edges = materialize(
            links.filter("src != dst")
            .select(inline(array(*both_directions)))
            .distinct()
        )
        nodes = materialize(with_membership_flag(weights, edges, "node", "linked"))
        totals = dict(nodes.groupBy("linked").sum("size").collect())
        linked_size = totals.get(True, 0)
        unlinked_size = totals.get(False, 0)

        labels = materialize(
            _assign_by_cumulative_size(
                nodes.filter("linked"), np.full(num_shards, linked_size / num_shards)
            )
        )
        quotas = ShardQuotas(
            _shard_totals(labels, "size", num_shards).astype(float),
            unlinked_size,
            slack,
        )
        labels = _propagate_labels(labels, edges, quotas, max_passes)
        assigned = materialize(
            labels.unionByName(
                _assign_unlinked_nodes(nodes.filter("NOT linked"), quotas)
            )
        )
        offsets = _with_hash_order_offsets(
            assigned, "rows", ["shard"], _SHARD_RANGE_BITS
        )
        positions = retain(
            offsets.select("node", "rows", "shard", col("_ahead").alias("first_place"))
        )

    node_window = Window.partitionBy("node").orderBy(when(col("rows") > 1, _row_hash()))
    slot = _permute_slots(
        col("first_place") + row_number().over(node_window) - 1,
        _shard_totals(positions, "rows", num_shards),
    )
    return unpack_rows(
        rows.join(positions, "node").withColumn("slot", slot),
        shard="shard",
        slot="slot",
    )


def write_shards(assigned: DataFrame, output_dir: FolderPath) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by shard (`shard=N`) and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(
        Location(assigned.sparkSession, output_dir).path
    )


@dataclass
class ShardQuotas:
    """The size of each shard's linked documents, and the total size of the unlinked documents left for balancing."""

    loads: np.ndarray
    free_size: float
    slack: float

    @property
    def mean(self) -> float:
        return (self.loads.sum() + self.free_size) / len(self.loads)

    def grant(self, batches: Sequence[Row]) -> list[Row]:
        """Return the approved move batches, and update the loads.

        All batches are approved initially so that full shards can swap nodes. They are then reverted, lowest gain
        first: moves into a shard over capacity, or moves out of the least loaded shard if the unlinked documents
        can't bring every shard up to the minimum size.
        """
        mean = self.mean
        capacity = np.maximum(self.loads, mean * (1 + self.slack))

        def total_shortfall() -> float:
            return np.maximum(0, mean * (1 - self.slack) - self.loads).sum()

        def apply_move(batch: Row, direction: int) -> None:
            self.loads[batch.shard] -= direction * batch.size
            self.loads[batch.target] += direction * batch.size

        max_shortfall = max(self.free_size, total_shortfall())
        initial_loads = self.loads.copy()
        approved = set(batches)
        incoming = [[] for _ in self.loads]
        outgoing = [[] for _ in self.loads]
        for batch in sorted(
            batches,
            key=lambda batch: (-batch.gain_level, batch.lot, batch.shard, batch.target),
        ):
            apply_move(batch, 1)
            incoming[batch.target].append(batch)
            outgoing[batch.shard].append(batch)
        while True:
            if (self.loads > capacity).any():
                batch = incoming[np.argmax(self.loads - capacity)].pop()
            elif total_shortfall() > max_shortfall:
                batch = outgoing[
                    np.argmin(np.where(self.loads < initial_loads, self.loads, np.inf))
                ].pop()
            else:
                return sorted(approved)
            if batch in approved:
                approved.remove(batch)
                apply_move(batch, -1)

    def room_for_free_documents(self) -> np.ndarray:
        """Return each shard's allocation of unlinked size, filling the least loaded shards first (water-filling)."""
        levels = (np.cumsum(np.sort(self.loads)) + self.free_size) / np.arange(
            1, len(self.loads) + 1
        )
        return np.maximum(0, levels.min() - self.loads)


def _node_key(doc_id: ColumnOrName, piece: Column | None = None) -> Column:
    """Build the key of a node, the unit of assignment: a nullable id, or one `piece` of an oversized id."""
    return struct(*alias_columns(doc_id=doc_id, piece=lit(piece).cast("long")))


def _row_hash() -> Column:
    """Hash the whole `row` struct. It is cast to a string first because Spark can't hash map columns."""
    return xxhash64(col("row").cast("string"))


def _text_digest(digest: ColumnOrName | None) -> Column:
    return unhex(md5(text_bytes())) if digest is None else as_column(digest)


def _node_weights(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(
        *alias_columns(size=sum_or_zero("size"), rows=F.count("*"))
    )


def _find_oversized_nodes(
    weights: DataFrame, num_shards: int, slack: float
) -> DataFrame:
    """Return the `node` of each multi-row id that is too large to be assigned as a unit."""
    mean_shard_size = weights.agg(sum_or_zero("size")).first()[0] / num_shards
    return weights.filter(
        (col("rows") > 1) & (col("size") > min(slack * mean_shard_size, MAX_NODE_SIZE))
    ).select("node")


def _split_into_row_nodes(rows: DataFrame) -> DataFrame:
    """Give every row its own `node` key."""
    # Duplicate rows are numbered partition by partition. They are interchangeable, so partitioning has no effect.
    helper_cols = {"content": _row_hash(), "task": spark_partition_id(), "one": lit(1)}
    numbered = with_exclusive_prefix_sum(
        materialize(rows.withColumns(helper_cols)),
        "one",
        ["content"],
        col("task"),
        "task",
    )
    return numbered.withColumn(
        "node", _node_key("node.doc_id", xxhash64("content", "_ahead"))
    ).select(*rows.columns)


def _remap_links_to_pieces(links: DataFrame, row_nodes: DataFrame) -> DataFrame:
    """Remap the links of oversized ids to their row nodes.

    Among rows with the same id and text (the `copies` key), the first inherits that text's links. The others link to
    its destination, or to the first row itself if it has none, because a group with two hubs would converge to two
    shards.
    """

    def with_duplicate_key(df: DataFrame, node_col: str) -> DataFrame:
        return df.withColumn(
            "copies", struct(col(f"{node_col}.doc_id").alias("doc_id"), "text_digest")
        )

    members = with_duplicate_key(row_nodes, "node").select(
        "copies", col("node").alias("src")
    )
    representatives = materialize(
        members.groupBy("copies").agg(F.min("src").alias("first"))
    )
    links = links.distinct()
    for endpoint in ("src", "dst"):
        joined = lookup_join(
            with_duplicate_key(links, endpoint), representatives, "copies"
        )
        links = joined.withColumn(endpoint, coalesce("first", endpoint)).select(
            *links.columns
        )
    links = materialize(links)
    destinations = (
        with_duplicate_key(links, "src")
        .groupBy("copies")
        .agg(F.min("dst").alias("dst"))
    )
    hubs = lookup_join(representatives, destinations, "copies").select(
        "copies", coalesce("dst", "first").alias("dst")
    )
    return links.select("src", "dst").unionByName(
        lookup_join(members, hubs, "copies").select("src", "dst")
    )


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, quotas: ShardQuotas, max_passes: int | None
) -> DataFrame:
    """Move nodes until no move has positive gain, or two consecutive passes (one per direction) make no progress."""
    batches_per_pair = max(1, _TOTAL_MOVE_BATCHES // len(quotas.loads) ** 2)
    cut_history = []
    for pass_index in count():
        proposals = materialize(
            _propose_moves(labels, edges, pass_index, batches_per_pair)
        )
        batch_aggs = alias_columns(
            size=F.sum(when(col("led"), col("size"))), cut=F.sum("cut")
        )
        batch_totals = proposals.groupBy(
            *[when(col("gain") > 0, col(key)).alias(key) for key in _MOVE_BATCH_KEY]
        ).agg(*batch_aggs)
        batches = batch_totals.collect()
        candidates = [batch for batch in batches if batch.target is not None]
        cut_history.append(sum(batch.cut for batch in batches))
        if not candidates or (
            pass_index >= 2
            and cut_history[-1] >= (1 - _CONVERGENCE_TOLERANCE) * cut_history[-3]
        ):
            break
        if pass_index == max_passes:
            warnings.warn(
                f"Sharding hadn't settled after {max_passes} passes",
                ConvergenceWarning,
                stacklevel=3,
            )
            break
        approved = quotas.grant(
            [batch for batch in candidates if batch.size is not None]
        )
        approved_df = literal_table(
            labels.sparkSession,
            map(Row.asDict, approved),
            ", ".join(f"{key} int" for key in _MOVE_BATCH_KEY),
        )
        decisions = proposals.join(
            broadcast(approved_df.withColumn("granted", lit(True))),
            list(_MOVE_BATCH_KEY),
            "left",
        )
        shard = when(col("granted") & col("led"), col("target")).otherwise(col("shard"))
        labels = decisions.select("node", "size", "rows", shard.alias("shard"))
    return proposals.select(*labels.columns)


def _propose_moves(
    labels: DataFrame, edges: DataFrame, pass_index: int, batches_per_pair: int
) -> DataFrame:
    """Add each node's `cut` link count, best other shard (`target`), `gain` there, and eligibility to move (`led`).

    Two neighbours moving simultaneously would just swap shards. To prevent this, a node is eligible only if the
    target shard has a neighbour with a smaller id on even passes, or a larger id on odd passes.
    """
    is_leader = (
        col("neighbour") > col("node")
        if pass_index % 2
        else col("neighbour") < col("node")
    )
    neighbour_shards = lookup_join(
        edges,
        labels.select(*alias_columns(neighbour="node", target="shard")),
        "neighbour",
        "inner",
    )
    neighbour_counts = neighbour_shards.groupBy("node", "target").agg(
        *alias_columns(pull=F.count("*"), led=bool_or(is_leader))
    )
    is_external = col("target") != col("shard")
    candidate = struct("pull", "led", (-col("target")).alias("lower_first"), "target")
    by_node = labels.join(neighbour_counts, "node", "left").groupBy(*labels.columns)
    internal_degree, external_degree = (
        sum_or_zero(when(condition, col("pull")))
        for condition in (~is_external, is_external)
    )
    best_moves = by_node.agg(
        *alias_columns(
            home=internal_degree,
            cut=external_degree,
            best=F.max(when(is_external, candidate)),
        )
    )
    gain = col("best.pull") - col("home")
    gain_level = when(gain > 0, least(log2(gain).cast("int"), lit(_GAIN_LEVELS - 1)))
    hash_bucket = pmod(F.hash("node", lit(pass_index)), batches_per_pair)
    proposal_cols = alias_columns(gain=gain, gain_level=gain_level, lot=hash_bucket)
    return best_moves.select(
        *labels.columns, "cut", "best.target", "best.led", *proposal_cols
    )


def _assign_unlinked_nodes(unlinked: DataFrame, quotas: ShardQuotas) -> DataFrame:
    """Assign unlinked nodes to shards. Those larger than the slack go first, so the rest can correct the imbalance."""
    is_large = col("size") > quotas.slack * quotas.mean
    large_size = unlinked.filter(is_large).agg(sum_or_zero("size")).first()[0]
    if not large_size:
        return _assign_by_cumulative_size(unlinked, quotas.room_for_free_documents())
    large_nodes = materialize(
        _assign_by_cumulative_size(
            unlinked.filter(is_large),
            replace(quotas, free_size=large_size).room_for_free_documents(),
        )
    )
    loads = quotas.loads + _shard_totals(large_nodes, "size", len(quotas.loads))
    remaining_quotas = ShardQuotas(loads, quotas.free_size - large_size, quotas.slack)
    return large_nodes.unionByName(
        _assign_by_cumulative_size(
            unlinked.filter(~is_large), remaining_quotas.room_for_free_documents()
        )
    )


def _shard_totals(labels: DataFrame, value_col: str, num_shards: int) -> np.ndarray:
    totals = dict(labels.groupBy("shard").sum(value_col).collect())
    return np.array([totals.get(shard, 0) for shard in range(num_shards)], np.int64)


def _permute_slots(position: Column, row_counts: np.ndarray) -> Column:
    """Map positions one-to-one to slots within each `shard`, so that adjacent positions end up far apart."""
    strides = list(map(_coprime_stride, row_counts.tolist()))
    stride, length = (
        lit(np.array(by_shard, np.int64))[col("shard")]
        for by_shard in (strides, row_counts)
    )
    return (position.cast("decimal(17, 0)") * stride % length).cast("long")


def _coprime_stride(length: int) -> int:
    """Return a stride coprime to `length`, which visits every slot and spreads consecutive positions evenly.

    A large quotient in Euclid's algorithm means that a few strides wrap around to almost the same slot. The quotients
    are smallest near `length` divided by the golden ratio.
    """

    def largest_quotient(dividend: int, divisor: int) -> int:
        return (
            max(dividend // divisor, largest_quotient(divisor, dividend % divisor))
            if divisor
            else 0
        )

    candidates = range(
        max(1, int(length * _INVERSE_GOLDEN_RATIO) - 100),
        int(length * _INVERSE_GOLDEN_RATIO) + 100,
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, length) == 1),
        key=lambda stride: largest_quotient(length, stride),
    )


def _assign_by_cumulative_size(nodes: DataFrame, target_sizes: np.ndarray) -> DataFrame:
    """Split the cumulative node size into one range per `shard`, and assign each node by its midpoint."""
    midpoint = col("_ahead") + col("size") / 2
    shard = F.size(
        F.filter(
            lit(np.cumsum(target_sizes)[:-1]), lambda boundary: boundary <= midpoint
        )
    )
    return _with_hash_order_offsets(nodes, "size", [], _RANGE_BITS).select(
        "node", "size", "rows", shard.alias("shard")
    )


def _with_hash_order_offsets(
    nodes: DataFrame, value_col: str, partition_cols: Sequence[str], range_bits: int
) -> DataFrame:
    sort_key = xxhash64("node", lit(value_col))
    return with_exclusive_prefix_sum(
        nodes,
        value_col,
        partition_cols,
        shiftright(sort_key, 64 - range_bits),
        struct(sort_key, "node"),
    )
