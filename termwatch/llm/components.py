"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from termwatch.functions.columns import alias_columns
from termwatch.llm.arrays import find_run_starts
from termwatch.llm.execution import (
    Batches,
    map_batches,
    columns_to_numpy,
    rebatch_by_group,
)
from termwatch.operators.joins import lookup_join
from termwatch.sources.scratch import materialize


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return the `root` (smallest node) of each `node`'s component. Roots themselves are omitted.

    `edges_df` has the long columns `node` and `parent`, where `parent` is the smaller. Each iteration applies pointer
    jumping, redirecting each edge to its parent's smallest parent, and then merges components locally in each task.
    Edges are only grouped by their larger endpoint, so the root of a huge component never becomes a hot key.
    """
    forest_df = materialize(edges_df)
    while True:
        grandparents_df = forest_df.groupBy(col("node").alias("via")).agg(
            F.min("parent").alias("grandparent")
        )
        jumped_df = lookup_join(
            forest_df.select("node", col("parent").alias("via")), grandparents_df, "via"
        ).select(
            "node",
            *alias_columns(
                parent=coalesce("grandparent", "via"), moved=isnotnull("grandparent")
            ),
        )
        sorted_df = (
            jumped_df.repartition("node").distinct().sortWithinPartitions("node")
        )
        forest_df = materialize(
            map_batches(
                sorted_df,
                _merge_local_components,
                "node long, parent long, changed boolean",
            )
        )
        if forest_df.filter("changed").isEmpty():
            return forest_df.select("node", col("parent").alias("root"))


def build_star_forest(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest with the same connectivity, linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([src_nodes, dst_nodes]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[children], nodes[parents[children]]


def _merge_local_components(batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_group(batches, "node"):
        nodes, parents, moved = columns_to_numpy(batch, "node", "parent", "moved")
        has_multiple_parents = len(find_run_starts(nodes)) < len(nodes)
        children, roots = build_star_forest(nodes, parents)
        yield children, roots, np.full(
            len(children), has_multiple_parents or moved.any()
        )
