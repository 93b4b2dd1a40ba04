"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    struct,
    substring,
    try_divide,
    when,
)

from termwatch.functions.aggregates import sum_or_zero
from termwatch.functions.columns import (
    ColumnOrName,
    as_column,
    case_when,
    alias_columns,
)
from termwatch.llm.execution import document_key, operator_scope, unit_hash, unpack_rows
from termwatch.operators.joins import lookup_join
from termwatch.operators.ranking import nulls_last_key, with_exclusive_prefix_sum
from termwatch.sources.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    `weights` is either a mapping by source, where unlisted sources get 0, or a sequence assigned round-robin to the
    sources in code point order, null last. A budget of `total` times the corpus size is split among sources by weight.
    Each source is capped at `max_epochs` repetitions, and any shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for a null text."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    size: ColumnOrName | None = None,
    identity: ColumnOrName | None = None,
) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated by its `copies` count from `plan_mixture`."""
    planned_df = _with_copies(docs, mixture, size, identity)
    return unpack_rows(
        planned_df.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )


def plan_mixture(
    docs: DataFrame,
    mixture: Mixture,
    size: ColumnOrName | None = None,
    identity: ColumnOrName | None = None,
) -> DataFrame:
    """Add to each row its source's `source_size` and `target`, and the row's number of `copies` in the mixture.

    A source's sampling rate is its target divided by its size. Each document gets the integer part of that rate, plus
    one more copy with probability equal to the fractional part. The random draw is a hash of the seed, the source and
    `identity` (by default the id and text), so documents are sampled independently even with null or duplicate ids.

    `size` is a document's token count, by default the `word_count` of its full text; null counts as 0. A null source is
    treated like any other, and a source of size 0 gets no copies. Duplicate rows all count and share the same draw.
    The added columns overwrite any of the same name. Empty input produces empty output.
    """
    planned_df = _with_copies(docs, mixture, size, identity)
    return unpack_rows(
        planned_df, source_size="source_size", target="target", copies="copies"
    )


def source_targets(
    docs: DataFrame, mixture: Mixture, size: ColumnOrName | None = None
) -> DataFrame:
    """Return the `source_size`, `weight` and `target` of each `source`. Only totals are collected to the driver."""
    size = word_count() if size is None else as_column(size)
    with operator_scope(docs.sparkSession) as persist:
        sizes_df = materialize(
            docs.groupBy("source").agg(sum_or_zero(size).alias("source_size"))
        )
        sources_df = persist(
            _with_weights(sizes_df, mixture.weights).select(
                "source", "source_size", "weight"
            )
        )
    capacity = col("source_size") * float(mixture.max_epochs)

    # Water-filling: raise the allocation per unit of weight until no additional source reaches its capacity.
    size_per_weight = 0.0
    while True:
        is_capped = capacity <= size_per_weight * col("weight")
        sum_cols = (
            col("source_size"),
            when(is_capped, capacity),
            when(~is_capped, col("weight")),
        )
        corpus_size, capped_size, uncapped_weight = sources_df.agg(
            *map(sum_or_zero, sum_cols)
        ).first()
        next_size_per_weight = (
            (mixture.total * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources_df.withColumn(
                "target", least(capacity, size_per_weight * col("weight"))
            )
        size_per_weight = next_size_per_weight


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            (col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn("weight", case_when(cases, 0.0))
    source_prefix = nulls_last_key(substring("source", 1, 3))
    ranked_df = with_exclusive_prefix_sum(
        sources_df.withColumn("one", lit(1)), "one", (), source_prefix, "source"
    )
    return ranked_df.withColumn(
        "weight",
        lit([*map(float, weights)])[(col("_ahead") % len(weights)).cast("int")],
    )


def _with_copies(
    docs: DataFrame,
    mixture: Mixture,
    size: ColumnOrName | None,
    identity: ColumnOrName | None,
) -> DataFrame:
    join_key = struct(col("source").alias("source"))
    targets_df = source_targets(docs, mixture, size).select(
        join_key.alias("key"), "source_size", "target"
    )
    random_draw = unit_hash(
        lit(mixture.seed), "source", document_key() if identity is None else identity
    )
    packed_df = docs.select(
        *alias_columns(key=join_key, draw=random_draw, row=struct("*"))
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    has_extra_copy = col("draw") < sampling_rate - floor(sampling_rate)
    return lookup_join(packed_df, targets_df, "key").withColumn(
        "copies", floor(sampling_rate) + has_extra_copy.cast("long")
    )
