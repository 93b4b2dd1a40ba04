"""Spark execution helpers: bounded Arrow batches, scoped intermediate data and joins without column name collisions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from termwatch.functions.columns import ColumnOrName, as_column, alias_columns
from termwatch.llm.arrays import find_run_starts, batch_by_weight
from termwatch.operators.joins import lookup_join
from termwatch.session import temporary_conf
from termwatch.sources.scratch import scratch_scope

T = TypeVar("T")
Batches = Iterable[pa.RecordBatch]

# Texts are processed in blocks of about this many bytes so that their arrays fit in the CPU cache.
MAX_BLOCK_BYTES = 1 << 17
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 32

_OPERATOR_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def operator_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` for a multi-step operator that materializes each step to the shared directory.

    A step's shuffle files are not needed once it is written, so they are cleaned up to stop disk usage accumulating.
    """
    with temporary_conf(spark, _OPERATOR_CONF), scratch_scope() as persist_result:
        yield persist_result


@contextmanager
def broadcast_fields(spark: SparkSession, value: T) -> Iterator[Callable[[], T]]:
    """Broadcast a dataclass of bounded size for the duration of the context, yielding a getter for tasks to call."""
    value_type, broadcast = type(value), spark.sparkContext.broadcast(vars(value))
    try:
        yield lambda: value_type(**broadcast.value)
    finally:
        broadcast.destroy()


def broadcast_for_lazy_plan(spark: SparkSession, value: T) -> Callable[[], T]:
    """Like `broadcast_fields`, but for lazy results: Spark releases the broadcast once no plan references it."""
    value_type, broadcast = type(value), spark.sparkContext.broadcast(vars(value))
    return lambda: value_type(**broadcast.value)


def text_bytes(text: ColumnOrName = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def document_key() -> Column:
    """Return a join key that distinguishes documents even with null or duplicate ids. Only duplicate rows share one."""
    return struct(
        *alias_columns(id_hash=xxhash64("doc_id"), text_hash=xxhash64(text_bytes()))
    )


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Return `key` and a `row` struct that nests all input columns to avoid name collisions."""
    return df.select(key.alias("key"), struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, **new_columns: ColumnOrName) -> DataFrame:
    """Reverse `pack_rows` and add `new_columns`, overwriting existing columns with the same names."""
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, as_column(column))
    return packed_df.select(row.alias("row")).select("row.*")


def with_derived_columns(
    df: DataFrame, result: Column, **derivations: Callable[[Column], Column]
) -> DataFrame:
    """Add columns derived from `result`, which is evaluated once, overwriting existing columns with the same names."""
    packed_df = df.select(result.alias("result"), struct("*").alias("row"))
    return unpack_rows(
        packed_df,
        **{name: derive(col("result")) for name, derive in derivations.items()},
    )


def join_packed_rows(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack `df` with `pack_rows` and join it to `lookup_df` on `key`. Hot keys are split across tasks."""
    return lookup_join(pack_rows(df, key), lookup_df, "key", how)


def literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    rows = from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def unit_hash(*columns: ColumnOrName) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across retries and reruns."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def collect_hash_sample(df: DataFrame, size: int) -> pa.Table:
    """Collect the `size` distinct rows with the lowest hashes for model fitting, independently of partitioning."""
    sample_hash = unit_hash(*df.columns)
    # Without this loose prefilter, all rows would be shuffled and every task would send `size` of them.
    is_candidate = sample_hash < (2 * size + 100) / max(
        1, df.agg(approx_count_distinct(sample_hash)).first()[0]
    )
    return df.where(is_candidate).distinct().orderBy(sample_hash).limit(size).toArrow()


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = MAX_BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Iterate over the values of a `text_bytes` column in blocks, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    return (texts[block].to_pylist() for block in batch_by_weight(sizes, max_bytes))


def map_texts(
    text: ColumnOrName,
    func: Callable[[list[bytes]], Sequence],
    result_type: str,
    max_bytes: int = MAX_BLOCK_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. `func` takes a block of texts and returns one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(block), arrow_type)
            for block in iter_text_blocks(texts, max_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer evaluates it once instead of copying it into pushed-down filters.
    return arrow_udf(apply_to_blocks, spark_type).asNondeterministic()(text_bytes(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields its output as tuples of columns."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_with_schema(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(apply_with_schema, spark_schema)


def columns_to_numpy(table: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Rebatch input sorted by `keys` so that no group spans two batches. Groups must be of bounded size."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_run_starts(*columns_to_numpy(combined, *keys))[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending
