"""Helpers for building and checking small synthetic corpora."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.support import SPARK_TYPES, assert_same_rows

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "_key_hash",
        "_ahead",
        "size",
        "copies",
        "target",
        "shard",
        "slot",
        "node",
        "digest",
        "base",
    ),
    *(
        "fingerprint",
        "profile",
        "score",
        "spans",
        "leaks",
        "cut",
        "kept",
        "part",
        "band",
        "lines",
        "a.b",
    ),
    *(
        "position",
        "line_hash",
        "dropped",
        "n_lines",
        "result",
        "point",
        "cluster",
        "distance",
        "code",
        "error",
    ),
)
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def _make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(schema, rows))


def write_table(folder: Path, name: str, schema: str, rows: Iterable[Sequence]) -> Path:
    pq.write_table(_make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return folder


def read_stored_rows(folder: Path, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            folder / f"{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def assert_report_matches(
    report_df: DataFrame, sql: str, folder: Path, table_name: str
) -> None:
    """Assert that the report has the same columns, types and rows as running `sql` on the Parquet table in DuckDB."""
    connection = duckdb.connect()
    connection.read_parquet(str(folder / f"{table_name}.parquet")).create_view(
        table_name
    )
    expected = connection.sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert report_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(report_df, expected.fetchall())


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, vector[, label]) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit("own"), lit(name)) for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_other_columns_preserved(result_df: DataFrame, *added_cols: str) -> None:
    base_cols = (
        ("vec_id", "embedding", "label")
        if "vec_id" in result_df.columns
        else ("doc_id", "text", "source")
    )
    assert sorted(result_df.columns) == sorted(
        {*base_cols, *CONFLICTING_COLUMN_NAMES, *added_cols}
    )
    row = result_df.first()
    assert all(
        row[name] == {"own": name}
        for name in CONFLICTING_COLUMN_NAMES
        if name not in added_cols
    )


def measure_peak_memory(func: Callable, *args: object) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running `func(*args)`."""
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeéioubcdfgklmnprstß", k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        word + rng.choices(("", ",", "."), (12, 1, 1))[0]
        for word in words(rng, num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = words(rng, 1)[0]
    return " ".join(tokens)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency = {node: set() for node in nodes}
    roots = {}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots
