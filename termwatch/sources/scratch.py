"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from termwatch.session import get_checkpoint_dir
from termwatch.sources.files import Location

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "scratch folders of the innermost scope", default=None
)


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a unique, empty folder that is deleted when the Spark application exits."""
    folder = (
        Location(spark, get_checkpoint_dir(spark)) / f"termwatch-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Materialize a DataFrame that is read multiple times. The result is kept until the enclosing scope exits.

    The data is written as Parquet rather than cached or checkpointed, so that each reader benefits from column
    pruning and the planner has accurate size statistics. `options` are passed to the writer.
    """
    return _write(rows, _scoped_folders.get(), **options)


@contextmanager
def scratch_scope() -> Iterator[Callable[..., DataFrame]]:
    """Delete the tables materialized inside the `with` block on exit.

    Yields a function that materializes a DataFrame in the outer scope, so that it remains available after the block.
    """
    outer_scope = _scoped_folders.get()
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield lambda rows, **options: _write(rows, outer_scope, **options)
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove_temporary()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write(
    rows: DataFrame, scope: list[Location] | None, **options: object
) -> DataFrame:
    folder = create_scratch_folder(rows.sparkSession)
    if scope is not None:
        scope.append(folder)
    return (folder / "rows").write_parquet(rows, **options)
