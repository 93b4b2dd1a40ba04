"""Helpers for creating and configuring a Spark session and running concurrent actions on it."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from termwatch.errors import SettingsError

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Adaptive query execution sizes shuffle partitions, broadcasts tables found to be small and splits skewed join keys.
COMMON_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Local mode runs many short tasks for a single user, which favours small memory pages, a throughput-oriented
# garbage collector and low per-query overhead.
SINGLE_MACHINE_CONF = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

# Event rows expand to 10x their compressed size in a sort or hash table. Spark sizes partitions by compressed bytes,
# so with the defaults (128 MB for file scans, 64 MB for shuffles) each task needs over 1 GB and spills to disk.
_PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_INPUT_BYTES_PER_PARTITION = 8 << 20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def create_cluster_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session that takes its master, resources and shuffle partition count from `spark-submit`."""
    return (
        SparkSession.builder.appName("termwatch")
        .config(map={**COMMON_CONF, **(conf or {})})
        .getOrCreate()
    )


def create_local_session(
    cores: int, memory: str = "8g", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session."""
    resource_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session(
        {**SINGLE_MACHINE_CONF, **resource_conf, **(conf or {})}
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise SettingsError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return checkpoint_dir or tempfile.gettempdir()


@contextmanager
def temporary_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply runtime config for the duration of the block, without overriding keys already set on the session."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def bounded_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Cap partition sizes within the block, so that larger inputs produce more tasks instead of larger ones.

    Existing settings are kept if they already give smaller partitions or more shuffle partitions.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: max_bytes
        for key, max_bytes in _PARTITION_SIZE_CONF.items()
        if parse_bytes(spark.conf.get(key)) > max_bytes
    }
    num_partitions = input_bytes // _INPUT_BYTES_PER_PARTITION
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS_KEY] = num_partitions
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs use the task slots a large job leaves idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
