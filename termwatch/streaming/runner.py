"""Write a stream to a versioned table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termwatch.errors import OutputError
from termwatch.session import is_local_mode, temporary_conf
from termwatch.sources.scratch import cached
from termwatch.sources.versioned import VersionedTable

# State grows with the number of students, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings. They do not affect the result."""

    # Maximum number of input files per micro-batch; defaults to all available files.
    files_per_batch: int | None = None
    # A trigger interval such as "5 minutes" keeps the job running; by default it stops once it has caught up.
    every: str | None = None


CATCH_UP = Pace()


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the state store config, with fewer shuffle partitions in local mode.

    Each shuffle partition gets a state store, and Spark's default of 200 is far too many for one machine.
    """
    if is_local_mode(spark):
        return _STATE_STORE_CONF | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    return _STATE_STORE_CONF


def upsert_stream(
    table: VersionedTable,
    stream_df: DataFrame,
    transform_batch: Callable[[DataFrame, int], DataFrame],
    pace: Pace,
    stateful: bool = False,
) -> DataFrame:
    """Transform and upsert each micro-batch until the query terminates, then return the table's contents.

    `transform_batch` takes the batch and the table version it builds on, and returns the rows to upsert. Batch n
    always writes version n + 1, so a batch replayed after a restart overwrites its earlier attempt. The checkpoint
    is stored inside the table directory, because neither is usable without the other.

    Set `stateful` for a streaming aggregation, where each batch contains the updated groups.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (table.version or 0) not in (batch_id, batch_id + 1):
            raise OutputError(
                f"{table.folder.path} doesn't match its checkpoint; start in a new output folder"
            )
        table.upsert(transform_batch(batch_df, batch_id), batch_id + 1)

    def upsert_stateful_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark updates its state as the batch is consumed, so force a full read even if a join could skip it.
        with cached(batch_df):
            batch_df.count()
            upsert_batch(batch_df, batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    sink = upsert_stateful_batch if stateful else upsert_batch
    writer = (
        stream_df.writeStream.outputMode("update").foreachBatch(sink).trigger(**trigger)
    )
    with temporary_conf(
        stream_df.sparkSession,
        _get_state_store_conf(stream_df.sparkSession) if stateful else {},
    ):
        query = writer.option(
            "checkpointLocation", (table.folder / "_checkpoint").path
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
