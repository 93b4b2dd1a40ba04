"""Read and write the tables in a job's output folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termwatch.session import run_concurrently
from termwatch.sources import csv_files
from termwatch.sources.files import FolderPath, Location
from termwatch.sources.scratch import create_scratch_folder


class TableStore:
    """Named tables stored in one folder. Each write overwrites only the target table.

    If no folder is given, tables are written to a scratch folder that is deleted when the Spark application exits.
    """

    def __init__(self, spark: SparkSession, folder: FolderPath | None = None) -> None:
        self.spark = spark
        self.folder = (
            create_scratch_folder(spark) if folder is None else Location(spark, folder)
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists. A partially written table is treated as missing."""
        return (self.folder / name).is_finished()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self.folder / name).path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet, and return a DataFrame that reads the written files."""
        return (self.folder / name).write_parquet(df)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Export `df` to the folder `<name>.csv`, and return a DataFrame that reads the written files."""
        path = (self.folder / f"{name}.csv").path
        csv_files.write_csv(df, path)
        return csv_files.read_csv(self.spark, path, df.schema)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_col: str, values: Sequence[int | str]
    ) -> DataFrame:
        """Overwrite only the listed partitions of a table, and return a DataFrame that reads the whole table.

        Spark's dynamic partition overwrite skips partitions that have no new rows, so those are truncated explicitly.
        """
        table_path, signatures = self.folder / name, {}
        for partition in (table_path / f"{partition_col}={value}" for value in values):
            partition.require_replaceable()
            signatures[partition] = partition.signature()
        writer = df.filter(col(partition_col).isin(*values)).write.partitionBy(
            partition_col
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            table_path.path
        )
        for partition, previous_signature in signatures.items():
            if partition.signature() == previous_signature:
                partition.write_parquet(df.drop(partition_col).limit(0))
        return (
            self.spark.read.schema(df.schema)
            .parquet(table_path.path)
            .select(*df.columns)
        )
