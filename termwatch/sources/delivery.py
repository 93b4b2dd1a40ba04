"""Read the raw input tables delivered for a term."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from termwatch.session import bounded_tasks
from termwatch.sources import schemas
from termwatch.sources.csv_files import read_dataset_csv
from termwatch.sources.files import FolderPath, Location
from termwatch.sources.schemas import Dataset


class Delivery:
    """An input folder containing the `schools`, `students`, `engagement_events` and `assessments` tables.

    Each table is read from `<name>.parquet`, falling back to `<name>.csv`, and may be a single file or a folder.
    Rows are not cleaned, so they may contain duplicates, missing values or out-of-range values.
    """

    def __init__(self, spark: SparkSession, folder: FolderPath) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self._tables: dict[str, DataFrame] = {}

    def location(self, dataset: Dataset) -> Location:
        parquet_path = self.folder / f"{dataset.name}.parquet"
        csv_path = self.folder / f"{dataset.name}.csv"
        if parquet_path.exists():
            return parquet_path
        if csv_path.exists():
            return csv_path
        raise FileNotFoundError(
            f"The delivery has neither {parquet_path.path} nor {csv_path.path}"
        )

    def read(self, dataset: Dataset) -> DataFrame:
        if dataset.name not in self._tables:
            path = self.location(dataset).path
            if path.endswith(".csv"):
                self._tables[dataset.name] = read_dataset_csv(self.spark, path, dataset)
            else:
                # Select in schema order, because Spark moves partition columns to the end.
                schema = dataset.schema
                self._tables[dataset.name] = (
                    self.spark.read.schema(schema).parquet(path).select(schema.names)
                )
        return self._tables[dataset.name]

    @property
    def schools(self) -> DataFrame:
        return self.read(schemas.SCHOOLS)

    @property
    def students(self) -> DataFrame:
        return self.read(schemas.STUDENTS)

    @property
    def events(self) -> DataFrame:
        return self.read(schemas.EVENTS)

    @property
    def assessments(self) -> DataFrame:
        return self.read(schemas.ASSESSMENTS)

    @property
    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Schools, students, events and assessments, in the argument order that the analyses expect."""
        return self.schools, self.students, self.events, self.assessments

    def bounded_tasks(self) -> AbstractContextManager[None]:
        """Return a context manager that bounds the data per task for jobs that sort or group all events."""
        try:
            size_bytes = self.location(schemas.EVENTS).size()
        except FileNotFoundError:
            # A job that resumes from stored tables doesn't need the raw events.
            size_bytes = 0
        return bounded_tasks(self.spark, size_bytes)

    def register_views(self) -> None:
        """Register the four tables as temporary views under their dataset names."""
        for dataset in schemas.DATASETS:
            self.read(dataset).createOrReplaceTempView(dataset.name)

    def event_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the Parquet events as a stream that also picks up new files added to their folder."""
        events_path = self.folder / f"{schemas.EVENTS.name}.parquet"
        if events_path.is_file():
            # The file source requires a folder or a glob, so match a single file with a glob.
            events_path = self.folder / f"{{{schemas.EVENTS.name}.parquet}}"
        reader = self.spark.readStream.schema(schemas.EVENTS.schema)
        # By default, Spark skips files that are a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(events_path.path)
