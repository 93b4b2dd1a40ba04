"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from os import PathLike, fspath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from termwatch.errors import OutputError

FolderPath = str | PathLike

# Spark writes this file last, so a folder without it is incomplete.
SUCCESS_MARKER = "_SUCCESS"

# Matches names that don't start with '_', '.' or 'part-'.
_NON_SPARK_FILES_GLOB = "{[^_.p],p[^a],pa[^r],par[^t],part[^-]}*"


class Location:
    """A file or folder accessed through the Hadoop FileSystem API, like Spark's own paths."""

    def __init__(self, spark: SparkSession, path: FolderPath) -> None:
        self.spark = spark
        self.path = fspath(path)
        self._is_temporary = False

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _hadoop(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.isFile(path)

    def is_finished(self) -> bool:
        """Return whether this folder contains Spark's `_SUCCESS` marker."""
        return (self / SUCCESS_MARKER).exists()

    def names_matching(self, pattern: str) -> list[str]:
        """List the names in this folder that match a glob pattern."""
        file_system, glob_path = (self / pattern)._hadoop()
        statuses = file_system.globStatus(glob_path)
        if not statuses:
            return []
        # Fetch all paths as one "{path,path}" string, because thousands of separate Py4J calls would take seconds.
        matched_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            matched_paths
        )
        return f",{listing[1:-1]}".split(
            f",{matched_paths[0].getParent().toString()}/"
        )[1:]

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        file_system, path = self._hadoop()
        return file_system.getContentSummary(path).getLength()

    def signature(self) -> str:
        """Return a fingerprint that changes when the file or folder is overwritten or appended to."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return "absent"
        summary = file_system.getContentSummary(path)
        # Object stores have no modification time for folders, so use the success marker's when available.
        mtime_path = (
            (self / SUCCESS_MARKER)._hadoop()[1] if self.is_finished() else path
        )
        modified_at = file_system.getFileStatus(mtime_path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed at {modified_at}"

    def read_note(self) -> str | None:
        """Read a small text file, or return None if it doesn't exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        """Create or overwrite a small text file."""
        file_system, path = self._hadoop()
        stream = file_system.create(path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def require_replaceable(self) -> None:
        """Raise `OutputError` if overwriting this path would delete anything other than a Spark table."""
        file_system, non_spark_glob = (self / _NON_SPARK_FILES_GLOB)._hadoop()
        if self.exists() and (self.is_file() or file_system.globStatus(non_spark_glob)):
            raise OutputError(
                f"{self.path} holds something other than a Spark table, so it won't be replaced"
            )

    def table_writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer that overwrites any existing table at this path and adds a `_SUCCESS` marker when done."""
        self.require_replaceable()
        return rows.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )

    def write_parquet(self, rows: DataFrame, **options: object) -> DataFrame:
        """Overwrite this folder with `rows` as Parquet, and return a DataFrame that reads the written files."""
        self.table_writer(rows).options(**options).parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def create_temporary(self) -> None:
        """Create this folder, which must not already exist, and register it for deletion on application exit."""
        file_system, path = self._hadoop()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        self._is_temporary = True

    def remove_temporary(self) -> None:
        """Delete a folder created by `create_temporary` immediately. Raise `OutputError` for any other folder."""
        if not self._is_temporary:
            raise OutputError(
                f"{self.path} wasn't created as a temporary folder, so it won't be removed"
            )
        file_system, path = self._hadoop()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
        self._is_temporary = False
