"""Read and write CSV files with a header row, as exchanged with schools and spreadsheet tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from termwatch.errors import HeaderError, InvalidDateError
from termwatch.functions.aggregates import row_count
from termwatch.functions.cells import is_invalid_date, parse_cell
from termwatch.functions.columns import alias_columns
from termwatch.sources.files import Location
from termwatch.sources.schemas import TEXT, Dataset, build_schema
from termwatch.sources.scratch import materialize

# RFC 4180: quotes are escaped by doubling, and whitespace is part of a cell.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the folder at `path` with `df` as CSV. Nulls and empty strings are both written as empty cells."""
    Location(df.sparkSession, path).table_writer(df).options(
        **_CSV_OPTIONS, emptyValue=""
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files, checking the headers of the selected columns against the schema. Fail on a malformed record.

    With `multi_line`, cells may contain line breaks and each file is read by one task. Otherwise large files are split.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "enforceSchema": False,
        "columnPruning": True,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_dataset_csv(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a delivery table from CSV, with the same schema as its Parquet equivalent.

    Columns are matched by name, so any order and extra columns are allowed, but all of the table's files must share
    one layout. `record_no` follows file order, and `received_at` is the file's modification time. An unparseable cell
    becomes null, except in the dataset's main date column, where it raises `InvalidDateError`.
    """
    raw_df = read_csv(
        spark, path, _read_header_schema(spark, path, dataset), dataset.multi_line
    ).select(*dataset.columns)
    has_invalid_date = (
        is_invalid_date(col(dataset.main_date)) if dataset.main_date else lit(False)
    )
    observation = Observation()
    records_df = with_file_order(
        raw_df.observe(observation, count_if(has_invalid_date).alias("garbled"))
    )
    if observation.get["garbled"]:
        row = records_df.filter(has_invalid_date).orderBy("record_no").first()
        raise InvalidDateError(
            f"{row.file_name}, record {row.no_in_file}: {dataset.main_date} {row[dataset.main_date]!r} is not a date"
        )
    parsed_cols = {
        name: parse_cell(col(name), data_type)
        for name, data_type in dataset.columns.items()
    }
    return records_df.select(*alias_columns(**parsed_cols), *dataset.bookkeeping)


def _read_header_schema(spark: SparkSession, path: str, dataset: Dataset) -> StructType:
    """Build an all-string schema from the header row. For duplicate column names, the leftmost one is used."""
    first_line = (
        spark.read.options(
            **_CSV_OPTIONS | {"header": False, "multiLine": dataset.multi_line}
        )
        .csv(path)
        .first()
    )
    header = list(first_line or dataset.columns)
    missing_columns = [name for name in dataset.columns if name not in header]
    if missing_columns:
        raise HeaderError(f"The header of {path} lacks {', '.join(missing_columns)}")
    names_by_index = {header.index(name): name for name in dataset.columns}
    return build_schema(
        **{
            names_by_index.get(index, f"_other_{index}"): TEXT
            for index in range(len(header))
        }
    )


def with_file_order(scan_df: DataFrame) -> DataFrame:
    """Add `file_name`, `received_at`, `no_in_file` and `record_no` to a DataFrame read directly from a file scan.

    Both row numbers are 1-based; `record_no` continues across files in path order. A task only knows a row's
    position within its own split, so offsets are computed as a running sum of split row counts. That window
    processes only one row per input split planned by Spark, never the records themselves.
    """
    indexed_df = materialize(
        scan_df.select(
            "*",
            *alias_columns(
                file_name=url_decode(
                    replace("_metadata.file_name", lit("+"), lit("%2B"))
                ),
                received_at=col("_metadata.file_modification_time").cast(
                    "timestamp_ntz"
                ),
                _file="_metadata.file_path",
                _split="_metadata.file_block_start",
                _place=monotonically_increasing_id(),
            ),
        )
    )
    splits_df = indexed_df.groupBy("_file", "_split").agg(
        *alias_columns(_size=row_count(), _last=F.max("_place"))
    )
    offsets_df = splits_df.select(
        "_file",
        "_split",
        *alias_columns(
            _file_offset=F.sum("_size").over(
                Window.partitionBy("_file").orderBy("_split")
            )
            - col("_last"),
            _offset=F.sum("_size").over(Window.orderBy("_file", "_split"))
            - col("_last"),
        ),
    )
    row_id = col("_place")
    # This is an outer join on unique keys, so the optimizer eliminates it when the row numbers aren't used.
    return indexed_df.join(offsets_df, ["_file", "_split"], "left").select(
        *scan_df.columns,
        "file_name",
        "received_at",
        *alias_columns(
            no_in_file=row_id + col("_file_offset"), record_no=row_id + col("_offset")
        ),
    )
