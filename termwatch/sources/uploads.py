"""Parse late-arriving CSV files uploaded by schools, with one record per line.

Each line is validated independently, so an unbalanced quote or a truncated line rejects only that line.
Cells are mapped to columns by position or, with `by_header`, by the names in each file's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    explode,
    get,
    lit,
    min_by,
    regexp_replace,
    size,
    struct,
)

from termwatch.errors import InvalidDateError
from termwatch.functions.cells import (
    is_invalid_date,
    parse_cell,
    split_file,
    split_record,
)
from termwatch.functions.columns import case_when, null_to_false, alias_columns
from termwatch.operators.joins import lookup_join
from termwatch.sources.csv_files import with_file_order
from termwatch.sources.files import FolderPath, Location
from termwatch.sources.schemas import UPLOAD_LINES, Dataset

# Rejection reasons, in order of precedence.
BAD_HEADER = "bad_header"
MALFORMED = "malformed"
CELL_COUNT = "cell_count"
INVALID_DATE = "invalid_date"
MISSING_VALUE = "missing_value"


def read_upload_table(
    spark: SparkSession, data_dir: FolderPath, name: str = "upload_lines"
) -> DataFrame:
    """Read raw upload lines from a Parquet table in the delivery folder."""
    return spark.read.schema(UPLOAD_LINES).parquet(
        (Location(spark, data_dir) / f"{name}.parquet").path
    )


def read_upload_folder(
    spark: SparkSession, folder: FolderPath, dataset: Dataset
) -> DataFrame:
    """Read a folder of one dataset's CSV files as raw lines, using the `upload_lines` schema.

    If the dataset allows line breaks in cells, a multiline record counts as one line.
    """
    raw_df = spark.read.text(Location(spark, folder).path, wholetext=dataset.multi_line)
    if dataset.multi_line:
        raw_df = raw_df.select(explode(split_file(col("value"))).alias("value"))
    return with_file_order(raw_df).select(
        *alias_columns(
            line_id="record_no",
            dataset=lit(dataset.name),
            file_name="file_name",
            line_no=col("no_in_file").cast("int"),
            uploaded_at="received_at",
            line_text="value",
        )
    )


def parse_lines(
    lines_df: DataFrame, dataset: Dataset, by_header: bool = False
) -> DataFrame:
    """Parse the dataset's non-header lines into typed columns, with a rejection `reason` for invalid lines.

    For an invalid date or a missing value, `faulty_column` names the first failing column. A blank line fails the
    cell count check. With `by_header`, all lines of a file are rejected if its header is missing any column.
    """
    line = col("line_text")
    cells = col("cells")
    col_indexes = col("places")
    dataset_df = lines_df.filter(col("dataset") == dataset.name)
    if by_header:
        dataset_df = lookup_join(
            dataset_df, _parse_header_layouts(dataset_df, dataset), "file_name"
        )
    else:
        num_columns = len(dataset.columns)
        dataset_df = dataset_df.withColumns(
            {"places": lit(list(range(num_columns))), "width": lit(num_columns)}
        )
    has_bad_header = ~null_to_false(array_min(col_indexes) >= 0)
    # Split inside a generator expression so the optimizer doesn't repeat the split in every filter on a cell.
    records_df = dataset_df.filter(col("line_no") > 1).withColumn(
        "cells", explode(array(split_record(line)))
    )
    raw_cols = {
        name: get(cells, col_indexes[index])
        for index, name in enumerate(dataset.columns)
    }
    parsed_cols = {
        name: parse_cell(raw_cols[name], data_type)
        for name, data_type in dataset.columns.items()
    }
    checks = [
        (has_bad_header, _rejection_struct(BAD_HEADER)),
        (cells.isNull(), _rejection_struct(MALFORMED)),
        (size(cells) != col("width"), _rejection_struct(CELL_COUNT)),
    ]
    if dataset.main_date:
        checks.append(
            (
                is_invalid_date(raw_cols[dataset.main_date]),
                _rejection_struct(INVALID_DATE, dataset.main_date),
            )
        )
    checks += [
        (parsed_cols[name].isNull(), _rejection_struct(MISSING_VALUE, name))
        for name in dataset.required
    ]
    validated_df = records_df.select(
        *lines_df.columns, *alias_columns(**parsed_cols, fault=case_when(checks))
    )
    return validated_df.select(*lines_df.columns, *parsed_cols, "fault.*")


def _rejection_struct(reason: str, column: str | None = None) -> Column:
    return struct(
        *alias_columns(reason=lit(reason), faulty_column=lit(column).cast("string"))
    )


def _parse_header_layouts(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each file's column count (`width`) and the first index of each dataset column (`places`, -1 if absent)."""
    header = regexp_replace(min_by("line_text", "line_id"), r"\A\uFEFF", "")
    headers_df = (
        lines_df.filter(col("line_no") == 1)
        .groupBy("file_name")
        .agg(split_record(header).alias("names"))
    )
    col_indexes = array(
        *[array_position("names", name).cast("int") - 1 for name in dataset.columns]
    )
    return headers_df.select(
        "file_name", *alias_columns(places=col_indexes, width=size("names"))
    )


def get_accepted_lines(parsed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the valid records, with the source file and line ID of each."""
    return parsed_df.filter(col("reason").isNull()).select(
        "file_name", "line_id", "uploaded_at", *dataset.columns
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and the error details a school needs to correct them."""
    rejected_df = parsed_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        "dataset",
        "file_name",
        "line_no",
        "line_id",
        "reason",
        "faulty_column",
        "line_text",
    )


def require_valid_dates(rejected_df: DataFrame, dataset: Dataset) -> None:
    """Raise `InvalidDateError` for the first line rejected because of an invalid date, if any."""
    row = rejected_df.filter(col("reason") == INVALID_DATE).orderBy("line_id").first()
    if row:
        raise InvalidDateError(
            f"{row.file_name}, line {row.line_no}: {dataset.main_date} is not a date"
        )
