"""Jobs that ingest the CSV files uploaded by schools.

Each job reads the delivery's `upload_lines` table or, if `csv_dir` is given, a directory of that dataset's CSV files,
with columns matched by header. It writes valid records to `<dataset>_uploaded` and rejected lines to
`<dataset>_quarantine`, with file name, line number and reason. In `strict` mode, an unparseable value in the
dataset's main date column raises `InvalidDateError` after the quarantine table is written, and nothing is loaded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termwatch.analytics.cleaning import clean_uploaded_records
from termwatch.errors import SettingsError
from termwatch.operators.joins import union_by_name
from termwatch.session import run_concurrently
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources import schemas, uploads
from termwatch.sources.files import FolderPath, Location
from termwatch.sources.schemas import Dataset
from termwatch.sources.scratch import scratch_scope
from termwatch.sources.store import TableStore


@scratch_scope()
def load_uploads(
    store: TableStore,
    dataset: Dataset,
    data_dir: FolderPath | None,
    csv_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Load one dataset's uploads, and return its clean records with `file_name`, `line_id` and `uploaded_at`."""
    if csv_dir is not None:
        lines_df = uploads.read_upload_folder(store.spark, csv_dir, dataset)
    elif data_dir is not None:
        lines_df = uploads.read_upload_table(store.spark, data_dir)
    else:
        raise SettingsError(
            "Uploads are read from an input folder or a CSV folder, and neither is given"
        )
    parsed_df = uploads.parse_lines(lines_df, dataset, by_header=csv_dir is not None)
    return _write_loaded_and_quarantined(store, dataset, parsed_df, settings, strict)


def _write_loaded_and_quarantined(
    store: TableStore,
    dataset: Dataset,
    parsed_df: DataFrame,
    settings: Settings,
    strict: bool,
) -> DataFrame:
    quarantine_table = f"{dataset.name}_quarantine"
    uploaded_table = f"{dataset.name}_uploaded"
    rejected_df = uploads.get_rejected_lines(parsed_df)
    clean_df = clean_uploaded_records(
        uploads.get_accepted_lines(parsed_df, dataset), dataset, settings
    )
    if strict:
        uploads.require_valid_dates(store.write(quarantine_table, rejected_df), dataset)
        return store.write(uploaded_table, clean_df)
    return store.write_all({quarantine_table: rejected_df, uploaded_table: clean_df})[
        uploaded_table
    ]


def load_school_files(
    spark: SparkSession,
    data_dir: FolderPath | None,
    output_dir: FolderPath | None = None,
    csv_dir: FolderPath | None = None,
) -> DataFrame:
    """Load uploaded school files, keeping the first valid record per school in each file."""
    return load_uploads(
        TableStore(spark, output_dir), schemas.SCHOOLS, data_dir, csv_dir
    ).drop("uploaded_at")


def load_student_files(
    spark: SparkSession,
    data_dir: FolderPath | None,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
    csv_dir: FolderPath | None = None,
) -> DataFrame:
    """Load uploaded roster files, keeping the first valid record per learner in each file."""
    loaded_df = load_uploads(
        TableStore(spark, output_dir),
        schemas.STUDENTS,
        data_dir,
        csv_dir,
        settings,
        strict,
    )
    return loaded_df.drop("uploaded_at")


def load_event_files(
    spark: SparkSession,
    data_dir: FolderPath | None,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
    csv_dir: FolderPath | None = None,
) -> DataFrame:
    """Load uploaded session files, keeping the first valid record per session across all files."""
    loaded_df = load_uploads(
        TableStore(spark, output_dir),
        schemas.EVENTS,
        data_dir,
        csv_dir,
        settings,
        strict,
    )
    return loaded_df.drop("file_name", "uploaded_at")


def load_assessment_files(
    spark: SparkSession,
    data_dir: FolderPath | None,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
    csv_dir: FolderPath | None = None,
) -> DataFrame:
    """Load uploaded assessment files, keeping every valid result."""
    loaded_df = load_uploads(
        TableStore(spark, output_dir),
        schemas.ASSESSMENTS,
        data_dir,
        csv_dir,
        settings,
        strict,
    )
    return loaded_df.drop("file_name", "uploaded_at")


def load_files_by_header(
    spark: SparkSession,
    data_dir: FolderPath | None,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
    csv_dir: FolderPath | None = None,
) -> DataFrame:
    """Load hand-edited files for all four datasets by header name, ignoring column order and extra columns.

    Reads the delivery's `edited_lines` table or, if `csv_dir` is given, its subdirectories named after each dataset.
    Returns the union of all datasets' records, with nulls in the columns that a dataset doesn't have.
    """
    store = TableStore(spark, output_dir)

    def load_dataset(dataset: Dataset) -> DataFrame:
        if csv_dir is None:
            lines_df = uploads.read_upload_table(spark, data_dir, "edited_lines")
        elif (dataset_dir := Location(spark, csv_dir) / dataset.name).exists():
            lines_df = uploads.read_upload_folder(spark, dataset_dir.path, dataset)
        else:
            lines_df = schemas.create_empty_df(spark, schemas.UPLOAD_LINES)
        loaded_df = _write_loaded_and_quarantined(
            store,
            dataset,
            uploads.parse_lines(lines_df, dataset, by_header=True),
            settings,
            strict,
        )
        return loaded_df.select(
            "line_id", lit(dataset.name).alias("dataset"), "file_name", *dataset.columns
        )

    if not (csv_dir or data_dir) or not Location(spark, csv_dir or data_dir).exists():
        raise SettingsError(
            "Uploads are read from an input folder or a CSV folder, and neither is there"
        )
    with scratch_scope():
        return union_by_name(
            run_concurrently(
                spark, [partial(load_dataset, dataset) for dataset in schemas.DATASETS]
            )
        )


def upload_quarantine(
    spark: SparkSession, data_dir: FolderPath, output_dir: FolderPath | None = None
) -> DataFrame:
    """Write the rejected lines of all uploads to one table, to send back to schools, without loading anything."""
    lines_df = uploads.read_upload_table(spark, data_dir)
    rejected_df = union_by_name(
        uploads.get_rejected_lines(uploads.parse_lines(lines_df, dataset))
        for dataset in schemas.DATASETS
    )
    return TableStore(spark, output_dir).write("upload_quarantine", rejected_df)
