"""Test data builders and assertion helpers. All people and schools in the tests are fictional."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from termwatch.plain_sql import build_sql
from termwatch.sources import schemas
from termwatch.sources.files import SUCCESS_MARKER, Location

SCHEMAS = {dataset.name: dataset.schema for dataset in schemas.DATASETS}
SCHEMAS |= dict.fromkeys(["upload_lines", "edited_lines"], schemas.UPLOAD_LINES)
HEADERS = {dataset.name: ",".join(dataset.columns) for dataset in schemas.DATASETS}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
# Disable partition coalescing and broadcast joins so that small inputs are planned like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}
_STDOUT_LOCK = Lock()


def day(number: int) -> date:
    """Return the date for a 1-based day number in the default term."""
    return date(2025, 7, 31) + timedelta(days=number)


def school(school_id: str, **changes) -> dict:
    return {
        "school_id": school_id,
        "school_name": f"School {school_id}",
        "region": "North",
        "school_type": "Public",
        "urbanicity": "Urban",
        "teacher_student_ratio": 0.03,
        "digital_readiness_score": 50.0,
        "implementation_quality": 50.0,
    } | changes


def make_student(student_id: str, school_id: str | None = "S1", **changes) -> dict:
    return {
        "student_id": student_id,
        "school_id": school_id,
        "grade": 9,
        "gender": "Female",
        "socioeconomic_band": "Middle",
        "device_access": "Tablet",
        "internet_quality": "Good",
        "enrollment_date": day(1),
        "baseline_engagement_score": 0.5,
        "dropout_probability": 0.2,
        "dropped_out": False,
    } | changes


def make_event(student_id: str | None, day_number: int, **changes) -> dict:
    return {
        "student_id": student_id,
        "school_id": "S1",
        "event_date": day(day_number),
        "day_number": day_number,
        "activity_type": "lesson_view",
        "minutes_spent": 10.0,
        "content_items_completed": 1,
        "correct_answers": 1,
        "attempted_questions": 2,
        "accuracy_rate": 0.5,
        "received_at": datetime.combine(day(day_number), datetime.min.time())
        + timedelta(hours=12),
    } | changes


def make_assessment(student_id: str | None, score: float | None, **changes) -> dict:
    return {
        "student_id": student_id,
        "school_id": "S1",
        "assessment_name": "Diagnostic",
        "assessment_date": day(4),
        "score": score,
        "max_score": 100,
        "passed": None if score is None else score >= 60,
    } | changes


def make_upload_lines(
    dataset: str, file_name: str, lines: Sequence[str], day_number: int = 95
) -> list[dict]:
    """Build one row per line of an uploaded file, prepending the dataset's header."""
    uploaded_at = datetime.combine(day(day_number), datetime.min.time())
    return [
        {
            "dataset": dataset,
            "file_name": file_name,
            "line_no": line_no,
            "uploaded_at": uploaded_at,
            "line_text": text,
        }
        for line_no, text in enumerate([HEADERS[dataset], *lines], start=1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema, generating missing record numbers, line IDs and event IDs."""
    records = [
        {"record_no": i, "line_id": i, "event_id": f"E{i}", **row}
        for i, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def write_delivery(
    directory: Path, schools=(), students=(), events=(), assessments=(), uploads=()
) -> Path:
    directory.mkdir(parents=True, exist_ok=True)
    for table_name, rows in zip(
        SCHEMAS, (schools, students, events, assessments, uploads, uploads)
    ):
        pq.write_table(
            make_arrow_table(table_name, rows), directory / f"{table_name}.parquet"
        )
    return directory


def run_sql(delivery: Path, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        table_path = delivery / f"{table_name}.parquet"
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(table_name)
    return connection.sql(sql)


def index_by(key: str | tuple[str, ...], df: DataFrame) -> dict:
    """Collect the rows into a dict indexed by the key column(s), asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[key] if isinstance(key, str) else tuple(row[column] for column in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1.01e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles to nine decimal places."""
    sort_indices = sorted(
        range(len(actual.columns)),
        key=[dtype == "double" for _, dtype in actual.dtypes].__getitem__,
    )

    def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
        tuples = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
        return sorted(
            tuples, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
        )

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, left, right))
    ]
    assert not mismatches[:3]
    assert [len(row) for row in actual_rows] == [len(row) for row in expected_rows]


def assert_matches_sql(actual: DataFrame, query_name: str, delivery: Path) -> None:
    """Assert that the columns, types and rows match the named reference SQL query."""
    expected = run_sql(delivery, build_sql(query_name))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual, expected.fetchall())


@contextmanager
def spark_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final adaptive plan."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


class Stopped(Exception):
    """Raised to simulate a killed job."""


def simulate_interrupted_write(monkeypatch, path_suffix: str) -> None:
    """Fail the next write to a path ending in `path_suffix`, leaving data files but no success marker."""
    write_parquet = Location.write_parquet

    def write_then_fail(
        location: Location, df: DataFrame, **options: object
    ) -> DataFrame:
        written_df = write_parquet(location, df, **options)
        if location.path.endswith(path_suffix):
            monkeypatch.setattr(Location, "write_parquet", write_parquet)
            Path(location.path, SUCCESS_MARKER).unlink()
            raise Stopped(location.path)
        return written_df

    monkeypatch.setattr(Location, "write_parquet", write_then_fail)


def list_data_files(directory: Path) -> set[str]:
    """Return the names of a table's part files, which change on every write."""
    return {file.name for file in directory.glob("part-*")}
