"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select().limit(0).to(schema)


@dataclass(frozen=True)
class Dataset:
    """Definition of one of the four tables in a delivery."""

    name: str
    # Source columns provided by schools, in CSV column order.
    columns: dict[str, DataType]
    # Metadata columns added at ingestion. `record_no` is the record's position in the export, ascending.
    bookkeeping: dict[str, DataType]
    # Columns that must be non-null for a record to be valid.
    required: tuple[str, ...]
    # Date column that places a record in the term. An unparseable value here is an error rather than a null.
    main_date: str | None = None
    # Whether quoted CSV cells may contain line breaks. Such files aren't splittable, so each is read by a single task.
    multi_line: bool = False

    @property
    def schema(self) -> StructType:
        return build_schema(**self.columns, **self.bookkeeping)


SCHOOLS = Dataset(
    name="schools",
    columns={
        "school_id": TEXT,
        "school_name": TEXT,
        "region": TEXT,
        "school_type": TEXT,
        "urbanicity": TEXT,
        "teacher_student_ratio": DOUBLE,
        "digital_readiness_score": DOUBLE,
        "implementation_quality": DOUBLE,
    },
    bookkeeping={"record_no": LONG},
    required=("school_id",),
    multi_line=True,
)

STUDENTS = Dataset(
    name="students",
    columns={
        "student_id": TEXT,
        "school_id": TEXT,
        "grade": INT,
        "gender": TEXT,
        "socioeconomic_band": TEXT,
        "device_access": TEXT,
        "internet_quality": TEXT,
        "enrollment_date": DATE,
        "baseline_engagement_score": DOUBLE,
        "dropout_probability": DOUBLE,
        "dropped_out": BOOLEAN,
        "dropout_day": INT,
        "dropout_date": DATE,
    },
    bookkeeping={"record_no": LONG},
    required=("student_id",),
    main_date="enrollment_date",
)

EVENTS = Dataset(
    name="engagement_events",
    columns={
        "event_id": TEXT,
        "student_id": TEXT,
        "school_id": TEXT,
        "event_date": DATE,
        "day_number": INT,
        "activity_type": TEXT,
        "minutes_spent": DOUBLE,
        "content_items_completed": INT,
        "correct_answers": INT,
        "attempted_questions": INT,
        "accuracy_rate": DOUBLE,
    },
    bookkeeping={"record_no": LONG, "received_at": TIMESTAMP},
    required=("event_id", "student_id", "school_id", "event_date"),
    main_date="event_date",
)

ASSESSMENTS = Dataset(
    name="assessments",
    columns={
        "student_id": TEXT,
        "school_id": TEXT,
        "assessment_name": TEXT,
        "assessment_date": DATE,
        "score": DOUBLE,
        "max_score": INT,
        "passed": BOOLEAN,
    },
    bookkeeping={},
    required=("student_id", "assessment_name", "score"),
    main_date="assessment_date",
)

DATASETS = (SCHOOLS, STUDENTS, EVENTS, ASSESSMENTS)

# Raw lines of uploaded CSV files. `line_id` is unique and increases within a file; line 1 is the header.
UPLOAD_LINES = build_schema(
    line_id=LONG,
    dataset=TEXT,
    file_name=TEXT,
    line_no=INT,
    uploaded_at=TIMESTAMP,
    line_text=TEXT,
)

CLEAN_EVENTS = build_schema(**EVENTS.columns, record_no=LONG)

STUDENT_FEATURES = build_schema(
    **(STUDENTS.columns | SCHOOLS.columns),
    active_days=LONG,
    total_sessions=LONG,
    total_minutes=DOUBLE,
    avg_minutes_per_session=DOUBLE,
    total_content_completed=LONG,
    avg_accuracy=DOUBLE,
    last_active_day=INT,
    recent_sessions=LONG,
    early_sessions=LONG,
    engagement_momentum=LONG,
    assessments_taken=LONG,
    avg_assessment_score=DOUBLE,
    pass_rate=DOUBLE,
    engagement_rate=DOUBLE,
    minutes_per_active_day=DOUBLE,
    completion_intensity=DOUBLE,
    inactive_days_since_last_activity=INT,
    risk_score=DOUBLE,
)
