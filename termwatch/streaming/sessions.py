"""Streaming session-level tables: cleaned events, daily activity and data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnull, lit, when

from termwatch.analytics import cleaning
from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import alias_columns, explode_records
from termwatch.functions.numeric import is_out_of_range
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.delivery import Delivery
from termwatch.sources.files import FolderPath
from termwatch.sources.schemas import (
    BOOLEAN,
    CLEAN_EVENTS,
    DATE,
    EVENTS,
    LONG,
    TEXT,
    build_schema,
)
from termwatch.sources.scratch import materialize, scratch_scope
from termwatch.sources.store import TableStore
from termwatch.sources.versioned import VersionedTable
from termwatch.streaming.runner import CATCH_UP, Pace, upsert_stream

# An event is on time if it arrives at most this many days after its event date.
ON_TIME_DAYS = 1

SCHOOL_DAYS_SCHEMA = build_schema(
    school_id=TEXT, event_date=DATE, region=TEXT, active_students=LONG, sessions=LONG
)
OBSERVED_IDS_SCHEMA = build_schema(
    event_date=DATE, school_id=TEXT, is_learner=BOOLEAN, id=TEXT
)

ERROR_COUNT_COLUMNS = (
    "delivered_rows",
    "incomplete_rows",
    "unknown_student_rows",
    "unknown_school_rows",
    "bad_minutes_rows",
    "late_rows",
)
DAILY_ERRORS_SCHEMA = build_schema(
    received_date=DATE, **dict.fromkeys(ERROR_COUNT_COLUMNS, LONG)
)


def stream_clean_events(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally clean and deduplicate events, with the same result as the batch job.

    Records can arrive out of export order, so keeping the first arrival would be incorrect. A record is upserted
    if its `event_id` is new or its `record_no` is lower than the stored one. The table is the only state, and
    each batch reads only the id ranges that cover its events.
    """
    table = VersionedTable(
        TableStore(spark, output_dir).folder / "live_events", CLEAN_EVENTS, ["event_id"]
    )

    def deduplicate_batch(batch_df: DataFrame, version: int) -> DataFrame:
        ids_df = batch_df.select("event_id")
        existing_df = table.read(
            as_of=version, matching=ids_df.distinct(), within=table.key_ranges(ids_df)
        )
        record_numbers_df = existing_df.select(
            "event_id", col("record_no").alias("stored_no")
        )
        candidates_df = cleaning.clean_events(batch_df, settings).join(
            record_numbers_df, "event_id", "left"
        )
        return candidates_df.filter(
            col("stored_no").isNull() | (col("record_no") < col("stored_no"))
        )

    return upsert_stream(
        table,
        Delivery(spark, data_dir).event_stream(pace.files_per_batch),
        deduplicate_batch,
        pace,
    )


@scratch_scope()
def stream_school_daily_activity(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain exact distinct counts of students and sessions per school and date.

    Distinct counts are not additive across batches. Each event is therefore exploded into two rows, one for its
    student id and one for its event id, and a second table tracks the ids seen; only new ids increment the counts.
    Deduplication is keyed on the whole row, which spreads even the largest school over all tasks and avoids skew.
    Both tables are sorted by date, and each batch reads only its own dates.
    """
    program = Program(spark, data_dir)
    table_dir = TableStore(spark, output_dir).folder / "live_school_days"
    key_cols = ["event_date", "school_id"]
    table = VersionedTable(table_dir, SCHOOL_DAYS_SCHEMA, key_cols)
    seen_ids = VersionedTable(
        table_dir / "_sightings", OBSERVED_IDS_SCHEMA, OBSERVED_IDS_SCHEMA.names
    )
    exploded_ids = explode_records(
        [
            {"is_learner": True, "id": col("student_id")},
            {"is_learner": False, "id": col("event_id")},
        ]
    )
    aggs = {
        "active_students": count_if("is_learner"),
        "sessions": count_if(~col("is_learner")),
    }
    regions_df = materialize(program.schools.select("school_id", "region"))

    def update_daily_counts(batch_df: DataFrame, version: int) -> DataFrame:
        valid_df = batch_df.filter(~cleaning.is_incomplete(EVENTS))
        date_filter = col("event_date").isin(
            [day for (day,) in valid_df.select("event_date").distinct().collect()]
        )
        ids_df = valid_df.select(*key_cols, exploded_ids).distinct()
        delta_df = (
            seen_ids.insert_new(ids_df, version + 1, date_filter)
            .groupBy(*key_cols)
            .agg(*alias_columns(**aggs))
        )
        return (
            union_by_name(
                [
                    delta_df,
                    table.read(as_of=version, matching=delta_df, within=date_filter),
                ]
            )
            .groupBy(*key_cols)
            .agg(*[F.sum(name).alias(name) for name in aggs])
            .join(regions_df, "school_id", "left")
        )

    return upsert_stream(
        table, program.raw.event_stream(pace.files_per_batch), update_daily_counts, pace
    )


@scratch_scope()
def stream_quality_monitor(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain counts of incomplete, unmatched, out-of-range and late event records per received date."""
    delivery = Delivery(spark, data_dir)
    table = VersionedTable(
        TableStore(spark, output_dir).folder / "live_faults",
        DAILY_ERRORS_SCHEMA,
        ["received_date"],
    )
    learners = materialize(
        delivery.students.select("student_id", lit(True).alias("known")).distinct()
    )
    schools = materialize(
        delivery.schools.select("school_id", lit(True).alias("known")).distinct()
    )

    def update_running_totals(batch_df: DataFrame, version: int) -> DataFrame:
        df = union_by_name(
            [
                table.read(as_of=version),
                _count_quality_errors(batch_df, learners, schools, settings),
            ]
        )
        return df.groupBy("received_date").agg(
            *[F.sum(name).alias(name) for name in ERROR_COUNT_COLUMNS]
        )

    return upsert_stream(
        table, delivery.event_stream(pace.files_per_batch), update_running_totals, pace
    )


def _count_quality_errors(
    events: DataFrame, learners: DataFrame, schools: DataFrame, settings: Settings
) -> DataFrame:
    """Return partial error counts by received date. Rows are pre-aggregated before each dimension lookup."""

    def count_unmatched(
        counts_df: DataFrame, dim_df: DataFrame, join_key: str, output_col: str
    ) -> DataFrame:
        # Filter the dimension to the batch's ids first, so a small batch never shuffles the full dimension.
        lookup_df = dim_df.join(
            events.select(join_key).distinct(), join_key, "left_semi"
        )
        unmatched_count = when(
            col(join_key).isNotNull() & isnull("known"), col("delivered_rows")
        ).otherwise(0)
        return (
            lookup_join(counts_df, lookup_df, join_key)
            .withColumn(output_col, unmatched_count)
            .drop(join_key, "known")
        )

    received_date = col("received_at").cast("date")
    student_counts_df = events.groupBy(
        received_date.alias("received_date"), "school_id", "student_id"
    ).agg(
        *alias_columns(
            delivered_rows=row_count(),
            incomplete_rows=count_if(cleaning.is_incomplete(EVENTS)),
            bad_minutes_rows=count_if(
                is_out_of_range("minutes_spent", *settings.ranges.minutes)
            ),
            late_rows=count_if(datediff(received_date, "event_date") > ON_TIME_DAYS),
        )
    )
    checked_df = count_unmatched(
        student_counts_df, learners, "student_id", "unknown_student_rows"
    )
    school_counts_df = checked_df.groupBy("received_date", "school_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ERROR_COUNT_COLUMNS
            if name in checked_df.columns
        ]
    )
    return count_unmatched(
        school_counts_df, schools, "school_id", "unknown_school_rows"
    )
