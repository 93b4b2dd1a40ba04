"""Point-in-time attribution of sessions and assessment results to the school a learner attended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.analytics import transfers
from termwatch.plans.program import Program
from termwatch.session import temporary_conf
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources import tables
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize, scratch_scope
from termwatch.sources.store import TableStore

# All sessions are written twice and shuffled twice, so their compressed size determines the job's disk usage.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# Clustering sessions by these columns improves compression, both in output files and in shuffles.
_CLUSTERING_COLUMNS = (
    "activity_type",
    "attempted_questions",
    "correct_answers",
    "content_items_completed",
    "event_date",
)


@scratch_scope()
def sessions_by_school_at_the_time(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each learner's school history, and their sessions and results with the school attended at the time.

    Returns each enrollment spell with the totals attributed to it, aggregated from the written tables.
    """
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    schools_df, students_df, events_df, assessments_df = program.clean_tables
    with program.raw.bounded_tasks(), temporary_conf(spark, _COMPRESSION_CONF):
        events_df = materialize(
            events_df.sortWithinPartitions(*_CLUSTERING_COLUMNS, "event_id")
        )
        history_df = store.write(
            tables.SCHOOL_HISTORY,
            transfers.build_school_history(schools_df, students_df, events_df),
        )
        attributed_tables = {
            tables.SESSIONS_BY_SCHOOL: transfers.with_school_as_of(
                events_df, history_df, "event_date"
            ),
            tables.RESULTS_BY_SCHOOL: transfers.with_school_as_of(
                assessments_df, history_df, "assessment_date"
            ),
        }
        return transfers.aggregate_by_spell(
            history_df, *store.write_all(attributed_tables).values()
        )


def school_mobility(
    spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the learners who joined and left each school, and those on its roster who now attend another."""
    program = Program(spark, data_dir, settings)
    return transfers.compute_school_mobility(
        transfers.build_school_history(
            program.schools, program.students, program.events
        )
    )
