"""Job that repairs foreign keys that fail the referential integrity check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.analytics import key_repairs
from termwatch.analytics.key_repairs import (
    ASSESSMENT_FOREIGN_KEYS,
    EVENT_FOREIGN_KEYS,
    REPAIR_COLUMNS,
)
from termwatch.analytics.orphans import fuzzy_match_orphan_keys
from termwatch.analytics.quality import find_orphan_keys
from termwatch.operators.joins import union_by_name
from termwatch.plans.program import Program
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources import tables
from termwatch.sources.files import FolderPath
from termwatch.sources.scratch import materialize, scratch_scope
from termwatch.sources.store import TableStore


@scratch_scope()
def orphan_key_repairs(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    approved: DataFrame | None = None,
) -> DataFrame:
    """Write copies of the events and assessments with mistyped keys corrected, and report on all orphan rows.

    Applies the staff-reviewed repairs in `approved`; nothing is written if any is invalid. If `approved` is None,
    applies the unambiguous fuzzy matches instead. Treat that as a preview: in a large school, an ID can have a single
    close match by chance. The clean tables are not modified, and each repaired row retains its original key.

    Returns every orphan key with its `repaired_key` (null if unresolved), with counts taken from the written tables.
    """
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    schools, students, events, assessments = program.clean_tables
    if approved is None:
        with program.raw.bounded_tasks():
            events = materialize(events)
        approved = key_repairs.select_unambiguous_matches(
            fuzzy_match_orphan_keys(schools, students, events, assessments, settings)
        )
    else:
        key_repairs.require_valid_repairs(schools, students, approved)
    # Materialize first, because `approved` may read from the table that is about to be overwritten.
    repairs = store.write(
        tables.KEY_REPAIRS, materialize(approved.select(*REPAIR_COLUMNS).distinct())
    )
    repaired_tables = {
        tables.EVENTS_REPAIRED: key_repairs.apply_key_repairs(
            events, repairs, EVENT_FOREIGN_KEYS
        ),
        tables.ASSESSMENTS_REPAIRED: key_repairs.apply_key_repairs(
            assessments, repairs, ASSESSMENT_FOREIGN_KEYS
        ),
    }
    with program.raw.bounded_tasks():
        repaired_events, repaired_assessments = store.write_all(
            repaired_tables
        ).values()
    repair_summaries = key_repairs.summarize_applied_repairs(
        repaired_events, EVENT_FOREIGN_KEYS
    ), key_repairs.summarize_applied_repairs(
        repaired_assessments, ASSESSMENT_FOREIGN_KEYS
    )
    return union_by_name(
        [
            *repair_summaries,
            find_orphan_keys(schools, students, repaired_events, repaired_assessments),
        ]
    )
