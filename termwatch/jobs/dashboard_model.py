"""Publish the star schema that the dashboard queries."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termwatch.analytics import engagement_index, quality, segments
from termwatch.errors import OutputError, RelationshipError
from termwatch.functions.columns import alias_columns
from termwatch.operators.joins import union_by_name
from termwatch.plans.program import Program
from termwatch.session import run_concurrently
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources import tables
from termwatch.sources.files import FolderPath
from termwatch.sources.schemas import (
    ASSESSMENTS,
    DATASETS,
    EVENTS,
    SCHOOLS,
    STUDENT_FEATURES,
    STUDENTS,
)
from termwatch.sources.scratch import materialize, scratch_scope
from termwatch.sources.store import TableStore

RELATIONSHIP_REPORT = "model_relationships"


class Relationship(NamedTuple):
    parent: str
    child: str
    key: str
    one_to_one: bool = False


RELATIONSHIPS = (
    Relationship(SCHOOLS.name, STUDENTS.name, "school_id"),
    Relationship(STUDENTS.name, EVENTS.name, "student_id"),
    Relationship(STUDENTS.name, ASSESSMENTS.name, "student_id"),
    Relationship(STUDENTS.name, tables.FEATURES, "student_id", one_to_one=True),
    Relationship(STUDENTS.name, tables.SEGMENTS, "student_id", one_to_one=True),
)


@scratch_scope()
def dashboard_model_publish(
    spark: SparkSession,
    data_dir: FolderPath,
    output_dir: FolderPath | None = None,
    settings: Settings = DEFAULTS,
    database: str | None = None,
) -> DataFrame:
    """Validate the relationships between the dashboard's seven tables, then write and register the tables.

    Each table is registered as a temporary view. If `database` is given, it is also registered there as an external
    table, visible to any tool that shares the catalog. If validation fails, the published model is left unchanged.
    Returns one row per relationship.
    """
    store = TableStore(spark, output_dir)
    program = Program(spark, data_dir, settings)
    with program.raw.bounded_tasks():
        clean_dfs = run_concurrently(
            spark, [partial(materialize, df) for df in program.clean_tables]
        )
    learners_df = materialize(segments.build_segmented_features(*clean_dfs, settings))
    staged_tables = {dataset.name: df for dataset, df in zip(DATASETS, clean_dfs)}
    staged_tables |= {
        tables.FEATURES: learners_df.select(STUDENT_FEATURES.names),
        tables.SEGMENTS: learners_df,
        tables.RANKINGS: engagement_index.compute_school_rankings(
            learners_df, staged_tables[SCHOOLS.name], settings
        ),
    }
    profile_df = materialize(profile_relationships(staged_tables))
    require_valid_relationships(profile_df)
    model_tables = store.write_all(staged_tables)
    report_df = store.write(RELATIONSHIP_REPORT, profile_df)
    for name, df in model_tables.items():
        df.createOrReplaceTempView(name)
        if database:
            _register_table(spark, database, name, store)
    return report_df.drop("one_to_one", "repeated_parent_keys")


def profile_relationships(model_tables: dict[str, DataFrame]) -> DataFrame:
    """Profile the cardinality and referential integrity of the model, with one row per relationship."""
    return union_by_name(
        quality.profile_key_relationship(
            model_tables[parent], model_tables[child], key
        ).select(
            *alias_columns(
                parent_table=lit(parent),
                child_table=lit(child),
                one_to_one=lit(one_to_one),
            ),
            "*",
        )
        for parent, child, key, one_to_one in RELATIONSHIPS
    )


def require_valid_relationships(report_df: DataFrame) -> None:
    """Raise `RelationshipError` for duplicate parent keys or a violated one-to-one relationship.

    Either would make the dashboard's counts incorrect. Orphan fact rows are allowed.
    """
    not_one_to_one = (col("unmatched_children") + col("childless_parents") > 0) | (
        col("max_children") > 1
    )
    violation = report_df.filter(
        (col("repeated_parent_keys") > 0) | (col("one_to_one") & not_one_to_one)
    ).first()
    if violation and violation.repeated_parent_keys:
        raise RelationshipError(
            f"{violation.repeated_parent_keys} keys of {violation.parent_table} repeat"
        )
    if violation:
        raise RelationshipError(
            f"{violation.parent_table} and {violation.child_table} don't match one to one"
        )


def _register_table(
    spark: SparkSession, database: str, name: str, store: TableStore
) -> None:
    """Create or replace an external catalog table over the written files."""
    qualified_name = f"{database}.{name}"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )
    if spark.catalog.tableExists(qualified_name):
        # Dropping an external table only removes its metadata. Dropping any other table would delete its data.
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise OutputError(
                f"{qualified_name} exists and isn't an external table, so it won't be replaced"
            )
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": qualified_name})
    spark.catalog.createTable(qualified_name, (store.folder / name).uri(), "parquet")
