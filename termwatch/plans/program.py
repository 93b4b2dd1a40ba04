"""Shared base tables for the reports on a single delivery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from os import fspath

from pyspark.sql import DataFrame, SparkSession

from termwatch.analytics import (
    cleaning,
    engagement_index,
    features,
    funnel,
    queue,
    segments,
)
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources import tables
from termwatch.sources.delivery import Delivery
from termwatch.sources.files import FolderPath
from termwatch.sources.store import TableStore


@dataclass(frozen=True)
class Refreshed:
    """A delivery paired with its term refresh output directory, usable in place of `data_dir`.

    Queries reuse the cleaned tables, features, segments and rankings persisted there and compute only what is
    missing, so most reports avoid scanning the sessions. Persisted tables are read as is and reflect the settings
    they were built with.
    """

    data_dir: FolderPath
    output_dir: FolderPath

    def __fspath__(self) -> str:
        return fspath(self.data_dir)


class Program:
    """Provides a delivery's raw tables (`raw`), its four cleaned tables and the tables derived from them.

    Properties are lazily evaluated. Methods trigger Spark jobs because they need cohort medians or quantiles.
    """

    def __init__(
        self, spark: SparkSession, data_dir: FolderPath, settings: Settings = DEFAULTS
    ) -> None:
        self.raw = Delivery(spark, data_dir)
        self.settings = settings
        self._store = (
            TableStore(spark, data_dir.output_dir)
            if isinstance(data_dir, Refreshed)
            else None
        )

    def _is_written(self, table_name: str) -> bool:
        return self._store is not None and self._store.has(table_name)

    def _written_or(
        self, table_name: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        return (
            self._store.read(table_name) if self._is_written(table_name) else compute()
        )

    @property
    def schools(self) -> DataFrame:
        return self._written_or(
            tables.SCHOOLS_CLEAN, lambda: cleaning.clean_schools(self.raw.schools)
        )

    @property
    def students(self) -> DataFrame:
        return self._written_or(
            tables.STUDENTS_CLEAN,
            lambda: cleaning.clean_students(self.raw.students, self.settings),
        )

    @property
    def events(self) -> DataFrame:
        return self._written_or(
            tables.EVENTS_CLEAN,
            lambda: cleaning.clean_events(self.raw.events, self.settings),
        )

    @property
    def assessments(self) -> DataFrame:
        return self._written_or(
            tables.ASSESSMENTS_CLEAN,
            lambda: cleaning.clean_assessments(self.raw.assessments, self.settings),
        )

    @property
    def clean_tables(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return self.schools, self.students, self.events, self.assessments

    @property
    def reported_tables(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Cleaned dimension tables and raw fact tables, as used by the operational reports."""
        return self.schools, self.students, self.raw.events, self.raw.assessments

    @property
    def measures(self) -> DataFrame:
        """Learner features that need no imputation, sufficient for activity and risk queries."""
        return self._written_or(
            tables.FEATURES,
            lambda: features.compute_learner_measures(
                self.students, self.events, self.assessments, self.settings
            ),
        )

    @property
    def attendance(self) -> DataFrame:
        """The roster with each learner's `active_days`."""
        return self._written_or(
            tables.FEATURES,
            lambda: features.with_active_days(self.students, self.events),
        )

    @property
    def queue(self) -> DataFrame:
        return queue.at_risk_queue(
            self.students, self.raw.events, self.raw.assessments, self.settings
        )

    @property
    def funnel(self) -> DataFrame:
        return funnel.funnel_flags(self.students, self.raw.events, self.settings)

    def full_features(self) -> DataFrame:
        """Return the full feature table."""
        return self._written_or(
            tables.FEATURES,
            lambda: features.student_features(*self.clean_tables, self.settings),
        )

    def features(self, *columns: str) -> DataFrame:
        """Return only the requested imputed features, to avoid reading or shuffling other session columns."""
        selected_cols = list(dict.fromkeys(columns))
        return self._written_or(
            tables.FEATURES,
            lambda: features.impute_medians(
                self.measures.select(selected_cols), self.settings
            ),
        ).select(selected_cols)

    def segments(self, *columns: str) -> DataFrame:
        """Return each learner's segment with at least the requested feature columns."""
        selected_cols = list(dict.fromkeys([*columns, *segments.SEGMENT_INPUT_COLUMNS]))
        segment_fn = (
            segments.assign_segments
            if self._is_written(tables.FEATURES)
            else segments.impute_and_segment
        )
        return self._written_or(
            tables.SEGMENTS,
            lambda: segment_fn(self.measures.select(selected_cols), self.settings),
        )

    def rankings(self, learners: DataFrame | None = None) -> DataFrame:
        """Rank schools by the three-component engagement index. Pass `learners` to reuse precomputed features."""

        def compute_rankings() -> DataFrame:
            learner_features = (
                self.features(*engagement_index.LEARNER_INPUT_COLUMNS)
                if learners is None
                else learners
            )
            return engagement_index.compute_school_rankings(
                learner_features, self.schools, self.settings
            )

        return self._written_or(tables.RANKINGS, compute_rankings)
