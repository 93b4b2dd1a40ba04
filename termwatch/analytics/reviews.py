"""Point-in-time learner snapshots for weekly reviews, used to replay scores and ranks as of earlier days."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from termwatch.functions.columns import null_to_false, alias_columns, explode_records
from termwatch.operators.joins import join_summaries
from termwatch.operators.rollup import Measure, aggregate_by_learner
from termwatch.settings import Term


@dataclass(frozen=True)
class Review:
    """A review as of the last day of `term`. Only replayed reviews need to filter out later rows."""

    term: Term
    replayed: bool = False

    @classmethod
    def on_day(cls, term: Term, day: int) -> Review:
        return cls(term.through(day), replayed=True)

    def sees_session(self) -> Column:
        return col("day_number") <= self.term.days if self.replayed else lit(True)

    def sees_sitting(self) -> Column:
        return col("assessment_date") <= self.term.end if self.replayed else lit(True)

    def has_left(self) -> Column:
        """Return dropout status as of the review, or null if unknown. Undated dropouts count as already left."""
        dropped_out = col("dropped_out")
        if not self.replayed:
            return dropped_out
        return when(
            dropped_out, ~null_to_false(col("dropout_date") > self.term.end)
        ).otherwise(dropped_out)


def build_learner_snapshots(
    reviews: Sequence[Review],
    students: DataFrame,
    events: DataFrame,
    assessments: DataFrame,
    event_measures_fn: Callable[[Review], Mapping[str, Measure]],
    assessment_measures_fn: Callable[[Review], Mapping[str, Column]],
) -> DataFrame:
    """Build one row per learner and review with the roster, `review_no`, `review_day`, `has_left` and given measures.

    Null measures default to 0. All reviews are computed in a single pass over each fact table;
    rows are exploded per review only after aggregating to one row per learner.
    """
    event_aggs, assessment_aggs, records = {}, {}, []
    for review_no, review in enumerate(reviews):
        record = {
            "review_no": review_no,
            "review_day": review.term.days,
            "has_left": review.has_left(),
        }
        for aggs, measures in (
            (event_aggs, event_measures_fn(review)),
            (assessment_aggs, assessment_measures_fn(review)),
        ):
            for name, measure in measures.items():
                aggs[f"{name}_{review_no}"] = measure
                record[name] = coalesce(f"{name}_{review_no}", lit(0))
        records.append(record)
    learners = join_summaries(
        students,
        aggregate_by_learner(events, **event_aggs),
        assessments.groupBy("student_id").agg(*alias_columns(**assessment_aggs)),
    )
    if len(records) == 1:
        # Skip the explode so that predicate pushdown and column pruning reach the scans.
        return learners.select(
            *students.columns,
            *alias_columns(**{name: lit(v) for name, v in records[0].items()}),
        )
    return learners.select(*students.columns, explode_records(records))
