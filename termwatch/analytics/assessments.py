"""Assessment difficulty by grade: participation, first-attempt pass rates and retake outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, max_by, min_by, when

from termwatch.functions.aggregates import exact_mean, row_count, fraction_where
from termwatch.functions.columns import alias_columns
from termwatch.functions.numeric import round_for_comparison
from termwatch.operators.quantiles import with_group_medians
from termwatch.operators.ranking import nulls_last_key
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.scratch import materialize


def compute_assessment_difficulty(
    students: DataFrame, assessments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute first-attempt and retake metrics by grade and assessment from the cleaned results of rostered learners.

    A learner's attempts at an assessment are deduplicated on date and score, then ordered by date (nulls last) and
    score. Passing is determined by the score, not by the pass flag the school recorded.
    """
    pass_mark = settings.assessments.pass_mark
    first_score = col("first_score")
    last_score = col("last_score")
    sort_key = nulls_last_key("assessment_date", "score")
    has_retake = col("sittings") > 1
    group_cols = ["grade", "assessment_name"]
    attempt_aggs = alias_columns(
        sittings=row_count(),
        first_score=min_by("score", sort_key),
        last_score=max_by("score", sort_key),
    )
    attempts = assessments.select(
        "student_id", "assessment_name", "assessment_date", "score"
    ).distinct()
    attempt_stats = attempts.groupBy("student_id", "assessment_name").agg(*attempt_aggs)
    attempt_stats = materialize(
        attempt_stats.join(students.select("student_id", "grade"), "student_id").drop(
            "student_id"
        )
    )
    outcome_aggs = {
        "first_pass_rate": fraction_where(first_score >= pass_mark),
        "retakers": count_if(has_retake),
        "avg_retake_gain": round_for_comparison(
            exact_mean(when(has_retake, last_score - first_score))
        ),
        "recovered": count_if((first_score < pass_mark) & (last_score >= pass_mark)),
    }
    totals = attempt_stats.groupBy(*group_cols).agg(
        *alias_columns(
            learners=row_count(),
            avg_first_score=exact_mean(first_score),
            **outcome_aggs,
        )
    )
    grade_sizes = students.groupBy(col("grade").alias("of_grade")).agg(
        row_count().alias("grade_size")
    )
    return (
        with_group_medians(
            totals,
            attempt_stats,
            group_cols,
            "first_score",
            settings.ranges.score,
            "median_first_score",
        )
        .join(grade_sizes, col("grade").eqNullSafe(col("of_grade")))
        .withColumn("participation_rate", col("learners") / col("grade_size"))
        .select(
            *group_cols,
            "learners",
            "participation_rate",
            "avg_first_score",
            "median_first_score",
            *outcome_aggs,
        )
    )
