"""Assign learners to four explainable outreach segments by cohort engagement quantiles and fixed score thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, count_if, desc, lit

from termwatch import labels
from termwatch.analytics.engagement_index import compute_index_quartiles
from termwatch.analytics.features import (
    assemble_feature_table,
    fill_medians,
    get_imputed_column_ranges,
    is_high_risk,
    compute_learner_measures,
)
from termwatch.functions.aggregates import non_null_fraction_where, row_count
from termwatch.functions.columns import (
    case_when,
    alias_columns,
    explode_records,
    map_labels,
)
from termwatch.functions.numeric import is_at_least, is_at_most, double_lit
from termwatch.operators.joins import union_by_name
from termwatch.operators.quantiles import Span, exact_quantiles
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.scratch import materialize

# Feature columns that determine a learner's segment.
SEGMENT_INPUT_COLUMNS = (
    "engagement_rate",
    "engagement_momentum",
    "avg_assessment_score",
    "risk_score",
)


def compute_engagement_cutoffs(
    features: DataFrame, settings: Settings = DEFAULTS
) -> list[float | None]:
    """Return the low and high engagement rate cutoffs, both inclusive."""
    return _compute_cutoffs_and_medians(features, {}, settings)[0]


def _compute_cutoffs_and_medians(
    materialized: DataFrame, median_column_ranges: dict[str, Span], settings: Settings
) -> tuple[list[float | None], dict[str, float | None]]:
    cutoff_probabilities = [
        settings.segments.low_engagement,
        settings.segments.high_engagement,
    ]
    probabilities = dict.fromkeys(median_column_ranges, [0.5]) | {
        "engagement_rate": cutoff_probabilities
    }
    quantiles = exact_quantiles(
        materialized,
        median_column_ranges | {"engagement_rate": (0.0, 1.0)},
        probabilities,
    )
    return quantiles["engagement_rate"], {
        name: quantiles[name][0] for name in median_column_ranges
    }


def impute_and_segment(measures: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Impute medians and assign segments, using one quantile computation for both the medians and the cutoffs."""
    materialized = materialize(measures)
    cutoffs, medians = _compute_cutoffs_and_medians(
        materialized, get_imputed_column_ranges(materialized, settings), settings
    )
    return _with_segments(fill_medians(materialized, medians), cutoffs, settings)


def assign_segments(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `engagement_segment` and `segment_order` to materialized features.

    Rules apply in priority order: low or declining engagement or high risk first, then failing scores. Only learners
    who match neither rule can be high performers.
    """
    return _with_segments(
        features, compute_engagement_cutoffs(features, settings), settings
    )


def _with_segments(
    features: DataFrame, cutoffs: list[float | None], settings: Settings
) -> DataFrame:
    segment_settings = settings.segments
    score = col("avg_assessment_score")
    low, high = cutoffs
    needs_reengagement = (
        is_at_most("engagement_rate", low)
        | (col("engagement_momentum") < 0)
        | is_high_risk(settings)
    )
    segment = case_when(
        [
            (needs_reengagement, labels.NEEDS_REENGAGEMENT),
            (score < segment_settings.struggling_below, labels.ASSESSMENT_STRUGGLERS),
            (
                is_at_least("engagement_rate", high)
                & (score >= segment_settings.strong_from),
                labels.HIGH_PERFORMERS,
            ),
        ],
        default=labels.STEADY_PARTICIPANTS,
    )
    segment_order = array_position(
        lit(list(labels.SEGMENT_STRATEGIES)), col("engagement_segment")
    )
    return features.withColumn("engagement_segment", segment).withColumn(
        "segment_order", segment_order.cast("int")
    )


def build_segmented_features(
    schools: DataFrame,
    students: DataFrame,
    events: DataFrame,
    assessments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the segmented feature table from cleaned tables. Cutoffs are computed before the join to schools."""
    segmented = impute_and_segment(
        compute_learner_measures(students, events, assessments, settings), settings
    )
    return assemble_feature_table(
        segmented, schools, settings, ["engagement_segment", "segment_order"]
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Summarize the size, outcomes and outreach strategy of each non-empty segment, highest average risk first."""
    return (
        segments.groupBy("engagement_segment", "segment_order")
        .agg(
            *alias_columns(
                students=row_count(),
                dropout_rate=non_null_fraction_where("dropped_out"),
                avg_engagement_rate=avg("engagement_rate"),
                avg_assessment_score=avg("avg_assessment_score"),
                avg_risk_score=avg("risk_score"),
            )
        )
        .withColumn(
            "recommendation",
            map_labels("engagement_segment", labels.SEGMENT_STRATEGIES),
        )
        .orderBy(desc("avg_risk_score"), "segment_order")
    )


def build_threshold_report(
    features: DataFrame, rankings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the four quantile cutoffs for segments and school quartiles, with the row count in each tail.

    Cutoffs are inclusive, so ties can make a group larger than its nominal share.
    """

    def count_tails(
        df: DataFrame,
        column: str,
        threshold_names: list[str],
        cutoffs: list[float | None],
    ) -> DataFrame:
        low, high = cutoffs
        counts = df.agg(
            count(column),
            count_if(is_at_most(column, low)),
            count_if(is_at_least(column, high)),
        )
        return counts.toDF("population", *threshold_names).select(
            explode_records(
                {
                    "threshold_name": name,
                    "cutoff": double_lit(cutoff),
                    "population": col("population"),
                    "members": col(name),
                }
                for name, cutoff in zip(threshold_names, cutoffs)
            )
        )

    learner_cutoffs = compute_engagement_cutoffs(features, settings)
    school_cutoffs = compute_index_quartiles(rankings)
    return union_by_name(
        [
            count_tails(
                features,
                "engagement_rate",
                ["low_engagement", "high_engagement"],
                learner_cutoffs,
            ),
            count_tails(
                rankings,
                "engagement_index",
                ["bottom_quartile", "top_quartile"],
                school_cutoffs,
            ),
        ]
    )


def school_segment_mix(segments: DataFrame) -> DataFrame:
    """Compute the distribution of each school's learners across the program-wide segments."""
    counts = (
        segments.filter(col("school_id").isNotNull())
        .groupBy("school_id", "engagement_segment")
        .agg(row_count().alias("students"))
    )
    school_size = F.sum("students").over(Window.partitionBy("school_id"))
    return counts.withColumn("share_of_school", col("students") / school_size)
