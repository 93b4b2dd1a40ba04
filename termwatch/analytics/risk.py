"""Apply and evaluate the continuous risk score.

`features` is the feature table or the output of `compute_learner_measures`. Dropouts are scored like all other
learners, so the score can be validated against actual outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    try_divide,
    when,
)

from termwatch.analytics.features import is_high_risk, risk_component_exprs
from termwatch.functions.aggregates import non_null_fraction_where, row_count
from termwatch.functions.columns import (
    case_when,
    null_to_false,
    alias_columns,
    explode_records,
)
from termwatch.functions.numeric import round_for_comparison
from termwatch.operators.joins import union_by_name
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.scratch import materialize

REENGAGEMENT_LIST = "re_engagement"
ACADEMIC_LIST = "academic_support"

# Learner attributes used to audit the high-risk flag for fairness.
EQUITY_ATTRIBUTES = (
    "internet_quality",
    "device_access",
    "socioeconomic_band",
    "gender",
)


def risk_score_breakdown(
    features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each learner's five unclipped score components and the name of the largest (the first, on ties)."""
    components = risk_component_exprs(settings)
    breakdown = features.select(
        "student_id",
        *[
            round_for_comparison(component).alias(f"{name}_part")
            for name, component in components.items()
        ],
        "risk_score",
        is_high_risk(settings).alias("high_risk"),
    )
    max_component = greatest(*[f"{name}_part" for name in components])
    return breakdown.withColumn(
        "main_driver",
        case_when((col(f"{name}_part") == max_component, name) for name in components),
    )


def high_risk_by_access(
    features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count high-risk learners by internet quality and device access."""
    return (
        features.groupBy("internet_quality", "device_access")
        .agg(
            *alias_columns(
                students=row_count(),
                high_risk_students=count_if(is_high_risk(settings)),
            )
        )
        .withColumn("high_risk_rate", col("high_risk_students") / col("students"))
    )


def support_load(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count high-risk learners per school and grade, both in total and still enrolled."""
    high_risk = is_high_risk(settings)
    return features.groupBy("school_id", "grade").agg(
        *alias_columns(
            students=row_count(),
            high_risk_students=count_if(high_risk),
            high_risk_enrolled=count_if(high_risk & ~col("dropped_out")),
        )
    )


def outreach_lists(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """List enrolled learners needing re-engagement and active ones needing academic support. The lists can overlap."""
    inactive_days = col("inactive_days_since_last_activity")
    is_lapsed = inactive_days >= settings.term.lapse_days
    list_conditions = {
        REENGAGEMENT_LIST: (col("engagement_momentum") < 0)
        | is_lapsed
        | is_high_risk(settings),
        ACADEMIC_LIST: ~is_lapsed
        & (col("pass_rate") < settings.queue.low_pass_rate_below),
    }
    list_name = explode(
        array(*[when(condition, name) for name, condition in list_conditions.items()])
    )
    entries = features.filter(~col("dropped_out")).select(
        "student_id",
        list_name.alias("list_name"),
        "school_id",
        "grade",
        "engagement_momentum",
        inactive_days.alias("inactive_days"),
        "pass_rate",
        "risk_score",
    )
    return entries.filter(col("list_name").isNotNull())


def compute_equity_metrics(
    features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each group's flagged rate, its ratio to the overall rate, dropout recall and false positive rate."""
    flagged = is_high_risk(settings)
    dropped_out = col("dropped_out")
    unpivoted_attributes = explode_records(
        {"attribute": name, "attribute_value": col(name)} for name in EQUITY_ATTRIBUTES
    )
    group_stats = materialize(
        features.select("risk_score", dropped_out, unpivoted_attributes)
        .groupBy("attribute", "attribute_value")
        .agg(
            *alias_columns(
                students=row_count(),
                flagged=count_if(flagged),
                dropout_recall=non_null_fraction_where(flagged, among=dropped_out),
                false_alarm_rate=non_null_fraction_where(flagged, among=~dropped_out),
            )
        )
    )
    # Each learner appears exactly once per attribute, so pooling all groups gives the overall rate.
    overall_rate = group_stats.agg(
        try_divide(F.sum("flagged"), F.sum("students"))
    ).scalar()
    flagged_rate = col("flagged") / col("students")
    return group_stats.select(
        "attribute",
        "attribute_value",
        "students",
        *alias_columns(
            flagged_rate=flagged_rate,
            flagged_ratio=try_divide(flagged_rate, overall_rate),
        ),
        "dropout_recall",
        "false_alarm_rate",
    )


def sweep_risk_thresholds(
    features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the flagged count and dropout precision and recall at each threshold from 0 to 100 percent.

    Each learner is bucketed once, by the highest threshold they meet. Cumulative sums over the 101 buckets
    then give the metrics for every threshold.
    """
    score_bucket = floor(round_for_comparison(col("risk_score") * 100))
    all_cutoffs = features.sparkSession.range(0, 101, numPartitions=1).toDF("cutoff")
    histogram = (
        union_by_name(
            [
                features.select(
                    score_bucket.alias("cutoff"), "risk_score", "dropped_out"
                ),
                all_cutoffs,
            ]
        )
        .groupBy("cutoff")
        .agg(
            *alias_columns(
                size=count("risk_score"),
                known=count("dropped_out"),
                left=count_if("dropped_out"),
            )
        )
    )
    cumulative_window = Window.orderBy(desc("cutoff"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = F.sum("size").over(cumulative_window)
    true_positives = F.sum("left").over(cumulative_window)
    flagged_share = try_divide(flagged, F.sum("size").over(total_window))
    return histogram.select(
        *alias_columns(
            threshold_pct=col("cutoff").cast("int"),
            flagged=flagged,
            flagged_share=flagged_share,
            reviewable=null_to_false(
                flagged_share.between(*settings.risk.reviewable_share)
            ),
            dropout_precision=try_divide(
                true_positives, F.sum("known").over(cumulative_window)
            ),
            dropout_recall=try_divide(true_positives, F.sum("left").over(total_window)),
        )
    ).orderBy("threshold_pct")


def compute_score_agreement(
    queue: DataFrame, features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate the queue's risk bands against the high-risk flag.

    `decline_mismatches` counts learners whose engagement is declining by active days or by sessions, but not both.
    """
    joined = queue.select(
        "student_id", "risk_band", "risk_score_100", "declining_engagement_flag"
    ).join(
        features.select("student_id", "risk_score", "engagement_momentum"), "student_id"
    )
    is_mismatch = (col("declining_engagement_flag") == 1) != (
        col("engagement_momentum") < 0
    )
    crosstab = joined.groupBy(
        "risk_band", is_high_risk(settings).alias("high_risk")
    ).agg(
        *alias_columns(
            students=row_count(),
            avg_points=avg("risk_score_100"),
            avg_risk_score=avg("risk_score"),
            decline_mismatches=count_if(is_mismatch),
        )
    )
    band_size = F.sum("students").over(Window.partitionBy("risk_band"))
    return crosstab.select(
        "risk_band",
        "high_risk",
        "students",
        (col("students") / band_size).alias("share_of_band"),
        "avg_points",
        "avg_risk_score",
        "decline_mismatches",
    )
