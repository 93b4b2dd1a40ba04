"""The three-component school engagement index and the dashboard views derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    row_number,
    struct,
    when,
)

from termwatch.analytics.features import is_high_risk
from termwatch.functions.aggregates import (
    exact_mean,
    non_null_fraction_where,
    row_count,
)
from termwatch.functions.columns import null_to_false, alias_columns, explode_records
from termwatch.functions.numeric import is_at_most, round_for_comparison, double_lit
from termwatch.operators.joins import lookup_join
from termwatch.operators.quantiles import exact_quantiles, with_group_medians
from termwatch.operators.ranking import rank_descending
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.scratch import materialize

# Learner and school columns required by `compute_school_rankings`.
LEARNER_INPUT_COLUMNS = (
    "school_id",
    "dropped_out",
    "engagement_rate",
    "avg_assessment_score",
    "risk_score",
)
SCHOOL_LABEL_COLUMNS = ("school_id", "school_name", "region", "school_type")
SCHOOL_INPUT_COLUMNS = (*SCHOOL_LABEL_COLUMNS, "implementation_quality")

INDEX_RANGE = (0.0, 100.0)

# Metrics compared in an implementation review. Their values also typically fall within `INDEX_RANGE`.
REVIEW_METRICS = (
    "implementation_quality",
    "digital_readiness_score",
    "teacher_student_ratio",
    "completion_intensity",
)


def compute_school_rankings(
    features: DataFrame, schools: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each school's learner averages, high-risk count and weighted index of engagement, scores and retention.

    Only schools with learners and a non-null name, region and type are included. The index is null if none of
    the school's learners has a known dropout status.
    """
    weights = settings.index
    school_metrics = features.groupBy("school_id").agg(
        *alias_columns(
            students=row_count(),
            dropout_rate=non_null_fraction_where("dropped_out"),
            avg_engagement_rate=avg("engagement_rate"),
            avg_assessment_score=avg("avg_assessment_score"),
            high_risk_students=count_if(is_high_risk(settings)),
        )
    )
    index = (
        weights.engagement * col("avg_engagement_rate")
        + weights.assessment * col("avg_assessment_score") / 100
        + weights.retention * (1 - col("dropout_rate"))
    )
    return school_metrics.join(
        schools.dropna(subset=SCHOOL_LABEL_COLUMNS), "school_id"
    ).select(
        *SCHOOL_LABEL_COLUMNS,
        *school_metrics.columns[1:],
        *alias_columns(
            avg_implementation_quality="implementation_quality",
            engagement_index=round_for_comparison(index),
        ),
    )


def compute_index_quartiles(rankings: DataFrame) -> list[float | None]:
    """Return the 25th and 75th percentiles of the engagement index. `rankings` should be materialized."""
    return exact_quantiles(rankings, {"engagement_index": INDEX_RANGE}, [0.25, 0.75])[
        "engagement_index"
    ]


def school_comparison(rankings: DataFrame, schools_per_side: int) -> DataFrame:
    """Return the top and bottom schools by ascending index. `place` is the rank per side; lower ids win ties.

    Each task keeps only its local top N per side, so no single task processes the full ranking.
    """
    index = col("engagement_index")
    candidates = rankings.filter(index.isNotNull()).select(
        "*",
        explode_records(
            [{"side": "top", "distance": -index}, {"side": "bottom", "distance": index}]
        ),
    )
    rank = row_number().over(
        Window.partitionBy("side").orderBy("distance", "school_id")
    )
    return (
        candidates.select(
            "side", rank.alias("place"), "school_id", "school_name", index
        )
        .filter(col("place") <= schools_per_side)
        .orderBy(index, "side", "school_id")
    )


def index_by_region(rankings: DataFrame) -> DataFrame:
    """Compute the mean engagement index per region, weighting schools equally regardless of size."""
    return rankings.groupBy("region").agg(
        *alias_columns(
            schools=row_count(), avg_engagement_index=avg("engagement_index")
        )
    )


def bottom_quartile_schools(rankings: DataFrame) -> DataFrame:
    """Return schools whose index is at or below the 25th percentile. `rankings` should be materialized."""
    cutoff, _ = compute_index_quartiles(rankings)
    return rankings.filter(is_at_most("engagement_index", cutoff)).select(
        "school_id",
        "school_name",
        "students",
        "dropout_rate",
        "avg_engagement_rate",
        "high_risk_students",
        "engagement_index",
        double_lit(cutoff).alias("cutoff"),
    )


def implementation_review(
    rankings: DataFrame, schools: DataFrame, learners: DataFrame
) -> DataFrame:
    """Compare each bottom-quartile school's `REVIEW_METRICS` with those of ranked schools of the same type.

    `share_below` is the fraction of peers with a lower value, and `review_first` flags the school's metrics with the
    lowest `share_below`. `rankings` should be materialized, and `learners` must have a `completion_intensity` column.
    """
    avg_completion = learners.groupBy("school_id").agg(
        exact_mean("completion_intensity").alias("completion_intensity")
    )
    school_metrics = schools.join(rankings, "school_id", "left_semi").join(
        avg_completion, "school_id"
    )
    unpivot_expr = explode_records(
        {"measure": name, "school_value": col(name)} for name in REVIEW_METRICS
    )
    metric_values = materialize(
        school_metrics.select("school_id", "school_type", unpivot_expr)
    )
    peer_cols = ["school_type", "measure"]

    negated = metric_values.withColumn("shortfall", -col("school_value"))
    ranked = rank_descending(
        negated,
        "shortfall",
        (-INDEX_RANGE[1], -INDEX_RANGE[0]),
        "place",
        within=peer_cols,
    )
    bottom_quartile = ranked.join(
        bottom_quartile_schools(rankings), "school_id", "left_semi"
    )
    peer_key = struct(*peer_cols).alias("peers")
    peer_counts = metric_values.groupBy(peer_key).agg(
        count("school_value").alias("peer_schools")
    )
    peer_comparison = lookup_join(
        bottom_quartile.select("*", peer_key), peer_counts, "peers"
    ).withColumn(
        "share_below",
        when(isnotnull("school_value"), (col("place") - 1) / col("peer_schools")),
    )
    is_weakest_metric = null_to_false(
        round_for_comparison("share_below")
        == F.min(round_for_comparison("share_below")).over(
            Window.partitionBy("school_id")
        )
    )
    output_cols = (
        "school_id",
        "measure",
        "school_type",
        "school_value",
        "peer_schools",
        "peer_median",
        "share_below",
    )
    with_medians = with_group_medians(
        peer_comparison,
        metric_values,
        peer_cols,
        "school_value",
        INDEX_RANGE,
        "peer_median",
    )
    return with_medians.select(*output_cols, is_weakest_metric.alias("review_first"))


def school_profile(rankings: DataFrame) -> DataFrame:
    """Return each school's key metrics from materialized rankings.

    `coaching_priority` is true if the school has a higher dropout rate, a lower active-day rate and more high-risk
    learners than the average across schools.
    """
    profile = rankings.select(
        "school_id",
        "school_name",
        "students",
        *alias_columns(
            implementation_quality="avg_implementation_quality",
            active_day_rate="avg_engagement_rate",
        ),
        "dropout_rate",
        "high_risk_students",
    )
    metric_cols = ("dropout_rate", "active_day_rate", "high_risk_students")
    averages = profile.agg(
        struct(*[round_for_comparison(avg(name)).alias(name) for name in metric_cols])
    ).scalar()
    is_priority = (
        (round_for_comparison("dropout_rate") > col("average.dropout_rate"))
        & (round_for_comparison("active_day_rate") < col("average.active_day_rate"))
        & (col("high_risk_students") > col("average.high_risk_students"))
    )
    return profile.withColumn("average", averages).select(
        *profile.columns, null_to_false(is_priority).alias("coaching_priority")
    )
