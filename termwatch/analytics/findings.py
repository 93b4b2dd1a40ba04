"""Metrics for the end-of-term findings, computed from stored segments and school rankings."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    struct,
    try_divide,
    when,
)

from termwatch import labels
from termwatch.analytics.engagement_index import compute_index_quartiles
from termwatch.analytics.features import is_high_risk
from termwatch.functions.aggregates import (
    non_null_fraction_where,
    row_count,
    sum_or_zero,
)
from termwatch.functions.columns import alias_columns, explode_records
from termwatch.functions.numeric import is_at_least, is_at_most
from termwatch.operators.joins import cross_join_totals
from termwatch.settings import DEFAULTS, Settings

# Aggregate expressions keyed by group name, then by metric name.
GroupMetrics = Mapping[str, Mapping[str, Column]]

FINDINGS_COLUMNS = (
    "students",
    "schools",
    "dropout_rate",
    "high_risk_rate",
    "declining_dropout_rate",
    "improving_dropout_rate",
    "poor_internet_dropout_rate",
    "good_internet_dropout_rate",
    "top_quartile_dropout_rate",
    "top_quartile_engagement_rate",
    "bottom_quartile_dropout_rate",
    "bottom_quartile_engagement_rate",
    "largest_segment",
    "largest_segment_students",
    "largest_segment_dropout_rate",
    "top_school_name",
    "top_school_index",
    "bottom_school_name",
    "bottom_school_index",
)


def _build_group_metrics(
    groups: Mapping[str, Column],
    build_metrics: Callable[[Column], Mapping[str, Column]],
) -> GroupMetrics:
    return {group: build_metrics(member) for group, member in groups.items()}


def _flatten_group_metrics(metrics: GroupMetrics) -> list[Column]:
    return [
        expr.alias(f"{group}_{name}")
        for group in metrics
        for name, expr in metrics[group].items()
    ]


def _aggregate_by_group(
    df: DataFrame, metrics: GroupMetrics, group_column: str
) -> DataFrame:
    """Return one row of metrics per group, including empty groups."""
    return df.agg(*_flatten_group_metrics(metrics)).select(
        explode_records(
            {
                group_column: group,
                **{name: col(f"{group}_{name}") for name in metrics[group]},
            }
            for group in metrics
        )
    )


def _learner_metric_exprs(member: Column) -> dict[str, Column]:
    return {
        "students": count_if(member),
        "dropout_rate": non_null_fraction_where("dropped_out", among=member),
    }


def _momentum_conditions() -> dict[str, Column]:
    momentum = col("engagement_momentum")
    return {"declining": momentum < 0, "improving": momentum > 0}


def _connectivity_conditions() -> dict[str, Column]:
    internet = col("internet_quality")
    return {
        "poor_internet": internet == labels.POOR_INTERNET,
        "good_internet": internet == labels.GOOD_INTERNET,
    }


def _quartile_metric_exprs(rankings: DataFrame) -> GroupMetrics:
    def build_metrics(member: Column) -> dict[str, Column]:
        return {
            "schools": count_if(member),
            "dropout_rate": avg(when(member, col("dropout_rate"))),
            "engagement_rate": avg(when(member, col("avg_engagement_rate"))),
        }

    index, (q1, q3) = col("engagement_index"), compute_index_quartiles(rankings)
    return _build_group_metrics(
        {
            "top_quartile": is_at_least(index, q3),
            "bottom_quartile": is_at_most(index, q1),
        },
        build_metrics,
    )


def _top_bottom_school_exprs() -> GroupMetrics:
    index = col("engagement_index")

    def first_school_by(sort_key: Column) -> dict[str, Column]:
        ordering = when(index.isNotNull(), struct(sort_key, "school_id"))
        return {
            "name": min_by("school_name", ordering),
            "index": min_by(index, ordering),
        }

    return _build_group_metrics(
        {"top_school": -index, "bottom_school": index}, first_school_by
    )


def dropout_by_momentum(features: DataFrame) -> DataFrame:
    """Compute dropout rates for learners with declining and improving session counts."""
    return _aggregate_by_group(
        features,
        _build_group_metrics(_momentum_conditions(), _learner_metric_exprs),
        "momentum",
    )


def dropout_by_connectivity(students: DataFrame) -> DataFrame:
    """Compute dropout rates for learners with poor and good internet quality."""
    return _aggregate_by_group(
        students,
        _build_group_metrics(_connectivity_conditions(), _learner_metric_exprs),
        "connectivity",
    )


def compare_school_quartiles(rankings: DataFrame) -> DataFrame:
    """Compute unweighted mean dropout and engagement rates for the top and bottom quartiles of schools."""
    return _aggregate_by_group(rankings, _quartile_metric_exprs(rankings), "quartile")


def school_extremes(rankings: DataFrame) -> DataFrame:
    """Return the name and engagement index of the best and worst schools, breaking ties by lowest school ID."""
    extremes = _aggregate_by_group(rankings, _top_bottom_school_exprs(), "extreme")
    return extremes.withColumnsRenamed(
        {"name": "school_name", "index": "engagement_index"}
    )


def _aggregate_learner_metrics(
    segments: DataFrame, settings: Settings, **groups: Column
) -> DataFrame:
    """Compute overall metrics, largest-segment metrics and the dropout rate of each of `groups` in a single scan."""
    outcomes = {
        group: when(member, col("dropped_out")) for group, member in groups.items()
    }
    by_segment = segments.groupBy("engagement_segment").agg(
        *alias_columns(
            size=row_count(),
            left=count_if("dropped_out"),
            known=count("dropped_out"),
            high_risk=count_if(is_high_risk(settings)),
            **{
                f"{group}_left": count_if(outcome)
                for group, outcome in outcomes.items()
            },
            **{f"{group}_known": count(outcome) for group, outcome in outcomes.items()},
        )
    )
    group_rates = {
        f"{group}_dropout_rate": try_divide(
            F.sum(f"{group}_left"), F.sum(f"{group}_known")
        )
        for group in groups
    }
    largest_first = struct(-col("size"), "engagement_segment")
    return by_segment.agg(
        *alias_columns(
            students=sum_or_zero("size"),
            dropout_rate=try_divide(F.sum("left"), F.sum("known")),
            high_risk_rate=F.sum("high_risk") / F.sum("size"),
            largest_segment=min_by("engagement_segment", largest_first),
            largest_segment_students=F.max("size"),
            largest_segment_dropout_rate=min_by(
                try_divide("left", "known"), largest_first
            ),
            **group_rates,
        )
    )


def program_summary(
    segments: DataFrame, rankings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row with the program's size, dropout and high-risk rates, and largest segment."""
    return cross_join_totals(
        rankings.agg(row_count().alias("schools")),
        _aggregate_learner_metrics(segments, settings),
    )


def key_findings(
    segments: DataFrame, rankings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row with every metric reported in the findings. Metrics for empty groups are null."""
    school_metrics = {**_quartile_metric_exprs(rankings), **_top_bottom_school_exprs()}
    return cross_join_totals(
        _aggregate_learner_metrics(
            segments, settings, **_momentum_conditions(), **_connectivity_conditions()
        ),
        rankings.agg(
            row_count().alias("schools"), *_flatten_group_metrics(school_metrics)
        ),
    ).select(*FINDINGS_COLUMNS)
