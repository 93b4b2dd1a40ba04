"""Survival analysis on whole days, with censoring and late entry.

Subjects are aggregated to entry and exit counts before the first shuffle. After that, each group has one row per
day, regardless of how many subjects it contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    exp,
    explode,
    inline_outer,
    lead,
    lit,
    log,
    product,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from termwatch.functions.aggregates import row_count, sum_or_zero
from termwatch.functions.columns import alias_columns, explode_records
from termwatch.operators.joins import lookup_join


def build_risk_sets(subjects: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `at_risk` and `failures` counts per group and `day` with anyone at risk. Null is its own group.

    A subject is at risk from `entry_day` through `exit_day`, at which point they have either `failed` or are censored.
    Subjects who exit before entry, or have a null for either day, are never at risk.
    """
    day = explode(sequence("day", "last_day")).alias("day")
    return _build_risk_intervals(subjects, group_cols).select(
        *group_cols, day, "at_risk", "failures"
    )


def _build_risk_intervals(subjects: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return risk sets as intervals: one row per run from `day` through `last_day` with no entries or exits between."""
    entry_day = col("entry_day")
    exit_day = col("exit_day")
    zero = lit(0).cast("long")
    by_period = subjects.filter(entry_day <= exit_day).groupBy(
        *group_cols, entry_day, exit_day
    )
    changes = [
        {"day": entry_day, "change": col("subjects"), "failures": zero},
        {"day": exit_day, "change": zero, "failures": col("failures")},
        {"day": exit_day + 1, "change": -col("subjects"), "failures": zero},
    ]
    daily_changes_df = (
        by_period.agg(*alias_columns(subjects=row_count(), failures=count_if("failed")))
        .select(*group_cols, explode_records(changes))
        .groupBy(*group_cols, "day")
        .agg(*alias_columns(change=F.sum("change"), failures=F.sum("failures")))
    )
    running_window = Window.partitionBy(*group_cols).orderBy("day")
    intervals_df = daily_changes_df.withColumns(
        {
            "at_risk": F.sum("change").over(running_window),
            "last_day": lead("day").over(running_window) - 1,
        }
    )
    # A new interval always starts the day after a failure, so intervals with failures are exactly one day long.
    return intervals_df.filter(col("at_risk") > 0)


def with_kaplan_meier(risk_sets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the Kaplan-Meier `survival` through each day and its Greenwood `std_error`, which is null at zero survival."""
    running_window = Window.partitionBy(*group_cols).orderBy("day")
    at_risk = col("at_risk").cast("double")
    failures = col("failures")
    survival = product((at_risk - failures) / at_risk).over(running_window)
    relative_variance = F.sum(
        try_divide(failures, at_risk * (at_risk - failures))
    ).over(running_window)
    std_error = when(survival > 0, survival * sqrt(relative_variance))
    return risk_sets.withColumns({"survival": survival, "std_error": std_error})


def survival_confidence_interval(confidence_level: float) -> tuple[Column, Column]:
    """Return the lower and upper confidence bounds for `survival`, or nulls where survival is 0.

    The interval is computed on the log-log scale, so it stays between 0 and 1 even for small samples.
    """
    survival = col("survival")
    log_log_error = when(survival == 1, 0.0).otherwise(
        try_divide("std_error", -survival * log(survival))
    )
    margin = NormalDist().inv_cdf((1 + confidence_level) / 2) * log_log_error
    return F.pow(survival, exp(margin)), F.pow(survival, exp(-margin))


def with_log_rank(
    risk_sets: DataFrame, population_col: str, group_col: str
) -> DataFrame:
    """Run a log-rank test of each group in the materialized `risk_sets` against the rest of its population.

    Every row of a group gets the group's `expected` failures under the population's hazard, and the log-rank `chi2`.
    The statistic uses the hypergeometric variance, which accounts for ties, and is null if the variance is 0.
    """
    keyed_df = risk_sets.withColumn("_day", struct(population_col, "day"))
    totals_df = keyed_df.groupBy("_day").agg(
        *alias_columns(_at_risk=F.sum("at_risk"), _failures=F.sum("failures"))
    )
    group_window = Window.partitionBy(population_col, group_col).orderBy("day")
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    observed, expected, variance = (
        F.sum(column).over(group_window) for column in ("failures", *_failure_moments())
    )
    test_cols = alias_columns(
        expected=expected, chi2=try_divide((observed - expected) ** 2, variance)
    )
    return lookup_join(keyed_df, totals_df, "_day").select(
        *risk_sets.columns, *test_cols
    )


def stratified_log_rank(
    subjects: DataFrame, stratum_col: str, population_col: str, group_col: str
) -> DataFrame:
    """Return one row per group with `failures`, `expected` and `chi2`, as in `with_log_rank` but stratified.

    Subjects are compared only within their own stratum, and null is its own stratum. This controls for differences
    between strata, and a group that shares no stratum with another gets a null `chi2`. It scales to any number of strata:
    groups are counted only on days when their stratum has a failure, and no per-group, per-day rows are shuffled.
    """
    keyed_df = subjects.withColumn("_stratum", struct(stratum_col, population_col))
    daily_totals = collect_list(
        struct(*alias_columns(_day="day", _at_risk="at_risk", _failures="failures"))
    ).alias("_totals")
    failure_days_df = (
        _build_risk_intervals(keyed_df, ["_stratum"])
        .filter("failures > 0")
        .groupBy("_stratum")
        .agg(daily_totals)
    )
    intervals_df = lookup_join(
        _build_risk_intervals(keyed_df, ["_stratum", population_col, group_col]),
        failure_days_df,
        "_stratum",
    )
    totals_in_interval = F.filter(
        "_totals", lambda total: total["_day"].between(col("day"), col("last_day"))
    )
    daily_df = intervals_df.select(
        population_col,
        group_col,
        "at_risk",
        "failures",
        inline_outer(totals_in_interval),
    )
    return daily_df.groupBy(population_col, group_col).agg(*_log_rank_aggregates())


def pooled_log_rank(
    risk_sets: DataFrame, strata_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Compute `stratified_log_rank` for a few groups in one pass, adding each group's `exposure` in subject-days.

    `risk_sets` must be built by `strata_cols` and `group_col`. A subject's stratum and group may change over time.
    """
    stratum_day_window = Window.partitionBy(*strata_cols, "day")
    totals = {
        "_at_risk": F.sum("at_risk").over(stratum_day_window),
        "_failures": F.sum("failures").over(stratum_day_window),
    }
    return (
        risk_sets.withColumns(totals)
        .groupBy(group_col)
        .agg(F.sum("at_risk").alias("exposure"), *_log_rank_aggregates())
    )


def _log_rank_aggregates() -> list[Column]:
    observed, expected, variance = map(sum_or_zero, ("failures", *_failure_moments()))
    return alias_columns(
        failures=observed,
        expected=expected,
        chi2=try_divide((observed - expected) ** 2, variance),
    )


def _failure_moments() -> tuple[Column, Column]:
    """Return the hypergeometric mean and variance of a group's daily failures, given total `_failures` and `_at_risk`."""
    total_at_risk = col("_at_risk")
    total_failures = col("_failures")
    share = col("at_risk") / total_at_risk
    return total_failures * share, try_divide(
        total_failures * share * (1 - share) * (total_at_risk - total_failures),
        total_at_risk - 1,
    )
