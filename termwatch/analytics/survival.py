"""Survival analysis of student enrollment by grade and access group.

A plain dropout rate ignores both the length of enrollment and the timing of dropouts. Here each student contributes
only the days on which they were at risk of dropping out.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    nanvl,
    row_number,
    struct,
    try_divide,
    when,
)

from termwatch.errors import SettingsError
from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import case_when, alias_columns, explode_records
from termwatch.functions.days import term_day
from termwatch.functions.numeric import round_for_comparison
from termwatch.operators.hazard_checks import (
    cluster_robust_errors,
    proportional_hazards_test,
)
from termwatch.operators.hazards import MAX_TERMS, HazardFit, fit_cox_model
from termwatch.operators.survival import (
    build_risk_sets,
    stratified_log_rank,
    survival_confidence_interval,
    with_kaplan_meier,
    with_log_rank,
)
from termwatch.settings import DEFAULTS, Settings, SurvivalRules, Term
from termwatch.sources.scratch import materialize

COVARIATES = ("grade", "socioeconomic_band", "device_access", "internet_quality")
_GROUP_KEY = ("attribute", "attribute_value")
_INTERVAL_COLUMNS = ("entry_day", "exit_day", "failed")
_BASELINE_TERM = -1
_DAYS_PER_WEEK = 7


def with_enrollment_intervals(students: DataFrame, term: Term) -> DataFrame:
    """Add each student's at-risk interval (`entry_day` to `exit_day`, inclusive) and the event indicator `failed`.

    Students with a null status or enrollment date, and dropouts with a null dropout date, are filtered out. Dropouts
    after the term are censored at its last day. Dropouts before the term or before enrollment get an empty interval.
    """
    last_day = when(col("dropped_out"), term_day("dropout_date", term)).when(
        ~col("dropped_out"), term.days
    )
    interval_cols = {
        "entry_day": greatest(term_day("enrollment_date", term), lit(1)),
        "exit_day": least(last_day, lit(term.days)),
        "failed": col("dropped_out") & (last_day <= term.days),
    }
    return students.filter(
        isnotnull("enrollment_date") & last_day.isNotNull()
    ).withColumns(interval_cols)


def _explode_attribute_groups() -> Column:
    return explode_records(
        {"attribute": name, "attribute_value": col(name).cast("string")}
        for name in COVARIATES
    )


def compute_critical_value(rules: SurvivalRules) -> float:
    """Return the two-sided z critical value for the configured confidence level."""
    return NormalDist().inv_cdf((1 + rules.coverage) / 2)


def _compute_curves_with_log_rank(students: DataFrame, term: Term) -> DataFrame:
    subjects = with_enrollment_intervals(students, term).select(
        *_INTERVAL_COLUMNS, _explode_attribute_groups()
    )
    return with_kaplan_meier(
        with_log_rank(materialize(build_risk_sets(subjects, _GROUP_KEY)), *_GROUP_KEY),
        _GROUP_KEY,
    )


def compute_survival_curves(
    students: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the end-of-day Kaplan-Meier survival estimate for each group and day with a non-empty risk set.

    `logrank_chi2` tests the group against all other students over the whole term. Attribute values are not normalized,
    and null forms its own group.
    """
    curve_cols = alias_columns(
        term_day="day",
        at_risk="at_risk",
        dropouts="failures",
        survival="survival",
        std_error="std_error",
    )
    return _compute_curves_with_log_rank(students, settings.term).select(
        *_GROUP_KEY, *curve_cols, round_for_comparison("chi2").alias("logrank_chi2")
    )


def summarize_survival(students: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return observed and expected dropouts, the final survival estimate and the alert day for each group.

    `alert_day` is the first day on which cumulative dropout probability reaches `survival.alert_loss`. `differs` marks
    a significant log-rank test at confidence level `survival.coverage`, with no multiple-testing correction.
    """
    rules = settings.survival
    final_stats = max_by(struct("expected", "survival", "std_error", "chi2"), "day")
    alert_day = F.min(
        when(round_for_comparison(1 - col("survival")) >= rules.alert_loss, col("day"))
    )
    agg_exprs = alias_columns(
        learner_days=F.sum("at_risk"),
        dropouts=F.sum("failures"),
        alert_day=alert_day,
        closing=final_stats,
    )
    group_stats = (
        _compute_curves_with_log_rank(students, settings.term)
        .groupBy(*_GROUP_KEY)
        .agg(*agg_exprs)
        .select("*", "closing.*")
    )
    ci_lower, ci_upper = survival_confidence_interval(rules.coverage)
    metric_cols = alias_columns(
        expected_dropouts="expected",
        dropout_ratio=try_divide("dropouts", "expected"),
        survival="survival",
        survival_low=ci_lower,
        survival_high=ci_upper,
        alert_day="alert_day",
        logrank_chi2=round_for_comparison("chi2"),
        differs=col("chi2") > compute_critical_value(rules) ** 2,
    )
    return group_stats.select(*_GROUP_KEY, "learner_days", "dropouts", *metric_cols)


def compute_stratified_log_rank(
    students: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return observed and expected dropouts for each group from a log-rank test stratified by school.

    A group that `differs` in `summarize_survival` but not here may be confounded by school, which calls for coaching
    those schools rather than for outreach to the group. Students with a null school form one stratum.
    """
    subjects = with_enrollment_intervals(students, settings.term).select(
        "school_id", *_INTERVAL_COLUMNS, _explode_attribute_groups()
    )
    metric_cols = alias_columns(
        dropouts="failures",
        expected_dropouts="expected",
        dropout_ratio=try_divide("failures", "expected"),
        logrank_chi2="chi2",
        differs=col("chi2") > compute_critical_value(settings.survival) ** 2,
    )
    return stratified_log_rank(subjects, "school_id", *_GROUP_KEY).select(
        *_GROUP_KEY, *metric_cols
    )


def compute_hazard_ratios(
    students: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each group's Cox hazard ratio for dropout, adjusted for the other covariates.

    An attribute's most frequent value has the `role` `baseline`, and other frequent values are `compared` with it. Rare
    values are `pooled` into one row with a null value, so no student is excluded. `raw_ratio` is the unadjusted ratio
    of dropouts per enrolled day to the baseline's, so its gap to `hazard_ratio` shows the effect of the adjustment.
    """
    rules = settings.survival
    subjects, encodings, fit = _fit_hazard_model(students, settings)
    exposure_days = F.sum(col("exit_day") - col("entry_day") + 1)
    agg_exprs = alias_columns(
        learners=row_count(), learner_days=exposure_days, dropouts=count_if("failed")
    )
    group_counts = (
        subjects.select(*_INTERVAL_COLUMNS, explode_records(encodings))
        .groupBy(*_GROUP_KEY, "role", "term")
        .agg(*agg_exprs)
    )
    rate = col("dropouts") / col("learner_days")
    baseline_rate = F.max(when(col("term") == _BASELINE_TERM, rate)).over(
        Window.partitionBy("attribute")
    )
    coefficient, std_error = (
        get(lit(values), "term") for values in (fit.coefficients, fit.std_errors)
    )
    ratio_cols = {
        "raw_ratio": try_divide(rate, baseline_rate),
        "hazard_ratio": coalesce(exp(coefficient), lit(1.0)),
        "hazard_ratio_low": exp(
            coefficient - compute_critical_value(rules) * std_error
        ),
        "hazard_ratio_high": exp(
            coefficient + compute_critical_value(rules) * std_error
        ),
    }
    return group_counts.withColumns(ratio_cols).drop("term")


def compute_hazard_diagnostics(
    students: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return model diagnostics for each non-baseline group in `compute_hazard_ratios`.

    `clustered_low` and `clustered_high` bound a cluster-robust confidence interval that accounts for within-school
    correlation, which multiplies the variance by `design_effect`. The interval is null with a single school, and
    students with a null school form one cluster. `drifts` marks a significant violation of proportional hazards, with
    the ratio changing by a factor of about `weekly_drift` per week. The ratio is then only an average, and the group's
    survival curve is more informative. There is no multiple-testing correction, so the false positive rate is about 5%
    at the default confidence level.
    """
    subjects, encodings, fit = _fit_hazard_model(students, settings)
    term_stats = (
        fit.coefficients,
        fit.std_errors,
        cluster_robust_errors(subjects, "school_id", fit),
        *proportional_hazards_test(fit),
    )
    coefficient, model_se, robust_se, slope, chi2 = (
        nanvl(get(lit(values), "term"), lit(None)) for values in term_stats
    )
    critical_value = compute_critical_value(settings.survival)
    metric_cols = alias_columns(
        hazard_ratio=exp(coefficient),
        clustered_low=exp(coefficient - critical_value * robust_se),
        clustered_high=exp(coefficient + critical_value * robust_se),
        design_effect=(robust_se / model_se) ** 2,
        weekly_drift=exp(_DAYS_PER_WEEK * slope),
        drift_chi2=chi2,
        drifts=chi2 > critical_value**2,
    )
    non_baseline = subjects.select("failed", explode_records(encodings)).filter(
        col("term") != _BASELINE_TERM
    )
    group_counts = non_baseline.groupBy(*_GROUP_KEY, "role", "term").agg(
        *alias_columns(learners=row_count(), dropouts=count_if("failed"))
    )
    return group_counts.select("*", *metric_cols).drop("term")


def _fit_hazard_model(
    students: DataFrame, settings: Settings
) -> tuple[DataFrame, list[dict[str, Column]], HazardFit]:
    """Fit the Cox model and return the subjects with their `terms`, the per-attribute encodings and the fit."""
    rules = settings.survival
    if not 1 <= rules.max_values <= MAX_TERMS // len(COVARIATES):
        raise SettingsError(
            f"survival.max_values must be from 1 to {MAX_TERMS // len(COVARIATES)}"
        )
    intervals = with_enrollment_intervals(students, settings.term).filter(
        "entry_day <= exit_day"
    )
    subjects = materialize(
        intervals.select(
            "school_id",
            *_INTERVAL_COLUMNS,
            *[col(name).cast("string") for name in COVARIATES],
        )
    )
    encodings = [
        _encode_attribute(name, values, rules)
        for name, values in _collect_frequent_values(subjects, rules).items()
    ]
    subjects = subjects.withColumn(
        "terms",
        array_remove(
            array(*[encoding["term"] for encoding in encodings]), _BASELINE_TERM
        ),
    )
    return (
        subjects,
        encodings,
        fit_cox_model(subjects, len(COVARIATES) * rules.max_values, rules.prior_sd),
    )


def _collect_frequent_values(
    subjects: DataFrame, rules: SurvivalRules
) -> dict[str, list[str | None]]:
    """Collect each attribute's most frequent value, followed by the other top values that meet `min_learners`."""
    frequency_window = Window.partitionBy("attribute").orderBy(
        desc("count"), asc_nulls_last("attribute_value")
    )
    ranked = (
        subjects.select(_explode_attribute_groups())
        .groupBy(*_GROUP_KEY)
        .count()
        .withColumn("place", row_number().over(frequency_window))
    )
    top_values = ranked.filter(col("place") <= rules.max_values)
    frequent_rows = top_values.filter(
        (col("place") == 1) | (col("count") >= rules.min_learners)
    ).collect()
    frequent_rows.sort(key=lambda row: row.place)
    return {
        name: [row.attribute_value for row in frequent_rows if row.attribute == name]
        or [None]
        for name in COVARIATES
    }


def _encode_attribute(
    attribute: str, frequent_values: list[str | None], rules: SurvivalRules
) -> dict[str, Column]:
    """Build the expressions for a student's group, `role` and model `term` index for one attribute."""
    value = col(attribute)
    pooled_index = COVARIATES.index(attribute) * rules.max_values
    term_indices = [
        _BASELINE_TERM,
        *range(pooled_index + 1, pooled_index + len(frequent_values)),
    ]
    term_index = case_when(
        zip(map(value.eqNullSafe, frequent_values), term_indices), pooled_index
    )
    role = case_when(
        [
            (term_index == _BASELINE_TERM, "baseline"),
            (term_index == pooled_index, "pooled"),
        ],
        "compared",
    )
    return {
        "attribute": lit(attribute),
        "attribute_value": when(term_index != pooled_index, value),
        "role": role,
        "term": term_index,
    }
