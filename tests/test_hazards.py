"""Test Cox models and stratified log-rank tests against a published trial, a brute-force likelihood and known effects."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from termwatch.operators.hazards import fit_cox_model
from termwatch.operators.survival import stratified_log_rank
from termwatch.plans.journeys import (
    dropout_hazard_ratios,
    dropout_survival_summary,
    dropout_within_schools,
)
from tests.support import index_by, make_df, write_delivery
from tests.test_survival import TREATED, UNTREATED, make_learner

SUBJECTS_SCHEMA = "terms array<int>, entry_day int, exit_day int, failed boolean"
GROUP_COLUMNS = ("attribute", "attribute_value")


@pytest.fixture(scope="module")
def confounded(tmp_path_factory):
    """Write a delivery where one school has all the shared phones (3x the hazard) and most of the poor internet.

    Each cohort of ten learners shares entry and exit days but mixes poor and good internet, so internet has no effect.
    """
    roster = []
    for school_id, device, hazard, poor_count in (
        ("S1", "Shared phone", 0.009, 7),
        ("S2", "Tablet", 0.003, 1),
    ):
        for cohort, i in product(range(300), range(10)):
            entry_day = 1 + 7 * cohort % 39
            exit_day = entry_day + int(
                np.log((cohort + 0.5) / 300) / np.log(1 - hazard)
            )
            attributes = {
                "school_id": school_id,
                "device_access": device,
                "grade": 20 + i if cohort == 250 else 9,
            }
            roster.append(
                make_learner(
                    f"L{len(roster)}",
                    "Poor" if i < poor_count else "Good",
                    entry_day,
                    exit_day,
                    **attributes,
                )
            )
    return write_delivery(tmp_path_factory.mktemp("confounded"), students=roster)


def test_cox_fit_matches_published_trial_results(spark):
    arms = (([], TREATED), ([0], UNTREATED))
    patients = [
        (terms, 1, abs(weeks), weeks > 0) for terms, times in arms for weeks in times
    ]
    fit = fit_cox_model(
        make_df(spark, SUBJECTS_SCHEMA, patients), terms=1, prior_sd=1e6
    )
    assert (*fit.coefficients, *fit.std_errors, fit.log_likelihood) == pytest.approx(
        (1.509, 0.410, -86.380), abs=5e-4
    )


def test_cox_fit_maximizes_brute_force_penalized_likelihood(spark):
    rng = np.random.default_rng(3)
    # No subject with the third covariate fails, the fourth is always false, and the fifth is always true.
    covariates = rng.random((200, 5)) < [0.5, 0.3, 0.1, 0, 1]
    entries = rng.integers(1, 10, 200)
    exits = entries - 2 + rng.geometric(0.05 * (1 + 2 * covariates[:, 0]))
    failed = (rng.random(200) < 0.7) & ~covariates[:, 2]
    rows = zip(
        (np.flatnonzero(row).tolist() for row in covariates),
        entries.tolist(),
        exits.tolist(),
        failed.tolist(),
    )
    fit = fit_cox_model(
        make_df(spark, SUBJECTS_SCHEMA, list(rows)), terms=5, prior_sd=3
    )

    def log_likelihood(offset: np.ndarray) -> float:
        coefficients = fit.coefficients + offset
        hazards = np.exp(covariates @ coefficients)
        failure_indices = np.flatnonzero(failed & (entries <= exits))
        probabilities = [
            hazards[i] / hazards[(entries <= exits[i]) & (exits[i] <= exits)].sum()
            for i in failure_indices
        ]
        return np.log(probabilities).sum() - coefficients @ coefficients / 18

    def negative_second_difference(u: np.ndarray, v: np.ndarray) -> float:
        return (
            log_likelihood(u - v)
            + log_likelihood(v - u)
            - log_likelihood(u + v)
            - log_likelihood(-u - v)
        )

    steps = 1e-3 * np.eye(5)
    assert fit.log_likelihood == pytest.approx(log_likelihood(np.zeros(5)))
    assert [
        (log_likelihood(step) - log_likelihood(-step)) / 2e-3 for step in steps
    ] == pytest.approx([0] * 5, abs=1e-4)
    assert np.allclose(
        fit.information,
        [[negative_second_difference(u, v) / 4e-6 for u in steps] for v in steps],
        atol=1e-3,
    )
    assert (*fit.coefficients[3:], *fit.std_errors[3:]) == pytest.approx(
        (0, 0, 3, 3), abs=1e-6
    )


def test_hazard_ratios_recover_true_effect_and_adjust_for_confounding(
    spark, confounded
):
    ratios = index_by(GROUP_COLUMNS, dropout_hazard_ratios(spark, confounded))
    poor = ratios["internet_quality", "Poor"]
    tablet = ratios["device_access", "Tablet"]
    assert poor.hazard_ratio == pytest.approx(1, abs=1e-3)
    assert poor.hazard_ratio_low < 1 < poor.hazard_ratio_high < 1.5 < poor.raw_ratio
    assert 0.25 < tablet.hazard_ratio_low < 1 / 3 < tablet.hazard_ratio_high < 0.45
    good = ratios["internet_quality", "Good"]
    rare_grades = ratios["grade", None]
    assert (good.role, good.hazard_ratio, good.raw_ratio, good.hazard_ratio_low) == (
        "baseline",
        1,
        1,
        None,
    )
    assert (rare_grades.role, rare_grades.learners) == ("pooled", 20)


def test_hazard_ratios_count_every_learner_once_per_attribute(spark, awkward, empty):
    ratios_df = dropout_hazard_ratios(spark, awkward)
    ratio_totals = (
        ratios_df.groupBy("attribute").sum("learner_days", "dropouts").collect()
    )
    survival_totals = (
        dropout_survival_summary(spark, awkward)
        .groupBy("attribute")
        .sum("learner_days", "dropouts")
        .collect()
    )
    assert sorted(ratio_totals) == sorted(survival_totals)
    assert all(0 < row.hazard_ratio < np.inf for row in ratios_df.collect())
    assert dropout_hazard_ratios(spark, empty).collect() == []


def test_stratifying_by_school_removes_between_school_differences(spark, confounded):
    stratified = index_by(GROUP_COLUMNS, dropout_within_schools(spark, confounded))
    overall = index_by(GROUP_COLUMNS, dropout_survival_summary(spark, confounded))
    assert (
        overall["internet_quality", "Poor"].differs
        and not stratified["internet_quality", "Poor"].differs
    )
    assert stratified["internet_quality", "Poor"].dropout_ratio == pytest.approx(1)
    shared_phone = stratified["device_access", "Shared phone"]
    assert (shared_phone.dropout_ratio, shared_phone.logrank_chi2) == (
        pytest.approx(1),
        None,
    )


def test_stratified_log_rank_sums_over_strata_including_null(spark):
    arms = {"treated": TREATED, None: UNTREATED}
    trial = [
        (arm, 1, abs(weeks), weeks > 0)
        for arm, times in arms.items()
        for weeks in times
    ]
    patients = [
        (site, "trial", *patient) for site in ("first", None) for patient in trial
    ]
    schema = "site string, study string, arm string, entry_day int, exit_day int, failed boolean"
    subjects_df = make_df(
        spark, schema, [*patients, ("calm", "trial", "unmatched", 1, 30, False)]
    )
    results = index_by("arm", stratified_log_rank(subjects_df, "site", "study", "arm"))
    assert results["treated"][2:] == pytest.approx(
        (2 * 9, 2 * 19.25, 2 * 16.79), abs=0.01
    )
    assert results[None].chi2 == pytest.approx(results["treated"].chi2)
    assert results["unmatched"][2:] == (0, 0, None)
