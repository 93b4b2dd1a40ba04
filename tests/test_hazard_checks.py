"""Test proportional hazards checks and cluster-robust errors against brute-force sums and simulated violations."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from termwatch.operators.hazard_checks import (
    cluster_robust_errors,
    proportional_hazards_test,
)
from termwatch.operators.hazards import fit_cox_model
from termwatch.plans.journeys import dropout_hazard_checks
from tests.support import index_by, make_df, write_delivery
from tests.test_survival import make_learner

SUBJECTS_SCHEMA = (
    "site int, terms array<int>, entry_day int, exit_day int, failed boolean"
)


def test_diagnostics_match_brute_force_reference(spark):
    rng = np.random.default_rng(8)
    # The last covariate is zero for every subject, and site 0 is mapped to null.
    covariates = (rng.random((150, 3)) < [0.5, 0.3, 0]).astype(float)
    sites = rng.integers(0, 12, 150)
    entries = rng.integers(1, 10, 150) + 300 * (rng.random(150) < 0.1)
    exits = entries - 2 + rng.geometric(0.06 * (1 + covariates[:, 0]))
    failed = rng.random(150) < 0.7
    terms = [np.flatnonzero(row).tolist() for row in covariates]
    rows = zip(
        [site or None for site in sites.tolist()],
        terms,
        entries.tolist(),
        exits.tolist(),
        failed.tolist(),
    )
    subjects_df = make_df(spark, SUBJECTS_SCHEMA, list(rows))
    fit = fit_cox_model(subjects_df, terms=3, prior_sd=1000)

    residuals, information = np.zeros((150, 6)), np.diag([1e-6] * 3 + [0] * 3)
    for failure_idx in np.flatnonzero(failed & (entries <= exits)):
        weights = np.exp(covariates @ fit.coefficients) * (
            (entries <= exits[failure_idx]) & (exits[failure_idx] <= exits)
        )
        weights /= weights.sum()
        with_time_interactions = np.hstack(
            [covariates, covariates * exits[failure_idx]]
        )
        centered = with_time_interactions - weights @ with_time_interactions
        residuals += ((np.arange(150) == failure_idx) - weights)[:, None] * centered
        information += centered.T * weights @ centered

    site_residuals = np.array(
        [residuals[sites == site, :3].sum(axis=0) for site in range(12)]
    )
    expected_errors = np.sqrt(
        ((site_residuals @ np.linalg.inv(information[:3, :3])) ** 2).sum(axis=0)
        * 12
        / 11
    )
    assert cluster_robust_errors(subjects_df, "site", fit) == pytest.approx(
        [*expected_errors[:2], 1000], rel=1e-5
    )

    slopes, chi2 = proportional_hazards_test(fit)
    for term in range(2):
        extended_terms = [0, 1, 2, 3 + term]
        score = residuals[:, 3 + term].sum()
        variance = np.linalg.inv(information[np.ix_(extended_terms, extended_terms)])[
            -1, -1
        ]
        assert (slopes[term], chi2[term]) == pytest.approx(
            (score * variance, score**2 * variance), rel=1e-3
        )
    assert np.isnan([slopes[2], chi2[2]]).all()


def test_detects_declining_hazard_ratio_and_within_school_clustering(spark, tmp_path):
    roster = []
    for internet, device, cluster in product(
        ("Good", "Poor"), ("Laptop/Desktop", "Tablet"), range(60)
    ):
        quantile = (cluster + 0.5) / 60
        exit_day = 1 + int(200 * quantile if internet == "Good" else 400 * quantile**3)
        attributes = {
            "school_id": f"{internet} {device} {cluster}",
            "device_access": device,
        }
        roster += [
            make_learner(f"L{len(roster) + i}", internet, 1, exit_day, **attributes)
            for i in range(5)
        ]
    checks = index_by(
        "attribute_value",
        dropout_hazard_checks(spark, write_delivery(tmp_path, students=roster)),
    )
    assert checks.keys() == {"Poor", "Tablet"}
    assert checks["Poor"].drifts and checks["Poor"].weekly_drift < 0.9
    tablet = checks["Tablet"]
    assert not tablet.drifts and tablet.clustered_low < 1 < tablet.clustered_high
    assert tablet.design_effect == pytest.approx(5, rel=0.1)


def test_handles_dirty_and_empty_rosters(spark, awkward, empty):
    checks = dropout_hazard_checks(spark, awkward).collect()
    assert checks and all(
        row.clustered_low < row.hazard_ratio < row.clustered_high for row in checks
    )
    assert dropout_hazard_checks(spark, empty).collect() == []
