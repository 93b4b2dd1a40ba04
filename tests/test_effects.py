"""Test the adjusted effect of poor internet on a synthetic roster with a known true effect."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from termwatch import DEFAULTS
from termwatch.models.effects import connectivity_effect
from termwatch.sources.store import TableStore
from tests.support import index_by, school, make_student, write_delivery

TRUE_EFFECT = 0.08
TWO_FOLD_SETTINGS = DEFAULTS.updated({"effects": {"folds": 2}})
SCHOOLS = [
    school("town", urbanicity="Urban"),
    school("village", urbanicity="Rural", implementation_quality=None),
]


def make_confounded_roster(size: int) -> list[dict]:
    """Generate a roster where rural schools and shared phones each raise the rates of poor internet and dropout."""
    rng, roster = Random(4), []
    for i in range(size):
        is_rural = rng.random() < 0.4
        shares_phone = rng.random() < 0.3
        poor_internet = rng.random() < 0.15 + 0.5 * is_rural + 0.2 * shares_phone
        dropped_out = (
            rng.random()
            < 0.05 + 0.3 * is_rural + 0.1 * shares_phone + TRUE_EFFECT * poor_internet
        )
        access = {
            "internet_quality": "Poor" if poor_internet else "Good",
            "device_access": "Shared phone" if shares_phone else None,
        }
        roster.append(
            make_student(
                str(i),
                "village" if is_rural else "town",
                dropped_out=dropped_out,
                **access,
            )
        )
    return roster


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("effect")
    ineligible = [
        make_student("unsure", dropped_out=None),
        make_student("between", internet_quality="Moderate"),
    ]
    delivery = write_delivery(
        base_dir / "in", SCHOOLS, make_confounded_roster(30_000) + ineligible
    )
    connectivity_effect(spark, delivery, base_dir / "out")
    return TableStore(spark, base_dir / "out")


def test_recovers_true_effect_despite_confounding(written):
    summary = written.read("connectivity_effect_summary").first()
    assert summary.poor_learners + summary.good_learners == 30_000
    assert summary.raw_gap > 3 * TRUE_EFFECT
    assert (
        summary.effect_low
        < TRUE_EFFECT
        < summary.effect_high
        < summary.effect_low + 0.03
    )


def test_weighting_balances_covariates(written):
    balance = index_by("predictor", written.read("connectivity_effect_balance"))
    for predictor in (
        "urbanicity=Rural",
        "device_access=Shared phone",
        "implementation_quality missing",
    ):
        assert (
            balance[predictor].gap_before > 0.3
            and abs(balance[predictor].gap_after) < 0.02
        )
    assert balance["grade=9"].gap_before is None


def test_scores_match_aipw_formula_and_folds_are_evenly_sized(written):
    scores = written.read("connectivity_effect").toArrow().to_pandas()
    t = scores.poor_internet * 1
    y = scores.dropped_out * 1
    e = scores.propensity
    mu1 = scores.risk_if_poor
    mu0 = scores.risk_if_good
    expected = mu1 - mu0 + t * (y - mu1) / e - (1 - t) * (y - mu0) / (1 - e)
    assert np.allclose(scores.effect_score, expected) and np.allclose(
        scores.effect, expected.mean()
    )
    assert np.allclose(scores.std_error, expected.std(ddof=0) / np.sqrt(len(scores)))
    fold_fractions = scores.fold.value_counts(normalize=True).to_dict()
    assert fold_fractions == pytest.approx(dict.fromkeys(range(1, 6), 0.2), abs=0.01)


def test_cross_fitting_does_not_leak_held_out_outcomes(spark, tmp_path):
    roster = make_confounded_roster(300)
    delivery = write_delivery(tmp_path / "a", SCHOOLS, roster)
    before = index_by(
        "student_id", connectivity_effect(spark, delivery, None, TWO_FOLD_SETTINGS)
    )
    flipped_roster = [
        row
        | {"dropped_out": row["dropped_out"] != (before[row["student_id"]].fold == 1)}
        for row in roster
    ]
    after_df = connectivity_effect(
        spark,
        write_delivery(tmp_path / "b", SCHOOLS, flipped_roster[::-1]),
        None,
        TWO_FOLD_SETTINGS,
    )
    for row in after_df.collect():
        assert row.fold == before[row.student_id].fold
        assert (row[4:7] == pytest.approx(before[row.student_id][4:7])) == (
            row.fold == 1
        )


@pytest.mark.parametrize("size", [0, 1, 9])
def test_tiny_rosters_produce_valid_probabilities(spark, tmp_path, size):
    delivery = write_delivery(tmp_path, [], make_confounded_roster(size))
    scores = connectivity_effect(spark, delivery, None, TWO_FOLD_SETTINGS).collect()
    assert len(scores) == size and all(0.02 <= row.propensity <= 0.98 for row in scores)
    assert all(0 < row.risk_if_poor < 1 and 0 < row.risk_if_good < 1 for row in scores)


def test_sample_data_has_balanced_covariates_and_calibrated_risks(
    spark, data_root, tmp_path
):
    scores = (
        connectivity_effect(spark, data_root / "sf0.1", tmp_path).toArrow().to_pandas()
    )
    for group, risk_col in (
        (scores[scores.poor_internet], "risk_if_poor"),
        (scores[~scores.poor_internet], "risk_if_good"),
    ):
        assert group[risk_col].corr(group.dropped_out) > 0.05
        assert group[risk_col].mean() == pytest.approx(
            group.dropped_out.mean(), abs=0.005
        )
    balance = TableStore(spark, tmp_path).read("connectivity_effect_balance").collect()
    assert max(abs(row.poor_mean_after - row.good_mean_after) for row in balance) < 0.02
