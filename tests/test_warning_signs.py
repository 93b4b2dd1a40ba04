"""Tests for dropout risk by time-varying covariates, checked against a per-day reference and hand-computed cases."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from termwatch.errors import SettingsError
from termwatch.operators.episodes import split_by_recency
from termwatch.plans.journeys import dropout_after_transfer, dropout_by_inactivity
from tests.support import index_by, make_event, make_df, school, write_delivery
from tests.test_survival import make_learner

SUBJECTS_SCHEMA = "name int, entry_day int, exit_day int, failed boolean, visits array<int>, moves array<int>"


def get_band_on_day(
    current_day: int, event_days: list | None, bounds: list[int]
) -> int | None:
    prior_days = [
        event_day
        for event_day in event_days or []
        if event_day is not None and event_day < current_day
    ]
    return (
        max(
            bound
            for bound in [0, *bounds]
            if bound <= current_day - 1 - max(prior_days)
        )
        if prior_days
        else None
    )


def test_chained_episode_splits_match_per_day_reference(spark):
    rng = Random(5)

    def random_event_days() -> list | None:
        return (
            rng.choices([None, *range(-5, 45)], k=rng.randrange(8))
            if rng.random() < 0.9
            else None
        )

    intervals = [
        (subject_id, rng.randint(1, 12), rng.randint(1, 40), rng.random() < 0.5)
        for subject_id in range(300)
    ]
    subjects = [
        (*interval, random_event_days(), random_event_days()) for interval in intervals
    ]
    subjects_df = make_df(
        spark,
        SUBJECTS_SCHEMA,
        [*subjects, (-1, None, 9, True, [2], [3]), (-2, 1, None, True, [2], [3])],
    )
    episodes_df = split_by_recency(
        split_by_recency(subjects_df, "visits", [1, 4, 9], "quiet"),
        "moves",
        [],
        "moved",
    )
    actual_days = Counter(
        (
            row.name,
            current_day,
            row.quiet,
            row.moved,
            row.failed and current_day == row.exit_day,
        )
        for row in episodes_df.collect()
        for current_day in range(row.entry_day, row.exit_day + 1)
    )
    assert actual_days == Counter(
        (
            subject_id,
            current_day,
            get_band_on_day(current_day, visits, [1, 4, 9]),
            get_band_on_day(current_day, moves, []),
            failed and current_day == exit_day,
        )
        for subject_id, entry_day, exit_day, failed, visits, moves in subjects
        for current_day in range(entry_day, exit_day + 1)
    )


@pytest.mark.parametrize("bounds", [[0, 3], [7, 3], [3, 3]])
def test_rejects_non_ascending_bounds(spark, bounds):
    with pytest.raises(SettingsError, match="ascend"):
        split_by_recency(make_df(spark, SUBJECTS_SCHEMA, []), "visits", bounds, "quiet")


def test_dropout_by_inactivity_matches_hand_computed_values(spark, tmp_path):
    students = [
        make_learner("daily", "Good", 1),
        make_learner("fades", "Good", 1, left=20),
        make_learner("late", "Good", 10, left=12),
    ]
    # Sessions on the dropout date or before enrollment do not shorten an inactivity period.
    events = [
        make_event("fades", 5),
        make_event("fades", 20),
        make_event("late", 2),
        *(make_event("daily", day_number) for day_number in range(1, 91)),
    ]
    bands = index_by(
        "quiet_days",
        dropout_by_inactivity(
            spark, write_delivery(tmp_path, students=students, events=events)
        ),
    )
    counts = {
        inactive_days: (band.learner_days, band.dropouts)
        for inactive_days, band in bands.items()
    }
    assert counts == {0: (90 + 6 + 3, 1), 3: (2 + 4, 0), 7: (7, 0), 14: (1, 1)}
    assert (bands[14].expected_dropouts, bands[14].logrank_chi2) == pytest.approx(
        (0.5, 1)
    )
    assert (bands[7].flagged_day_share, bands[7].warned_dropout_share) == pytest.approx(
        (8 / 113, 0.5)
    )


def test_transfer_counts_after_confirmation_and_is_stratified_by_activity(
    spark, tmp_path
):
    students = [
        make_learner("moves", "Good", 1, left=14),
        make_learner("visits", "Good", 1),
        make_learner("silent", "Good", 1),
    ]
    events = [
        make_event(student_id, day_number)
        for student_id in ("moves", "visits")
        for day_number in (1, 2)
    ]
    events += [
        make_event(student_id, day_number, school_id="S2")
        for student_id, day_number in (("moves", 8), ("moves", 12), ("visits", 13))
    ]
    delivery = write_delivery(tmp_path, [school("S1"), school("S2")], students, events)
    bands = index_by("days_since_move", dropout_after_transfer(spark, delivery))
    assert {
        days_since_move: band.learner_days for days_since_move, band in bands.items()
    } == {None: 12 + 90 + 90, 0: 2}
    assert (bands[0].dropouts, bands[0].expected_dropouts) == (1, pytest.approx(1 / 2))
