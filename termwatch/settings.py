"""Term calendar, weights and thresholds used by all jobs, exposed so that a program can review and override them."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date, timedelta
from typing import Any

from termwatch import labels
from termwatch.errors import SettingsError


def _mapping_field(defaults: dict, closed: bool = False) -> Any:
    """Define a dict-valued setting. A `closed` mapping rejects new keys, because each key has its own formula."""
    return field(default_factory=defaults.copy, metadata={"closed": closed})


@dataclass(frozen=True)
class Term:
    """Term calendar. Term days are 1-based, and ranges are inclusive."""

    start: date = date(2025, 8, 1)
    days: int = 90
    # Length of the early and recent windows that are compared to compute momentum.
    window_days: int = 30
    # Days of inactivity after which a learner is considered lapsed.
    lapse_days: int = 14

    def __post_init__(self) -> None:
        if min(self.days, self.window_days, self.lapse_days) < 1:
            raise SettingsError(
                "term.days, term.window_days and term.lapse_days must be at least 1"
            )

    @property
    def end(self) -> date:
        return self.date_of(self.days)

    @property
    def early_window(self) -> tuple[int, int]:
        return 1, min(self.window_days, self.days)

    @property
    def recent_window(self) -> tuple[int, int]:
        return max(1, self.days - self.window_days + 1), self.days

    @property
    def review_days(self) -> list[int]:
        """Weekly review days in the recent window, ending on the last day of the term."""
        first_day, last_day = self.recent_window
        return sorted(range(last_day, first_day - 1, -7))

    def date_of(self, day: int) -> date:
        return self.start + timedelta(days=day - 1)

    def through(self, day: int) -> Term:
        """Return a copy of the term that ends on `day`, inclusive."""
        return replace(self, days=day)


@dataclass(frozen=True)
class QualityLimits:
    """What a delivery must look like to pass the quality gate."""

    students: int = 5000
    schools: int = 100
    min_school_size: int = 20
    dropout_rate: tuple[float, float] = (0.12, 0.35)


@dataclass(frozen=True)
class ValidRanges:
    """Valid value ranges. The data quality checks count out-of-range values, and cleaning clips them."""

    minutes: tuple[float, float] = (0.0, 180.0)
    accuracy: tuple[float, float] = (0.0, 1.0)
    score: tuple[float, float] = (0.0, 100.0)
    baseline: tuple[float, float] = (0.0, 1.0)


@dataclass(frozen=True)
class AssessmentRules:
    """Assessment grading rules and schedule, given as day offsets from the start of the term."""

    pass_mark: float = 60.0
    max_score: int = 100
    schedule: dict[str, int] = _mapping_field(
        {
            "Diagnostic": 3,
            "Unit 1": 18,
            "Unit 2": 32,
            "Midterm": 48,
            "Unit 3": 66,
            "Final": 86,
        }
    )


@dataclass(frozen=True)
class RiskRules:
    """Weights of the five components of the continuous risk score, which ranges from 0 to 1."""

    activity: float = 0.34
    inactivity: float = 0.22
    momentum: float = 0.18
    academic: float = 0.16
    access: float = 0.10
    high_from: float = 0.62
    # Fraction of all learners that staff can follow up with in one week.
    reviewable_share: tuple[float, float] = (0.10, 0.15)


@dataclass(frozen=True)
class QueueRules:
    """Points per risk indicator in the outreach queue, and the minimum points for each band."""

    declining_points: int = 25
    inactive_points: int = 25
    low_pass_rate_points: int = 20
    poor_internet_points: int = 15
    shared_device_points: int = 10
    low_band_points: int = 5
    low_pass_rate_below: float = 0.5
    critical_from: int = 70
    high_from: int = 45
    moderate_from: int = 25
    urgent_bands: tuple[str, ...] = (labels.CRITICAL, labels.HIGH)


@dataclass(frozen=True)
class SegmentRules:
    """Cohort engagement quantiles and fixed score thresholds that define the four segments."""

    low_engagement: float = 0.30
    high_engagement: float = 0.70
    struggling_below: float = 60.0
    strong_from: float = 72.0


@dataclass(frozen=True)
class SupportRankingRules:
    """Settings for the five-component index that ranks schools for support."""

    weights: dict[str, float] = _mapping_field(
        {
            "engagement": 35.0,
            "recency": 15.0,
            "assessment": 20.0,
            "retention": 20.0,
            "implementation": 10.0,
        },
        closed=True,
    )
    min_students: int = 20


@dataclass(frozen=True)
class EngagementIndexRules:
    """Settings for the three-component index used by the dashboard and the findings."""

    engagement: float = 45.0
    assessment: float = 30.0
    retention: float = 25.0
    # Number of top schools, and of bottom schools, in the comparison chart.
    compared_schools: int = 5


@dataclass(frozen=True)
class FunnelRules:
    """Minimum activity required for a learner to reach each funnel stage."""

    sessions: int = 1
    active_days: int = 3
    lessons: int = 5
    quizzes: int = 3
    assignments: int = 1
    retained_days: int = 21


@dataclass(frozen=True)
class RetentionRules:
    """Retention windows as (first day, last day, minimum active days), in days since enrollment."""

    windows: dict[str, tuple[int, int, int]] = _mapping_field(
        {
            "week_1_activation": (0, 6, 1),
            "week_2_return": (7, 13, 1),
            "month_1_retention": (0, 29, 7),
            "final_month_retention": (60, 89, 4),
        }
    )
    min_cohort: int = 25
    # Lookback window, in days, for tracking a learner's activity before dropout.
    fade_days: int = 28


@dataclass(frozen=True)
class PropensityFormula:
    """Manually set coefficients for a learner's expected engagement at intake."""

    intercept: float = 0.52
    digital_readiness: float = 0.18
    implementation: float = 0.22
    per_grade: float = -0.015
    device: dict[str, float] = _mapping_field(
        {
            "Shared phone": -0.18,
            "Own phone": 0.0,
            "Tablet": 0.08,
            "Laptop/Desktop": 0.14,
        }
    )
    internet: dict[str, float] = _mapping_field(
        {"Poor": -0.18, "Moderate": 0.0, "Good": 0.12}
    )
    band: dict[str, float] = _mapping_field(
        {"Low": -0.12, "Middle": 0.02, "High": 0.11}
    )
    limits: tuple[float, float] = (0.05, 0.98)


@dataclass(frozen=True)
class DropoutFormula:
    """Manually set coefficients for the logistic dropout score."""

    coefficients: dict[str, float] = _mapping_field(
        {
            "intercept": -2.35,
            "low_baseline": 3.2,
            "shared_phone": 0.55,
            "poor_internet": 0.46,
            "low_band": 0.38,
            "senior_grade": 0.22,
            "implementation": -0.58,
        },
        closed=True,
    )
    senior_from_grade: int = 10
    limits: tuple[float, float] = (0.03, 0.72)


@dataclass(frozen=True)
class SampleRules:
    """Size and seed of the reproducible learner sample used for the scatter chart."""

    size: int = 1200
    seed: int = 42


@dataclass(frozen=True)
class ModelRules:
    """Feature cutoff days and training and evaluation settings for the ML jobs."""

    early_warning_day: int = 30
    forecast_day: int = 60
    held_out_share: float = 0.2
    clusters: int = 4
    seed: int = 42


@dataclass(frozen=True)
class SurvivalRules:
    """Confidence level for survival curve intervals and tests, and the group attrition rate that triggers an alert."""

    coverage: float = 0.95
    alert_loss: float = 0.10
    # An attribute's `max_values` most frequent values each get a hazard ratio if they have at least `min_learners`.
    max_values: int = 10
    min_learners: int = 30
    # Standard deviation of the zero-centered prior on each log hazard ratio.
    prior_sd: float = 3.0
    # Bucket lower bounds for reporting risk, in whole days since the last session and since a school transfer.
    quiet_days: tuple[int, ...] = (3, 7, 14, 28)
    days_since_move: tuple[int, ...] = (7, 28)


@dataclass(frozen=True)
class MatchRules:
    """Maximum edit distance between an unknown key and a suggested match."""

    max_distance: int = 2


@dataclass(frozen=True)
class SupportRules:
    """Total support capacity as a fraction of the learners still enrolled, and the capacity per teacher."""

    budget_share: float = 0.05
    places_per_teacher: int = 3


@dataclass(frozen=True)
class ResamplingRules:
    """Number of learner resamples and the confidence level for the intervals on a school's index and rank."""

    resamples: int = 1000
    coverage: float = 0.90
    seed: int = 42

    def __post_init__(self) -> None:
        if self.resamples < 1 or not 0 < self.coverage <= 1:
            raise SettingsError(
                "resampling.resamples must be at least 1, and resampling.coverage a share above 0"
            )


@dataclass(frozen=True)
class PathRules:
    """Lookback window for mining the paths that lead to dropout, and the minimum support for a path."""

    window_days: int = 28
    min_share: float = 0.05
    min_dropouts: int = 5


@dataclass(frozen=True)
class BreakRules:
    """Minimum segment length and penalty factor for change points in a school's trend. A higher penalty finds fewer."""

    min_days: int = 7
    penalty: float = 3.0


@dataclass(frozen=True)
class EffectRules:
    """Fold count for the adjusted effect, and propensity clipping bounds that keep one learner from dominating it."""

    folds: int = 5
    propensity_limits: tuple[float, float] = (0.02, 0.98)


@dataclass(frozen=True)
class ReleaseRules:
    """Minimum number of learners in a release who must share the same quasi-identifiers (k-anonymity)."""

    min_group: int = 25


@dataclass(frozen=True)
class Settings:
    """All settings, grouped by topic."""

    term: Term = Term()
    quality: QualityLimits = QualityLimits()
    ranges: ValidRanges = ValidRanges()
    assessments: AssessmentRules = field(default_factory=AssessmentRules)
    risk: RiskRules = RiskRules()
    queue: QueueRules = QueueRules()
    segments: SegmentRules = SegmentRules()
    ranking: SupportRankingRules = field(default_factory=SupportRankingRules)
    index: EngagementIndexRules = EngagementIndexRules()
    funnel: FunnelRules = FunnelRules()
    retention: RetentionRules = field(default_factory=RetentionRules)
    propensity: PropensityFormula = field(default_factory=PropensityFormula)
    dropout: DropoutFormula = field(default_factory=DropoutFormula)
    sample: SampleRules = SampleRules()
    models: ModelRules = ModelRules()
    survival: SurvivalRules = SurvivalRules()
    matching: MatchRules = MatchRules()
    support: SupportRules = SupportRules()
    resampling: ResamplingRules = ResamplingRules()
    paths: PathRules = PathRules()
    breaks: BreakRules = BreakRules()
    effects: EffectRules = EffectRules()
    release: ReleaseRules = ReleaseRules()

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with nested overrides applied, such as `{"term": {"days": 60}}`."""
        return _merge_override(self, overrides, "settings")


def _validate_names(
    names: Iterable[str], valid_names: Collection[str], path: str
) -> None:
    for name in names:
        if name not in valid_names:
            raise SettingsError(
                f"{path} has no '{name}'; choose from {', '.join(valid_names)}"
            )


def _merge_override(current: Any, change: Any, path: str, closed: bool = False) -> Any:
    """Merge `change` into `current`, enforcing its structure and types. Keys that aren't overridden are kept."""
    if is_dataclass(current) and isinstance(change, Mapping):
        field_metadata = {item.name: item.metadata for item in fields(current)}
        _validate_names(change, field_metadata, path)
        merged_values = {
            name: _merge_override(
                getattr(current, name), value, f"{path}.{name}", **field_metadata[name]
            )
            for name, value in change.items()
        }
        return replace(current, **merged_values)
    if isinstance(current, dict) and isinstance(change, Mapping):
        if closed:
            _validate_names(change, current, path)
        template = next(iter(current.values()))
        return current | {
            name: _merge_override(template, value, f"{path}.{name}")
            for name, value in change.items()
        }
    if isinstance(current, tuple) and isinstance(change, (list, tuple)):
        if change and (isinstance(current[0], str) or len(change) == len(current)):
            return tuple(_merge_override(current[0], item, path) for item in change)
    elif type(change) is type(current):
        return change
    elif isinstance(current, float) and type(change) is int:
        return float(change)
    raise SettingsError(f"{path} must look like {current!r}, not {change!r}")


DEFAULTS = Settings()
