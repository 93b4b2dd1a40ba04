"""Render the single-row findings summary as a Markdown page."""

from __future__ import annotations

from collections.abc import Mapping

_PAGE_TEMPLATE = """\
# Findings of the term

The program has {students} learners and {schools} ranked schools.
Its dropout rate is {dropout_rate}, and {high_risk_rate} of learners have a high risk score.

| Learners | Dropout rate |
|---|---|
| With fewer sessions late in the term than early in it | {declining_dropout_rate} |
| With more sessions late in the term than early in it | {improving_dropout_rate} |
| With poor internet | {poor_internet_dropout_rate} |
| With good internet | {good_internet_dropout_rate} |
| The {largest_segment_students} in the largest segment, {largest_segment} | {largest_segment_dropout_rate} |

| Schools by engagement index | Dropout rate | Active-day rate |
|---|---|---|
| Top quarter | {top_quartile_dropout_rate} | {top_quartile_engagement_rate} |
| Bottom quarter | {bottom_quartile_dropout_rate} | {bottom_quartile_engagement_rate} |

The index runs from {bottom_school_index} at {bottom_school_name} to {top_school_index} at {top_school_name}.

These are associations, not causes, and the risk score is a set of rules rather than a validated prediction.
"""


def _format_metric(name: str, value: object) -> str:
    if value is None:
        return "n/a"
    if isinstance(value, str):
        return " ".join(value.split())
    if name.endswith("_rate"):
        return f"{value:.1%}"
    return f"{value:.1f}" if isinstance(value, float) else f"{value:,}"


def render_findings_page(metrics: Mapping[str, object]) -> str:
    return _PAGE_TEMPLATE.format_map(
        {name: _format_metric(name, value) for name, value in metrics.items()}
    )
