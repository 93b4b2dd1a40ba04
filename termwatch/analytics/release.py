"""De-identify learner outcomes for release to external fairness reviewers.

K-anonymity prevents a learner from being singled out by their quasi-identifiers. It does not prevent disclosure of
an outcome shared by a whole group, and anyone with the secret can recompute the pseudonyms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, sha2

from termwatch.analytics.features import is_high_risk
from termwatch.errors import PrivacyError, SettingsError
from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import alias_columns
from termwatch.operators import anonymity
from termwatch.operators.joins import lookup_join, cross_join_totals
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.scratch import materialize

SCHOOL_ATTRIBUTES = ("region", "school_type")
LEARNER_ATTRIBUTES = (
    "grade",
    "socioeconomic_band",
    "device_access",
    "internet_quality",
)
# Listed in suppression order. The attributes most relevant to a fairness review are suppressed last.
QUASI_IDENTIFIERS = (*SCHOOL_ATTRIBUTES, *LEARNER_ATTRIBUTES)
OUTCOME_COLUMNS = ("dropped_out", "engagement_segment", "high_risk")
# Learner columns required by `deidentify_learners`, in addition to the segment.
LEARNER_INPUT_COLUMNS = (
    "student_id",
    "school_id",
    *LEARNER_ATTRIBUTES,
    "dropped_out",
    "risk_score",
)


def deidentify_learners(
    schools: DataFrame, segments: DataFrame, secret: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pseudonymize learners and suppress just enough quasi-identifiers to form groups of at least `release.min_group`.

    If there are fewer learners than that, they are withheld entirely. Changing the secret affects only the pseudonyms.
    Rows are partitioned and sorted by pseudonym so that row order does not leak student IDs or schools.
    """
    if not secret:
        raise SettingsError(
            "Without a secret, anyone could recompute the pseudonyms from the ids"
        )
    enriched = lookup_join(
        segments.drop(*SCHOOL_ATTRIBUTES),
        schools.select("school_id", *SCHOOL_ATTRIBUTES),
        "school_id",
    )
    pseudonym = sha2(concat(lit(f"{secret}:"), "student_id"), 256)
    derived_columns = {"pseudonym": pseudonym, "high_risk": is_high_risk(settings)}
    pseudonymized = materialize(
        enriched.withColumns(derived_columns).select(
            "pseudonym", *QUASI_IDENTIFIERS, *OUTCOME_COLUMNS
        )
    )
    anonymized = anonymity.hide_until_common(
        pseudonymized, QUASI_IDENTIFIERS, settings.release.min_group
    )
    released = anonymized.select(
        "pseudonym",
        "hidden_attributes",
        *QUASI_IDENTIFIERS,
        "group_size",
        *OUTCOME_COLUMNS,
    )
    return released.repartition("pseudonym").sortWithinPartitions("pseudonym")


def require_k_anonymity(released: DataFrame, settings: Settings = DEFAULTS) -> None:
    """Raise `PrivacyError` if any quasi-identifier group has fewer than `release.min_group` learners."""
    smallest_group_size = anonymity.smallest_group(released, QUASI_IDENTIFIERS)
    if (
        smallest_group_size is not None
        and smallest_group_size < settings.release.min_group
    ):
        raise PrivacyError(
            f"A group has {smallest_group_size} learners, but {settings.release.min_group} are required"
        )


def build_release_report(students: DataFrame, released: DataFrame) -> DataFrame:
    """Build a one-row summary of released and withheld learners, with suppression counts per attribute."""
    suppression_level = col("hidden_attributes")
    suppressed_counts = {
        f"{name}_hidden": count_if(suppression_level > i)
        for i, name in enumerate(QUASI_IDENTIFIERS)
    }
    release_stats = released.agg(
        *alias_columns(
            released=row_count(),
            smallest_group=F.min("group_size"),
            **suppressed_counts,
        )
    )
    totals = cross_join_totals(
        students.agg(row_count().alias("learners")), release_stats
    )
    withheld = (col("learners") - col("released")).alias("withheld")
    return totals.select(
        "learners", "released", withheld, "smallest_group", *suppressed_counts
    )
