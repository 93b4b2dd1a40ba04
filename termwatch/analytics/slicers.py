"""Define the dashboard's six slicers and aggregate totals for every combination of their values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, grouping, when

from termwatch.functions.columns import alias_columns
from termwatch.operators.joins import lookup_join

SCHOOL_SLICERS = ("region", "school_type")
LEARNER_SLICERS = ("grade", "socioeconomic_band", "device_access", "internet_quality")
SLICERS = (*SCHOOL_SLICERS, *LEARNER_SLICERS)

# The `slicers` column lists the active slicers, which distinguishes an unset slicer from one filtered to null.
SLICE_KEY = ("slicers", *SLICERS)


def with_school_slicers(learners: DataFrame, schools: DataFrame) -> DataFrame:
    """Add each learner's school region and type. Both are null if the school is unknown."""
    return lookup_join(
        learners.drop(*SCHOOL_SLICERS),
        schools.select("school_id", *SCHOOL_SLICERS),
        "school_id",
    )


def active_slicers_label(slicer_names: Sequence[str]) -> Column:
    """Return a comma-separated list of the given slicers that are in the current grouping set."""
    return concat_ws(",", *[when(grouping(name) == 0, name) for name in slicer_names])


def aggregate_by_slice(
    df: DataFrame,
    agg_exprs: Mapping[str, Column],
    by: Sequence[str] = (),
    **label_exprs: Column,
) -> DataFrame:
    """Compute additive aggregates for every `SLICE_KEY` value that matches a row, also grouped by the `by` columns.

    Rows are pre-aggregated at the finest grain, so only the aggregated rows are expanded into the
    64 grouping sets.
    """
    grouping_sets = [
        [*subset, *by]
        for size in range(len(SLICERS) + 1)
        for subset in combinations(SLICERS, size)
    ]
    pre_aggregated = df.groupBy(*SLICERS, *by).agg(*alias_columns(**agg_exprs))
    return pre_aggregated.groupingSets(grouping_sets, *SLICERS, *by).agg(
        *alias_columns(slicers=active_slicers_label(SLICERS), **label_exprs),
        *[F.sum(name).alias(name) for name in agg_exprs],
    )
