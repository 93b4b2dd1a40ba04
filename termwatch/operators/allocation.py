"""Allocate a limited number of slots in priority order, subject to a per-group capacity.

Greedy allocation doesn't have to run sequentially. While budget remains, a request is granted if and only if the number
of earlier requests in its group is below the group's capacity. Two running counts therefore determine the result:
requests per group, and requests within capacity. Both are computed in parallel over range partitions of the sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, struct, when

from termwatch.functions.columns import (
    ColumnOrName,
    case_when,
    null_to_false,
    alias_columns,
)
from termwatch.operators.ranking import with_exclusive_prefix_sum
from termwatch.sources.scratch import materialize

ALLOCATED = "allocated"
GROUP_FULL = "group_full"
OVER_BUDGET = "over_budget"


def allocate(
    requests: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_col: str,
    capacity_col: str,
    budget: int,
) -> DataFrame:
    """Add each request's 1-based `priority` in the given order, its `status`, and its `place_no` if allocated.

    A request is `OVER_BUDGET` if earlier requests took all `budget` slots, or else `GROUP_FULL` if they used up its
    group's capacity. Null keys form their own group, and a null capacity counts as 0. `order_by` must define a total
    order. Increasing the budget never revokes an allocation.
    """
    # Range boundaries are sampled, so materialize to keep them stable. Partitioning on the full sort key avoids skew
    # even when all requests tie on its first column.
    partitioned = materialize(
        materialize(requests)
        .repartitionByRange(*order_by)
        .withColumn("_part", spark_partition_id())
    )
    extra_cols = {
        "priority": _count_preceding(partitioned, lit(True), order_by) + 1,
        "_group": struct(group_col),
        "_one": lit(1),
    }
    ranked = with_exclusive_prefix_sum(
        partitioned.withColumns(extra_cols),
        "_one",
        ["_group"],
        col("_part"),
        "priority",
    )
    flagged = materialize(
        ranked.withColumn(
            "_fits", null_to_false(col("_ahead") < col(capacity_col))
        ).drop("_group")
    )

    counted = flagged.withColumn(
        "_taken", _count_preceding(flagged, col("_fits"), ["priority"])
    )
    status = case_when(
        [(col("_taken") >= budget, OVER_BUDGET), (~col("_fits"), GROUP_FULL)], ALLOCATED
    )
    place_no = when(status == ALLOCATED, col("_taken") + 1)
    return counted.select(
        *requests.columns, "priority", *alias_columns(status=status, place_no=place_no)
    )


def _count_preceding(
    materialized_df: DataFrame, condition: Column, order_by: Sequence[ColumnOrName]
) -> Column:
    """Count the preceding rows that match the condition. Collects only one total per shuffle partition (`_part`)."""
    totals = dict(materialized_df.groupBy("_part").agg(count_if(condition)).collect())
    offsets = np.cumsum(
        [
            0,
            *(
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
        ],
        dtype=np.int64,
    )
    preceding_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return lit(offsets)[col("_part")] + count_if(condition).over(preceding_window)
