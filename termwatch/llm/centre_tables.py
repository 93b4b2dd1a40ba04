"""Serialize centroids and codebooks as DataFrames, for storage alongside the clusters and codes they define.

Codes can only be decoded with their codebooks, and assigning new vectors to existing clusters requires the same
centroids. A table has one row per centre, with its `part`, `number` and integer `components`. Every row also stores
the model's shape and quantization scale, so a table with missing or duplicate rows is rejected rather than misread.
An empty model is stored as one row with null `part`, `number` and `components`.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, forall, isnotnull, lit

from termwatch.functions.aggregates import row_count
from termwatch.functions.columns import alias_columns
from termwatch.llm.clustering import Centroids
from termwatch.llm.execution import columns_to_numpy
from termwatch.llm.lloyd import MAX_MODEL_COMPONENTS
from termwatch.llm.vector_codes import MAX_ENTRIES, MAX_PARTS, Codebooks

_SHAPE_COLUMNS = ("parts", "centres", "dimension", "scale")


def centroids_to_df(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """Return one row per centroid, where `number` is the cluster ID."""
    return _centres_to_df(
        spark, centroids.points[None], centroids.points.shape[1], centroids.scale
    )


def codebooks_to_df(spark: SparkSession, codebooks: Codebooks) -> DataFrame:
    """Return one row per codebook entry, where `number` is the byte that encodes it at position `part` of a code."""
    return _centres_to_df(
        spark, codebooks.entries, codebooks.dimension, codebooks.scale
    )


def centroids_from_df(df: DataFrame) -> Centroids:
    """Deserialize `centroids_to_df` output losslessly, ignoring row order and extra columns. Raise `ValueError` if invalid."""
    (points,), _, scale = _collect_centres(
        df, max_parts=1, max_centres=MAX_MODEL_COMPONENTS
    )
    return Centroids(points, scale)


def codebooks_from_df(df: DataFrame) -> Codebooks:
    """Deserialize `codebooks_to_df` output losslessly, ignoring row order and extra columns. Raise `ValueError` if invalid."""
    return Codebooks(*_collect_centres(df, MAX_PARTS, MAX_ENTRIES))


def _centres_to_df(
    spark: SparkSession, centres: np.ndarray, dimension: int, scale: int
) -> DataFrame:
    num_parts, num_centres, part_dimension = centres.shape
    part_ids, centre_ids = np.indices((num_parts, num_centres), np.int32).reshape(
        2, num_parts * num_centres
    )
    components = pa.ListArray.from_arrays(
        np.arange(num_parts * num_centres + 1, dtype=np.int32) * part_dimension,
        centres.ravel(),
    )
    arrow_table = pa.table(
        {"part": part_ids, "number": centre_ids, "components": components}
    )
    shape_columns = dict(
        zip(_SHAPE_COLUMNS, map(lit, (num_parts, num_centres, dimension, scale)))
    )
    return spark.createDataFrame(
        arrow_table if num_centres else pa.Table.from_pylist([{}], arrow_table.schema)
    ).withColumns(shape_columns)


def _collect_centres(
    df: DataFrame, max_parts: int, max_centres: int
) -> tuple[np.ndarray, int, int]:
    """Return the components (indexed by part and centre), dimension and scale. Validates sizes before collecting rows."""
    has_valid_index = expr(
        "part BETWEEN 0 AND parts - 1 AND number BETWEEN 0 AND centres - 1"
    )
    has_all_components = expr(
        "size(components) = ceil(try_divide(dimension, parts))"
    ) & forall("components", isnotnull)
    shapes = (
        df.groupBy(*_SHAPE_COLUMNS)
        .agg(
            *alias_columns(
                rows=row_count(), sound=count_if(has_valid_index & has_all_components)
            )
        )
        .take(2)
    )
    if len(shapes) != 1 or None in tuple(shapes[0]):
        raise ValueError("The table must hold exactly one model")
    num_parts, num_centres, dimension, scale, num_rows, num_valid_rows = shapes[0]
    if not (
        1 <= num_parts <= max_parts
        and num_centres <= max_centres
        and num_centres * dimension <= MAX_MODEL_COMPONENTS
    ):
        raise ValueError(
            f"This kind of model can't have {num_parts} parts with {num_centres} centres in {dimension} dimensions"
        )
    if num_valid_rows != num_parts * num_centres or num_rows != max(1, num_valid_rows):
        raise ValueError(
            f"The model has {num_parts * num_centres} centres, but the table has {num_rows} rows, {num_valid_rows} of them sound"
        )

    indexed_df = df.filter(has_valid_index).select(
        (col("part") * num_centres + col("number")).alias("place"), "components"
    )
    sorted_table = indexed_df.toArrow().sort_by("place")
    if not np.array_equal(
        *columns_to_numpy(sorted_table, "place"), np.arange(num_valid_rows)
    ):
        raise ValueError("The table repeats some centres and lacks others")
    components = sorted_table["components"].combine_chunks().flatten().to_numpy()
    return (
        components.reshape(
            num_parts, num_centres, math.ceil(dimension / num_parts)
        ).astype(np.int64),
        dimension,
        scale,
    )
