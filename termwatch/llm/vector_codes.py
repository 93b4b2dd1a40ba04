"""Product quantisation of embeddings to one byte per subvector, using Orchard's nearest-neighbour search.

A vector is split into contiguous subvectors (`parts`) of equal length, and each is replaced by the index of the nearest
entry in its subspace's codebook. All arithmetic is on integers, so the codes exactly match a brute-force search. Codebooks
are trained on all vectors without shuffling them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    conv,
    flatten,
    isnotnull,
    lit,
    sequence,
    substring,
    transform,
)

from termwatch.functions.columns import ColumnOrName, as_column
from termwatch.llm import lloyd
from termwatch.llm.execution import operator_scope, with_derived_columns
from termwatch.llm.orchard import OrchardIndex
from termwatch.sources.scratch import materialize

# An index must fit in one byte. Together, the two limits also bound the size of the broadcast neighbour lists.
MAX_ENTRIES, MAX_PARTS = 256, 128


@dataclass(frozen=True)
class Codebooks:
    """Codebook `entries` by subspace and index, for vectors of a given `dimension` quantised to `scale` steps per unit."""

    entries: np.ndarray
    dimension: int
    scale: int


def train_codebooks(
    vectors: DataFrame,
    dimension: int,
    parts: int = 16,
    entries: int = 64,
    passes: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks on all valid vectors: the `embedding` arrays for which `lloyd.quantise_vector` is not null.

    Vectors are zero-padded if `parts` doesn't divide the dimension. Each codebook is initialised from the subvectors of
    the rows with the smallest `vec_id`, with nulls last and ties broken by vector. Duplicate rows count once per
    occurrence, and an entry with no assigned vectors is left unchanged. With fewer vectors than `entries` the codebooks
    are smaller, and empty input produces empty codebooks. Other columns are ignored.
    """
    if not (1 <= parts <= MAX_PARTS and 1 <= entries <= MAX_ENTRIES):
        raise ValueError(
            f"There must be from 1 to {MAX_PARTS} parts, and from 1 to {MAX_ENTRIES} entries"
        )
    subvector_dim = math.ceil(dimension / parts)
    with operator_scope(vectors.sparkSession):
        point = _padded_point(scale, dimension, parts * subvector_dim)
        points = materialize(vectors.select("vec_id", point.alias("point"))).filter(
            isnotnull("point")
        )
        initial_points = lloyd.collect_initial_points(
            points, col("vec_id"), entries, parts * subvector_dim
        )
        codebooks = (
            initial_points.reshape(len(initial_points), parts, subvector_dim)
            .swapaxes(0, 1)
            .copy()
        )
        if len(initial_points):
            codebooks = lloyd.refine_centroids(
                points, codebooks, OrchardIndex.over, passes
            )
    return Codebooks(codebooks, dimension, scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each row's binary `code` and its `error`, the squared reconstruction error in quantisation steps.

    Ties go to the lower index. Every row is returned, including duplicates and regardless of id. Both columns are
    null if the vector is invalid for these codebooks, or if the codebooks are empty. They replace any columns of the
    same name, and empty input produces empty output.
    """
    parts, num_entries, subvector_dim = codebooks.entries.shape
    nearest = lit(None).cast(lloyd.NEAREST_SCHEMA)
    if num_entries:
        point = _padded_point(
            codebooks.scale, codebooks.dimension, parts * subvector_dim
        )
        nearest = lloyd.nearest_centroids(
            vectors.sparkSession, point, OrchardIndex.over(codebooks.entries)
        )

    def pack_code(nearest: Column) -> Column:
        byte_table = lit(bytes(range(MAX_ENTRIES)))
        return concat(
            *[
                substring(byte_table, nearest.numbers[part] + 1, 1)
                for part in range(parts)
            ]
        )

    return with_derived_columns(
        vectors, nearest, code=pack_code, error=lambda nearest: nearest.distance
    )


def decode_vector(code: ColumnOrName, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, or return null for a null code. Components are quantisation step midpoints."""
    parts, num_entries, subvector_dim = codebooks.entries.shape
    values = lit((codebooks.entries.ravel() + 0.5) / codebooks.scale)

    def decode_subvector(part: Column) -> Column:
        index = conv(F.hex(substring(as_column(code), part + 1, 1)), 16, 10).cast("int")
        return F.slice(
            values, (part * num_entries + index) * subvector_dim + 1, subvector_dim
        )

    return F.slice(
        flatten(transform(sequence(lit(0), lit(parts - 1)), decode_subvector)),
        1,
        codebooks.dimension,
    )


def _padded_point(scale: int, dimension: int, padded_length: int) -> Column:
    zeros = array_repeat(lit(0).cast("long"), padded_length - dimension)
    return concat(lloyd.quantise_vector("embedding", scale, dimension), zeros)
