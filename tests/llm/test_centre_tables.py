from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit

from termwatch.llm.centre_tables import (
    centroids_to_df,
    centroids_from_df,
    codebooks_to_df,
    codebooks_from_df,
)
from termwatch.llm.clustering import Centroids, assign_clusters
from termwatch.llm.vector_codes import Codebooks, decode_vector
from tests.llm.corpora import make_embeddings_df

CODEBOOKS = Codebooks(np.arange(-6, 6).reshape(2, 3, 2), dimension=3, scale=2)


def test_codebooks_round_trip_ignores_row_order_and_extra_columns(spark, tmp_path):
    reordered_df = (
        codebooks_to_df(spark, CODEBOOKS)
        .withColumn("place", lit("other"))
        .orderBy(desc("number"))
    )
    reordered_df.write.parquet(str(tmp_path / "codebooks"))
    restored = codebooks_from_df(spark.read.parquet(str(tmp_path / "codebooks")))
    assert (restored.entries.tolist(), restored.dimension, restored.scale) == (
        CODEBOOKS.entries.tolist(),
        3,
        2,
    )
    assert spark.range(1).select(decode_vector(lit(bytes([0, 2])), restored)).first()[
        0
    ] == [-2.75, -2.25, 2.25]


def test_assigns_new_vectors_to_restored_centroids(spark):
    restored = centroids_from_df(
        centroids_to_df(spark, Centroids(np.array([[8, 0], [0, 8], [0, 8]]), scale=8))
    )
    assignment = assign_clusters(
        make_embeddings_df(spark, [(1, [0.0, 0.75])]), restored
    ).first()
    assert (assignment.cluster, assignment.distance) == (1, 4)


def test_empty_codebooks_round_trip_preserves_shape(spark):
    restored = codebooks_from_df(
        codebooks_to_df(
            spark, Codebooks(np.zeros((4, 0, 2), np.int64), dimension=7, scale=16)
        )
    )
    assert (restored.entries.shape, restored.dimension, restored.scale) == (
        (4, 0, 2),
        7,
        16,
    )


CORRUPTIONS = {
    "no rows": lambda df: df.limit(0),
    "the last entries lost": lambda df: df.filter("number < 2"),
    "written twice": lambda df: df.union(df),
    "one entry in place of another": lambda df: df.replace(2, 1, "number"),
    "two grids": lambda df: df.withColumn("scale", col("part") + 1),
    "no scale": lambda df: df.withColumn("scale", lit(None).cast("int")),
    "a null component": lambda df: df.withColumn("components", expr("array(1L, NULL)")),
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_rejects_corrupted_codebook_table(spark, damage):
    with pytest.raises(ValueError, match="table"):
        codebooks_from_df(CORRUPTIONS[damage](codebooks_to_df(spark, CODEBOOKS)))


def test_centroids_from_df_rejects_codebook_table(spark):
    with pytest.raises(ValueError, match="2 parts"):
        centroids_from_df(codebooks_to_df(spark, CODEBOOKS))
