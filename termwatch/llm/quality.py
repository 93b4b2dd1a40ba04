"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents without negative labels.

`text_features` are extracted from every text in one pass. The class prior (the fraction of high-quality text) is
estimated over the whole corpus, and the weights then minimise the non-negative risk of `positive_unlabelled` on a
bounded sample. Both steps deduplicate texts, so a text isn't classified as low quality just for having many copies.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    xxhash64,
)

from termwatch.functions.columns import ColumnOrName, alias_columns
from termwatch.functions.numeric import sigmoid, equal_width_bin
from termwatch.llm.execution import (
    map_texts,
    columns_to_numpy,
    operator_scope,
    text_bytes,
    unpack_rows,
)
from termwatch.llm.positive_unlabelled import (
    fit_density_ratio,
    estimate_prior,
    minimise_risk,
)
from termwatch.llm.text_features import FEATURE_COUNT, MAX_FEATURE_VALUE, text_features
from termwatch.operators.joins import with_membership_flag, union_by_name
from termwatch.sources.scratch import materialize

# Maximum training sample size, applied separately to trusted and unlabelled texts.
MAX_TRAINING_TEXTS = 8192
_LIKENESS_SPAN, _LIKENESS_BINS = (0.0, 20.0), 2000


@dataclass(frozen=True)
class QualityModel:
    """The class prior and the log-odds weight of each feature, with the intercept last."""

    prior: float
    weights: np.ndarray

    def score(self, features: ColumnOrName) -> Column:
        """Return a score from 0 to 1, where higher means better quality."""
        return self._score(features, lambda batch: batch)

    def score_text(self, text: ColumnOrName) -> Column:
        return self._score(text, _feature_bytes)

    def _score(
        self, column: ColumnOrName, featurize: Callable[[list[bytes]], list[bytes]]
    ) -> Column:
        weights = self.weights[None]
        return sigmoid(
            map_texts(
                column,
                lambda batch: _weighted_sums(featurize(batch), weights)[:, 0],
                "double",
            )
        )


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, prior: float | None = None
) -> DataFrame:
    """Return each row's `doc_id` and `score`, training on the documents listed in `trusted_ids` as positives.

    A score depends only on the text, which is never truncated; null text is treated as empty. Duplicate rows are
    preserved, and a null id is never trusted. Other columns are ignored, and empty input gives empty output.
    """
    with operator_scope(docs.sparkSession) as retain:
        features_df = retain(extract_features(docs))
    return features_df.select(
        "doc_id",
        fit_quality_model(features_df, trusted_ids, prior)
        .score("features")
        .alias("score"),
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    threshold: float,
    prior: float | None = None,
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, preserving all columns.

    The texts are scanned twice, for training and for filtering, and are never shuffled.
    """
    with operator_scope(docs.sparkSession):
        model = fit_quality_model(
            materialize(extract_features(docs)), trusted_ids, prior
        )
    scored = docs.select(
        *alias_columns(row=struct("*"), score=model.score_text("text"))
    )
    return unpack_rows(scored.filter(col("score") >= threshold))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and `features`."""
    features = map_texts("text", _feature_bytes, "binary")
    return docs.select(
        "doc_id", *alias_columns(text_hash=xxhash64(text_bytes()), features=features)
    )


def fit_quality_model(
    features_df: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    max_texts: int = MAX_TRAINING_TEXTS,
) -> QualityModel:
    """Fit a model on the output of `extract_features`. If it has no trusted documents, every text scores 0.5."""
    with operator_scope(features_df.sparkSession):
        flagged = with_membership_flag(
            features_df.select("doc_id", "text_hash"), trusted_ids, "doc_id", "trusted"
        )
        texts = materialize(
            flagged.groupBy("text_hash").agg(bool_or("trusted").alias("trusted"))
        )
        pools = texts.filter("trusted"), texts.withColumn("trusted", lit(False))
        sampled_hashes = union_by_name(
            pool.orderBy("text_hash").limit(max_texts) for pool in pools
        )
        sample = (
            features_df.drop("doc_id")
            .join(broadcast(sampled_hashes), "text_hash")
            .distinct()
        )
        hashes, is_positive, features = columns_to_numpy(
            sample.toArrow(), "text_hash", "trusted", "features"
        )
        if not is_positive.any():
            return QualityModel(
                0.5 if prior is None else prior, np.zeros(FEATURE_COUNT + 1)
            )

        # Sort by label and hash parity so that each class and fold is a contiguous slice and the matrix is never copied.
        group_ids = 2 * is_positive + hashes % 2
        matrix = _feature_matrix(features[np.lexsort((hashes, group_ids))])
        split_indices = np.cumsum(np.bincount(group_ids, minlength=4))[:-1]
        # Mean-centring improves conditioning. The intercept is adjusted afterwards to work with uncentred features.
        feature_means = np.append(matrix[:, :-1].mean(axis=0), np.float32(0))
        matrix -= feature_means

        def undo_centring(weights: np.ndarray) -> np.ndarray:
            return np.append(weights[:-1], weights[-1] - weights @ feature_means)

        if prior is None:
            unlabelled_even, unlabelled_odd, trusted_even, trusted_odd = np.split(
                matrix, split_indices
            )
            ratio_weights = fit_density_ratio(
                trusted_odd, unlabelled_odd
            ), fit_density_ratio(trusted_even, unlabelled_even)
            prior = _estimate_corpus_prior(
                features_df, texts, np.array(list(map(undo_centring, ratio_weights)))
            )
    return QualityModel(
        prior,
        undo_centring(
            minimise_risk(matrix[split_indices[1] :], matrix[: split_indices[1]], prior)
        ),
    )


def _estimate_corpus_prior(
    features_df: DataFrame, texts: DataFrame, ratio_weights: np.ndarray
) -> float:
    """Estimate the prior from all texts, scoring each with the density ratio fitted on the other hash-parity fold."""
    fold_scores = map_texts(
        "features",
        lambda batch: list(_weighted_sums(batch, ratio_weights)),
        "array<double>",
    )
    out_of_fold_score = fold_scores[pmod("text_hash", lit(2)).cast("int")]
    scored = (
        features_df.select("text_hash", out_of_fold_score.alias("likeness"))
        .distinct()
        .join(texts, "text_hash")
    )
    bins = scored.groupBy(
        equal_width_bin("likeness", *_LIKENESS_SPAN, _LIKENESS_BINS).alias("bin")
    )
    counts = bins.agg(
        *alias_columns(trusted=count_if("trusted"), everyone=count("*"))
    ).toArrow()
    return estimate_prior(*columns_to_numpy(counts, "bin", "trusted", "everyone"))


def _feature_bytes(texts: list[bytes]) -> list[bytes]:
    return list(map(bytes, text_features(texts)))


def _feature_matrix(features: list[bytes]) -> np.ndarray:
    matrix = np.full((len(features), FEATURE_COUNT + 1), MAX_FEATURE_VALUE, np.float32)
    matrix[:, :-1] = np.frombuffer(b"".join(features), np.uint8).reshape(
        -1, FEATURE_COUNT
    )
    matrix /= MAX_FEATURE_VALUE
    return matrix


def _weighted_sums(features: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Compute one sum per row of `weights`. Unlike a matrix product, identical features give exactly equal sums."""
    return (_feature_matrix(features)[:, None] * weights).sum(axis=2)
