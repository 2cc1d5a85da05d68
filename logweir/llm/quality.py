"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing training
to a fixed-size linear problem. Each partition computes partial sums of the normal equations, so
all labelled rows are used and only one small matrix per fold is collected. Cross-validation
selects the ridge penalty and produces out-of-fold scores, which are used to calibrate the model's
probabilities with isotonic regression.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.frames import (
    hash_bucket,
    quoted_col,
    checkpoint_step,
    with_struct_fields,
)
from logweir.llm.text_statistics import STATISTICS, text_statistics

# Minimum score to classify a document as good. False negatives cost more than false positives.
MIN_QUALITY = 0.3

_NUM_FOLDS = 4
_RIDGE_PENALTIES = (1e-3, 1e-2, 1e-1, 1.0, 10.0)

# Calibration bin width for ridge scores, which are clipped to [-0.5, 1.5].
_BIN_WIDTH = 0.002

# Standardisation limits: z-scores are clipped and standard deviations have a lower bound.
_MAX_Z_SCORE = 4
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel on standardised statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Map each row of statistics to a feature vector. The last feature is the intercept."""
        z_scores = (statistics - self.means) / self.deviations
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])

    @property
    def count(self) -> int:
        return 2 * self.frequencies.shape[1] + 1


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve mapping ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column) -> Column:
        """Predict the probability of good quality from `text_statistics`, or 0 if it is null."""

        @F.arrow_udf("double")
        def probability(rows: pa.Array) -> pa.Array:
            result = np.zeros(len(rows))
            if rows.null_count < len(rows):
                scores = (
                    self.features(arrays.lists_to_matrix(rows.drop_null()))
                    @ self.weights
                )
                has_words = rows.is_valid().to_numpy(zero_copy_only=False)
                result[has_words] = np.interp(
                    scores, self.ridge_scores, self.probabilities
                )
            return pa.array(result)

        return probability(statistics)


def _sample_fourier_features(
    examples: DataFrame, feature_count: int, bandwidth: float, seed: int
) -> FourierFeatures:
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = (
        F.array(*(F.zeroifnull(f(x)) for x in stat_cols)) for f in (F.avg, F.stddev_pop)
    )
    means, stddevs = np.array(examples.agg(*moments).first())
    frequencies = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), feature_count // 2)
    )
    return FourierFeatures(
        means, np.maximum(stddevs, _MIN_STDDEV), frequencies / bandwidth
    )


def _compute_gram_matrices(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label as the last column."""
    size = features.count + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((_NUM_FOLDS, size, size))
        for batch in batches:
            statistics = arrays.lists_to_matrix(batch["statistics"])
            rows = np.column_stack([features(statistics), batch["label"]])
            for fold, gram in enumerate(grams):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                gram += fold_rows.T @ fold_rows
        if grams.any():
            gram_rows = arrays.matrix_to_lists(grams.reshape(-1, size))
            yield pa.record_batch(
                {"line": np.arange(len(gram_rows)), "sums": gram_rows}
            )

    partial_sums = examples.mapInArrow(sum_partition, "line bigint, sums array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
        "sums"
    )
    gram_rows = partial_sums.groupBy("line").agg(total).toArrow().sort_by("line")
    return arrays.lists_to_matrix(gram_rows["sums"]).reshape(_NUM_FOLDS, size, size)


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _fit_fold_weights(grams: np.ndarray, penalty: float) -> np.ndarray:
    return np.array([_solve_ridge(grams.sum(axis=0) - gram, penalty) for gram in grams])


def _cross_validation_error(grams: np.ndarray, penalty: float) -> float:
    residual_weights = np.column_stack(
        [_fit_fold_weights(grams, penalty), -np.ones(_NUM_FOLDS)]
    )
    return np.einsum("fi,fij,fj", residual_weights, grams, residual_weights)


def fit_isotonic_curve(
    bins: list[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve using the pool adjacent violators algorithm (PAVA).

    `bins` holds (count, score sum, label sum) tuples, sorted by score. Returns the mean score and
    mean label of each pool, both strictly increasing.
    """
    pools: list[np.ndarray] = []
    for bin_totals in bins:
        pool = np.array(bin_totals, np.float64)
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _calibrate(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    @F.arrow_udf("double")
    def held_out_score(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array(
            (features(arrays.lists_to_matrix(statistics)) * fold_weights[fold]).sum(
                axis=1
            )
        )

    scored = examples.withColumn("score", held_out_score("statistics", "fold"))
    clipped_score = F.least(F.greatest("score", F.lit(-0.5)), F.lit(1.5))
    bins = scored.groupBy(F.floor(clipped_score / _BIN_WIDTH))
    bins = bins.agg(F.count("*"), F.sum(clipped_score), F.sum("label"))
    return fit_isotonic_curve([row[1:] for row in sorted(bins.collect())])


def fit_quality_model(
    examples: DataFrame,
    statistics_column: str = "statistics",
    label_column: str = "quality",
    feature_count: int = 384,
    bandwidth: float = 4.0,
    seed: int = 1,
) -> QualityModel:
    """Fit the model on all rows with non-null `text_statistics` and a label of 1 (good) or 0.

    `bandwidth` is the kernel bandwidth in standard deviations. Duplicate rows all count, but are
    assigned to the same fold to prevent leakage. If only one class is present, the model predicts
    that label; with no labelled rows, it predicts 0.5. Other columns are ignored.
    """
    examples = examples.select(
        quoted_col(statistics_column), quoted_col(label_column).cast("double")
    )
    examples = examples.toDF("statistics", "label").dropna().filter("label IN (0, 1)")
    examples = checkpoint_step(
        examples.withColumn("fold", hash_bucket(_NUM_FOLDS, "statistics")), "examples"
    )
    features = _sample_fourier_features(examples, feature_count, bandwidth, seed)
    if examples.isEmpty():
        return QualityModel(
            features, np.zeros(features.count), np.zeros(1), np.full(1, 0.5)
        )

    grams = _compute_gram_matrices(examples, features)
    best_penalty = min(
        _RIDGE_PENALTIES, key=lambda penalty: _cross_validation_error(grams, penalty)
    )
    curve = _calibrate(examples, features, _fit_fold_weights(grams, best_penalty))
    return QualityModel(features, _solve_ridge(grams.sum(axis=0), best_penalty), *curve)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the `score` column with a quality score between 0 and 1.

    Texts are never truncated, and identical texts get the same score. Null texts and texts with
    no words score 0.
    """
    score = model.probability(text_statistics(quoted_col(text_column)))
    return with_struct_fields(docs, F.struct(score.alias("score")))
