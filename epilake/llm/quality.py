"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate the Gaussian kernel. This reduces training to a sum
of small matrices over partitions, so it uses every labelled document without sampling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    stddev_pop,
)

from epilake.llm.arrays import to_matrix
from epilake.llm.frames import sum_matrices
from epilake.llm.labels import join_labels
from epilake.llm.text_statistics import STATISTICS, text_statistics
from epilake.workspace import materialize

MIN_QUALITY_SCORE = 0.3
LOG_WORDS_INDEX = STATISTICS.index("log_words")
# Prevents a statistic with near-zero variance in the training set from making every other document an outlier.
MIN_FEATURE_SCALE = 0.05
# The regression targets are 0 and 1. For calibration, ridge scores are clipped to this range and binned.
SCORE_RANGE = (-1.0, 2.0)
CALIBRATION_BINS = 3000


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel between standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scales: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        return cls(
            centre,
            np.random.default_rng(seed).normal(size=(len(centre), num_features // 2))
            / scales[:, None],
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )


@dataclass(frozen=True)
class QualityModel:
    """The ridge score is `base_rate` plus the weighted features; `knots` and `levels` calibrate it to a probability."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        calibrated = np.interp(
            self.base_rate + self.features(statistics) @ self.weights,
            self.knots,
            self.levels,
        )
        return np.where(statistics[:, LOG_WORDS_INDEX] > 0, calibrated, 0.0)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Materialize `doc_id` and `statistics` for every row, the only columns needed for training and scoring."""
    return materialize(
        documents.select("doc_id", text_statistics(col("text")).alias("statistics"))
    )


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 6.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all rows that have at least one word and a label from `get_training_labels`.

    `bandwidth` is the kernel width in standard deviations. Duplicate rows each count as an example. With only one
    class, the model predicts that class for every document; with no labels, it predicts 0.5.
    """
    stats = [col("statistics")[i] for i in range(len(STATISTICS))]
    train_df = materialize(
        join_labels(stats_df.filter(stats[LOG_WORDS_INDEX] > 0), labels).select(
            "statistics", "label"
        )
    )
    means, stddevs, base_rate = train_df.agg(
        array(*(coalesce(avg(stat), lit(0.0)) for stat in stats)),
        array(*(greatest(stddev_pop(stat), lit(MIN_FEATURE_SCALE)) for stat in stats)),
        coalesce(avg("label"), lit(0.5)),
    ).first()
    fourier = FourierFeatures.draw(
        np.array(means), bandwidth * np.array(stddevs), num_features, seed
    )

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        design = fourier(to_matrix(batch["statistics"], len(STATISTICS)))
        return design.T @ np.column_stack(
            [design, batch["label"].to_numpy() - base_rate]
        )

    dimension = 2 * fourier.frequencies.shape[1]
    sums = sum_matrices(train_df, build_normal_equations, (dimension, dimension + 1))
    inverse = np.linalg.pinv(sums[:, :-1] + penalty * np.eye(dimension), hermitian=True)
    weights = inverse @ sums[:, -1]

    @arrow_udf("double")
    def compute_loo_score(statistics: pa.Array, label: pa.Array) -> pa.Array:
        """Compute each example's leave-one-out score, so calibration needs no held-out set."""
        design = fourier(to_matrix(statistics, len(STATISTICS)))
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        return pa.array(
            (base_rate + design @ weights - leverage * label.to_numpy())
            / (1 - leverage)
        )

    bins = _compute_calibration_bins(
        train_df.select(
            compute_loo_score("statistics", "label").alias("score"), "label"
        )
    )
    knots, levels = (
        isotonic_fit(*bins.T) if len(bins) else (np.zeros(1), np.full(1, base_rate))
    )
    return QualityModel(fourier, weights, base_rate, knots, levels)


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the row's text is high quality.

    Texts with no words score 0. Out-of-distribution texts fall back to the majority class, so they are not rejected
    merely for being unusual.
    """
    return stats_df.withColumn("score", _predict_probability(col("statistics"), model))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows that score at least `min_score`. Scoring is partition-local, so no text is shuffled."""
    return documents.filter(
        _predict_probability(text_statistics(col("text")), model) >= min_score
    )


def isotonic_fit(
    scores: np.ndarray, rates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of `rates` on the sorted `scores` with the pool adjacent violators algorithm.

    Returns the knots and levels of a piecewise linear function, with knots at the first and last score of each pool.
    """
    pools: list[tuple[float, float, float, float]] = []
    for score, rate, count in zip(scores, rates, counts, strict=True):
        first = score
        while pools and pools[-1][2] >= rate:
            first, _, prev_rate, prev_count = pools.pop()
            rate, count = (rate * count + prev_rate * prev_count) / (
                count + prev_count
            ), count + prev_count
        pools.append((first, score, rate, count))
    level_by_knot = {
        score: rate for first, last, rate, _ in pools for score in (first, last)
    }
    return np.array(list(level_by_knot)), np.array(list(level_by_knot.values()))


def _compute_calibration_bins(scored: DataFrame) -> np.ndarray:
    """Return the mean score, positive rate and row count of each non-empty bin, sorted by score."""
    low, high = SCORE_RANGE
    score = least(greatest("score", lit(low)), lit(high))
    bins = scored.groupBy(floor(score * CALIBRATION_BINS / (high - low)).alias("bin"))
    return np.array(
        sorted(bins.agg(avg(score), avg("label"), F.count("*")).drop("bin").collect())
    )


def _predict_probability(statistics: Column, model: QualityModel) -> Column:
    @arrow_udf("double")
    def predict_batch(statistics: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(to_matrix(statistics, len(STATISTICS))).round(9)
        )

    return predict_batch(statistics)
