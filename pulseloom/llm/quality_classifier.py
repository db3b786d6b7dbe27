"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit
linear. Each partition computes partial sums of the normal equations, and the resulting fixed-size
system is solved once. The model's only input is the document text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
)

from pulseloom.llm.corpus import store
from pulseloom.llm.labels import MAX_EXAMPLES, join_labels
from pulseloom.llm.tasks import Batches, map_texts, sum_over_partitions
from pulseloom.llm.text_statistics import STATISTICS, compute_text_statistics

# Prevents a statistic with near-zero training variance from inflating other documents' distances.
_MIN_STDDEV = 0.1
_CALIBRATION_STEPS = 200
_BATCH_SIZE = 2048


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters that control model size and smoothness.

    Attributes:
        bandwidth: Gaussian kernel bandwidth, in standard deviations of the statistics.
        max_examples: Maximum number of labelled ids to train on.
    """

    features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.05
    max_examples: int = MAX_EXAMPLES
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for a kernel with the given per-dimension `bandwidths`."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            vectors @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with intercept `base_rate` and a score-to-probability calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    calibration: tuple[np.ndarray, np.ndarray]

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        ridge_scores = (
            self.base_rate
            + self.features(compute_text_statistics(texts)) @ self.weights
        )
        return np.interp(ridge_scores, *self.calibration).clip(0, 1)

    def score(
        self, docs: DataFrame, keep_cols: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return `keep_cols` and each row's `score`, the probability that its label is 1.

        Null and empty texts are scored normally, using all-zero statistics. Long texts are not
        truncated. Each input row, including duplicates, produces one output row, so empty input
        gives empty output. Only `text` and `keep_cols` are read.
        """
        return map_texts(
            docs, lambda texts: [self.probabilities(texts)], "score double", keep_cols
        )

    def accepted(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows scoring at least `min_score`, keeping all columns. Does not shuffle."""
        scored = self.score(docs, [struct("*").alias("document")])
        return scored.filter(col("score") >= min_score).select("document.*")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: KernelSettings = KernelSettings()
) -> QualityModel:
    """Fit a quality model on `labels` (`doc_id`, and a `label` of 1 for good or 0 for bad).

    If all labels are the same, every score equals that label. With no labels, every score is 0.5.
    """
    texts = join_labels(docs, labels, settings.max_examples)
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    examples = store(
        map_texts(
            texts, lambda chunk: compute_text_statistics(chunk).T, schema, ["label"]
        ),
        "statistics",
    )
    base_rate, *stddevs = examples.agg(
        coalesce(avg("label"), lit(0.5)),
        *(greatest(stddev_pop(name), lit(_MIN_STDDEV)) for name in STATISTICS),
    ).first()
    bandwidths = settings.bandwidth * np.array(stddevs)
    feature_map = FourierFeatures.draw(bandwidths, settings.features, settings.seed)

    gram, moments = _compute_normal_equations(examples, feature_map, base_rate)
    # Avoid `inv`: threaded LU decomposition hangs after a fork in some OpenBLAS versions.
    inverse = np.linalg.pinv(
        gram + settings.ridge * np.eye(settings.features), hermitian=True
    )
    weights = inverse @ moments

    def predict_leave_one_out(batches: Batches) -> Batches:
        """Yield leave-one-out predictions using the closed-form formula for ridge regression."""
        for features, label in _featurize_batches(batches, feature_map):
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            residual = (label - base_rate - features @ weights) / (1 - leverage)
            yield pa.record_batch({"score": label - residual, "label": label})

    loo_scores = examples.mapInArrow(
        predict_leave_one_out, "score double, label double"
    )
    return QualityModel(
        feature_map, weights, base_rate, _fit_calibration_curve(loo_scores, base_rate)
    )


def isotonic_fit(values: Sequence[float], weights: Sequence[float]) -> np.ndarray:
    """Fit the closest non-decreasing sequence using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        size = 1
        while pools and pools[-1][0] > mean:
            last_mean, last_weight, last_size = pools.pop()
            mean = (mean * weight + last_mean * last_weight) / (weight + last_weight)
            weight, size = weight + last_weight, size + last_size
        pools.append((mean, weight, size))
    return np.array([mean for mean, _, size in pools for _ in range(size)])


def _featurize_batches(batches: Batches, feature_map: FourierFeatures):
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            chunk = batch.slice(start, _BATCH_SIZE)
            statistics = np.column_stack([chunk[name] for name in STATISTICS])
            yield feature_map(statistics), chunk["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    dim = len(feature_map.phases)

    def compute_partial_sums(batches: Batches) -> np.ndarray:
        sums = np.zeros((dim, dim + 1))
        for features, label in _featurize_batches(batches, feature_map):
            sums += features.T @ np.column_stack([features, label - base_rate])
        return sums.ravel()

    sums = sum_over_partitions(examples, compute_partial_sums, dim * (dim + 1)).reshape(
        dim, -1
    )
    return sums[:, :-1], sums[:, -1]


def _fit_calibration_curve(
    scored: DataFrame, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve from score to positive label rate, with points on a fixed grid."""
    clipped = least(greatest("score", lit(0.0)), lit(1.0))
    bins = scored.groupBy(F.round(clipped * _CALIBRATION_STEPS) / _CALIBRATION_STEPS)
    points = sorted(bins.agg(avg("label"), count("*")).collect()) or [
        (0.0, base_rate, 1)
    ]
    scores, positive_rates, counts = zip(*points)
    return np.array(scores), isotonic_fit(positive_rates, counts)
