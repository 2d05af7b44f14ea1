"""Score document quality with calibrated kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing training to
a small linear system whose terms are aggregated per partition. Isotonic regression then calibrates
the ridge scores into probabilities. Calibration uses each labelled row's leave-one-out score to
avoid label leakage from in-sample predictions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)

from hexdemand.llm.columns import unique_column_name
from hexdemand.llm.matrices import compute_gram_matrix, score_rows
from hexdemand.llm.statistics import safe_ratio, text_statistics, with_labels
from hexdemand.sources.scratch import stage

# (numerator, denominator) pairs, used as features alongside word count and mean word length.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_N_INPUTS = len(_RATIO_FEATURES) + 2
# Limits the scaling of low-variance features, so one unusual character can't dominate the score.
_MIN_STDDEV = 0.05
_SCORE_BINS = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products approximate ``exp(-|(x - y) / widths|^2 / 2)``."""

    frequencies: np.ndarray

    @classmethod
    def draw(cls, widths: np.ndarray, n_features: int, seed: int) -> FourierFeatures:
        samples = np.random.default_rng(seed).standard_normal(
            (len(widths), n_features // 2)
        )
        return cls(samples / widths[:, None])

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        angles = inputs @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge model calibrated by linearly interpolating `probabilities` between `knots`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text with the given `text_statistics` is labelled good.

        Null and empty texts are scored normally, with all counts equal to 0.
        """
        features, weights = self.features, self.weights
        curve = self.knots, self.probabilities
        return score_rows(
            _build_features(statistics),
            lambda x: np.interp(features(x) @ weights, *curve),
        )

    def apply(self, docs: DataFrame, min_score: float, text: str = "text") -> DataFrame:
        """Return the rows scoring at least `min_score`, unchanged. Row-wise, so there is no shuffle."""
        stats_column = unique_column_name(docs, "statistics")
        stats_df = docs.withColumn(stats_column, text_statistics(text))
        return stats_df.filter(self.score(col(stats_column)) >= min_score).drop(
            stats_column
        )


def fit_classifier(
    stats_df: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 42,
) -> QualityClassifier:
    """Fit the classifier on all labelled rows from `compute_document_statistics`.

    The kernel width for each input is `bandwidth` standard deviations, computed over all rows.
    If all labels are equal, so are all scores. With no labels, every document scores 1.
    See `with_labels` for how label edge cases are handled.
    """
    if n_features < 2 or n_features % 2 or ridge <= 0:
        raise ValueError("n_features must be even and positive, and ridge positive")
    inputs = _build_features(col("statistics"))
    stddevs = [
        greatest(stddev_pop(inputs[i]), lit(_MIN_STDDEV)) for i in range(_N_INPUTS)
    ]
    widths = bandwidth * np.array(stats_df.agg(*stddevs).first())
    features = FourierFeatures.draw(widths, n_features, seed)

    example = array_append(inputs, col("label")).alias("example")
    train_df = stage(with_labels(stats_df, labels).select(example, "label"), "examples")
    mean_label = train_df.agg(avg("label")).first()[0]
    if mean_label is None:
        return QualityClassifier(
            features, np.zeros(n_features), np.zeros(1), np.ones(1)
        )

    def build_augmented_matrix(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([features(rows[:, :-1]), rows[:, -1] - mean_label])

    gram = compute_gram_matrix(
        train_df, col("example"), build_augmented_matrix, n_features + 1
    )
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock after forking a JVM.
    inverse = np.linalg.pinv(
        gram[:-1, :-1] + ridge * np.eye(n_features), hermitian=True
    )
    weights = inverse @ gram[:-1, -1]

    def predict_leave_one_out(rows: np.ndarray) -> np.ndarray:
        augmented = build_augmented_matrix(rows)
        design_matrix = augmented[:, :-1]
        target = augmented[:, -1]
        leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
        return np.clip(
            (design_matrix @ weights - leverage * target) / (1 - leverage), -2, 2
        )

    score = (
        F.round(score_rows(col("example"), predict_leave_one_out) * _SCORE_BINS)
        / _SCORE_BINS
    )
    by_score = train_df.select(score.alias("score"), "label").groupBy("score")
    score_bins = by_score.agg(F.sum("label"), count("*")).collect()
    return QualityClassifier(features, weights, *fit_isotonic_regression(score_bins))


def fit_isotonic_regression(
    score_bins: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to (distinct score, label sum, row count) tuples.

    Uses the pool adjacent violators algorithm (PAVA). Returns the knots and their fitted values.
    """
    blocks: list[tuple[float, float, float, int]] = []
    for score, label_sum, n_rows in sorted(score_bins):
        min_score = score
        while blocks and blocks[-1][2] / blocks[-1][3] >= label_sum / n_rows:
            min_score, _, prev_label_sum, prev_n_rows = blocks.pop()
            label_sum, n_rows = label_sum + prev_label_sum, n_rows + prev_n_rows
        blocks.append((min_score, score, label_sum, n_rows))
    curve = {
        knot: label_sum / n_rows
        for *bounds, label_sum, n_rows in blocks
        for knot in bounds
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _build_features(statistics: Column) -> Column:
    """Build the feature array, applying log1p to lengths and sqrt to ratios to reduce skewness."""
    lengths = statistics["n_words"], safe_ratio(statistics, "word_chars", "n_words")
    ratios = (
        safe_ratio(statistics, numerator, denominator)
        for numerator, denominator in _RATIO_FEATURES
    )
    return array(*map(log1p, lengths), *map(sqrt, ratios))
