"""Filter out malformed documents with two fixed rules and an isolation forest on text statistics.

The forest is trained on documents labelled good, so it also detects kinds of low-quality text that
were never labelled. The anomaly threshold is calibrated on all labelled documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lit,
    log1p,
    shiftrightunsigned,
    xxhash64,
)

from hexdemand.llm.columns import unique_column_name
from hexdemand.llm.isolation import IsolationForest
from hexdemand.llm.matrices import score_rows
from hexdemand.llm.statistics import safe_ratio, text_statistics, with_labels
from hexdemand.sources.scratch import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SCORE_BINS = 1000
# Split ranges extend past the good documents by this multiple of a feature's spread. The minimum
# margin covers ratios that are 0 in all of them, so a single stray symbol isn't an anomaly.
_MARGIN_SPREAD_FACTOR = 3
_MIN_MARGIN = 0.1


@dataclass(frozen=True)
class QualityRules:
    """Document quality filter. If `forest` is None, only the fixed rules apply."""

    forest: IsolationForest | None = None
    max_anomaly: float = math.inf

    def anomaly(self, statistics: Column) -> Column:
        if self.forest is None:
            return lit(0.0)
        return score_rows(_build_rule_features(statistics), self.forest.anomaly)

    def keeps(self, statistics: Column, anomaly_score: Column) -> Column:
        return ~base_failed(statistics) & (anomaly_score < self.max_anomaly)

    def apply(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the rows that pass the rules, unchanged. Row-wise, so there is no shuffle."""
        stats_column = unique_column_name(docs, "statistics")
        passes_rules = self.keeps(col(stats_column), self.anomaly(col(stats_column)))
        return (
            docs.withColumn(stats_column, text_statistics(text))
            .filter(passes_rules)
            .drop(stats_column)
        )


def base_failed(statistics: Column) -> Column:
    """Return whether a text is too short or too repetitive. Null and empty texts are too short."""
    n_words = statistics["n_words"]
    is_repetitive = 100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    return (n_words < MIN_WORDS) | is_repetitive


def fit_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    *,
    n_trees: int = 200,
    rows_per_tree: int = 64,
    sample_rows: int = 8192,
    max_false_positive_rate: float = 0.005,
    seed: int = 42,
) -> QualityRules:
    """Fit on the labelled rows from `compute_document_statistics` that pass the fixed rules.

    The forest is trained on a hash-based sample of at most `sample_rows` good documents,
    deduplicated by feature vector so that a large group of duplicates counts once. The threshold
    minimizes misclassifications over all labelled rows, with the fraction of good rows rejected
    capped at `max_false_positive_rate`. The forest rejects nothing unless both classes are present.
    See also `with_labels`.
    """
    statistics = col("statistics")
    labelled_df = with_labels(stats_df.filter(~base_failed(statistics)), labels)
    labelled_df = stage(
        labelled_df.select(_build_rule_features(statistics).alias("row"), "label"),
        "labels",
    )
    sample = _sample_distinct_rows(labelled_df.filter("label = 1"), sample_rows, seed)
    if not len(sample):
        return QualityRules()
    low, high = np.quantile(sample, [0.001, 0.999], axis=0)
    margins = np.maximum(_MARGIN_SPREAD_FACTOR * (high - low), _MIN_MARGIN)
    forest = IsolationForest.grow(sample, margins, n_trees, rows_per_tree, seed)

    score_bin = floor(score_rows(col("row"), forest.anomaly) * _SCORE_BINS).alias(
        "step"
    )
    counts_df = (
        labelled_df.select(score_bin, "label")
        .groupBy("step")
        .agg(F.sum("label"), count("*"))
    )
    good_counts, bad_counts = np.zeros((2, _SCORE_BINS + 2))
    for bin_idx, n_good, n_rows in counts_df.collect():
        good_counts[bin_idx], bad_counts[bin_idx] = n_good, n_rows - n_good
    return QualityRules(
        forest,
        find_best_threshold(good_counts, bad_counts, max_false_positive_rate)
        / _SCORE_BINS,
    )


def find_best_threshold(
    good_counts: np.ndarray, bad_counts: np.ndarray, max_false_positive_rate: float
) -> float:
    """Return the lowest score bin to reject, given the good and bad row counts per bin.

    Ties resolve to the middle threshold, which leaves a margin on both sides for unseen data.
    Returns infinity if no threshold does better than keeping every row.
    """
    false_positives = np.cumsum(good_counts[::-1])[::-1]
    errors = false_positives + np.cumsum(bad_counts) - bad_counts
    errors[false_positives > max_false_positive_rate * good_counts.sum()] = np.inf
    if errors.min() >= bad_counts.sum():
        return math.inf
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2])


def _build_rule_features(statistics: Column) -> Column:
    return array(
        log1p(safe_ratio(statistics, "word_chars", "n_words")),
        safe_ratio(statistics, "n_symbols", "n_words"),
        safe_ratio(statistics, "n_exclamations", "n_words"),
        safe_ratio(statistics, "n_capitals", "word_chars"),
        safe_ratio(statistics, "n_repeat_words", "n_words"),
        safe_ratio(statistics, "n_dup_lines", "n_lines"),
    )


def _sample_distinct_rows(df: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Sample the distinct rows with the lowest hashes, prefiltering to limit each task's output."""
    distinct_df = df.select("row").distinct()
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "row"), 11) / 2.0**53
    is_candidate = sample_key * distinct_df.count() < 2 * sample_size + 64
    return np.array(
        [
            row
            for (row,) in distinct_df.filter(is_candidate)
            .orderBy(sample_key)
            .take(sample_size)
        ]
    )
