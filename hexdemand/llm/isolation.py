"""Isolation forest for anomaly detection (Liu, Ting and Zhou, 2008)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as matrices, with one tree per row in binary heap layout.

    The root is node 1, and the children of node n are 2n and 2n + 1. A sample goes right if its
    value for the node's entry in `features` exceeds the entry in `thresholds`. If a branch ends
    early, samples go left until the last level, whose values are stored in `path_lengths`.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        margins: np.ndarray,
        n_trees: int,
        rows_per_tree: int,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree on `rows_per_tree` random rows of `sample`, which must not be empty.

        A split threshold may fall outside the node's value range by up to the feature's margin.
        Otherwise an outlier far beyond the training range would always follow the same path as the
        most extreme training row.
        """
        rng = np.random.default_rng(seed)
        max_depth = math.ceil(math.log2(rows_per_tree))
        features = np.zeros((n_trees, 1 << max_depth), np.intp)
        thresholds = np.full(features.shape, np.inf)
        path_lengths = np.zeros(features.shape)
        for tree in range(n_trees):
            subsample = rng.choice(
                sample, rows_per_tree, replace=len(sample) < rows_per_tree
            )
            stack = [(1, 0, subsample)]
            while stack:
                node, depth, rows = stack.pop()
                if depth == max_depth or len(rows) < 2:
                    leaf = (node << max_depth - depth) - (1 << max_depth)
                    path_lengths[tree, leaf] = depth + _mean_path_length(len(rows))
                    continue
                feature = features[tree, node] = rng.integers(len(margins))
                values = rows[:, feature]
                margin = margins[feature]
                threshold = rng.uniform(values.min() - margin, values.max() + margin)
                thresholds[tree, node], right_mask = threshold, values > threshold
                stack.append((2 * node, depth + 1, rows[~right_mask]))
                stack.append((2 * node + 1, depth + 1, rows[right_mask]))
        return cls(features, thresholds, path_lengths, rows_per_tree)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score from 0 to 1. Shorter mean path lengths score higher."""
        n_leaves = self.features.shape[1]
        row_indices = np.arange(len(rows))
        total_lengths = np.zeros(len(rows))
        for features, thresholds, lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_lengths += lengths[nodes - n_leaves]
        return 2 ** (
            -total_lengths / len(self.features) / _mean_path_length(self.rows_per_tree)
        )


def _mean_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_rows` rows."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))
