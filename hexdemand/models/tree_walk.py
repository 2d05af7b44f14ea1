"""Vectorized tree evaluation over an Arrow batch. A tree is a tuple of splits and node values."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (node, feature index, threshold, left child, right child), with children listed before parents.
Split = tuple[int, int, float, int, int]
Tree = tuple[list[Split], np.ndarray]


def predict_leaf_indices(tree: Tree, features: Sequence[np.ndarray]) -> np.ndarray:
    """Return the leaf index of each example, given one array per feature."""
    splits, values = tree
    index_type = np.min_scalar_type(-len(values)).type
    leaves_by_node = {}
    for node, feature_index, threshold, left, right in splits:
        left_leaf = leaves_by_node.pop(left, index_type(left))
        right_leaf = leaves_by_node.pop(right, index_type(right))
        leaves_by_node[node] = right_leaf + (features[feature_index] <= threshold) * (
            left_leaf - right_leaf
        )
    return np.broadcast_to(leaves_by_node.get(0, 0), len(features[0]))


def predict_leaf_values(tree: Tree, features: Sequence[np.ndarray]) -> np.ndarray:
    return tree[1][predict_leaf_indices(tree, features)]


def group_by_model(
    model_day: pa.Array, columns: Sequence[pa.Array]
) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Yield the epoch day, row indices and feature arrays for each model referenced in a batch."""
    days, *features = to_float64_arrays([model_day, *columns])
    for day in np.unique(days[~np.isnan(days)]):
        row_indices = np.flatnonzero(days == day)
        yield int(day), row_indices, [column[row_indices] for column in features]


def to_float64_arrays(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    return [
        column.to_numpy(zero_copy_only=False).astype(np.float64) for column in columns
    ]
