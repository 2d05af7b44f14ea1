"""Decompose a cell's forecast into a base value plus a contribution from each feature group.

A node's value is the mean leaf value of the examples that pass through it. Each split on a decision
path changes that value, and the change is attributed to the split feature. Contributions therefore
depend only on the leaf reached: one pass counts examples per leaf, and a second looks up each
leaf's contributions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, unix_date

from hexdemand.columns import (
    INPUT_GROUPS,
    KEY_COLUMNS,
    MODEL_INPUTS,
    RAW_PREDICTION_COLUMN,
)
from hexdemand.models.tree_walk import (
    Tree,
    group_by_model,
    predict_leaf_values,
    predict_leaf_indices,
)
from hexdemand.models.trees import TreeModels, latest_date_as_of
from hexdemand.sources.scratch import stage

_EXPLANATION_COLUMNS = (
    RAW_PREDICTION_COLUMN,
    "base_value",
    *(f"{group}_effect" for group in INPUT_GROUPS),
)
_EFFECT_INDEX_BY_INPUT = {
    MODEL_INPUTS.index(name): _EXPLANATION_COLUMNS.index(f"{group}_effect")
    for group, names in INPUT_GROUPS.items()
    for name in names
}


def explain_predictions(examples: DataFrame, models: TreeModels) -> DataFrame:
    """Return each example's prediction and the base value and effects that sum to it.

    Each example is scored by the latest model as of its date; examples before the first model are
    dropped. Every effect averages 0 over a model's examples.
    """
    dated_examples = examples.select(
        *KEY_COLUMNS, latest_date_as_of(models.dates).alias("id_date"), *MODEL_INPUTS
    )
    staged_examples = stage(
        dated_examples.filter(col("id_date").isNotNull()), "examples"
    )
    forests = models.broadcasts(models.dates)
    leaf_counts = stage(_count_leaf_examples(staged_examples, forests), "leaf-visits")

    contribution_forests = {}
    for day, forest in forests.items():
        counts = [np.zeros(len(values)) for _, values in forest.value]
        for leaf in leaf_counts.filter(col("day") == day).collect():
            counts[leaf.tree_no][leaf.node_no] = leaf.n_examples
        trees = list(map(_with_contributions, forest.value, counts))
        contribution_forests[day] = examples.sparkSession.sparkContext.broadcast(trees)

    @arrow_udf(", ".join(f"{name} double" for name in _EXPLANATION_COLUMNS))
    def explain_batch(model_day: pa.Array, *columns: pa.Array) -> pa.Array:
        total = np.zeros((len(model_day), len(_EXPLANATION_COLUMNS)))
        for day, row_indices, features in group_by_model(model_day, columns):
            total[row_indices] = sum(
                predict_leaf_values(tree, features)
                for tree in contribution_forests[day].value
            )
        return pa.StructArray.from_arrays(list(total.T), _EXPLANATION_COLUMNS)

    explained = staged_examples.withColumn(
        "parts", explain_batch(unix_date("id_date"), *MODEL_INPUTS)
    )
    return explained.select(*KEY_COLUMNS, "id_date", "parts.*")


def _count_leaf_examples(
    examples: DataFrame, forests: Mapping[int, Broadcast]
) -> DataFrame:
    """Count the examples that reach each leaf, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(int)
        for batch in batches:
            for day, _, features in group_by_model(batch[0], batch.columns[1:]):
                for tree_no, tree in enumerate(forests[day].value):
                    leaves = predict_leaf_indices(tree, features)
                    counts[day, tree_no] += np.bincount(leaves, minlength=len(tree[1]))
        if counts:
            days, tree_indices = zip(*counts)
            yield pa.record_batch(
                {"day": days, "tree_no": tree_indices, "counts": list(counts.values())}
            )

    return (
        examples.select(unix_date("id_date").alias("day"), *MODEL_INPUTS)
        .mapInArrow(count_partition, "day long, tree_no long, counts array<long>")
        .select("day", "tree_no", posexplode("counts").alias("node_no", "n"))
        .filter("n > 0")
        .groupBy("day", "tree_no", "node_no")
        .agg(F.sum("n").alias("n_examples"))
    )


def _with_contributions(tree: Tree, counts: np.ndarray) -> Tree:
    """Return the tree with an `_EXPLANATION_COLUMNS` row per node, given example counts per leaf."""
    splits, values = tree
    totals = counts * values
    for node, _, _, left, right in splits:
        counts[node], totals[node] = (
            counts[left] + counts[right],
            totals[left] + totals[right],
        )
    means = totals / np.maximum(counts, 1)

    contributions = np.zeros((len(values), len(_EXPLANATION_COLUMNS)))
    for node, feature_index, _, *children in reversed(splits):
        contributions[children] = contributions[node]
        contributions[children, _EFFECT_INDEX_BY_INPUT[feature_index]] += (
            means[children] - means[node]
        )
    contributions[:, 0], contributions[:, 1] = values, means[0]
    return splits, contributions
