"""Inference for saved gradient-boosted trees, stored as a table with one row per node.

Traversal starts at node 0 and follows ``left_no`` if the example's ``feature`` is at most
``threshold``, otherwise ``right_no``, until the feature is ``leaf``. A prediction is the sum of the
``leaf_value`` reached in each of a model's trees. Models are identified by ``id_date``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode_outer,
    row_number,
    try_divide,
    unix_date,
    when,
)

from hexdemand.columns import MODEL_INPUTS, RAW_PREDICTION_COLUMN
from hexdemand.functions import clock
from hexdemand.models.tree_walk import (
    Tree,
    to_float64_arrays,
    group_by_model,
    predict_leaf_values,
)
from hexdemand.operators.anchors import Anchors
from hexdemand.operators.examples import anchor_slot
from hexdemand.periods import DAY, date_from_epoch_day, slot_at
from hexdemand.session import run_concurrently
from hexdemand.sources.grid_record import grid_from_json

LEAF = "leaf"

# 30x the size of the largest model under the default settings, or 40 MB when pickled.
MAX_BROADCAST_NODES = 2_000_000


class TreeModels:
    """A collection of tree models backed by a node table.

    Scoring requires no shuffle. Each model is broadcast separately, up to `max_broadcast_nodes`
    nodes, and a task deserializes only the models its rows reference, so the table can be any size.
    `grids` holds the grids recorded in the table's optional ``grid`` column.
    """

    def __init__(
        self, nodes: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
    ):
        self._nodes = nodes
        self._max_broadcast_nodes = max_broadcast_nodes
        grid = F.max("grid") if "grid" in nodes.columns else lit(None)
        models = nodes.groupBy("id_date").agg(count("*"), grid).collect()
        self._sizes: dict[date, int] = {
            model_date: size for model_date, size, _ in models
        }
        self.dates = sorted(self._sizes)
        self.grids = {
            grid_from_json(grid_json) for _, _, grid_json in models if grid_json
        }

    def in_force(self, anchors: Anchors) -> list[date]:
        """Return the dates of models that are the latest at any point in the anchor range."""
        start = date_from_epoch_day(anchors.first // DAY)
        end = date_from_epoch_day(anchors.last // DAY)
        prior_dates = [model_date for model_date in self.dates if model_date <= start]
        return prior_dates[-1:] + [
            model_date for model_date in self.dates if start < model_date <= end
        ]

    def predict(self, df: DataFrame, dates: Sequence[date] | None = None) -> DataFrame:
        """Score each row with the model identified by its ``id_date``, which must be in `dates`."""
        model_broadcasts = self.broadcasts(self.dates if dates is None else dates)

        @arrow_udf("double")
        def predict_batch(model_day: pa.Array, *columns: pa.Array) -> pa.Array:
            predictions = np.zeros(len(model_day))
            for day, model_rows, inputs in group_by_model(model_day, columns):
                predictions[model_rows] = sum(
                    predict_leaf_values(tree, inputs)
                    for tree in model_broadcasts[day].value
                )
            return pa.array(
                predictions, mask=model_day.is_null().to_numpy(zero_copy_only=False)
            )

        return df.withColumn(
            RAW_PREDICTION_COLUMN, predict_batch(unix_date("id_date"), *MODEL_INPUTS)
        )

    def predict_with(self, examples: DataFrame, id_date: date) -> DataFrame:
        """Score all examples with a single model, regardless of their anchor."""
        return self.predict(examples.withColumn("id_date", lit(id_date)), [id_date])

    def predict_in_force(
        self, examples: DataFrame, anchors: Anchors | None = None
    ) -> DataFrame:
        """Add the ``id_date`` and prediction of the latest model as of each anchor's date.

        Both are null before the first model. Pass `anchors` to avoid loading unused models.
        """
        dates = self.dates if anchors is None else self.in_force(anchors)
        return self.predict(
            examples.withColumn("id_date", latest_date_as_of(dates)), dates
        )

    def predict_with_each_older(self, examples: DataFrame) -> DataFrame:
        """Return one scored row per example and model available on its anchor's date."""
        pairs_df = examples.withColumn(
            "id_date", explode(lit(self.dates).cast("array<date>"))
        )
        return self.predict(
            pairs_df.filter(col("id_date") <= clock.slot_to_date(anchor_slot()))
        )

    def predict_by_stage(self, examples: DataFrame, id_date: date) -> DataFrame:
        """Return one row per example and boosting stage, scored by the first ``n_trees`` trees."""
        (model_broadcast,) = self.broadcasts([id_date]).values()

        @arrow_udf("array<double>")
        def predict_stages(*columns: pa.Array) -> pa.Array:
            inputs = to_float64_arrays(columns)
            predictions = np.cumsum(
                [predict_leaf_values(tree, inputs) for tree in model_broadcast.value],
                axis=0,
            ).T
            return pa.ListArray.from_arrays(
                np.arange(len(predictions) + 1) * predictions.shape[1],
                predictions.ravel(),
            )

        stage_predictions = posexplode_outer(predict_stages(*MODEL_INPUTS)).alias(
            "tree_no", RAW_PREDICTION_COLUMN
        )
        stages_df = examples.withColumn("id_date", lit(id_date)).select(
            "*", stage_predictions
        )
        n_trees = (col("tree_no") + 1).alias("n_trees")
        return stages_df.select(
            *examples.columns, "id_date", n_trees, RAW_PREDICTION_COLUMN
        )

    def broadcasts(self, dates: Sequence[date]) -> dict[int, Broadcast]:
        """Broadcast each model's list of trees and return the broadcasts keyed by epoch day."""
        if oversized := [
            day for day in dates if self._sizes[day] > self._max_broadcast_nodes
        ]:
            raise ValueError(f"The model of {oversized[0]} is too large to broadcast")
        spark = self._nodes.sparkSession
        model_broadcasts = run_concurrently(
            spark, [partial(self._broadcast, model_date) for model_date in dates]
        )
        return {
            slot_at(model_date) // DAY: trees
            for model_date, trees in zip(dates, model_broadcasts)
        }

    def _broadcast(self, id_date: date) -> Broadcast:
        nodes = (
            self._nodes.filter(col("id_date") == id_date)
            .drop("grid")
            .toArrow()
            .to_pylist()
        )
        nodes.sort(key=itemgetter("tree_no", "node_no"))
        trees = [
            _flatten_tree(list(tree))
            for _, tree in groupby(nodes, itemgetter("tree_no"))
        ]
        return self._nodes.sparkSession.sparkContext.broadcast(trees)


def split_importance(nodes: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each model's `top_n` features by split count, with their percentage of its splits."""
    split_counts_sql = ", ".join(
        f"('{name}', count_if(feature = '{name}'))" for name in MODEL_INPUTS
    )
    model_window = Window.partitionBy("id_date")
    importance_pct = try_divide(
        100 * col("importance"), F.sum("importance").over(model_window)
    )
    return (
        nodes.groupBy("id_date")
        .agg(expr(f"array({split_counts_sql}) AS uses"))
        .selectExpr("id_date", "inline(uses) AS (feature, importance)")
        .select(
            "id_date",
            "feature",
            row_number()
            .over(model_window.orderBy(desc("importance"), "feature"))
            .alias("rank_no"),
            "importance",
            coalesce(importance_pct, lit(0.0)).alias("importance_pct"),
        )
        .filter(col("rank_no") <= top_n)
    )


def latest_date_as_of(dates: Sequence[date], slot: Column | None = None) -> Column:
    """Return the latest of the sorted `dates` as of `slot` (default: the example's anchor)."""
    slot = anchor_slot() if slot is None else slot
    latest_date = when(slot.isNull(), lit(None).cast("date"))
    for model_date in reversed(dates):
        latest_date = latest_date.when(slot >= slot_at(model_date), lit(model_date))
    return latest_date


def _flatten_tree(nodes: list[dict]) -> Tree:
    """Return a tree's splits (children before parents) and leaf values indexed by node number."""
    splits, stack = [], [0]
    while stack:
        node = nodes[stack.pop()]
        if node["feature"] != LEAF:
            children = node["left_no"], node["right_no"]
            feature_index = MODEL_INPUTS.index(node["feature"])
            splits.append(
                (node["node_no"], feature_index, node["threshold"], *children)
            )
            stack.extend(children)
        if len(splits) > len(nodes):
            raise ValueError(
                f"Tree {node['tree_no']} of the model {node['id_date']} has a cycle"
            )
    return splits[::-1], np.array([node["leaf_value"] for node in nodes])
