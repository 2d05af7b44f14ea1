"""Closed-form ridge regression on unscaled features.

MLlib's normal solver falls back to an iterative one when features are constant, and scales its
penalty by the label's standard deviation. Here Spark aggregates the cross products, and only the
24 by 24 system is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from hexdemand.columns import MODEL_INPUTS


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        terms = (
            col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept))


def fit_ridge(examples: DataFrame, penalty: float = 1.0) -> LinearModel:
    """Minimize the squared errors plus `penalty` times the squared weights (intercept excluded)."""
    training_df = examples.select(
        [col(name).cast("double") for name in (*MODEL_INPUTS, "trip_count")]
    )
    means = np.array(
        training_df.agg(*[avg(name) for name in training_df.columns]).first()
    )
    scatter = _compute_scatter_matrix(training_df, means)

    normal_matrix = scatter[:-1, :-1] + penalty * np.eye(len(MODEL_INPUTS))
    scale = np.sqrt(normal_matrix.diagonal())
    weights = (
        np.linalg.lstsq(
            normal_matrix / np.outer(scale, scale), scatter[:-1, -1] / scale
        )[0]
        / scale
    )
    intercept = float(means[-1] - means[:-1] @ weights)
    return LinearModel(
        intercept, dict(zip(MODEL_INPUTS, weights.tolist(), strict=True))
    )


def _compute_scatter_matrix(df: DataFrame, means: np.ndarray) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(means), len(means)))
        for batch in batches:
            centered = (
                np.column_stack([column.to_numpy() for column in batch.columns]) - means
            )
            total += centered.T @ centered
        yield pa.record_batch(
            {"position": np.arange(total.size), "product": total.ravel()}
        )

    partial_sums = df.mapInArrow(aggregate_partition, "position bigint, product double")
    sums = sorted(partial_sums.groupBy("position").agg(F.sum("product")).collect())
    return np.array([product for _, product in sums]).reshape(len(means), len(means))
