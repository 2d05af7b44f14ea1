"""NumPy helpers for array columns: conversion, batch scoring and distributed Gram matrices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

_ROWS_PER_BLOCK = 2048


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert one or more equal-length arrays to the rows of a float64 matrix."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(arrays), -1)


def score_rows(arrays: Column, score_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply `score_fn`, which returns one score per matrix row, to an array column."""

    @arrow_udf("double")
    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([np.empty(0), *map(score_fn, _iter_matrix_blocks(batch))])
        )

    return score_batch(arrays)


def compute_gram_matrix(
    df: DataFrame,
    arrays: Column,
    transform: Callable[[np.ndarray], np.ndarray],
    n_features: int,
) -> np.ndarray:
    """Compute ``Z.T @ Z``, where `transform` maps the arrays to rows of Z of length `n_features`.

    Each partition computes a partial sum, and Spark aggregates these element-wise. Only the upper
    triangle of the result is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_features, n_features))
        for batch in batches:
            for block in map(transform, _iter_matrix_blocks(batch[0])):
                gram += block.T @ block
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "value": gram.ravel()[flat_indices]}
        )

    partial_sums = df.select(arrays.alias("row")).mapInArrow(
        sum_partition, "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((n_features, n_features))
    upper.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return upper + np.triu(upper, 1).T


def _iter_matrix_blocks(arrays: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(arrays), _ROWS_PER_BLOCK):
        yield to_matrix(arrays.slice(start, _ROWS_PER_BLOCK))
