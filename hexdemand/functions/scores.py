"""Metrics for evaluating predictions against actual values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    lit,
    rint,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def rounded(prediction: Column | str) -> Column:
    """Round to the nearest integer, ties to even. Negative predictions are not clipped."""
    return rint(prediction).cast("long")


def accuracy(actual: Column, predicted: Column) -> Column:
    """Return ``1 - |error| / max(|actual|, |predicted|, 1)``, which lies in [-1, 1]."""
    return 1 - F.abs(actual - predicted) / greatest(
        F.abs(actual), F.abs(predicted), lit(1)
    )


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return single-pass aggregates for ``n_samples``, ``mae``, ``rmse`` and ``r2``.

    When all actuals are equal, R squared is 1 if every prediction is exact and 0 otherwise.
    """
    abs_error = F.abs(actual - predicted).cast("double")
    mse = avg(abs_error * abs_error)
    r2 = when(
        F.min(actual) == F.max(actual), (F.max(abs_error) == 0).cast("double")
    ).otherwise(1 - try_divide(mse, var_pop(actual)))
    return [
        count("*").alias("n_samples"),
        avg(abs_error).alias("mae"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    ]
