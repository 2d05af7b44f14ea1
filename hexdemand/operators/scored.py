"""Scored history: past forecasts with their features, labels and cell boundaries.

Here ``trip_count_predict`` is the raw prediction. A null label or feature is treated as 0, a null
or NaN prediction is treated as missing, and rows with the same key are duplicates.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    get,
    isnan,
    last_day,
    lit,
    size,
    try_element_at,
    when,
    xxhash64,
)

from hexdemand.columns import FEATURE_COLUMNS, KEY_COLUMNS
from hexdemand.functions import clock
from hexdemand.functions.scores import accuracy, rounded
from hexdemand.operators.examples import (
    anchor_month,
    anchor_slot,
    with_model_inputs,
    fill_nulls_with_zero,
)
from hexdemand.periods import DAY
from hexdemand.sources.scratch import stage


def has_prediction() -> Column:
    return col("trip_count_predict").isNotNull() & ~isnan("trip_count_predict")


def deduplicate_scored(scored: DataFrame) -> DataFrame:
    return scored.dropDuplicates(list(KEY_COLUMNS))


def deduplicate_mostly_unique(scored: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_scored`, optimized for wide stored tables with few duplicates.

    Key hashes are counted first, so only rows with a repeated hash are shuffled and compared.
    """
    hashed = scored.withColumn("key_hash", xxhash64(*KEY_COLUMNS))
    hash_counts = hashed.groupBy("key_hash").count()
    duplicate_hashes = stage(
        hash_counts.filter(col("count") > 1).select("key_hash"), "copies"
    )
    if duplicate_hashes.isEmpty():
        return scored
    unique_rows, possible_duplicates = (
        hashed.join(duplicate_hashes, "key_hash", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(deduplicate_scored(possible_duplicates)).select(
        scored.columns
    )


def filter_predicted_rows(scored: DataFrame) -> DataFrame:
    """Keep rows that have a prediction, fill null counts with 0 and add ``score_month``.

    Duplicates are not removed.
    """
    return fill_nulls_with_zero(scored.filter(has_prediction())).withColumn(
        "score_month", anchor_month()
    )


def extract_examples(scored: DataFrame) -> DataFrame:
    """Return one example per anchor and cell, with all model inputs and the prediction dropped."""
    return with_model_inputs(
        deduplicate_scored(scored.drop("trip_count_predict", "boundary"))
    )


def select_period(
    scored: DataFrame, month: str | None = None, anchor: str | None = None
) -> DataFrame:
    """Filter to one month (``yyyy-MM``) or anchor id. The filters are pushed down to the scan."""
    if anchor is not None:
        scored = scored.filter(col("id_timestamp") == anchor)
        month = month or anchor[:7].replace("_", "-")
    if month is None:
        return scored
    if "score_month" in scored.columns:
        return scored.filter(col("score_month") == month)
    return scored.filter(col("id_timestamp").startswith(f"{month.replace('-', '_')}_"))


def with_scores(scored: DataFrame) -> DataFrame:
    """Add the rounded prediction, raw and rounded accuracy, ``is_weekend`` and ``score_month``."""
    actual = coalesce("trip_count", lit(0))
    predicted = when(has_prediction(), col("trip_count_predict"))
    return scored.withColumns(
        {
            "trip_count": actual,
            "trip_count_predict": predicted,
            "trip_count_predict_round": rounded(predicted),
            "trip_count_predict_accuracy": accuracy(actual, predicted),
            "trip_count_predict_round_accuracy": accuracy(actual, rounded(predicted)),
            "is_weekend": clock.is_weekend(anchor_slot()).cast("int"),
            "score_month": anchor_month(),
        }
    )


def audit_months(scored: DataFrame) -> DataFrame:
    """Count duplicates, missing anchors and rows with invalid values per month."""
    ring = col("boundary")
    is_closed = (size(ring) >= 4) & (get(ring, 0) == try_element_at(ring, lit(-1)))
    quality_checks = {
        "n_no_prediction": ~has_prediction(),
        "n_negative": col("trip_count_predict") < 0,
        "n_null_feature": reduce(or_, [col(name).isNull() for name in FEATURE_COLUMNS]),
        "n_bad_ring": ~coalesce(is_closed, lit(False)),
    }
    by_anchor = (
        scored.groupBy(anchor_month(), *KEY_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            *[F.max(check).alias(name) for name, check in quality_checks.items()],
        )
        .groupBy("score_month", "id_timestamp")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - 1).alias("n_copies"),
            *[count_if(name).alias(name) for name in quality_checks],
        )
    )
    days_in_month = dayofmonth(last_day(clock.month_start(col("score_month"))))
    return by_anchor.groupBy("score_month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_copies").alias("n_copies"),
        (days_in_month * DAY - count("*")).alias("n_missing_anchors"),
        *[F.sum(name).alias(name) for name in quality_checks],
    )
