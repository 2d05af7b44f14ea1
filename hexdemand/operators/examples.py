"""Conversion of feature rows into examples for model training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, when, xxhash64

from hexdemand.columns import (
    FEATURE_COLUMNS,
    KEY_COLUMNS,
    MODEL_INPUTS,
    PART_OF_DAY_FLAGS,
    WEEKDAY_FLAGS,
)
from hexdemand.functions import clock

_SPLIT_HASH_BUCKETS = 1_000_000


def anchor_slot() -> Column:
    """Return the slot of a feature row's anchor."""
    return clock.timestamp_to_slot("prediction_date_time_start")


def anchor_month() -> Column:
    return clock.month_of(anchor_slot()).alias("score_month")


def fill_nulls_with_zero(df: DataFrame) -> DataFrame:
    """Fill null features and labels with zero, since null means there were no trips."""
    return df.fillna(0, [*FEATURE_COLUMNS, "trip_count"])


def with_model_inputs(features: DataFrame) -> DataFrame:
    """Populate all 24 model inputs and the label without nulls, preserving other columns."""
    slot = anchor_slot()
    calendar_columns = {
        "is_weekend": clock.is_weekend(slot),
        "_part": clock.part_of_day(slot),
        "_weekday": clock.day_of_week(slot),
    }
    flags = {name: expr(f"_part = {part}") for name, part in PART_OF_DAY_FLAGS.items()}
    flags |= {name: expr(f"_weekday = {day}") for name, day in WEEKDAY_FLAGS.items()}
    return (
        fill_nulls_with_zero(features)
        .withColumns(calendar_columns)
        .withColumns(flags)
        .drop("_part", "_weekday")
    )


def build_model_matrix(features: DataFrame) -> DataFrame:
    """Return the key columns, the 24 inputs in model order and the label."""
    return with_model_inputs(features).select(*KEY_COLUMNS, *MODEL_INPUTS, "trip_count")


def random_split(test_fraction: float = 0.2, seed: int = 42) -> Column:
    """Assign each example to ``train`` or ``test`` by hashing its key.

    The assignment is deterministic regardless of row order, partitioning or task retries.
    """
    hash_bucket = pmod(xxhash64(lit(seed), *KEY_COLUMNS), _SPLIT_HASH_BUCKETS)
    return (
        when(hash_bucket < test_fraction * _SPLIT_HASH_BUCKETS, "test")
        .otherwise("train")
        .alias("split_name")
    )
