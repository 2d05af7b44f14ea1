"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in one directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hexdemand.columns import (
    MOVING_AVERAGE_COLUMNS,
    NODE_SCHEMA,
    SCORED_SCHEMA,
    WINDOW_BOUND_COLUMNS,
)
from hexdemand.functions import clock

SCHEMAS = {
    "raw_trips": (
        "trip_id bigint, source_file string, specified_start_date string, "
        "latitude_start double, longitude_start double, pickup_note string"
    ),
    "trip_files": (
        "delivery_id bigint, folder string, file_name string, delivered_at timestamp, "
        "file_text string"
    ),
    "trip_feed": "message_id bigint, received_at timestamp, payload string",
    "snapshot_requests": (
        "request_id bigint, check_date string, check_time string, data_type string"
    ),
    "model_nodes": NODE_SCHEMA,
    "forecast_log": (
        "id_timestamp string, h3_cell string, trip_count_predict_raw double, written_at timestamp"
    ),
    "scored_history": SCORED_SCHEMA,
    "cell_lookups": "lookup_id bigint, id_timestamp string, h3_cell string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_scored_files(spark: SparkSession, path: str) -> DataFrame:
    """Read scored history from externally written Parquet and conform it to this library's schema.

    Moving averages may be named ``1_weeks_back_moving_avg`` and so on, and counts may be floats
    with NaN for missing values. Missing columns are filled with null. Window bounds are derived
    from ``id_timestamp``.
    """
    renames = {
        f"{n}_weeks_back_moving_avg": name
        for n, name in enumerate(MOVING_AVERAGE_COLUMNS, 1)
    }
    df = spark.read.parquet(path).withColumnsRenamed(renames).replace(math.nan, None)
    df = df.drop(*WINDOW_BOUND_COLUMNS).select(
        "*", *clock.window_bounds(clock.anchor_id_to_slot())
    )
    return df.select(
        [
            (df[field.name] if field.name in df.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(SCORED_SCHEMA)
        ]
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream of its files, oldest first.

    The path is a glob pattern because Spark only streams a literal path if it is a directory, and
    a table may also be a single file.
    """
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{folder}/{{{name}.parquet}}"
    )
