"""Trip extraction from live messages (``message_id``, ``received_at``, one-record JSON ``payload``).

The broker assigns the ID and timestamp once, so a replayed message is an exact duplicate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hexdemand.functions.evaluation import evaluate_once
from hexdemand.functions.records import decode_record, extract_trip_fields
from hexdemand.grids import DEFAULT_GRID, Grid
from hexdemand.operators.trips import is_valid, validate

FEED_TRIP_SCHEMA = (
    "message_id bigint, received_at timestamp, start_date_full timestamp, "
    "latitude_start double, longitude_start double, h3_cell string"
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add each message's trip fields and ``verdict`` (``bad_payload`` if decoding fails)."""
    record = col("record")
    decoded_df = messages.withColumn(
        "record", evaluate_once(decode_record(col("payload")))
    )
    validated_df = validate(decoded_df.select("*", *extract_trip_fields(record)))
    verdict = when(record.isNull(), "bad_payload").otherwise(col("verdict"))
    return validated_df.withColumn("verdict", verdict).drop("record")


def accepted_trips(decoded: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return trips from valid decoded messages, deduplicated by ``message_id``."""
    trips = decoded.filter(is_valid()).select(
        "message_id",
        "received_at",
        "start_date_full",
        "latitude_start",
        "longitude_start",
    )
    return grid.with_cell(trips.dropDuplicates(["message_id"]))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return one row per invalid decoded message, with its payload and rejection ``reason``."""
    return (
        decoded.filter(~is_valid())
        .select("message_id", "received_at", "payload", col("verdict").alias("reason"))
        .distinct()
    )


def extract_feed_trips(messages: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return one trip per valid message, regardless of arrival time."""
    return accepted_trips(decode_messages(messages), grid)
