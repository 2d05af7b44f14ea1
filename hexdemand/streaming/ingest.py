"""Ingestion and health monitoring for the live trip feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, unix_micros, when

from hexdemand.functions import clock
from hexdemand.grids import Grid
from hexdemand.operators.messages import (
    FEED_TRIP_SCHEMA,
    accepted_trips,
    decode_messages,
    rejected_messages,
)
from hexdemand.operators.trips import is_valid, start_slot
from hexdemand.session import run_concurrently
from hexdemand.sources.scratch import stage
from hexdemand.sources.versioned import LoadId, VersionedTable
from hexdemand.streaming.base import MicroBatchJob

_QUARANTINE_SCHEMA = (
    "message_id bigint, received_at timestamp, payload string, reason string"
)
_TIMING_SCHEMA = "message_id bigint, received_at timestamp, start_date_full timestamp"
_HEALTH_COUNTS = ("n_messages", "n_rejected", "n_early", "n_missed_forecast")


class TripIngest(MicroBatchJob):
    """Write each message exactly once to the trip table, or to quarantine with a reason."""

    def __init__(self, spark: SparkSession, folder: str, grid: Grid | None = None):
        super().__init__(spark, folder)
        grid = self._settle_grid(grid)
        self._trips = self._ledger(
            "trips", FEED_TRIP_SCHEMA, partial(accepted_trips, grid=grid)
        )
        self._quarantine = self._ledger(
            "quarantine", _QUARANTINE_SCHEMA, rejected_messages
        )

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        invalid_payload = when(~is_valid(), col("payload"))
        decoded = stage(
            decode_messages(batch_df).withColumn("payload", invalid_payload), "messages"
        )
        ledgers = self._trips, self._quarantine
        run_concurrently(
            self.spark, [partial(ledger.admit, decoded, load_id) for ledger in ledgers]
        )

    def result(self) -> DataFrame:
        return self._trips.table.read()

    def quarantine(self) -> DataFrame:
        return self._quarantine.table.read()


class ArrivalDelays(MicroBatchJob):
    """Count rejected messages, early trips and trips that missed a forecast, per arrival hour.

    A trip misses a forecast if it is received at or after the first anchor following its start.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._messages = self._ledger("messages", _TIMING_SCHEMA, _message_timings)
        count_fields = ", ".join(f"{name} bigint" for name in _HEALTH_COUNTS)
        self._hours = VersionedTable(
            spark,
            f"{folder}/hours",
            f"received_hour timestamp, {count_fields}, max_delay_seconds bigint",
            "month",
            clock.month_of(clock.timestamp_to_slot("received_hour")),
        )

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        new_messages = self._messages.admit(batch_df, load_id)
        trip_start = col("start_date_full")
        received_at = col("received_at")
        received_hour = clock.slot_to_timestamp(
            clock.clock_hour(clock.timestamp_to_slot(received_at))
        )
        max_delay_micros = F.max(
            unix_micros(received_at) - unix_micros(trip_start)
        ).cast("decimal(20)")
        hourly_metrics = new_messages.groupBy(received_hour.alias("received_hour")).agg(
            count("*").alias("n_messages"),
            count_if(trip_start.isNull()).alias("n_rejected"),
            count_if(received_at < trip_start).alias("n_early"),
            count_if(clock.timestamp_to_slot(received_at) > start_slot()).alias(
                "n_missed_forecast"
            ),
            floor(max_delay_micros / 1_000_000).cast("long").alias("max_delay_seconds"),
        )
        self._hours.merge(hourly_metrics, _merge_hourly_health, load_id)

    def result(self) -> DataFrame:
        return self._hours.read()


def _message_timings(messages: DataFrame) -> DataFrame:
    """Return arrival time and trip start (null if invalid), deduplicated by message ID."""
    trip_start = when(is_valid(), col("start_date_full")).alias("start_date_full")
    timings = decode_messages(messages).select("message_id", "received_at", trip_start)
    return timings.dropDuplicates(["message_id"])


def _merge_hourly_health(hours: DataFrame) -> DataFrame:
    return hours.groupBy("received_hour").agg(
        *[F.sum(name).alias(name) for name in _HEALTH_COUNTS],
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
