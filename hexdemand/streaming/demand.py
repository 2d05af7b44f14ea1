"""Streaming jobs that compute per-cell demand from the trip feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    rint,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from hexdemand.columns import MOVING_AVERAGE_COLUMNS
from hexdemand.functions import clock
from hexdemand.grids import Grid
from hexdemand.operators.anchors import Anchors
from hexdemand.operators.buckets import BUCKET_SCHEMA, count_buckets, sum_buckets
from hexdemand.operators.messages import decode_messages
from hexdemand.operators.ranks import Distribution
from hexdemand.operators.signals import weekly_averages
from hexdemand.operators.trips import is_valid, start_slot
from hexdemand.periods import HOUR
from hexdemand.plans.bucket_store import BucketStore
from hexdemand.session import run_concurrently
from hexdemand.sources import files
from hexdemand.sources.scratch import stage
from hexdemand.sources.versioned import LoadId
from hexdemand.streaming.base import MicroBatchJob, StreamJob

_WINDOW_SCHEMA = (
    "prediction_date_time_start timestamp, prediction_date_time_end timestamp, h3_cell string, "
    "trip_count bigint"
)
_HOUR_COUNT_SCHEMA = "h3_cell string, slot int, n_trips bigint"
_ALERT_SCHEMA = (
    "h3_cell string, hour_start timestamp, usual_trips double, trips_needed bigint, "
    "raised_at timestamp"
)
# Spark drops rows exactly at the watermark, so use the smallest non-zero delay.
_WATERMARK_STEP = "1 millisecond"


class BucketCounts(MicroBatchJob):
    """Count trips per cell in ten-minute buckets, including arbitrarily late trips.

    Each batch appends partial counts, which are summed on read and periodically compacted.
    """

    def __init__(self, spark: SparkSession, folder: str, grid: Grid | None = None):
        super().__init__(spark, folder)
        self._trips = self._trip_ledger(grid)
        self._buckets = self._table_by_date("buckets", BUCKET_SCHEMA)

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        new_trips = self._trips.admit(batch_df, load_id)
        self._buckets.append(count_buckets(new_trips), load_id)
        self._buckets.compact(sum_buckets)

    def result(self) -> DataFrame:
        bucket_start = clock.slot_to_timestamp(col("slot")).alias("bucket_start")
        return sum_buckets(self._buckets.read()).select(
            "h3_cell", bucket_start, "n_trips", "n_on_edge"
        )


class SlidingDemand(StreamJob):
    """Count trips per cell in one-hour windows sliding by ten minutes, emitting each window once.

    Messages must arrive in `received_at` order. A window closes when `received_at` is `grace_slots`
    past its end, and counts the trips received until then. State is bounded, so it is kept in
    Spark's state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid | None = None,
        grace_slots: int = 3,
    ):
        super().__init__(spark, folder)
        self._grid = self._settle_grid(grid)
        self._open_slots = HOUR + grace_slots
        self._windows = f"{folder}/windows"

    def result(self) -> DataFrame:
        paths = files.filter_existing(self.spark, [self._windows])
        schema = f"{_WINDOW_SCHEMA}, month string"
        return files.scan(self.spark, paths, schema, "parquet").drop("month")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Set the watermark before filtering so that invalid messages also advance it.
        watermarked = stream.withWatermark("received_at", _WATERMARK_STEP)
        trips = (
            self._grid.with_cell(decode_messages(watermarked).filter(is_valid()))
            .select("message_id", "received_at", "h3_cell", start_slot().alias("slot"))
            .dropDuplicates(["message_id", "received_at"])
        )
        slot = col("slot")
        close_time = clock.slot_to_timestamp(slot + self._open_slots)
        # Windows group trips by start time but close by arrival time. Copy the event-time metadata
        # from received_at to last_open so that the watermark emits the window and evicts its state.
        last_open = (close_time - expr(f"INTERVAL {_WATERMARK_STEP}")).alias(
            "last_open", metadata=watermarked.schema["received_at"].metadata
        )
        windows = (
            trips.withColumn("slot", explode(sequence(slot - (HOUR - 1), slot)))
            .filter(col("received_at") < close_time)
            .select("h3_cell", slot, last_open)
            .groupBy("h3_cell", "slot", "last_open")
            .agg(count("*").alias("trip_count"))
            .select(
                *clock.window_bounds(slot),
                "h3_cell",
                "trip_count",
                clock.month_of(slot).alias("month"),
            )
        )
        writer = windows.writeStream.outputMode("append").format("parquet")
        return writer.partitionBy("month").option("path", self._windows)


class SurgeAlerts(MicroBatchJob):
    """Alert once when a cell's trips in a clock hour reach `factor` times its weekly average.

    The average comes from `history`, and the threshold is at least `min_trips`. Messages must
    arrive in `received_at` order. An alert is timestamped with the arrival time of the trip that
    reaches the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: BucketStore,
        factor: int = 3,
        min_trips: int = 3,
    ):
        super().__init__(spark, folder)
        self._history = history
        self._factor = factor
        self._min_trips = min_trips
        self._trips = self._trip_ledger(history.grid)
        self._counts = self._table_by_date("hour_counts", _HOUR_COUNT_SCHEMA)
        alert_date = clock.slot_to_date(clock.timestamp_to_slot("hour_start"))
        self._alerts = self._table_by_date("alerts", _ALERT_SCHEMA, alert_date)

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        new_trips = self._trips.admit(batch_df, load_id).select(
            "h3_cell", clock.clock_hour(start_slot()).alias("slot"), "received_at"
        )
        batch_counts = stage(
            _merge_hourly_counts(new_trips.withColumn("n_trips", lit(1))), "hours"
        )
        # Commit alerts before counts so that a retried batch sees the same prior counts.
        if not self._alerts.has(load_id):
            arrival_times, surges = run_concurrently(
                self.spark,
                [
                    lambda: Distribution(new_trips, ["h3_cell", "slot"], "received_at"),
                    lambda: self._surging_hours(batch_counts),
                ],
            )
            alerts = arrival_times.at_rank(col("nth"), surges).withColumns(
                {
                    "hour_start": clock.slot_to_timestamp(col("slot")),
                    "raised_at": col("received_at"),
                }
            )
            self._alerts.append(alerts, load_id)
        self._counts.append(batch_counts, load_id)
        self._counts.compact(_merge_hourly_counts)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _surging_hours(self, batch_counts: DataFrame) -> DataFrame:
        """Return the (cell, hour) pairs that reach their alert threshold in this batch.

        ``nth`` is the rank of the triggering trip among the pair's trips in the batch.
        """
        group_keys = ["h3_cell", "slot"]
        anchors = Anchors.from_rows(batch_counts, col("slot"))
        baseline = weekly_averages(self._history.buckets(anchors), anchors).select(
            *group_keys, col(MOVING_AVERAGE_COLUMNS[0]).alias("usual_trips")
        )
        prior_counts = self._counts.read_near(batch_counts).withColumnRenamed(
            "n_trips", "n_earlier"
        )
        # The mean of up to four integer counts is an exact multiple of 1/12.
        threshold = ceil(self._factor * rint(12 * col("usual_trips")) / 12)
        surges = (
            batch_counts.unionByName(prior_counts, allowMissingColumns=True)
            .unionByName(baseline, allowMissingColumns=True)
            .fillna(0)
            .groupBy(group_keys)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("n_trips", "n_earlier", "usual_trips")
                ]
            )
            .withColumn("trips_needed", greatest(threshold, lit(self._min_trips)))
            .withColumn("nth", col("trips_needed") - col("n_earlier"))
            .filter(col("nth").between(1, col("n_trips")))
        )
        return stage(
            surges.select(*group_keys, "usual_trips", "trips_needed", "nth"), "surges"
        )


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("h3_cell", "slot").agg(F.sum("n_trips").alias("n_trips"))
