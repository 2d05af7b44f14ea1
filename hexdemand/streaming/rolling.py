"""Publish a one-hour forecast every ten minutes from stored history and the live feed."""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from hexdemand.columns import RAW_PREDICTION_COLUMN
from hexdemand.functions import clock
from hexdemand.models.trees import TreeModels, latest_date_as_of
from hexdemand.operators.anchors import MIN_SLOT, MAX_SLOT, Anchors
from hexdemand.operators.buckets import (
    ALWAYS_KNOWN,
    BUCKET_SCHEMA,
    KNOWN_FROM,
    count_buckets_as_received,
    sum_buckets,
)
from hexdemand.operators.features import build_features
from hexdemand.periods import (
    DAY,
    SLOT_SECONDS,
    WEEK,
    anchor_label,
    date_from_epoch_day,
    slot_at,
)
from hexdemand.plans.bucket_store import BucketStore, read_for_anchors
from hexdemand.plans.forecasting import score_features
from hexdemand.sources.commits import CommitLog
from hexdemand.sources.grid_record import resolve_grid, resolve_and_record_grid
from hexdemand.sources.partitioned import PartitionedTable
from hexdemand.sources.scratch import short_lived_stages
from hexdemand.sources.versioned import LoadId, VersionedTable
from hexdemand.streaming.base import MicroBatchJob
from hexdemand.streaming.retraining import MonthlyRetrainer

_ISSUED_SCHEMA = (
    "id_timestamp string, h3_cell string, id_date date, trip_count_predict_raw double, "
    "trip_count_predict bigint"
)
_RUN_SCHEMA = (
    "id_timestamp string, id_date date, last_received_at timestamp, n_cells bigint, "
    "expected_trips double, rounded_trips bigint"
)


class RollingForecast(MicroBatchJob):
    """Forecast each anchor once, as soon as the feed's `received_at` reaches it.

    Messages must arrive in `received_at` order. The job uses the grid of `history`. Each anchor's
    features come from `history` and the trips received strictly before it, so a backlog produces
    the same forecasts as ten-minute batches. Backlogs are processed `step_slots` anchors at a time.

    Each step is written to ``forecasts/from_anchor=<id>`` as JSON Lines and then committed.
    Retrying an interrupted step overwrites the same partition, so no anchor is duplicated.
    `load_nodes` is called before every step, so a newer model is picked up without a restart.
    """

    step_slots = WEEK

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: BucketStore,
        load_nodes: Callable[[], DataFrame],
        retrainer: MonthlyRetrainer | None = None,
    ):
        super().__init__(spark, folder)
        self._history = history
        self._load_nodes = load_nodes
        self._retrainer = retrainer
        if retrainer is not None:
            resolve_and_record_grid(
                spark, [folder, retrainer.registry.folder], history.grid
            )
        self._trips = self._trip_ledger(history.grid)
        self._live = self._table_by_date(
            "buckets", f"{BUCKET_SCHEMA}, {KNOWN_FROM} int"
        )
        self._issued = self._table_by_step("forecasts", _ISSUED_SCHEMA)
        self._progress = CommitLog(spark, f"{folder}/progress/_commits")
        self._replaying = True

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self._replaying = trigger_interval is None
        return super().start(stream, trigger_interval)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        try:
            return super().catch_up(stream)
        finally:
            self._finish_training()

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        self._count_trips(batch_df, load_id)
        received_slot = clock.timestamp_to_slot("received_at")
        next_anchor = received_slot + (~clock.is_slot_boundary("received_at")).cast(
            "int"
        )
        first_slot, last_slot = batch_df.agg(
            F.min(next_anchor), F.max(received_slot)
        ).first()
        if last_slot is not None:
            self._issue_through(last_slot, first_slot, self._replaying)

    def result(self) -> DataFrame:
        return self._issued.read().drop("from_anchor")

    def _count_trips(self, batch_df: DataFrame, load_id: LoadId) -> None:
        new_trips = self._trips.admit(batch_df, load_id)
        self._live.append(count_buckets_as_received(new_trips), load_id)
        self._live.compact(sum_buckets)

    def _issue_through(
        self, last_slot: int, default_first_slot: int, replaying: bool
    ) -> None:
        issued_through = self._progress.current().get(
            "issued_through", default_first_slot - 1
        )
        first_slot = max(issued_through + 1, MIN_SLOT)
        last_slot = min(last_slot, MAX_SLOT)
        while first_slot <= last_slot:
            step_end = min(last_slot, first_slot + self.step_slots - 1)
            if self._retrainer is not None:
                self._retrainer.start_if_due(first_slot, self._known_buckets)
                if replaying:
                    step_end = min(step_end, self._retrainer.pace_replay(first_slot))
            with short_lived_stages():
                self._issue(
                    Anchors.between(first_slot, step_end),
                    TreeModels(self._load_nodes()),
                )
            self._progress.commit({"issued_through": step_end})
            first_slot = step_end + 1

    def _issue(self, anchors: Anchors, models: TreeModels) -> None:
        resolve_grid(self._history.grid, *models.grids)
        features = build_features(self._known_buckets(anchors), anchors, labelled=False)
        forecasts = score_features(features, models, anchors).filter(
            col("id_date").isNotNull()
        )
        _write_step(self._issued, forecasts, anchors)

    def _known_buckets(self, anchors: Anchors) -> DataFrame:
        historical_buckets = self._history.buckets(anchors).withColumn(
            KNOWN_FROM, lit(ALWAYS_KNOWN)
        )
        return historical_buckets.unionByName(read_for_anchors(self._live, anchors))

    def _finish_training(self) -> None:
        if self._retrainer is not None:
            self._retrainer.wait()

    def _table_by_step(self, name: str, schema: str) -> PartitionedTable:
        folder = f"{self.folder}/{name}"
        schema = f"{schema}, from_anchor string"
        return PartitionedTable(self.spark, folder, schema, ("from_anchor",), "json")


class ClockForecast(RollingForecast):
    """Run a rolling forecast on a wall-clock schedule, even when the feed is idle.

    Each tick is logged under ``runs`` with its totals and the latest preceding `received_at`, which
    indicates data freshness. After a restart, the job resumes from the first unlogged tick.
    """

    def run_live(
        self,
        stream: DataFrame,
        stop_event: threading.Event | None = None,
        now: Callable[[], datetime] = partial(datetime.now, UTC),
    ) -> None:
        """Call `tick` immediately and then at every UTC anchor time, until `stop_event` is set."""
        stop_event = stop_event or threading.Event()
        wait_seconds = 0.0
        while not stop_event.wait(wait_seconds):
            self.tick(stream, tick_time := now())
            wait_seconds = max(
                0.0, (slot_at(tick_time) + 1) * SLOT_SECONDS - now().timestamp()
            )

    def tick(self, stream: DataFrame, tick_time: datetime) -> None:
        """Ingest all available messages and publish forecasts up to `tick_time`."""
        self.start(stream).awaitTermination()
        self._issue_through(slot_at(tick_time), slot_at(tick_time), replaying=False)

    def replay(self, stream: DataFrame, ticks: Anchors) -> DataFrame:
        """Backfill point-in-time forecasts for past ticks and return the run log."""
        self.start(stream).awaitTermination()
        self._issue_through(ticks.last, ticks.first, replaying=True)
        self._finish_training()
        return self.runs()

    def runs(self) -> DataFrame:
        return self._runs.read().drop("from_anchor")

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        self._count_trips(batch_df, load_id)
        self._receipts.append(_latest_receipt_times(batch_df), load_id)
        self._receipts.compact(_latest_receipt_times)

    def _issue(self, anchors: Anchors, models: TreeModels) -> None:
        super()._issue(anchors, models)
        forecasts = self._issued.read([(anchor_label(anchors.first),)])
        totals = forecasts.groupBy("id_timestamp").agg(
            count("*").alias("n_cells"),
            F.sum(RAW_PREDICTION_COLUMN).alias("expected_trips"),
            F.sum("trip_count_predict").alias("rounded_trips"),
        )
        slot = col("slot")
        runs = (
            anchors.to_frame(self.spark)
            .select(slot, clock.anchor_id(slot))
            .withColumn("id_date", latest_date_as_of(models.dates, slot))
            .join(self._freshness(anchors), "slot", "left")
            .join(totals, "id_timestamp", "left")
        )
        _write_step(self._runs, runs.fillna(0), anchors)

    def _freshness(self, anchors: Anchors) -> DataFrame:
        """Return the latest arrival time before each ``slot`` as ``last_received_at``.

        Of the date partitions before the anchor range, only the most recent needs to be read.
        """
        first_date, last_date = (
            str(date_from_epoch_day(slot // DAY))
            for slot in (anchors.first, anchors.last)
        )
        partition_dates = self._receipts.partitions()
        dates_to_read = [day for day in partition_dates if day < first_date][-1:]
        dates_to_read += [
            day for day in partition_dates if first_date <= day <= last_date
        ]
        later_slots_expr = (
            f"explode(sequence(greatest(slot + 1, {anchors.first}), {anchors.last}))"
        )
        return (
            self._receipts.read(dates_to_read)
            .filter(col("slot") < anchors.last)
            .selectExpr(f"{later_slots_expr} AS slot", "received_at")
            .groupBy("slot")
            .agg(F.max("received_at").alias("last_received_at"))
        )

    @cached_property
    def _receipts(self) -> VersionedTable:
        return self._table_by_date("receipts", "slot int, received_at timestamp")

    @cached_property
    def _runs(self) -> PartitionedTable:
        return self._table_by_step("runs", _RUN_SCHEMA)


def _latest_receipt_times(messages: DataFrame) -> DataFrame:
    by_slot = messages.groupBy(clock.timestamp_to_slot("received_at").alias("slot"))
    return by_slot.agg(F.max("received_at").alias("received_at"))


def _write_step(table: PartitionedTable, df: DataFrame, anchors: Anchors) -> None:
    partition_value = anchor_label(anchors.first)
    table.replace(
        df.withColumn("from_anchor", lit(partition_value)), [(partition_value,)]
    )
