"""Streaming jobs that consume published forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from hexdemand.columns import RAW_PREDICTION_COLUMN
from hexdemand.functions import clock
from hexdemand.functions.evaluation import hash_shard
from hexdemand.operators import forecast_log
from hexdemand.operators.buckets import BUCKET_SCHEMA, count_buckets, sum_buckets
from hexdemand.operators.trips import start_slot
from hexdemand.periods import HOUR
from hexdemand.plans.bucket_store import BucketStore, read_for_anchors
from hexdemand.session import run_concurrently
from hexdemand.sources.scratch import stage
from hexdemand.sources.tables import SCHEMAS
from hexdemand.sources.versioned import LoadId
from hexdemand.streaming.base import MicroBatchJob

_ACCURACY_SCHEMA = (
    "id_timestamp string, n_forecasts bigint, forecast_trips bigint, unforecast_trips bigint, "
    "mae double, accuracy double"
)
_SERVING_SHARDS = 8


class LatestForecast(MicroBatchJob):
    """Maintain a serving table with one row per cell, holding its latest anchor's forecast."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        shard = hash_shard("h3_cell", _SERVING_SHARDS)
        self._cells = self._table_by_shard("cells", SCHEMAS["forecast_log"], shard)

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        self._cells.merge(
            forecast_log.newest_per_cell(batch_df),
            forecast_log.newest_per_cell,
            load_id,
        )

    def result(self) -> DataFrame:
        forecasts = forecast_log.with_rounded_prediction(
            forecast_log.with_valid_until(self._cells.read())
        )
        return forecasts.select(
            "h3_cell",
            "id_timestamp",
            "written_at",
            "valid_until",
            RAW_PREDICTION_COLUMN,
            "trip_count_predict",
        )


class ForecastAccuracy(MicroBatchJob):
    """Track forecast error per anchor, updating it when a rerun or a trip in its hour arrives.

    The forecast and trip streams are unioned by `interleave` so that they share a checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, history: BucketStore):
        super().__init__(spark, folder)
        self._history = history
        self._trips = self._trip_ledger(history.grid)
        self._buckets = self._table_by_date("buckets", BUCKET_SCHEMA)
        self._runs = self._table_by_date(
            "runs", SCHEMAS["forecast_log"], clock.anchor_id_to_date()
        )
        self._figures = self._table_by_date(
            "figures", _ACCURACY_SCHEMA, clock.anchor_id_to_date()
        )

    @staticmethod
    def interleave(forecasts: DataFrame, messages: DataFrame) -> DataFrame:
        return forecasts.unionByName(messages, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        forecasts = batch_df.filter(col("id_timestamp").isNotNull())
        messages = batch_df.filter(col("message_id").isNotNull())
        _, trip_anchors = run_concurrently(
            self.spark,
            [
                lambda: self._runs.append(forecasts, load_id),
                lambda: self._count_trips(messages, load_id),
            ],
        )
        if not self._figures.has(load_id):
            run_anchors = self._runs.read_last_load(load_id.source).select(
                "id_timestamp"
            )
            affected_anchors = stage(
                run_anchors.union(trip_anchors).distinct(), "anchors"
            )
            self._figures.upsert(
                affected_anchors, self._figures_of(affected_anchors), load_id
            )
        self._runs.compact(forecast_log.latest_runs)
        self._buckets.compact(sum_buckets)

    def result(self) -> DataFrame:
        return self._figures.read()

    def _count_trips(self, messages: DataFrame, load_id: LoadId) -> DataFrame:
        """Append bucket counts for new trips and return the anchors whose windows contain them."""
        new_trips = self._trips.admit(messages, load_id)
        self._buckets.append(count_buckets(new_trips), load_id)
        slot = col("slot")
        return (
            new_trips.select(start_slot().alias("slot"))
            .distinct()
            .select(explode(sequence(slot - (HOUR - 1), slot)).alias("slot"))
            .select(clock.anchor_id(slot))
        )

    def _figures_of(self, affected_anchors: DataFrame) -> DataFrame:
        runs = self._runs.read_near(affected_anchors).join(
            affected_anchors, "id_timestamp", "left_semi"
        )
        anchors = forecast_log.get_logged_anchors(runs)
        live_buckets = read_for_anchors(self._buckets, anchors)
        buckets = self._history.buckets(anchors).unionByName(live_buckets)
        return forecast_log.accuracy_by_anchor(
            forecast_log.reconcile_forecasts(runs, buckets, anchors)
        )
