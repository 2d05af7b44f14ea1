"""Daily demand per depot, updated incrementally as monthly files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from hexdemand.functions import clock
from hexdemand.functions.evaluation import hash_shard
from hexdemand.grids import Grid
from hexdemand.operators.deliveries import (
    DELIVERY_COLUMNS,
    UNREADABLE_FILE,
    delivered_records,
    keep_latest_delivery,
)
from hexdemand.operators.trips import is_valid, start_slot
from hexdemand.session import run_concurrently
from hexdemand.sources.scratch import stage
from hexdemand.sources.versioned import LoadId
from hexdemand.streaming.base import MicroBatchJob

_DELIVERY_FIELDS = (
    "folder string, file_month string, delivered_at timestamp, delivery_id bigint"
)
_CONTENT_SCHEMA = f"{_DELIVERY_FIELDS}, start_date date, h3_cell string, n_trips bigint"
_DAILY_SCHEMA = "folder string, start_date date, n_trips bigint, n_cells bigint"
_QUARANTINE_SCHEMA = f"{_DELIVERY_FIELDS}, file_text string, reason string"


class FileDeliveries(MicroBatchJob):
    """Count trips and cells per depot and date. A redelivered file supersedes earlier versions.

    Each readable delivery is stored as counts per date and cell. A batch recomputes the affected
    depots from their latest deliveries. Tables are hash-partitioned by depot into `n_shards`
    shards; this number must not change for an existing job directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid | None = None,
        n_shards: int = 16,
    ):
        super().__init__(spark, folder)
        self._grid = self._settle_grid(grid)
        shard = hash_shard("folder", n_shards)
        self._contents = self._table_by_shard("contents", _CONTENT_SCHEMA, shard)
        self._daily = self._table_by_shard("daily", _DAILY_SCHEMA, shard)
        self._quarantine = self._table_by_shard("quarantine", _QUARANTINE_SCHEMA, shard)

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        # Rows that aren't valid trips get a null date, so an empty file still supersedes old data.
        contents = stage(
            self._grid.with_cell(delivered_records(batch_df))
            .groupBy(
                *DELIVERY_COLUMNS,
                "file_text",
                (col("verdict") != UNREADABLE_FILE).alias("readable"),
                when(is_valid(), clock.slot_to_date(start_slot())).alias("start_date"),
                when(is_valid(), col("h3_cell")).alias("h3_cell"),
            )
            .agg(count("*").alias("n_trips")),
            "contents",
        )
        unreadable_df = contents.filter("NOT readable").withColumn(
            "reason", lit(UNREADABLE_FILE)
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._quarantine.append(unreadable_df, load_id),
                lambda: self._update_depots(contents.filter("readable"), load_id),
            ],
        )
        self._contents.compact(_latest_delivery_counts)
        self._quarantine.compact()

    def result(self) -> DataFrame:
        return self._daily.read()

    def quarantine(self) -> DataFrame:
        return self._quarantine.read().dropDuplicates(["delivery_id"])

    def _update_depots(self, readable_df: DataFrame, load_id: LoadId) -> None:
        self._contents.append(readable_df, load_id)
        depots_df = stage(readable_df.select("folder").distinct(), "depots")
        daily_df = (
            _latest_delivery_counts(
                self._contents.read_near(depots_df).join(
                    depots_df, "folder", "left_semi"
                )
            )
            .filter(col("start_date").isNotNull())
            .groupBy("folder", "start_date")
            .agg(
                F.sum("n_trips").alias("n_trips"),
                count_distinct("h3_cell").alias("n_cells"),
            )
        )
        self._daily.upsert(depots_df, daily_df, load_id)


def _latest_delivery_counts(contents: DataFrame) -> DataFrame:
    """Return the counts from each file's latest delivery, deduplicated across batches."""
    return keep_latest_delivery(contents).distinct()
