"""Base classes and message deduplication shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hexdemand.functions import clock
from hexdemand.grids import Grid
from hexdemand.operators.messages import FEED_TRIP_SCHEMA, extract_feed_trips
from hexdemand.sources.grid_record import resolve_and_record_grid
from hexdemand.sources.scratch import short_lived_stages
from hexdemand.sources.versioned import LoadId, VersionedTable

Extract = Callable[[DataFrame], DataFrame]


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory.

    Restarting it with the same directory resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger every `interval` (e.g. ``"10 minutes"``), or process available input and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the `result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch. Safe to read while the job runs."""

    def _settle_grid(self, grid: Grid | None) -> Grid:
        """Resolve the job's grid, defaulting to the one recorded by earlier runs."""
        return resolve_and_record_grid(self.spark, [self.folder], grid)

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...


class MicroBatchJob(StreamJob):
    """A job that stores its state in tables, because input may arrive arbitrarily late.

    Spark's state store could never evict such state, whereas a table is read only in the partitions
    that a batch affects. On restart, Spark replays the unfinished batch. Every table commits the
    batch's `LoadId` with its rows, so the replay skips writes that already succeeded.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Apply one micro-batch to the job's tables."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_stages():
                self.process(batch_df, LoadId("batch", batch_id))

        return stream_df.writeStream.foreachBatch(process_batch)

    def _table_by_date(
        self, name: str, schema: str, date: Column | None = None
    ) -> VersionedTable:
        """Return a table partitioned by `date`, which defaults to the ``slot`` column's date."""
        date = clock.slot_to_date(col("slot")) if date is None else date
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, "date", date)

    def _table_by_shard(self, name: str, schema: str, shard: Column) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, "shard", shard
        )

    def _ledger(self, name: str, schema: str, extract: Extract) -> MessageLedger:
        table = self._table_by_date(
            name, schema, clock.slot_to_date(clock.timestamp_to_slot("received_at"))
        )
        return MessageLedger(table, extract)

    def _trip_ledger(self, grid: Grid | None) -> MessageLedger:
        grid = self._settle_grid(grid)
        return self._ledger(
            "trips",
            FEED_TRIP_SCHEMA,
            lambda batch_df: extract_feed_trips(batch_df, grid),
        )


class MessageLedger:
    """A table deduplicated by ``message_id`` and partitioned by the date of ``received_at``.

    A replayed message keeps its original ``received_at``, so only that date is checked for
    duplicates, however late the replay arrives. `extract` must return at most one row per message.
    """

    def __init__(self, table: VersionedTable, extract: Extract):
        self.table = table
        self._extract = extract

    def admit(self, batch_df: DataFrame, load_id: LoadId) -> DataFrame:
        """Deduplicate messages against earlier batches, then store and return the new rows."""
        if not self.table.has(load_id):
            # A date partition is much larger than a batch, so filter it to the batch's IDs first.
            ids_df = batch_df.select("message_id").distinct()
            duplicates_df = self.table.read_near(batch_df).join(
                ids_df, "message_id", "left_semi"
            )
            self.table.append(
                self._extract(batch_df).join(duplicates_df, "message_id", "left_anti"),
                load_id,
            )
        self.table.compact()
        return self.table.read_last_load(load_id.source)
