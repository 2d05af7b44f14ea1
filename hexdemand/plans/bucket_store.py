"""Trip history stored as ten-minute counts, so jobs do not have to reread every export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from hexdemand.functions import clock
from hexdemand.grids import Grid
from hexdemand.operators.anchors import ALL_ANCHORS, Anchors
from hexdemand.operators.buckets import BUCKET_SCHEMA, count_buckets
from hexdemand.operators.features import get_required_days
from hexdemand.operators.trips import valid_trips
from hexdemand.periods import date_from_epoch_day
from hexdemand.session import create_local_dataframe
from hexdemand.sources.exports import export_name
from hexdemand.sources.grid_record import (
    resolve_grid,
    read_recorded_grid,
    resolve_and_record_grid,
)
from hexdemand.sources.scratch import stage
from hexdemand.sources.versioned import LoadId, VersionedTable

# Metadata partition listing each file's version and months. It is committed with the counts.
_CATALOGUE = "catalogue"
_FILE_COUNTS_SCHEMA = (
    f"source_file string, {BUCKET_SCHEMA}, "
    "delivered_at timestamp, delivery_id bigint, has_month string"
)


def read_for_anchors(table: VersionedTable, anchors: Anchors) -> DataFrame:
    """Read only the date or month partitions needed to compute the anchors' features."""
    date_ranges = [
        (str(date_from_epoch_day(start)), str(date_from_epoch_day(end)))
        for start, end in get_required_days(anchors)
    ]
    return table.read(
        partition
        for partition in table.partitions()
        if any(
            start[: len(partition)] <= partition <= end for start, end in date_ranges
        )
    )


class BucketStore:
    """Trip counts per cell and slot on a single `grid`, partitioned by trip start month.

    Trips are ingested as append-only *loads* or from *files*. Counts are stored separately for each
    file, so they can be replaced when the file changes or is redelivered.
    """

    def __init__(self, spark: SparkSession, folder: str, grid: Grid | None = None):
        self.spark, self.folder = spark, folder
        self.grid = resolve_grid(grid, read_recorded_grid(spark, folder))
        month = clock.month_of(col("slot"))
        schema = f"{BUCKET_SCHEMA}, first_load int, last_load int"
        self._loads = VersionedTable(spark, folder, schema, "month", month)
        month = coalesce(month, lit(_CATALOGUE))
        self._shares = VersionedTable(
            spark, f"{folder}/shares", _FILE_COUNTS_SCHEMA, "month", month
        )

    def merge(self, trips: DataFrame, load_name: str) -> None:
        """Merge valid trips on the store's grid, rewriting only the affected month partitions.

        Loads are atomic and idempotent: a `load_name` that was already merged is skipped.
        """
        loads = self._loads.load_sources()
        if load_name in loads:
            return
        resolve_and_record_grid(self.spark, [self.folder], self.grid)
        load_number = lit(len(loads))
        new_counts = count_buckets(trips).withColumns(
            {"first_load": load_number, "last_load": load_number}
        )
        self._loads.merge(
            new_counts, _merge_bucket_counts, LoadId(load_name, len(loads))
        )

    def replace_exports(self, exports: DataFrame, months: Iterable[str]) -> None:
        """Recompute and overwrite the counts for the export files of `months`."""
        file_names = [export_name(month) for month in months]
        trips = valid_trips(
            exports.filter(col("source_file").isin(file_names)), self.grid
        )
        file_rows = [{"source_file": name} for name in file_names]
        self.replace_files(
            create_local_dataframe(self.spark, file_rows, "source_file string"), trips
        )

    def replace_files(self, versions: DataFrame, trips: DataFrame) -> None:
        """Atomically replace the counts of each ``source_file`` in `versions` using `trips`.

        `versions` is a staged table with one row per file and optional delivery metadata. Only the
        month partitions that previously held trips from these files are rewritten.
        """
        resolve_and_record_grid(self.spark, [self.folder], self.grid)
        new_counts = stage(count_buckets(trips, "source_file"), "file-buckets")
        months = new_counts.select(
            "source_file", clock.month_of(col("slot")).alias("has_month")
        )
        new_entries = versions.join(months.distinct(), "source_file", "left")

        old_entries = self._shares.read([_CATALOGUE]).join(
            versions, "source_file", "left_semi"
        )
        old_months = old_entries.select("has_month").dropna().distinct().collect()
        affected_partitions = [_CATALOGUE, *(month for (month,) in old_months)]
        rows = self._shares.read(affected_partitions).join(
            versions, "source_file", "left_anti"
        )
        for new_rows in (new_counts, new_entries):
            rows = rows.unionByName(new_rows, allowMissingColumns=True)
        self._shares.replace(affected_partitions, rows)
        self._shares.compact()

    def file_versions(self) -> DataFrame:
        """Return ``delivered_at`` and ``delivery_id`` for each ingested ``source_file``."""
        entries = self._shares.read([_CATALOGUE])
        return entries.select("source_file", "delivered_at", "delivery_id").distinct()

    def buckets(self, anchors: Anchors = ALL_ANCHORS) -> DataFrame:
        """Read buckets for the months the anchors need. Rows sharing a cell and slot are additive."""
        load_counts = read_for_anchors(self._loads, anchors).drop(
            "first_load", "last_load"
        )
        return load_counts.union(
            read_for_anchors(self._shares, anchors).select(load_counts.columns)
        )

    def effect_of(self, load_name: str) -> DataFrame:
        """Return the counts from all loads, with the latest load's merge action for each bucket."""
        load_number = self._loads.last_load_number(load_name)
        if load_number != len(self._loads.load_sources()) - 1:
            raise ValueError(f"{load_name!r} is not the latest load")
        action = (
            when(col("last_load") < load_number, "kept")
            .when(col("first_load") == load_number, "inserted")
            .otherwise("updated")
        )
        return self._loads.read().select(
            "h3_cell",
            clock.slot_to_timestamp(col("slot")).alias("bucket_start"),
            "n_trips",
            "n_on_edge",
            action.alias("merge_action"),
        )


def _merge_bucket_counts(buckets: DataFrame) -> DataFrame:
    return buckets.groupBy("h3_cell", "slot").agg(
        F.sum("n_trips").alias("n_trips"),
        F.sum("n_on_edge").alias("n_on_edge"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
