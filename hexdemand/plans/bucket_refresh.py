"""Incrementally refresh the bucket store as monthly depot files are updated or redelivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, format_string, lit, struct

from hexdemand.functions import clock
from hexdemand.functions.parsing import parse_export_month
from hexdemand.operators import deliveries
from hexdemand.operators.trips import is_valid
from hexdemand.plans.bucket_store import BucketStore
from hexdemand.sources.exports import read_deliveries
from hexdemand.sources.scratch import stage
from hexdemand.sources.versioned import VersionedTable

_VERSION_COLUMNS = ("delivered_at", "delivery_id")
_QUARANTINE_SCHEMA = (
    "folder string, file_month string, delivered_at timestamp, delivery_id bigint, "
    "file_text string, reason string"
)


def refresh_from_folders(store: BucketStore, root: str) -> None:
    """Run `refresh_buckets` on the depot folders under `root` without reading unchanged files."""
    listing = read_deliveries(store.spark, [root]).drop("file_text")
    if changed_paths := [
        path
        for (path,) in _filter_new_deliveries(store, listing).select("path").collect()
    ]:
        refresh_buckets(store, read_deliveries(store.spark, changed_paths))


def refresh_buckets(store: BucketStore, delivered_files: DataFrame) -> None:
    """Overwrite each source file's counts with those from its latest readable delivery.

    Unreadable deliveries go to the `quarantine` table and leave the file's existing counts intact.
    Already processed or superseded deliveries are not parsed, so an interrupted refresh is safe to
    rerun.
    """
    records = stage(
        deliveries.delivered_records(_filter_new_deliveries(store, delivered_files)),
        "records",
    )
    is_unreadable = col("verdict") == deliveries.UNREADABLE_FILE
    unreadable_flags = {
        flag for (flag,) in records.select(is_unreadable).distinct().collect()
    }
    if True in unreadable_flags:
        unreadable = records.filter(is_unreadable).withColumnRenamed(
            "verdict", "reason"
        )
        quarantine(store).append(unreadable)
    if False in unreadable_flags:
        latest_records = deliveries.keep_latest_delivery(records.filter(~is_unreadable))
        latest_records = latest_records.withColumn(
            "source_file", _source_file(col("file_month"))
        )
        versions = stage(
            latest_records.select("source_file", *_VERSION_COLUMNS).distinct(),
            "versions",
        )
        store.replace_files(
            versions, store.grid.with_cell(latest_records.filter(is_valid()))
        )


def quarantine(store: BucketStore) -> VersionedTable:
    folder = f"{store.folder}/quarantine"
    return VersionedTable(
        store.spark, folder, _QUARANTINE_SCHEMA, "month", col("file_month")
    )


def compare_buckets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare trips per cell and ``bucket_start`` in two store versions; missing counts are 0."""
    previous_counts = before.select(
        "h3_cell", "slot", col("n_trips").alias("n_trips_before")
    )
    count_cols = ("n_trips_before", "n_trips", "n_on_edge")
    return (
        previous_counts.unionByName(after, allowMissingColumns=True)
        .groupBy("h3_cell", clock.slot_to_timestamp(col("slot")).alias("bucket_start"))
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols])
    )


def _filter_new_deliveries(store: BucketStore, delivered_files: DataFrame) -> DataFrame:
    """Keep validly named deliveries that are newer than any stored version and not quarantined."""
    month = parse_export_month("file_name")
    version = struct(*_VERSION_COLUMNS)
    stored_versions = store.file_versions().select(
        "source_file", version.alias("counted")
    )
    return (
        delivered_files.filter(month.isNotNull())
        .withColumn("source_file", _source_file(month))
        .join(stored_versions, "source_file", "left")
        .filter(col("counted").isNull() | (version > col("counted")))
        .join(quarantine(store).read(), "delivery_id", "left_anti")
        .select(delivered_files.columns)
    )


def _source_file(month: Column) -> Column:
    return concat_ws("/", "folder", format_string("data-%s-01.json", month))
