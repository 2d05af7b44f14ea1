"""Backfill and monthly roll-forward of the labelled training feature store."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import batched
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from hexdemand.columns import FEATURE_SCHEMA, KEY_COLUMNS
from hexdemand.functions import clock
from hexdemand.grids import Grid
from hexdemand.operators.examples import anchor_slot
from hexdemand.operators.features import build_features
from hexdemand.periods import TrainingPeriod
from hexdemand.plans.history import TripHistory, load_training_history, training_anchors
from hexdemand.session import create_local_dataframe, parallelism
from hexdemand.sources.grid_record import resolve_and_record_grid
from hexdemand.sources.scratch import stage
from hexdemand.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_CHANGE_TYPES = ("inserted", "updated", "deleted", "unchanged")
_CHANGE_SCHEMA = ", ".join(
    ["anchor_date date", *(f"n_{name} bigint" for name in _CHANGE_TYPES)]
)
_DOUBLE_TOLERANCE = 1e-12
_COMPARED_ROWS_PER_TASK = 1_000_000
_DATES_PER_SCAN = 14


@dataclass(frozen=True)
class Backfill:
    features: DataFrame
    n_rows: int
    history: TripHistory


def feature_store(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the feature table, stored as Parquet and partitioned by ``anchor_date``."""
    anchor_date = clock.slot_to_date(anchor_slot())
    return VersionedTable(spark, folder, FEATURE_SCHEMA, "anchor_date", anchor_date)


def backfill(
    exports: DataFrame,
    period: TrainingPeriod,
    store: VersionedTable,
    grid: Grid | None = None,
) -> Backfill:
    """Build and store labelled features for every anchor in a training period.

    The period's date partitions are overwritten atomically and other partitions are untouched. A
    run that fails before the commit changes nothing and is safe to retry.
    """
    grid = resolve_and_record_grid(store.spark, [store.folder], grid)
    history = load_training_history(exports, period, grid)
    store.replace(
        period.dates, build_features(history.buckets, training_anchors(period))
    )
    features = store.read(period.dates)
    n_rows = features.count()
    log.info(
        "Stored %d feature rows from %s to %s", n_rows, period.first_date, period.cutoff
    )
    return Backfill(features, n_rows, history)


def roll_forward(
    exports: DataFrame,
    period: TrainingPeriod,
    store: VersionedTable,
    grid: Grid | None = None,
) -> DataFrame:
    """Sync the store with a fresh backfill of `period`, rewriting only changed date partitions.

    Dates outside the period are dropped. Returns change counts per date (see `compare_features`).
    """
    grid = resolve_and_record_grid(store.spark, [store.folder], grid)
    history = load_training_history(exports, period, grid)
    new_features = stage(
        build_features(history.buckets, training_anchors(period)), "features"
    )
    changes = stage(compare_features(store.read(), new_features), "changes")
    changed_dates = changes.filter("n_inserted + n_updated + n_deleted > 0").select(
        "anchor_date"
    )
    dates = [day for (day,) in changed_dates.collect()]
    if dates:
        # Scan dates in batches to keep each task's sort small without a shuffle.
        day = clock.slot_to_date(anchor_slot())
        scans = [
            new_features.filter(day.isin(*batch))
            for batch in batched(sorted(dates), _DATES_PER_SCAN)
        ]
        store.replace(map(str, dates), reduce(DataFrame.union, scans), rebalance=False)
    log.info("Rolling forward changed %d dates", len(dates))
    return changes


def compare_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count inserted, updated, deleted and unchanged rows from `old` to `new` per ``anchor_date``.

    Rows are joined only for dates present on both sides with different checksums. Both inputs are
    read twice, so they should be materialized tables.
    """
    old_checksums = _checksums(old.select(new.columns))
    new_checksums = _checksums(new)
    change_rows, mismatched_dates = [], []
    for day in sorted(old_checksums.keys() | new_checksums.keys()):
        old_stats, new_stats = old_checksums.get(day), new_checksums.get(day)
        if old_stats and new_stats and old_stats != new_stats:
            mismatched_dates.append(day)
            continue
        change_type = (
            "unchanged"
            if old_stats == new_stats
            else "inserted" if new_stats else "deleted"
        )
        counts = {
            f"n_{name}": (old_stats or new_stats).n_rows if name == change_type else 0
            for name in _CHANGE_TYPES
        }
        change_rows.append(counts | {"anchor_date": day})
    changes = create_local_dataframe(new.sparkSession, change_rows, _CHANGE_SCHEMA)
    if not mismatched_dates:
        return changes
    n_rows = sum(
        old_checksums[day].n_rows + new_checksums[day].n_rows
        for day in mismatched_dates
    )
    date_filter = clock.slot_to_date(anchor_slot()).isin(mismatched_dates)
    return changes.union(
        _compare_rows(old.filter(date_filter), new.filter(date_filter), n_rows)
    )


def _checksums(features: DataFrame) -> dict[date, Row]:
    """Return ``n_rows`` and the sums of the row hashes' high and low 32 bits for each date."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    digest = xxhash64(*features.columns, *map(isnull, features.columns)).alias("digest")
    checksums = (
        features.select(clock.slot_to_date(anchor_slot()).alias("anchor_date"), digest)
        .groupBy("anchor_date")
        .agg(
            count("*").alias("n_rows"),
            F.sum(shiftright("digest", 32)),
            F.sum(col("digest").bitwiseAND(0xFFFFFFFF)),
        )
    )
    return {row.anchor_date: row for row in checksums.collect()}


def _compare_rows(old: DataFrame, new: DataFrame, n_rows: int) -> DataFrame:
    value_dtypes = [
        (name, dtype) for name, dtype in new.dtypes if name not in KEY_COLUMNS
    ]
    n_partitions = max(
        parallelism(new.sparkSession), math.ceil(n_rows / _COMPARED_ROWS_PER_TASK)
    )
    # Slots sort much faster than anchor ids, which mostly share a common prefix.
    join_keys = [anchor_slot().alias("slot"), "h3_cell"]
    value_struct = struct(
        *[_delta_encode(name, dtype).alias(name) for name, dtype in value_dtypes]
    )
    old, new = (
        df.select(*join_keys, value_struct.alias(side)).repartition(
            n_partitions, "slot", "h3_cell"
        )
        for side, df in (("old", old), ("new", new))
    )
    joined = old.join(new, ["slot", "h3_cell"], "full")
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(
            reduce(and_, [_is_same(name, dtype) for name, dtype in value_dtypes]),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        joined.select(
            clock.slot_to_date(col("slot")).alias("anchor_date"),
            change_type.alias("change"),
        )
        .groupBy("anchor_date")
        .agg(
            *[
                count_if(col("change") == name).alias(f"n_{name}")
                for name in _CHANGE_TYPES
            ]
        )
    )


def _delta_encode(name: str, dtype: str) -> Column:
    """Encode a timestamp as its offset from the slot, which repeats and so compresses well."""
    if dtype != "timestamp":
        return col(name)
    return unix_micros(name) - unix_micros(clock.slot_to_timestamp(anchor_slot()))


def _is_same(name: str, dtype: str) -> Column:
    old, new = col("old")[name], col("new")[name]
    if dtype == "double":
        return old.eqNullSafe(new) | (F.abs(old - new) <= _DOUBLE_TOLERANCE)
    return old.eqNullSafe(new)
