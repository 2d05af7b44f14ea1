"""Operations on a log of published forecasts.

Each row has ``id_timestamp``, ``h3_cell``, ``trip_count_predict_raw`` and ``written_at``. A *run*
is identified by its anchor and write time. Anchors may be rerun, and rows may be duplicated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from hexdemand.columns import KEY_COLUMNS, RAW_PREDICTION_COLUMN
from hexdemand.functions import clock
from hexdemand.functions.scores import accuracy, rounded
from hexdemand.operators.anchors import Anchors
from hexdemand.operators.signals import hourly_demand
from hexdemand.periods import HOUR
from hexdemand.sources.scratch import stage


def with_rounded_prediction(forecasts: DataFrame) -> DataFrame:
    """Add ``trip_count_predict``, the whole number of trips that consumers are given."""
    return forecasts.withColumn("trip_count_predict", rounded(RAW_PREDICTION_COLUMN))


def latest_runs(log: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each anchor's latest run.

    The latest write times are staged so Spark knows their size. It broadcasts them if they are
    small enough, and otherwise shuffles and splits any skewed run.
    """
    latest_writes_df = stage(
        log.groupBy("id_timestamp").agg(F.max("written_at").alias("written_at")), "runs"
    )
    latest_df = log.join(latest_writes_df, ["id_timestamp", "written_at"], "left_semi")
    return latest_df.dropDuplicates(list(KEY_COLUMNS)).select(log.columns)


def newest_per_cell(log: DataFrame) -> DataFrame:
    """Return each cell's latest non-null forecast, by anchor and then by write time."""
    latest = F.max(struct("id_timestamp", "written_at", RAW_PREDICTION_COLUMN)).alias(
        "newest"
    )
    latest_df = (
        log.filter(col(RAW_PREDICTION_COLUMN).isNotNull())
        .groupBy("h3_cell")
        .agg(latest)
    )
    return latest_df.select("h3_cell", "newest.*")


def with_valid_until(forecasts: DataFrame) -> DataFrame:
    """Add ``valid_until``, the end of the one-hour forecast window."""
    return forecasts.withColumn(
        "valid_until", clock.slot_to_timestamp(clock.anchor_id_to_slot() + HOUR)
    )


def find_gaps(log: DataFrame) -> DataFrame:
    """Return the ranges of missing anchors between the first and last published anchors."""
    published_df = log.groupBy("id_timestamp").agg(
        count_distinct("h3_cell").alias("n_cells")
    )
    slot = col("slot")
    next_slot = col("next_slot")
    return _find_anchors_before_gaps(published_df).select(
        clock.slot_to_timestamp(slot + 1).alias("first_missing"),
        clock.slot_to_timestamp(next_slot - 1).alias("last_missing"),
        (next_slot - slot - 1).cast("long").alias("n_anchors"),
        col("n_cells").alias("n_cells_before"),
    )


def compute_revisions(log: DataFrame) -> DataFrame:
    """Summarize the differences between the first and last runs of each rerun anchor."""
    first_last_runs_df = (
        log.groupBy("id_timestamp")
        .agg(
            count_distinct("written_at").alias("n_runs"),
            array(F.min("written_at"), F.max("written_at")).alias("ends"),
        )
        .filter("n_runs > 1")
        .select("id_timestamp", "n_runs", posexplode("ends").alias("end", "written_at"))
    )
    is_last = col("end") == 1
    per_cell_df = (
        log.join(stage(first_last_runs_df, "runs"), ["id_timestamp", "written_at"])
        .groupBy("id_timestamp", "n_runs", "h3_cell")
        .agg(
            bool_or(~is_last).alias("in_first"),
            bool_or(is_last).alias("in_last"),
            F.max(when(~is_last, col(RAW_PREDICTION_COLUMN))).alias("before"),
            F.max(when(is_last, col(RAW_PREDICTION_COLUMN))).alias("after"),
        )
    )
    in_first = col("in_first")
    in_last = col("in_last")
    is_changed = ~rounded("before").eqNullSafe(rounded("after"))
    return per_cell_df.groupBy("id_timestamp", "n_runs").agg(
        count_if(~in_first).alias("n_added"),
        count_if(~in_last).alias("n_dropped"),
        count_if(in_first & in_last & is_changed).alias("n_changed"),
        F.max(F.abs(col("after") - col("before"))).alias("max_shift"),
    )


def get_logged_anchors(log: DataFrame) -> Anchors:
    return Anchors.from_rows(
        log.select("id_timestamp").distinct(), clock.anchor_id_to_slot()
    )


def reconcile_forecasts(
    log: DataFrame, buckets: DataFrame, anchors: Anchors
) -> DataFrame:
    """Join the latest forecasts to actual hourly demand for the anchors from `get_logged_anchors`.

    Cells with trips but no forecast are included, with a null forecast and accuracy.
    """
    actuals_df = hourly_demand(buckets, anchors).select(
        clock.anchor_id(col("slot")), "h3_cell", "trip_count"
    )
    forecasts_df = latest_runs(log).filter(col(RAW_PREDICTION_COLUMN).isNotNull())
    trip_count = coalesce("trip_count", lit(0))
    return forecasts_df.join(actuals_df, list(KEY_COLUMNS), "full").select(
        *KEY_COLUMNS,
        trip_count.alias("trip_count"),
        RAW_PREDICTION_COLUMN,
        accuracy(trip_count, col(RAW_PREDICTION_COLUMN)).alias("accuracy")
    )


def accuracy_by_anchor(reconciled_df: DataFrame) -> DataFrame:
    """Aggregate the output of `reconcile_forecasts` into metrics per anchor."""
    trip_count = col("trip_count")
    has_forecast = col(RAW_PREDICTION_COLUMN).isNotNull()

    def sum_trips_if(condition: Column) -> Column:
        return F.sum(when(condition, trip_count).otherwise(0))

    return reconciled_df.groupBy("id_timestamp").agg(
        count(RAW_PREDICTION_COLUMN).alias("n_forecasts"),
        sum_trips_if(has_forecast).alias("forecast_trips"),
        sum_trips_if(~has_forecast).alias("unforecast_trips"),
        avg(F.abs(trip_count - col(RAW_PREDICTION_COLUMN))).alias("mae"),
        avg("accuracy").alias("accuracy"),
    )


def _find_anchors_before_gaps(published_df: DataFrame) -> DataFrame:
    """Given one row per anchor, return those with a gap between ``slot`` and ``next_slot``.

    The window is partitioned by month. Only each month's first anchor is sorted globally, to
    find the next anchor across month boundaries.
    """
    slot = col("slot")
    month = clock.month_of(col("slot")).alias("month")
    anchors_df = stage(
        published_df.withColumn("slot", clock.anchor_id_to_slot()).select("*", month),
        "anchors",
    )
    next_month_starts_df = (
        anchors_df.groupBy("month")
        .agg(F.min(slot).alias("slot"))
        .agg(sort_array(collect_list(slot)).alias("openings"))
        .select("openings", posexplode("openings").alias("position", "slot"))
        .select(month, get("openings", col("position") + 1).alias("next_opening"))
    )
    next_slot_in_month = lead(slot).over(Window.partitionBy("month").orderBy(slot))
    return (
        anchors_df.join(next_month_starts_df, "month")
        .withColumn("next_slot", coalesce(next_slot_in_month, "next_opening"))
        .filter(col("next_slot") > slot + 1)
    )
