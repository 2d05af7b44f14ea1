"""Queries for labels, features and training examples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hexdemand import columns
from hexdemand.functions import clock
from hexdemand.grids import CITY_GRID
from hexdemand.operators import candidates, examples, quality, signals
from hexdemand.operators.buckets import count_buckets
from hexdemand.operators.popularity import daily_popularity
from hexdemand.operators.trips import start_slot
from hexdemand.plans.feature_store import backfill, feature_store, roll_forward
from hexdemand.plans.history import training_anchors
from hexdemand.plans.snapshots import SnapshotStore, collect_snapshots
from hexdemand.queries.inputs import (
    PREVIOUS_TRAINING,
    TRAINING,
    exported_trips,
    read_past_examples,
    training_buckets,
)
from hexdemand.sources.scratch import new_scratch_path
from hexdemand.sources.tables import read_table


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all historical labels: trips per cell in one-hour windows sliding by ten minutes."""
    hourly_counts = signals.hourly_demand(
        count_buckets(exported_trips(spark, data_dir))
    )
    return _select_with_keys(
        hourly_counts, *clock.window_bounds(col("slot")), "trip_count"
    )


def recent_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three hourly trip count lags per anchor, for cells active in the previous hour."""
    lags = signals.recent_lags(count_buckets(exported_trips(spark, data_dir)))
    return _select_with_keys(lags, *columns.LAG_COLUMNS)


def weekly_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four overlapping four-week averages of trips at the same weekday and time."""
    averages = signals.weekly_averages(count_buckets(exported_trips(spark, data_dir)))
    return _select_with_keys(averages, *columns.MOVING_AVERAGE_COLUMNS)


def year_ago_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per cell in the same hour one calendar year before each anchor."""
    counts = signals.year_ago_demand(count_buckets(exported_trips(spark, data_dir)))
    return _select_with_keys(counts, columns.YEAR_AGO_COLUMN)


def cell_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing week and month trips per cell and date, relative to the busiest cell."""
    trips = exported_trips(spark, data_dir)
    unit_counts = trips.select(
        "h3_cell", start_slot().alias("slot"), lit(1).alias("n_trips")
    )
    return daily_popularity(unit_counts)


def training_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three months of labelled features per anchor and active cell, partitioned by date."""
    store = feature_store(spark, new_scratch_path(spark, "features"))
    return backfill(
        read_table(spark, data_dir, "raw_trips"), TRAINING, store, CITY_GRID
    ).features


def feature_store_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll last month's feature store forward to this month and return change counts per date."""
    exports = read_table(spark, data_dir, "raw_trips")
    store = feature_store(spark, new_scratch_path(spark, "features"))
    backfill(exports, PREVIOUS_TRAINING, store, CITY_GRID)
    return roll_forward(exports, TRAINING, store, CITY_GRID)


def feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features as of each requested time, labelled unless requested for scoring."""
    requests = read_table(spark, data_dir, "snapshot_requests")
    store = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    return collect_snapshots(
        exported_trips(spark, data_dir), requests, store, CITY_GRID
    ).features


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each trip count in the training examples."""
    buckets = training_buckets(spark, data_dir)
    return candidates.label_histogram(buckets, training_anchors(TRAINING))


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the demand in cells without a forecast at each training anchor."""
    buckets = training_buckets(spark, data_dir)
    return candidates.candidate_coverage(buckets, training_anchors(TRAINING))


def year_ago_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and demand added by forecasting cells active in the same month last year."""
    anchors = training_anchors(TRAINING)
    buckets = training_buckets(
        spark, data_dir, also=candidates.days_of_last_year(anchors)
    )
    return candidates.year_ago_candidates(buckets, anchors)


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored feature rows to the model's 24 ordered inputs and its target."""
    return examples.build_model_matrix(read_past_examples(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the stored examples to a reproducible random 80/20 train/test split."""
    keys = (
        read_table(spark, data_dir, "scored_history")
        .select(*columns.KEY_COLUMNS)
        .distinct()
    )
    return keys.select("*", examples.random_split())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each feature and the label, as a retraining signal."""
    return quality.feature_drift(read_past_examples(spark, data_dir))


def _select_with_keys(df: DataFrame, *value_columns: Column | str) -> DataFrame:
    return df.select(clock.anchor_id(col("slot")), "h3_cell", *value_columns)
