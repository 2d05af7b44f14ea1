"""Dates and derived inputs shared by the queries. Cells use the planar city grid."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hexdemand.grids import CITY_GRID, Grid
from hexdemand.operators.anchors import Span
from hexdemand.operators.messages import extract_feed_trips
from hexdemand.operators.scored import filter_predicted_rows, extract_examples
from hexdemand.operators.trips import valid_trips
from hexdemand.periods import TrainingPeriod
from hexdemand.plans.bucket_store import BucketStore
from hexdemand.plans.history import load_training_history
from hexdemand.sources.scratch import new_scratch_path
from hexdemand.sources.tables import read_table

TRAINING = TrainingPeriod(date(2025, 5, 1))
PREVIOUS_TRAINING = TrainingPeriod(date(2025, 4, 1))
AS_OF = datetime(2025, 5, 1, 10, 12, tzinfo=UTC)
BACKTEST_MONTH = "2025-05"
CLOCK_DATES = (date(2025, 6, 1), date(2025, 6, 22))


def exported_trips(
    spark: SparkSession, data_dir: str, grid: Grid = CITY_GRID
) -> DataFrame:
    """Read the valid trips from all exports."""
    return valid_trips(read_table(spark, data_dir, "raw_trips"), grid)


def all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time and cell of every valid trip in the exports and the live feed."""
    columns = ["start_date_full", "h3_cell"]
    feed_trips = extract_feed_trips(read_table(spark, data_dir, "trip_feed"), CITY_GRID)
    return (
        exported_trips(spark, data_dir)
        .select(columns)
        .union(feed_trips.select(columns))
    )


def training_buckets(
    spark: SparkSession, data_dir: str, also: Sequence[Span] = ()
) -> DataFrame:
    """Load the buckets for the training run and any extra day ranges in `also`."""
    exports = read_table(spark, data_dir, "raw_trips")
    return load_training_history(exports, TRAINING, CITY_GRID, also).buckets


def build_history_store(spark: SparkSession, data_dir: str) -> BucketStore:
    """Create a bucket store populated with the valid trips from all exports."""
    store = BucketStore(spark, new_scratch_path(spark, "buckets"), CITY_GRID)
    store.merge(exported_trips(spark, data_dir), "exports")
    return store


def read_past_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_examples(read_table(spark, data_dir, "scored_history"))


def read_past_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_predicted_rows(read_table(spark, data_dir, "scored_history"))
