"""Queries that run the streaming jobs over all currently available input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hexdemand.functions import clock
from hexdemand.grids import CITY_GRID
from hexdemand.models.registry import ModelRegistry
from hexdemand.operators.anchors import Anchors
from hexdemand.queries.inputs import CLOCK_DATES, build_history_store
from hexdemand.sources.scratch import new_scratch_path
from hexdemand.sources.tables import read_table, stream_table
from hexdemand.streaming.deliveries import FileDeliveries
from hexdemand.streaming.demand import BucketCounts, SlidingDemand, SurgeAlerts
from hexdemand.streaming.forecasts import ForecastAccuracy, LatestForecast
from hexdemand.streaming.ingest import ArrivalDelays, TripIngest
from hexdemand.streaming.retraining import MonthlyRetrainer
from hexdemand.streaming.rolling import ClockForecast, RollingForecast


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed into a validated trip table with exactly-once semantics."""
    job = TripIngest(spark, new_scratch_path(spark, "ingest"), CITY_GRID)
    return job.catch_up(_read_trip_feed(spark, data_dir))


def stream_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed health: rejected messages and trips too late for the next forecast."""
    return ArrivalDelays(spark, new_scratch_path(spark, "delays")).catch_up(
        _read_trip_feed(spark, data_dir)
    )


def stream_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live trips per cell and ten-minute bucket, including late arrivals."""
    job = BucketCounts(spark, new_scratch_path(spark, "counts"), CITY_GRID)
    return job.catch_up(_read_trip_feed(spark, data_dir))


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final demand per cell for each closed one-hour sliding window."""
    job = SlidingDemand(spark, new_scratch_path(spark, "sliding"), CITY_GRID)
    return job.catch_up(_read_trip_feed(spark, data_dir))


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per cell and hour when live demand reaches three times its weekly average."""
    job = SurgeAlerts(
        spark, new_scratch_path(spark, "surges"), build_history_store(spark, data_dir)
    )
    return job.catch_up(_read_trip_feed(spark, data_dir))


def stream_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily demand per depot from the latest readable delivery of each monthly file."""
    job = FileDeliveries(spark, new_scratch_path(spark, "deliveries"), CITY_GRID)
    return job.catch_up(stream_table(spark, data_dir, "trip_files"))


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table with the latest forecast for each cell."""
    job = LatestForecast(spark, new_scratch_path(spark, "serving"))
    return job.catch_up(stream_table(spark, data_dir, "forecast_log"))


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error per anchor by matching the forecast and trip streams."""
    job = ForecastAccuracy(
        spark, new_scratch_path(spark, "accuracy"), build_history_store(spark, data_dir)
    )
    forecasts = stream_table(spark, data_dir, "forecast_log")
    return job.catch_up(job.interleave(forecasts, _read_trip_feed(spark, data_dir)))


def stream_rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast at ten-minute intervals over the feed, using only the trips received by then."""
    load_nodes = partial(read_table, spark, data_dir, "model_nodes")
    history = build_history_store(spark, data_dir)
    job = RollingForecast(
        spark, new_scratch_path(spark, "rolling"), history, load_nodes
    )
    return job.catch_up(_read_trip_feed(spark, data_dir))


def stream_clock_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a forecast and its data freshness at each scheduled time, even if the feed is idle."""
    load_nodes = partial(read_table, spark, data_dir, "model_nodes")
    history = build_history_store(spark, data_dir)
    job = ClockForecast(spark, new_scratch_path(spark, "clock"), history, load_nodes)
    return job.replay(_read_trip_feed(spark, data_dir), Anchors.of_dates(*CLOCK_DATES))


def stream_retrain_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rolling forecasts, starting with an archived model and swapping in each retrained one.

    The initial model is the one active when the feed begins. ``id_date`` identifies the model used.
    """
    feed_start_date = read_table(spark, data_dir, "trip_feed").agg(
        clock.slot_to_date(clock.timestamp_to_slot(F.min("received_at")))
    )
    nodes = read_table(spark, data_dir, "model_nodes")
    (active_model_date,) = (
        nodes.filter(col("id_date") <= feed_start_date.scalar())
        .agg(F.max("id_date"))
        .first()
    )
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    if active_model_date is not None:
        registry.adopt(nodes, active_model_date)

    folder = new_scratch_path(spark, "rolling")
    history = build_history_store(spark, data_dir)
    retrainer = MonthlyRetrainer(registry)
    job = RollingForecast(spark, folder, history, registry.current_nodes, retrainer)
    return job.catch_up(_read_trip_feed(spark, data_dir))


def _read_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "trip_feed")
