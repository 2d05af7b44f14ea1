"""Test that streaming results match batch results across restarts and mid-batch failures."""

import random
import threading
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from hexdemand.columns import KEY_COLUMNS, NODE_SCHEMA
from hexdemand.grids import CITY_GRID
from hexdemand.models.registry import ModelRegistry
from hexdemand.operators.anchors import Anchors
from hexdemand.periods import DAY, slot_at
from hexdemand.plans.bucket_store import BucketStore
from hexdemand.queries import inputs, streams, streams_sql
from hexdemand.sources.tables import SCHEMAS, read_table, stream_table
from hexdemand.sources.versioned import VersionedTable
from hexdemand.streaming import rolling
from hexdemand.streaming.deliveries import FileDeliveries
from hexdemand.streaming.demand import BucketCounts, SlidingDemand, SurgeAlerts
from hexdemand.streaming.forecasts import ForecastAccuracy, LatestForecast
from hexdemand.streaming.ingest import ArrivalDelays, TripIngest
from tests.support import (
    Stopped,
    create_arrow_table,
    assert_same_rows,
    create_dataframe,
    record,
    collect_sorted_rows,
    run_sql,
    stop_at_commit,
    utc,
)

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


class FileStreamSource:
    """A Parquet streaming source that tests append to one file at a time."""

    def __init__(self, spark, data_dir: Path, name: str):
        self._files = data_dir / f"{name}.parquet"
        self._files.mkdir()
        self.stream = stream_table(spark, str(data_dir), name)

    def add(self, batch: pa.Table) -> None:
        """Write to a hidden file, which Spark skips, then rename it to prevent partial reads."""
        file_name = f"{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(batch, self._files / f".{file_name}")
        (self._files / f".{file_name}").rename(self._files / file_name)


def make_shuffled_batches(data_dir: str, name: str) -> list[pa.Table]:
    """Split a table into two randomly ordered batches, with some rows duplicated in both."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    table = table.take(random.Random(1).sample(range(len(table)), len(table)))
    return [table[: len(table) // 2], table[len(table) // 2 - 10 :]]


def make_receipt_order_batches(data_dir: str) -> list[pa.Table]:
    """Split the trip feed into two batches in order of receipt.

    The split falls within a backlog of messages that share a `received_at` timestamp.
    The second batch also redelivers some early messages.
    """
    table = pq.read_table(f"{data_dir}/trip_feed.parquet").sort_by("received_at")
    split_index = table["received_at"].to_pylist().index(utc("2025-06-10T12:04")) + 2
    return [
        table[:split_index],
        pa.concat_tables([table[split_index - 1 :], table[:20]]),
    ]


def messages(*rows) -> pa.Table:
    feed_rows = [
        (message_id, utc(received_at), record(start_time))
        for message_id, received_at, start_time in rows
    ]
    return create_arrow_table(feed_rows, SCHEMAS["trip_feed"])


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return inputs.build_history_store(spark, odd_dir)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "trip_feed")


@pytest.fixture
def replay(monkeypatch):
    """Return a function that processes two batches, restarting the job for each.

    Before the second batch succeeds, a commit failure is injected for each of `failing_tables`.
    """
    monkeypatch.setattr(VersionedTable, "max_writes", 1)

    def run_batches(create_job, stream_source, batches, failing_tables=()):
        stream_source.add(batches[0])
        assert not create_job().catch_up(stream_source.stream).isEmpty()
        stream_source.add(batches[1])
        for table_name in failing_tables:
            expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
            with stop_at_commit(monkeypatch, table_name), expect_failure:
                create_job().catch_up(stream_source.stream)
        return create_job().catch_up(stream_source.stream)

    return run_batches


def test_every_message_is_ingested_or_quarantined(spark, odd_dir, folder, feed, replay):
    create_job = partial(TripIngest, spark, folder, CITY_GRID)
    batches = make_shuffled_batches(odd_dir, "trip_feed")
    trips_df = replay(create_job, feed, batches, ["quarantine"])
    assert_same_rows(trips_df, run_sql(odd_dir, streams_sql.TRIP_INGEST))

    quarantine_df = create_job().quarantine()
    processed_ids_df = trips_df.select("message_id").union(
        quarantine_df.select("message_id")
    )
    expected_ids = pc.unique(pa.concat_tables(batches)["message_id"])
    assert_same_rows(processed_ids_df, pa.table({"message_id": expected_ids}))
    assert ("ping", "bad_payload") in collect_sorted_rows(
        quarantine_df, "payload", "reason"
    )


@pytest.mark.parametrize(
    ("job", "source", "stop_at", "statement"),
    [
        (
            partial(BucketCounts, grid=CITY_GRID),
            "trip_feed",
            ["trips", "buckets"],
            "BUCKET_COUNTS",
        ),
        (ArrivalDelays, "trip_feed", ["hours"], "ARRIVAL_DELAYS"),
        (LatestForecast, "forecast_log", ["cells"], "LATEST_FORECAST"),
        (
            partial(FileDeliveries, grid=CITY_GRID),
            "trip_files",
            ["daily"],
            "FILE_DELIVERIES",
        ),
    ],
)
def test_result_is_independent_of_arrival_order(
    spark, odd_dir, tmp_path, folder, replay, job, source, stop_at, statement
):
    stream_source = FileStreamSource(spark, tmp_path, source)
    batches = make_shuffled_batches(odd_dir, source)
    result_df = replay(partial(job, spark, folder), stream_source, batches, stop_at)
    assert_same_rows(result_df, run_sql(odd_dir, getattr(streams_sql, statement)))


def test_empty_redelivery_retracts_daily_rows_for_its_file(
    spark, tmp_path, folder, replay
):
    def make_delivery(delivery_id, file_text):
        row = (
            delivery_id,
            "north",
            "data-2025-01-01.json",
            utc(f"2025-02-0{delivery_id}"),
            file_text,
        )
        return create_arrow_table([row], SCHEMAS["trip_files"])

    # The third delivery is intentionally truncated JSON.
    redeliveries = pa.concat_tables([make_delivery(2, "[]"), make_delivery(3, "[{")])
    create_job = partial(FileDeliveries, spark, folder)
    stream_source = FileStreamSource(spark, tmp_path, "trip_files")
    assert replay(
        create_job,
        stream_source,
        [make_delivery(1, f"[{record('2025-01-05')}]"), redeliveries],
    ).isEmpty()
    assert collect_sorted_rows(create_job().quarantine(), "file_text", "reason") == [
        ("[{", "unreadable_file")
    ]


def test_sliding_windows_are_emitted_once(spark, odd_dir, folder, feed, replay):
    create_job = partial(SlidingDemand, spark, folder, CITY_GRID)
    windows_df = replay(create_job, feed, make_receipt_order_batches(odd_dir))
    assert_same_rows(windows_df, run_sql(odd_dir, streams_sql.SLIDING_DEMAND))


def test_window_closes_exactly_ninety_minutes_after_start(spark, folder, feed):
    job = SlidingDemand(spark, folder, CITY_GRID)
    feed.add(messages((1, "2025-06-01T11:29:59.999999", "2025-06-01T10:55Z")))
    assert job.catch_up(feed.stream).isEmpty()
    feed.add(messages((2, "2025-06-01T11:30", "2025-06-01T10:55Z")))
    assert collect_sorted_rows(job.catch_up(feed.stream)) == [
        (utc("2025-06-01T10:00"), utc("2025-06-01T11:00"), "0_0", 1)
    ]


def test_alerts_count_trips_across_batches(
    spark, odd_dir, folder, feed, history, replay
):
    create_job = partial(SurgeAlerts, spark, folder, history)
    alerts_df = replay(
        create_job, feed, make_receipt_order_batches(odd_dir), ["hour_counts"]
    )
    assert_same_rows(alerts_df, run_sql(odd_dir, streams_sql.SURGE_ALERTS))


def test_accuracy_updates_after_reruns_and_late_trips(
    spark, odd_dir, tmp_path, folder, feed, history, replay
):
    forecast_log = FileStreamSource(spark, tmp_path, "forecast_log")
    forecast_batches = make_shuffled_batches(odd_dir, "forecast_log")
    feed.stream = ForecastAccuracy.interleave(forecast_log.stream, feed.stream)
    create_job = partial(ForecastAccuracy, spark, folder, history)
    forecast_log.add(forecast_batches[0])
    replay(create_job, feed, make_shuffled_batches(odd_dir, "trip_feed"), ["figures"])
    forecast_log.add(forecast_batches[1])
    metrics_df = create_job().catch_up(feed.stream)
    assert_same_rows(metrics_df, run_sql(odd_dir, streams_sql.FORECAST_ACCURACY))


def test_rolling_forecast_emits_each_anchor_once(
    spark, odd_dir, folder, feed, history, replay
):
    load_nodes = partial(read_table, spark, odd_dir, "model_nodes")
    create_job = partial(rolling.RollingForecast, spark, folder, history, load_nodes)
    forecasts_df = replay(
        create_job, feed, make_receipt_order_batches(odd_dir), ["progress"]
    )
    assert_same_rows(forecasts_df, run_sql(odd_dir, streams_sql.ROLLING_FORECAST))


def test_clock_forecast_logs_each_tick_once(
    spark, odd_dir, folder, feed, history, monkeypatch
):
    def replay_until(end_time):
        job = rolling.ClockForecast(spark, folder, history, load_nodes)
        job.step_slots = 31 * DAY
        return (
            job.replay(
                feed.stream, Anchors.between(slot_at(JUNE), slot_at(utc(end_time)))
            ),
            job,
        )

    load_nodes = partial(read_table, spark, odd_dir, "model_nodes")
    first_batch, second_batch = make_receipt_order_batches(odd_dir)
    feed.add(first_batch)
    replay_until("2025-06-10T12:00")
    feed.add(second_batch)
    with stop_at_commit(monkeypatch, "progress"), pytest.raises(Stopped):
        replay_until("2025-06-11T00:00")
    runs_df, job = replay_until("2025-06-22T23:50")
    assert_same_rows(runs_df, run_sql(odd_dir, streams_sql.CLOCK_FORECAST))
    assert runs_df.groupBy().sum("n_cells").first()[0] == job.result().count()


def test_long_running_stream_keeps_directory_count_bounded(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(VersionedTable, "retention_seconds", 0)
    job = LatestForecast(spark, folder)
    forecast_log = FileStreamSource(spark, tmp_path, "forecast_log")
    for hour in range(6):
        forecast = (f"2025_06_01_0{hour}_00_00", "a", float(hour), utc("2025-06-01"))
        forecast_log.add(create_arrow_table([forecast], SCHEMAS["forecast_log"]))
        assert collect_sorted_rows(
            job.catch_up(forecast_log.stream), "trip_count_predict"
        ) == [(hour,)]
        assert len(list(Path(folder).glob("cells/write-*"))) <= 2


@pytest.fixture
def registry(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    publish(registry, MAY)
    return registry


def publish(registry, training_date):
    nodes_df = create_dataframe(
        registry.spark, [(training_date, 0, 0, "leaf", 0.0, -1, -1, 1.0)], NODE_SCHEMA
    )
    registry.adopt(nodes_df, training_date)


def create_forecast(job_class, output_dir, registry, retrainer=None):
    history = BucketStore(registry.spark, f"{output_dir}/none", CITY_GRID)
    return job_class(
        registry.spark, output_dir, history, registry.current_nodes, retrainer
    )


def test_forecasts_are_emitted_while_feed_is_idle(folder, feed, registry):
    job = create_forecast(rolling.ClockForecast, folder, registry)
    stop_event = threading.Event()
    feed.add(messages((1, "2025-06-05T00:06", "2025-06-05T00:05Z")))
    clock_times = [
        "00:19:59",
        "00:19:59.9",
        "00:20:00",
        "00:45:00",
        "00:45:00",
        "00:45:01",
    ]

    def fake_now():
        if len(clock_times) == 1:
            stop_event.set()
        return utc(f"2025-06-05T{clock_times.pop(0)}")

    job.run_live(feed.stream, stop_event, fake_now)
    ticks = [f"2025_06_05_00_{minute}_00" for minute in (10, 20, 30, 40)]
    assert collect_sorted_rows(job.result()) == [
        (tick, "0_0", MAY, 1.0, 1) for tick in ticks
    ]
    received_at = utc("2025-06-05T00:06")
    assert collect_sorted_rows(job.runs()) == [
        (tick, MAY, received_at, 1, 1.0, 1) for tick in ticks
    ]


def test_replay_switches_to_retrained_model_after_one_day(spark, odd_dir):
    forecasts_df = streams.stream_retrain_and_swap(spark, odd_dir)
    expected = run_sql(odd_dir, streams_sql.ROLLING_FORECAST).select(KEY_COLUMNS)
    assert_same_rows(forecasts_df.select(*KEY_COLUMNS), expected)
    is_first_day = col("id_timestamp") < "2025_06_02"
    assert collect_sorted_rows(
        forecasts_df.select("id_date", is_first_day).distinct()
    ) == [
        (date(2025, 5, 20), True),
        (date(2025, 6, 1), False),
    ]
