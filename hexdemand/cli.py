"""Command-line interface. See ``python -m hexdemand <job> --help`` for usage."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hexdemand.columns import NODE_SCHEMA
from hexdemand.grids import DEFAULT_GRID, GRID_TYPES, Grid
from hexdemand.models.boosting import BoostingSettings
from hexdemand.models.registry import ModelRegistry
from hexdemand.operators import quality, scored, viewer
from hexdemand.operators.anchors import Anchors
from hexdemand.operators.trips import valid_trips
from hexdemand.periods import TrainingPeriod, slot_at
from hexdemand.plans import feature_store, forecasting
from hexdemand.plans.backtest import ScoredHistory, backtest_month
from hexdemand.plans.bucket_refresh import refresh_from_folders
from hexdemand.plans.bucket_store import BucketStore
from hexdemand.plans.ingest import ingest_exports, ingest_folders
from hexdemand.plans.seasonal import train_and_backtest
from hexdemand.plans.snapshots import SnapshotStore, collect_snapshots
from hexdemand.plans.training import train_model
from hexdemand.queries.catalog import all_queries
from hexdemand.session import create_local_dataframe, session_builder
from hexdemand.sources.exports import export_name, read_exports
from hexdemand.sources.grid_record import resolve_grid, read_recorded_grid
from hexdemand.sources.tables import SCHEMAS, read_scored_files
from hexdemand.streaming.retraining import MonthlyRetrainer
from hexdemand.streaming.rolling import ClockForecast

Arguments = argparse.Namespace

_STREAM_BYTES_PER_BATCH = 16 << 30


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on the three months before the run date, then archive and publish the model."""
    period = TrainingPeriod(args.run_date)
    registry = ModelRegistry(spark, args.models)
    exports = _read_exports(spark, args, period.export_months)
    return train_model(
        exports, period, registry, _build_boosting_settings(args), _grid(args)
    ).summary


def forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast the coming hour from the exports with the current model."""
    exports = _read_exports(spark, args, forecasting.months_read(args.as_of))
    nodes = ModelRegistry(spark, args.models).current_nodes()
    outputs = _open_forecast_outputs(spark, args)
    grid = _grid(args)
    return forecasting.forecast_next_hour(
        exports, nodes, args.as_of, *outputs, grid
    ).published


def forecast_stored(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast the coming hour from the bucket store with the current model."""
    nodes = ModelRegistry(spark, args.models).current_nodes()
    store = BucketStore(spark, args.buckets)
    outputs = _open_forecast_outputs(spark, args)
    return forecasting.forecast_from_buckets(
        store, nodes, args.as_of, *outputs
    ).published


def forecast_live(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast at every ten-minute tick from the bucket store and a folder of feed messages."""
    history = BucketStore(spark, args.buckets)
    registry = ModelRegistry(spark, args.models)
    retrainer = (
        MonthlyRetrainer(registry, _build_boosting_settings(args))
        if args.retrain
        else None
    )
    job = ClockForecast(spark, args.output, history, registry.archived_nodes, retrainer)
    reader = spark.readStream.schema(SCHEMAS["trip_feed"])
    feed = reader.option("maxBytesPerTrigger", _STREAM_BYTES_PER_BATCH).parquet(
        args.feed
    )
    if args.replay:
        return job.replay(feed, Anchors.between(*map(slot_at, args.replay)))
    job.run_live(feed)
    return job.runs()


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the labelled features of the three months before the run date."""
    period = TrainingPeriod(args.run_date)
    store = feature_store.feature_store(spark, args.features)
    exports = _read_exports(spark, args, period.export_months)
    return feature_store.backfill(exports, period, store, _grid(args)).features


def roll_forward(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring the stored features up to a new run date."""
    period = TrainingPeriod(args.run_date)
    store = feature_store.feature_store(spark, args.features)
    exports = _read_exports(spark, args, period.export_months)
    return feature_store.roll_forward(exports, period, store, _grid(args))


def snapshots(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the features of the moments in a table of requests."""
    requests = spark.read.schema(SCHEMAS["snapshot_requests"]).parquet(args.requests)
    grid = resolve_grid(_grid(args), read_recorded_grid(spark, args.snapshots))
    trips = valid_trips(_read_exports(spark, args), grid)
    return collect_snapshots(
        trips, requests, SnapshotStore(spark, args.snapshots), grid
    ).features


def backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a past month with the archived models and publish it as scored history."""
    registry = ModelRegistry(spark, args.models)
    history = ScoredHistory(spark, args.scored)
    grid = resolve_grid(
        _grid(args), registry.grid, read_recorded_grid(spark, args.scored)
    )
    trips = valid_trips(_read_exports(spark, args), grid)
    return backtest_month(trips, registry.archived_nodes(), args.month, history, grid)


def seasonal_backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on the three months before a month and on that month last year, then score it."""
    outputs = ModelRegistry(spark, args.models), ScoredHistory(spark, args.scored)
    exports = _read_exports(spark, args)
    return train_and_backtest(
        exports, args.month, *outputs, _build_boosting_settings(args), _grid(args)
    )


def publish_scored(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish existing Parquet files of scored rows by month, replacing those months."""
    history = ScoredHistory(spark, args.scored)
    history.publish(scored.deduplicate_scored(read_scored_files(spark, args.files)))
    return scored.audit_months(history.read())


def view(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a scored month's accuracy, the map of one anchor, or the details of one of its cells."""
    month_df = ScoredHistory(spark, args.scored).read(args.month)
    if args.anchor is None:
        report = quality.accuracy_report(scored.filter_predicted_rows(month_df))
        return report.orderBy(report.id_timestamp != "all", "id_timestamp")
    if args.cell is None:
        return viewer.map_layer(month_df, anchor=args.anchor)
    lookup_row = {"lookup_id": 0, "id_timestamp": args.anchor, "h3_cell": args.cell}
    lookup_df = create_local_dataframe(spark, [lookup_row], SCHEMAS["cell_lookups"])
    return viewer.cell_details(
        lookup_df, scored.select_period(month_df, anchor=args.anchor)
    )


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the depots' monthly files for a run date into one validated trip table."""
    months = TrainingPeriod(args.run_date).export_months
    return ingest_folders(
        spark, args.deliveries, months, args.output, _grid(args)
    ).trips


def load_exports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a folder of JSON exports of any layouts into one trip table, and report on each file."""
    return ingest_exports(spark, args.exports, args.output, _grid(args)).report


def merge_buckets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count one month's export into the bucket store, in place of any earlier copy of it."""
    store = BucketStore(spark, args.buckets, _grid(args))
    store.replace_exports(_read_exports(spark, args, [args.month]), [args.month])
    return store.buckets()


def refresh_buckets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring the bucket store in step with the depots' new and changed monthly files."""
    store = BucketStore(spark, args.buckets, _grid(args))
    refresh_from_folders(store, args.deliveries)
    return store.file_versions()


def adopt_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the model of a run date from a table of tree nodes."""
    nodes = spark.read.schema(NODE_SCHEMA).parquet(args.nodes)
    return (
        ModelRegistry(spark, args.models)
        .adopt(nodes, args.run_date, _grid(args))
        .nodes()
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query over a folder of input tables."""
    result = all_queries()[args.name](spark, args.tables)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return spark.read.schema(result.schema).parquet(args.save)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hexdemand").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.job(spark, args).show(args.show, truncate=False)


def _read_exports(
    spark: SparkSession, args: Arguments, months: list[str] | None = None
) -> DataFrame:
    if args.format == "json":
        return read_exports(
            spark, args.exports, months, getattr(args, "skip_broken", False)
        )
    raw_trips = spark.read.schema(SCHEMAS["raw_trips"]).parquet(args.exports)
    if months is None:
        return raw_trips
    return raw_trips.filter(
        raw_trips.source_file.isin([export_name(month) for month in months])
    )


def _grid(args: Arguments) -> Grid | None:
    """Return the requested grid, or None so the job defaults to its models' and stores' grid."""
    if args.grid is None and args.resolution is None:
        return None
    grid_cls = GRID_TYPES.get(args.grid, type(DEFAULT_GRID))
    return grid_cls() if args.resolution is None else grid_cls(args.resolution)


def _build_boosting_settings(args: Arguments) -> BoostingSettings:
    return BoostingSettings(
        *[getattr(args, field.name) for field in fields(BoostingSettings)]
    )


def _open_forecast_outputs(spark: SparkSession, args: Arguments) -> tuple:
    return SnapshotStore(spark, args.snapshots), forecasting.ForecastFolder(
        spark, args.results
    )


def _build_option_specs() -> dict[str, dict]:
    now = datetime.now(UTC)
    required_options = {
        "exports": "folder of data-YYYY-MM-01.json files, or a Parquet table of their records",
        "deliveries": "folder with one folder of monthly files per depot",
        "feed": "folder to which Parquet files of feed messages are added",
        "requests": "Parquet table of snapshot requests",
        "nodes": "Parquet table of tree nodes",
        "files": "Parquet files of scored rows",
        "tables": "folder of input tables",
        "models": "folder of the model registry",
        "features": "folder of the feature store",
        "buckets": "folder of the bucket store",
        "snapshots": "folder of feature snapshots",
        "results": "folder of published forecasts",
        "scored": "folder of scored history",
        "output": "folder for the job's tables",
        "month": "YYYY-MM",
    }
    return {
        **{
            name: {"required": True, "help": text}
            for name, text in required_options.items()
        },
        **{
            field.name: {"type": type(field.default), "default": field.default}
            for field in fields(BoostingSettings)
        },
        "run_date": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "today in UTC",
        },
        "as_of": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "now; no zone means UTC",
        },
        "format": {"choices": ["json", "parquet"], "default": "json"},
        "skip_broken": {
            "action": "store_true",
            "help": "leave broken exports out; else they fail",
        },
        "grid": {
            "choices": GRID_TYPES,
            "help": "that of the models and stores, or else h3",
        },
        "resolution": {"type": int, "help": "that of the models and stores, or else 7"},
        "replay": {
            "type": datetime.fromisoformat,
            "nargs": 2,
            "metavar": ("FIRST", "LAST"),
            "help": "publish the ticks of this period and stop, instead of following the clock",
        },
        "retrain": {
            "action": "store_true",
            "help": "retrain at the start of each month",
        },
        "anchor": {"help": "such as 2025_05_01_10_10_00"},
        "cell": {"help": "a cell of that anchor"},
        "name": {"required": True, "choices": all_queries(), "metavar": "NAME"},
        "save": {"help": "new folder for the whole result as Parquet"},
        "show": {"type": int, "default": 20, "help": "rows of the result to print"},
    }


def _build_parser() -> argparse.ArgumentParser:
    grid_options = ["grid", "resolution"]
    export_options = ["exports", "format", "skip_broken", *grid_options]
    boosting_options = [field.name for field in fields(BoostingSettings)]
    forecast_options = ["as_of", "models", "snapshots", "results"]
    live_options = ["feed", "buckets", "models", "output", "replay", "retrain"]
    options_by_job = {
        train: [*export_options, "run_date", "models", *boosting_options],
        forecast: [*export_options, *forecast_options],
        forecast_stored: ["buckets", *forecast_options],
        forecast_live: [*live_options, *boosting_options],
        backfill: [*export_options, "run_date", "features"],
        roll_forward: [*export_options, "run_date", "features"],
        snapshots: [*export_options, "requests", "snapshots"],
        backtest: [*export_options, "month", "models", "scored"],
        seasonal_backtest: [
            *export_options,
            "month",
            "models",
            "scored",
            *boosting_options,
        ],
        publish_scored: ["files", "scored"],
        view: ["scored", "month", "anchor", "cell"],
        ingest: ["deliveries", "run_date", "output", *grid_options],
        load_exports: ["exports", "output", *grid_options],
        merge_buckets: ["exports", "format", *grid_options, "month", "buckets"],
        refresh_buckets: ["deliveries", "buckets", *grid_options],
        adopt_model: ["nodes", "run_date", "models", *grid_options],
        query: ["name", "tables", "save"],
    }
    option_specs = _build_option_specs()
    parser = argparse.ArgumentParser(
        "hexdemand", description="Hour-ahead demand forecasting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, option_names in options_by_job.items():
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in (*option_names, "show"):
            subparser.add_argument(f"--{_to_kebab_case(name)}", **option_specs[name])
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
