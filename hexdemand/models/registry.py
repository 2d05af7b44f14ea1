"""A model registry that archives trained models and tracks the current one."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hexdemand.columns import NODE_SCHEMA
from hexdemand.grids import Grid
from hexdemand.sources import files
from hexdemand.sources.commits import CommitLog
from hexdemand.sources.grid_record import (
    grid_to_json,
    read_recorded_grid,
    resolve_and_record_grid,
)

METRICS_SCHEMA = "id_date date, mae double, rmse double, r2 double, n_test_samples bigint, model_file string"


@dataclass(frozen=True)
class ModelRun:
    """The dated artifact folder of one training run, containing its model and reports."""

    spark: SparkSession
    id_date: date
    folder: str

    @property
    def model_file(self) -> str:
        """Path to the model's Parquet node table, the only artifact required for scoring."""
        return f"{self.folder}/nodes"

    @property
    def grid(self) -> Grid | None:
        """The spatial grid the model was trained on, or None if it was not recorded."""
        return read_recorded_grid(self.spark, self.folder)

    def nodes(self) -> DataFrame:
        return _read_nodes(self.spark, [self.model_file], self.grid)

    def write_record(self, name: str, record: dict) -> None:
        files.create_text(
            self.spark, f"{self.folder}/{name}.json", json.dumps(record) + "\n"
        )

    def read_record(self, name: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.folder}/{name}.json"))

    def write_metrics(self, test_metrics: dict) -> None:
        """Write the model's error metrics on the held-out test set."""
        record = {"id_date": str(self.id_date)}
        record |= {name: test_metrics[name] for name in ("mae", "rmse", "r2")}
        record |= {
            "n_test_samples": test_metrics["n_samples"],
            "model_file": self.model_file,
        }
        self.write_record("metrics", record)

    def write_report(self, name: str, report_df: DataFrame) -> None:
        report_df.write.json(f"{self.folder}/{name}")


class ModelRegistry:
    """A file-based registry of training runs.

    Each run writes to its own folder and becomes visible only when it is archived or published in
    a single commit. An interrupted run therefore leaves the current model unchanged, and runs never
    overwrite each other's files.

    All models in a registry share one grid. Their node tables include it in a ``grid`` column,
    which every scoring job validates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._log = CommitLog(spark, f"{folder}/_commits")

    @property
    def grid(self) -> Grid | None:
        return read_recorded_grid(self.spark, self.folder)

    def new_run(self, id_date: date) -> ModelRun:
        run = self._run(f"{id_date}/run-{uuid.uuid4().hex}")
        if grid := self.grid:
            resolve_and_record_grid(self.spark, [run.folder], grid)
        return run

    def archive(self, run: ModelRun) -> None:
        """Register `run` as the model for its date, without making it current."""
        self._log.commit(self._with_run(run))

    def publish(self, run: ModelRun) -> None:
        """Archive `run` and make it the current model."""
        self._log.commit(self._with_run(run) | {"current": self._name(run)})

    def adopt(
        self, nodes: DataFrame, id_date: date, grid: Grid | None = None
    ) -> ModelRun:
        """Import an externally trained model from a node table and publish it."""
        model_nodes = nodes.filter(col("id_date") == id_date)
        if model_nodes.isEmpty():
            raise ValueError(f"There is no model of {id_date} to adopt")
        if grid is not None:
            resolve_and_record_grid(self.spark, [self.folder], grid)
        run = self.new_run(id_date)
        model_nodes.write.parquet(run.model_file)
        self.publish(run)
        return run

    def runs(self) -> dict[date, ModelRun]:
        names = sorted(self._log.current().get("runs", {}).values())
        return {run.id_date: run for run in map(self._run, names)}

    def current(self) -> ModelRun | None:
        name = self._log.current().get("current")
        return None if name is None else self._run(name)

    def current_nodes(self) -> DataFrame:
        """Return the current model's nodes, or an empty DataFrame if no model is published."""
        run = self.current()
        return _read_nodes(self.spark, [run.model_file] if run else [], self.grid)

    def archived_nodes(self) -> DataFrame:
        paths = [run.model_file for run in self.runs().values()]
        return _read_nodes(self.spark, paths, self.grid)

    def metrics(self) -> DataFrame:
        """Return the metrics of all archived runs as one DataFrame."""
        paths = [f"{run.folder}/metrics.json" for run in self.runs().values()]
        return files.scan(
            self.spark, files.filter_existing(self.spark, paths), METRICS_SCHEMA, "json"
        )

    def _run(self, name: str) -> ModelRun:
        return ModelRun(
            self.spark, date.fromisoformat(name.split("/")[0]), f"{self.folder}/{name}"
        )

    def _name(self, run: ModelRun) -> str:
        return run.folder.removeprefix(f"{self.folder}/")

    def _with_run(self, run: ModelRun) -> dict:
        state = self._log.current()
        state.setdefault("runs", {})[str(run.id_date)] = self._name(run)
        return state


def _read_nodes(spark: SparkSession, paths: list[str], grid: Grid | None) -> DataFrame:
    grid_json = lit(grid and grid_to_json(grid)).cast("string")
    return files.scan(spark, paths, NODE_SCHEMA, "parquet").withColumn(
        "grid", grid_json
    )
