"""Intermediate tables staged in the cluster's shared checkpoint directory.

A staged table survives executor loss, is computed once regardless of how many plans read it, and
gives the query planner accurate size statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hexdemand.session import is_local_mode
from hexdemand.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_stages_in_scope: ContextVar[list | None] = ContextVar("stages_in_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which MLlib is made to use as well.

    Only a session on a single machine may do without the setting; it uses its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/hexdemand/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as a temporary table and return it. It is deleted on application exit."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, prefix)
    df.write.parquet(staging_dir)
    fs, hadoop_path = files.get_filesystem_and_path(spark, staging_dir)
    scoped_tables = _stages_in_scope.get()
    if scoped_tables is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_tables.append((fs, hadoop_path))
    return spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete the tables staged inside the block when it exits. Required for long-running jobs."""
    scoped_tables: list = []
    token = _stages_in_scope.set(scoped_tables)
    try:
        yield
    finally:
        _stages_in_scope.reset(token)
        for fs, hadoop_path in scoped_tables:
            fs.delete(hadoop_path, True)
