"""SparkSession configuration and session-level utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_JOBS = 6


def session_builder(app_name: str = "hexdemand") -> SparkSession.Builder:
    """Return a builder with the project's defaults. The deployment sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that is expensive relative to its input size.

    This is the greater of the shuffle partition count and the core count. Spark's default of 200
    partitions is meant for clusters, so it is ignored in local mode.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(int(spark.conf.get(_SHUFFLE_PARTITIONS)), cores)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from the `schema` fields of `rows`, without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [{name: row[name] for name in struct.names} for row in rows]
    if not records:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in struct
        ]
        return spark.range(0).select(null_columns).where(lit(False))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Any]],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list:
    """Run independent Spark jobs on up to `max_workers` threads; return results in input order."""
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
