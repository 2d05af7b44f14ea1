"""Helpers that control expression evaluation, code generation and data distribution."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    get,
    pmod,
    spark_partition_id,
    transform,
    xxhash64,
)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated once per row.

    Spark inlines a plain projected expression into every downstream filter that references it,
    but never inlines generator output. Use at most one such column per ``select``.
    """
    return explode(array(expr))


def with_codegen_barrier(expr: Column) -> Column:
    """Return the value unchanged while excluding its projection from whole-stage codegen.

    Spark compiles consecutive projections into one Java method. Methods over 8,000 bytes are not
    JIT-compiled and run about 50x slower. A projection containing a lambda ends the codegen stage.
    """
    return get(transform(array(expr), lambda x: x), 0)


def task_group(num_groups: int = 64) -> Column:
    """Return a partition-based salt key so no single task has to merge every partial sketch."""
    return (spark_partition_id() % num_groups).alias("task_group")


def hash_shard(key: Column | str, num_shards: int) -> Column:
    """Hash a key to a shard in ``[0, num_shards)``, deterministically across task retries."""
    return pmod(xxhash64(key), num_shards).cast("int")
