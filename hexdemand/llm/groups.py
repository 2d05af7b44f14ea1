"""Joins, cumulative sums and salting for tables with skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    pmod,
    spark_partition_id,
)

from hexdemand.session import parallelism
from hexdemand.sources.scratch import stage

MAX_BROADCAST_GROUPS = 4096


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: list[str],
    size_column: str,
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Inner join `df` to `groups`, broadcasting hot keys to avoid skew.

    `groups` is a staged table with one row per key and its row count in `size_column`. A key is hot
    if it has more than 1 / `max_broadcast` of the rows, so there are fewer than `max_broadcast` hot
    keys. Only rows with other keys are shuffled. Unmatched rows are dropped.
    """
    n_groups, n_rows = groups.agg(count("*"), F.sum(size_column)).first()
    if n_groups <= max_broadcast:
        return df.join(broadcast(groups), keys)
    hot_keys = broadcast(groups.filter(col(size_column) > n_rows / max_broadcast))
    return df.join(hot_keys, keys).unionByName(
        df.join(hot_keys, keys, "left_anti").join(groups, keys)
    )


def anti_join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: list[str],
    size_column: str,
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Return the unmatched rows that `skew_join_groups` drops.

    A broadcast anti join removes the largest groups before any shuffle.
    """
    largest_groups = broadcast(
        groups.orderBy(desc(size_column), *keys).limit(max_broadcast)
    )
    return df.join(largest_groups, keys, "left_anti").join(groups, keys, "left_anti")


def with_offsets(
    df: DataFrame,
    key: str,
    range_keys: list[str | Column],
    tiebreakers: list[str | Column],
    size_column: str,
) -> DataFrame:
    """Add ``offset``, the exclusive cumulative sum of `size_column` within each `key`.

    `key` must not be null. Rows are ordered by `range_keys` and then `tiebreakers`, which together
    must be unique per key. Range partitioning means only rows that tie on `range_keys` must share a
    task. Each partition computes a local cumulative sum and adds the total of earlier partitions.
    """
    partitioned_df = df.repartitionByRange(
        parallelism(df.sparkSession), key, *range_keys
    )
    partitioned_df = stage(
        partitioned_df.withColumn("range", spark_partition_id()), "ranges"
    )

    def sum_preceding(
        column: str, partition_by: list[str], order_by: list[str | Column]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(column).over(cumulative_window) - col(column)

    totals = partitioned_df.groupBy(key, "range").agg(F.sum(size_column).alias("total"))
    base_offsets = totals.select(
        key, "range", sum_preceding("total", [key], ["range"]).alias("offset")
    )
    offset = col("offset") + sum_preceding(
        size_column, [key, "range"], [*range_keys, *tiebreakers]
    )
    return (
        partitioned_df.join(base_offsets, [key, "range"])
        .withColumn("offset", offset)
        .drop("range")
    )


def salt_groups(
    df: DataFrame, keys: list[str], id_column: str, rows_per_bucket: int | Column
) -> DataFrame:
    """Salt each group into ``n_parts`` buckets of roughly `rows_per_bucket` rows or fewer.

    The salt is added as ``part``. `id_column` must be unique within each group, and
    `rows_per_bucket` may be an expression over the keys.
    """
    group_sizes = stage(
        df.groupBy(*keys).agg(count("*").alias("group_rows")), "group-sizes"
    )
    n_buckets = ceil(col("group_rows") / rows_per_bucket)
    return (
        skew_join_groups(df, group_sizes, keys, "group_rows")
        .withColumns({"n_parts": n_buckets, "part": pmod(F.hash(id_column), n_buckets)})
        .drop("group_rows")
    )
