"""Exact order statistics for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from hexdemand.session import parallelism
from hexdemand.sources.scratch import stage


class Distribution:
    """Value counts per group, range-partitioned into blocks of similar size.

    Blocks are ranges of (group, value), so a large group spans many blocks. `counts` has one row
    per group and distinct value, with its frequency in ``n``.
    """

    def __init__(self, df: DataFrame, group_cols: Sequence[str], value: str):
        self._group, self._value = list(group_cols), value
        value_counts = (
            df.groupBy(*group_cols, value)
            .agg(count("*").alias("n"))
            .repartitionByRange(parallelism(df.sparkSession), *group_cols, value)
            .withColumn("block", spark_partition_id())
        )
        self.counts = stage(value_counts, "distribution")

    def at_rank(
        self, rank: Column, requested_groups: DataFrame | None = None
    ) -> DataFrame:
        """Return each group's value at the 1-based `rank`, in ascending order.

        `rank` may reference ``n_total``, the group size. If given, `requested_groups` has one row
        per group to return; its columns are available to `rank` and included in the result.
        Cumulative block sizes locate the block containing the rank, and only that block is sorted.
        """
        group_cols = self._group
        n = col("n")
        relative_rank = col("ahead")
        group_window = Window.partitionBy(*group_cols)
        contains_rank = (relative_rank > 0) & (relative_rank <= n)
        block_sizes = self.counts.groupBy(*group_cols, "block").agg(F.sum(n).alias("n"))
        target_blocks = (
            (
                block_sizes
                if requested_groups is None
                else block_sizes.join(requested_groups, group_cols)
            )
            .withColumn("n_total", F.sum(n).over(group_window))
            .withColumn(
                "ahead", rank - F.sum(n).over(group_window.orderBy("block")) + n
            )
            .filter(contains_rank)
            .drop("n")
        )
        block_window = Window.partitionBy(*group_cols, "block").orderBy(self._value)
        return (
            self.counts.join(target_blocks, [*group_cols, "block"])
            .withColumn("ahead", relative_rank - F.sum(n).over(block_window) + n)
            .filter(contains_rank)
            .drop("block", "n", "ahead")
        )
