"""Output tables stored as Hive-style ``column=value`` partitions that any tool can read."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexdemand.session import parallelism
from hexdemand.sources import files
from hexdemand.sources.scratch import stage

Partition = tuple[str, ...]


def repartition_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition `df` so that small output partitions share a task and large ones are split.

    `columns` must start with the partition columns. `df` is staged because range sampling scans it.
    """
    return stage(df, "unwritten").repartitionByRange(
        parallelism(df.sparkSession), *columns
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet or JSON table whose partitions are recomputed and overwritten in full.

    `schema` includes the partition columns. An interrupted job can simply be rerun. For tables
    that are updated from their own contents, see `VersionedTable`.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_by: tuple[str, ...]
    file_format: str = "parquet"

    def replace(self, df: DataFrame, covering: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in `df` using dynamic partition overwrite.

        `covering` lists the few partitions for which `df` is the complete result. Spark skips any
        that receive no rows, so their data files are rewritten as empty for all readers to see.
        """
        previous_paths = [
            path for partition in covering for path in self.data_files(partition)
        ]
        df.select(self._columns).write.partitionBy(*self.partition_by).save(
            self.folder,
            self.file_format,
            mode="overwrite",
            partitionOverwriteMode="dynamic",
            ignoreNullFields=False,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )
        self._rewrite_empty(files.filter_existing(self.spark, previous_paths))

    def withdraw(self, partitions_df: DataFrame) -> None:
        """Truncate the partitions in the staged `partitions_df`, opening only non-empty files."""
        paths_df = self._matching(partitions_df, col("_metadata.file_path")).distinct()
        self._rewrite_empty([unquote(path) for (path,) in paths_df.collect()])

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or a few given partitions without listing the others."""
        paths = [self.folder] if partitions is None else map(self._path, partitions)
        return self._scan(paths).select(self._columns)

    def read_matching(self, partitions_df: DataFrame) -> DataFrame:
        """Read any number of partitions, given as a staged table of partition values."""
        return self._matching(partitions_df, *self._columns)

    def partition_values(self) -> list[str]:
        """List the values of the first partition column that have a directory."""
        prefix = f"{self.partition_by[0]}="
        names = files.list_names(self.spark, self.folder)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def data_files(self, partition: Partition) -> list[str]:
        """List the files Spark wrote to a partition. Each write generates new file names."""
        partition_dir = self._path(partition)
        names = files.list_names(self.spark, partition_dir)
        return [f"{partition_dir}/{name}" for name in names if name.startswith("part-")]

    def _matching(self, partitions_df: DataFrame, *columns) -> DataFrame:
        """Scan the given partitions, pruning statically by range and dynamically by semi join."""
        leaf_column = col(self.partition_by[-1])
        in_range = leaf_column.between(
            *partitions_df.agg(F.min(leaf_column), F.max(leaf_column)).first()
        )
        df = self._scan([self.folder]).where(in_range)
        df = df.select(*self.partition_by, struct(*columns).alias("wanted"))
        matched_df = df.join(
            partitions_df.where(in_range), list(self.partition_by), "left_semi"
        )
        return matched_df.select("wanted.*")

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        existing_paths = files.filter_existing(self.spark, paths)
        return files.scan(
            self.spark,
            existing_paths,
            self.schema,
            self.file_format,
            basePath=self.folder,
        )

    def _rewrite_empty(self, paths: list[str]) -> None:
        buffer = io.BytesIO()
        if paths and self.file_format == "parquet":
            empty_table = to_arrow_schema(StructType.fromDDL(self.schema)).empty_table()
            pq.write_table(empty_table.drop_columns(list(self.partition_by)), buffer)
        for path in paths:
            files.overwrite_file(self.spark, path, buffer.getvalue())

    def _path(self, partition: Partition) -> str:
        if not all(re.fullmatch(r"[\w-]+", value) for value in partition):
            raise ValueError(f"{partition} does not name a partition")
        partition_spec = zip(self.partition_by, partition, strict=True)
        return "/".join(
            [self.folder, *[f"{column}={value}" for column, value in partition_spec]]
        )

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
