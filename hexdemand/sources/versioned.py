"""Tables with atomic in-place updates that stay consistent if a job fails mid-write."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hexdemand.sources import files
from hexdemand.sources.commits import CommitLog
from hexdemand.sources.scratch import stage

Combine = Callable[[DataFrame], DataFrame]


class LoadId(NamedTuple):
    """Idempotency key for a write. Numbers increase monotonically within a source."""

    source: str
    number: int = 0


class VersionedTable:
    """A partitioned Parquet table with a commit log that tracks the current data directories.

    Spark's partition overwrite can lose a partition if interrupted, and cannot tell whether a load
    was applied. Here each write goes to a new directory, ``<write>/<partition>=<value>``, and is
    committed atomically with its `LoadId`. Readers keep the snapshot they opened.

    Partition values are dates, months or shard numbers, so lists of them stay small.

    To bound storage in long-running jobs, writes made by this instance are deleted once they have
    been unreferenced for `retention_seconds`, which is the maximum time a read may take.
    """

    max_writes = 24
    retention_seconds = 6 * 3600

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_name: str,
        partition_value: Column,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._partition_name = partition_name
        self._partition_value = partition_value.cast("string").alias(partition_name)
        self._log = CommitLog(spark, f"{folder}/_commits")
        self._unneeded_since: dict[str, float | None] = {}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        partition_writes = self._state()["partitions"]
        selected = (
            partition_writes
            if partitions is None
            else sorted(partition_writes.keys() & set(partitions))
        )
        return self._scan(
            [
                self._path(write_id, value)
                for value in selected
                for write_id in partition_writes[value]
            ]
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current contents of the partitions that the rows of `df` map to."""
        return self.read(self._partitions_touched_by(df))

    def read_last_load(self, source: str) -> DataFrame:
        """Read the rows written by the latest load of `source`, ignoring any later changes."""
        write_id = self._state()["loads"][source]["write"]
        return self._scan(
            [self._path(write_id, value) for value in self._values_in(write_id)]
        )

    def partitions(self) -> list[str]:
        return sorted(self._state()["partitions"])

    def load_sources(self) -> list[str]:
        return list(self._state()["loads"])

    def last_load_number(self, source: str) -> int | None:
        return self._state()["loads"].get(source, {}).get("number")

    def has(self, load_id: LoadId | None) -> bool:
        last_number = None if load_id is None else self.last_load_number(load_id.source)
        return last_number is not None and last_number >= load_id.number

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        self.replace([], df, load_id)

    def replace(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        load_id: LoadId | None = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically drop `partitions` and append `df`.

        Without `rebalance`, rows are not shuffled, and every task writes a file per partition.
        """
        if self.has(load_id):
            return
        write_id = f"write-{uuid.uuid4().hex}"
        df = df.select(*StructType.fromDDL(self.schema).names, self._partition_value)
        if rebalance:
            df = df.hint("rebalance", self._partition_name)
        df.write.partitionBy(self._partition_name).parquet(f"{self.folder}/{write_id}")
        state = self._state()
        for value in partitions:
            state["partitions"].pop(value, None)
        for value in self._values_in(write_id):
            state["partitions"].setdefault(value, []).append(write_id)
        if load_id is not None:
            state["loads"][load_id.source] = {
                "number": load_id.number,
                "write": write_id,
            }
        self._log.commit(state)
        self._unneeded_since[write_id] = None
        self._expire_own_writes(_referenced_writes(state))

    def merge(
        self, df: DataFrame, combine: Combine, load_id: LoadId | None = None
    ) -> None:
        """Rewrite the partitions affected by `df`, applying `combine` to existing and new rows.

        The rows within `df` must already be combined.
        """
        if not self.partitions():
            self.append(df, load_id)
        elif not self.has(load_id):
            df = stage(df, "merge")
            affected_partitions = self._partitions_touched_by(df)
            self.replace(
                affected_partitions,
                combine(df.unionByName(self.read(affected_partitions))),
                load_id,
            )

    def upsert(
        self, keys_df: DataFrame, updates_df: DataFrame, load_id: LoadId | None = None
    ) -> None:
        """Replace rows matching `keys_df` with `updates_df`. Keys without new rows are deleted."""
        if not self.has(load_id):
            affected_partitions = self._partitions_touched_by(keys_df)
            unchanged_df = self.read(affected_partitions).join(
                keys_df, keys_df.columns, "left_anti"
            )
            self.replace(
                affected_partitions, updates_df.unionByName(unchanged_df), load_id
            )

    def compact(self, combine: Combine = lambda df: df) -> None:
        """Compact all multi-directory partitions once any exceeds `max_writes` directories."""
        partition_writes = self._state()["partitions"]
        if any(
            len(write_ids) > self.max_writes for write_ids in partition_writes.values()
        ):
            fragmented_partitions = [
                value
                for value, write_ids in partition_writes.items()
                if len(write_ids) > 1
            ]
            self.replace(
                fragmented_partitions, combine(self.read(fragmented_partitions))
            )

    def unused_folders(self) -> list[str]:
        """List directories the current version doesn't use. Those of earlier runs never expire."""
        referenced_writes = _referenced_writes(self._state())
        return [
            f"{self.folder}/{name}"
            for name in files.list_names(self.spark, self.folder)
            if name.startswith("write-") and name not in referenced_writes
        ]

    def _expire_own_writes(self, referenced_writes: set[str]) -> None:
        now = time.monotonic()
        for write_id in self._unneeded_since.keys() - referenced_writes:
            unreferenced_since = self._unneeded_since[write_id]
            if unreferenced_since is None:
                self._unneeded_since[write_id] = now
            elif now - unreferenced_since >= self.retention_seconds:
                fs, hadoop_path = files.get_filesystem_and_path(
                    self.spark, f"{self.folder}/{write_id}"
                )
                fs.delete(hadoop_path, True)
                del self._unneeded_since[write_id]

    def _state(self) -> dict:
        return self._log.current() or {"partitions": {}, "loads": {}}

    def _partitions_touched_by(self, df: DataFrame) -> list[str]:
        if not self.partitions():
            return []
        return [
            value for (value,) in df.select(self._partition_value).distinct().collect()
        ]

    def _values_in(self, write_id: str) -> list[str]:
        prefix = f"{self._partition_name}="
        names = files.list_names(self.spark, f"{self.folder}/{write_id}")
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _path(self, write_id: str, value: str) -> str:
        return f"{self.folder}/{write_id}/{self._partition_name}={value}"

    def _scan(self, paths: list[str]) -> DataFrame:
        return files.scan(self.spark, paths, self.schema, "parquet")


def _referenced_writes(state: dict) -> set[str]:
    active_write_ids = {
        write_id for write_ids in state["partitions"].values() for write_id in write_ids
    }
    return active_write_ids | {load["write"] for load in state["loads"].values()}
