from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from hexdemand.columns import SCORED_SCHEMA
from hexdemand.sources import files, scratch
from hexdemand.sources.commits import CommitLog
from hexdemand.sources.partitioned import PartitionedTable
from hexdemand.sources.tables import read_scored_files
from hexdemand.sources.versioned import LoadId, VersionedTable
from tests.support import (
    Stopped,
    data_files,
    create_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    stop_at_commit,
    utc,
)

SCHEMA = "key int, n bigint"


def add_up(df):
    return df.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, folder):
    return VersionedTable(spark, folder, SCHEMA, "tens", floor(col("key") / 10))


def test_loads_are_idempotent(spark, table):
    table.merge(
        create_dataframe(spark, [(1, 1), (11, 1)], SCHEMA), add_up, LoadId("feed", 0)
    )
    for _ in range(2):
        table.merge(
            create_dataframe(spark, [(1, 5), (2, 5)], SCHEMA), add_up, LoadId("feed", 1)
        )
    table.append(create_dataframe(spark, [(1, 100)], SCHEMA), LoadId("feed", 0))
    assert collect_sorted_rows(table.read()) == [(1, 6), (2, 5), (11, 1)]
    assert sum("tens=1" in path for path in data_files(table.folder)) == 1


def test_interrupted_write_leaves_table_unchanged(spark, table, monkeypatch):
    table.append(create_dataframe(spark, [(1, 1)], SCHEMA))
    with stop_at_commit(monkeypatch), pytest.raises(Stopped):
        table.merge(create_dataframe(spark, [(1, 5)], SCHEMA), add_up, LoadId("feed"))
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert not table.has(LoadId("feed"))
    assert len(table.unused_folders()) == 1


def test_upsert_can_empty_partition_without_affecting_open_snapshot(spark, table):
    table.append(create_dataframe(spark, [(1, 1), (2, 2), (11, 1)], SCHEMA))
    snapshot_df = table.read()
    table.upsert(
        create_dataframe(spark, [[1], [11]], "key int"),
        create_dataframe(spark, [(1, 7)], SCHEMA),
    )
    assert collect_sorted_rows(table.read()) == [(1, 7), (2, 2)]
    assert table.partitions() == ["0"]
    assert collect_sorted_rows(snapshot_df) == [(1, 1), (2, 2), (11, 1)]


def test_compaction_preserves_totals_and_last_load(spark, table):
    table.max_writes = 2
    for batch_id in range(3):
        table.append(
            create_dataframe(spark, [(1, batch_id)], SCHEMA), LoadId("feed", batch_id)
        )
        table.compact(add_up)
    assert collect_sorted_rows(table.read()) == [(1, 3)]
    assert collect_sorted_rows(table.read_last_load("feed")) == [(1, 2)]


def test_retention_only_expires_writes_from_same_table_instance(spark, table, folder):
    table.append(create_dataframe(spark, [(1, 1)], SCHEMA))
    original_files = data_files(folder)
    reopened_table = VersionedTable(
        spark, folder, SCHEMA, "tens", floor(col("key") / 10)
    )
    reopened_table.retention_seconds = 0
    for value in range(4):
        reopened_table.replace(["0"], create_dataframe(spark, [(1, value)], SCHEMA))
    assert collect_sorted_rows(reopened_table.read()) == [(1, 3)]
    assert (
        original_files < data_files(folder)
        and len(reopened_table.unused_folders()) == 2
    )


def test_new_reader_sees_latest_commit(spark, folder):
    writer = CommitLog(spark, folder)
    assert writer.current() == {}
    for version in range(12):
        writer.commit({"number": version})
        assert CommitLog(spark, folder).current() == {"number": version}


def test_create_text_does_not_overwrite_existing_file(spark, folder):
    files.create_text(spark, f"{folder}/note.json", "é")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{folder}/note.json", "other")
    assert files.read_text(spark, f"{folder}/note.json") == "é"


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_replace_preserves_other_partitions(spark, folder, file_format):
    schema = "name string, value double"
    table = PartitionedTable(spark, folder, schema, ("name",), file_format)
    assert collect_sorted_rows(table.read()) == []
    table.replace(
        create_dataframe(spark, [("01", 1.0), ("02", None), ("03", 3.0)], schema)
    )
    table.replace(
        create_dataframe(spark, [("01", 9.0)], schema),
        covering=[("01",), ("03",), ("04",)],
    )
    assert collect_sorted_rows(table.read()) == [("01", 9.0), ("02", None)]
    assert collect_sorted_rows(table.read([("02",), ("03",), ("04",)])) == [
        ("02", None)
    ]

    table.replace(create_dataframe(spark, [], schema), covering=[("02",), ("03",)])
    assert collect_sorted_rows(spark.read.load(folder, file_format), "value") == [
        (9.0,)
    ]
    table.replace(create_dataframe(spark, [("03", 4.0)], schema))
    assert collect_sorted_rows(table.read()) == [("01", 9.0), ("03", 4.0)]


def test_withdraw_only_affects_data_files_in_selected_partitions(spark, tmp_path):
    table_dir = str(tmp_path / "a b%")
    schema = "name string, value double"
    table = PartitionedTable(spark, table_dir, schema, ("name",))
    table.replace(create_dataframe(spark, [(name, 1.0) for name in "abcd"], schema))
    Path(table_dir, "name=a", "_note").write_text("kept")
    partitions_df = create_dataframe(spark, ["a", "c"], "name string")
    original_files = data_files(table_dir)
    assert (
        "<= c)"
        in get_physical_plan(table.read_matching(partitions_df)).split(
            "PartitionFilters"
        )[1]
    )
    table.withdraw(partitions_df)
    assert collect_sorted_rows(spark.read.parquet(table_dir), "name") == [
        ("b",),
        ("d",),
    ]
    assert (
        data_files(table_dir) == original_files
        and Path(table_dir, "name=a", "_note").read_text() == "kept"
    )


@pytest.mark.parametrize("partition", [(), ("",), ("01/../..",)])
def test_replace_rejects_paths_outside_a_partition(spark, folder, partition):
    with pytest.raises(ValueError):
        PartitionedTable(spark, folder, SCHEMA, ("key",)).replace(
            spark.range(0), [partition]
        )


def test_temporary_staging_uses_scratch_root_and_is_cleaned_up(spark):
    with scratch.short_lived_stages():
        path = scratch.stage(spark.range(3, numPartitions=1), "numbers").inputFiles()[0]
        assert scratch.get_scratch_root(spark).removeprefix("file:") in path
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_external_scored_files_are_conformed_to_schema(spark, tmp_path):
    external_data = {
        "id_timestamp": ["2025_05_01_10_10_00"],
        "h3_cell": ["a"],
        "prev_1_hour_cnt": [2.0],
        "2_weeks_back_moving_avg": [1.5],
        "trip_count": [float("nan")],
        "note": ["unused"],
    }
    pq.write_table(pa.table(external_data), tmp_path / "scored.parquet")
    scored_df = read_scored_files(spark, str(tmp_path / "scored.parquet"))
    assert scored_df.dtypes == create_dataframe(spark, [], SCORED_SCHEMA).dtypes
    columns = (
        "prev_1_hour_cnt",
        "moving_avg_2_weeks_back",
        "trip_count",
        "prediction_date_time_end",
    )
    assert collect_sorted_rows(scored_df, *columns, "boundary") == [
        (2, 1.5, None, utc("2025-05-01T11:10"), None)
    ]
