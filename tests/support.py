"""Helpers for building test rows and comparing tables."""

from __future__ import annotations

import json
import math
import os
import re
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexdemand.sources.commits import CommitLog
from hexdemand.sources.tables import SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def get_cell_centre(q: int, r: int) -> tuple[float, float]:
    """Return the latitude and longitude of a cell's centre on the city grid."""
    return 15 + 2.115 * r / 110.6, -17 + 1.41 * math.sqrt(3) * (q + r / 2) / 107.5


def record(start, latitude=15.0, longitude=-17.0) -> str:
    return json.dumps(
        {
            "SpecifiedStartDate": start,
            "LatitudeStart": latitude,
            "LongitudeStart": longitude,
        }
    )


def create_arrow_table(rows, schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def create_dataframe(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first and timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in arrow_table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet; any not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a tolerance for summation order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    scalar_columns = [
        field.name for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(scalar_columns, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in sorted(actual.column_names, key=float_columns.__contains__):
        actual_col, expected_col = actual[name], expected[name]
        if name in float_columns:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            diff_index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(diff_index, 1).to_pylist()
                == expected.slice(diff_index, 1).to_pylist()
            )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert no Cartesian or nested loop joins, row-wise Python UDFs or single-partition windows."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    assert not re.search(r"Window .*\n.*Exchange SinglePartition", plan)


def create_trips_df(spark: SparkSession, trips) -> DataFrame:
    """Create a DataFrame of valid trips from (cell, start, count) tuples."""
    rows = [(cell, utc(start)) for cell, start, count in trips for _ in range(count)]
    return create_dataframe(spark, rows, "h3_cell string, start_date_full timestamp")


def data_files(directory: str) -> set[str]:
    """Return the relative paths of all part files under a directory."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(monkeypatch, table_suffix: str = ""):
    """Raise `Stopped` before any commit to a table whose path ends with `table_suffix`."""
    original_commit = CommitLog.commit

    def commit_or_raise(log: CommitLog, document: dict) -> None:
        if log.folder.endswith(f"{table_suffix}/_commits"):
            raise Stopped(table_suffix)
        original_commit(log, document)

    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "commit", commit_or_raise)
        yield
