import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hexdemand.session import session_builder
from hexdemand.sources.tables import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import create_arrow_table, write_tables

# The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large UTC offset and DST to catch time zone-dependent results.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = (
        session_builder("hexdemand-tests")
        .master("local[8,2]")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, data_root, tmp_path_factory) -> str:
    """Write the smallest dataset with edge-case rows appended and return its directory."""
    folder = tmp_path_factory.mktemp("odd")
    for name, schema in SCHEMAS.items():
        edge_cases = create_arrow_table(EDGE_CASE_ROWS[name], schema)
        base_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")
