"""Compare each query with its reference SQL on edge-case rows and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from hexdemand.queries.catalog import all_queries
from tests.support import assert_same_rows, assert_scalable_plan, run_sql

QUERIES = all_queries()


def get_sql_statement(query_name: str) -> str | None:
    sql_module = importlib.import_module(f"{QUERIES[query_name].__module__}_sql")
    return getattr(
        sql_module,
        query_name.removeprefix("stream_").removeprefix("approx_").upper(),
        None,
    )


@pytest.fixture(scope="class")
def started(request, spark):
    """Submit the test class's selected queries and yield their futures by query name.

    The queries run concurrently because small jobs spend most of their time waiting.
    The plan of every DataFrame they stage or store is validated before it is written.
    """
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable_plan(df)
        original_init(writer, df)

    data_dir = request.getfixturevalue(request.cls.tables)
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield {
            name: pool.submit(QUERIES[name], spark, data_dir) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


class TestOddRows:
    tables = "odd_dir"

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if get_sql_statement(name)]
    )
    def test_query_matches_reference_sql(self, started, odd_dir, name):
        expected = run_sql(odd_dir, get_sql_statement(name))
        assert expected.num_rows > 0
        assert_scalable_plan(started[name].result())
        assert_same_rows(started[name].result(), expected)
