import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from hexdemand.llm.components import SpanningForest, with_components
from hexdemand.llm.groups import (
    skew_join_groups,
    anti_join_groups,
    salt_groups,
    with_offsets,
)
from hexdemand.llm.matrices import compute_gram_matrix
from tests.llm.support import reference_connected_components
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr("if(id < 1000, -1, id % 500) AS key", "id")


def test_skew_join_matches_regular_join(skewed):
    groups = skewed.groupBy("key").count().filter("key != 7")
    joined_df = skew_join_groups(skewed, groups, ["key"], "count", max_broadcast=10)
    assert_same_rows(joined_df, skewed.join(groups, "key"))


def test_anti_join_returns_unmatched_rows(skewed):
    groups = skewed.groupBy("key").count().filter("key != 7")
    unmatched_df = anti_join_groups(skewed, groups, ["key"], "count", max_broadcast=10)
    assert_same_rows(unmatched_df, skewed.filter("key = 7"))


def test_offsets_match_window_running_sum(skewed):
    sized_df = skewed.withColumn("size", col("id") % 7)
    actual = with_offsets(sized_df, "key", [floor(col("id") / 10)], ["id"], "size")
    offset_expr = "sum(size) OVER (PARTITION BY key ORDER BY id) - size AS offset"
    assert_same_rows(actual, sized_df.selectExpr("*", offset_expr))


def test_salting_splits_only_large_groups(skewed):
    salted_counts = (
        salt_groups(skewed, ["key"], "id", 100).groupBy("key", "part").count()
    )
    assert tuple(salted_counts.agg(count("*"), F.sum("count")).first()) == (
        500 + 10,
        3000,
    )
    assert salted_counts.agg(F.max("count")).first()[0] < 150


def test_components_match_reference_for_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled, shuffled[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        *((rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)),
    ]
    dirty_edges_df = create_dataframe(
        spark, [*edges, *edges[:5], (5, None), (None, None)], "id long, other long"
    )
    actual = with_components(spark.range(-300, 310), dirty_edges_df)
    assert dict(collect_sorted_rows(actual)) == reference_connected_components(
        range(-300, 310), edges
    )


def test_components_handle_high_degree_node(spark):
    edges = spark.range(1, 20_000).selectExpr("id", "if(id < 5, id - 1, 4) AS other")
    component_sizes = (
        with_components(spark.range(20_001), edges).groupBy("component_id").count()
    )
    assert collect_sorted_rows(component_sizes) == [(0, 20_000), (20_000, 1)]


def test_spanning_forest_roots_each_component_at_smallest_node():
    edges = np.random.default_rng(1).integers(0, 400, (300, 2))
    forest = SpanningForest(400)
    for batch in np.array_split(edges, 3):
        forest.link(*batch.T)
    assert dict(enumerate(forest.roots)) == reference_connected_components(
        range(400), edges.tolist()
    )


def test_distributed_gram_matrix_matches_numpy(spark):
    matrix = np.random.default_rng(1).normal(size=(5000, 3))
    df = create_dataframe(
        spark, [[row] for row in matrix.tolist()], "row array<double>"
    ).repartition(2)
    actual = compute_gram_matrix(df, col("row"), np.square, 3)
    np.testing.assert_allclose(actual, np.square(matrix).T @ np.square(matrix))
