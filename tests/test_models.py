import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from hexdemand.columns import KEY_COLUMNS, LAG_COLUMNS, RAW_PREDICTION_COLUMN
from hexdemand.functions.scores import error_metrics
from hexdemand.models.trees import TreeModels
from hexdemand.queries import inputs, models_sql
from hexdemand.sources.scratch import stage
from hexdemand.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    return stage(inputs.read_past_examples(spark, data_dir), "examples")


def compute_error_metrics(predictions_df, *group_cols):
    metrics = error_metrics(col("trip_count"), col(RAW_PREDICTION_COLUMN))
    return predictions_df.groupBy(*group_cols).agg(*metrics).collect()


def count_examples_between(examples_df, start, end):
    return examples_df.filter(col("id_timestamp").between(start, end)).count()


def test_model_archive_exceeding_broadcast_limit_scores_without_shuffle(spark, odd_dir):
    nodes_df = read_table(spark, odd_dir, "model_nodes")
    max_model_nodes = max(
        node_count for _, node_count in nodes_df.groupBy("id_date").count().collect()
    )
    assert nodes_df.count() > 3 * max_model_nodes
    examples_df = stage(inputs.read_past_examples(spark, odd_dir), "examples")
    predictions_df = TreeModels(
        nodes_df, max_broadcast_nodes=max_model_nodes
    ).predict_in_force(examples_df)
    assert not re.search("Exchange|Generate|Join", get_physical_plan(predictions_df))
    expected = run_sql(odd_dir, models_sql.HISTORY_RESCORING).drop_columns(
        "trip_count_predict"
    )
    assert_same_rows(predictions_df.select(expected.column_names), expected)
    with pytest.raises(ValueError, match="too large"):
        TreeModels(nodes_df, max_broadcast_nodes=max_model_nodes - 1).predict_in_force(
            examples_df
        )
