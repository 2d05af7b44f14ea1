"""Tests for approximation accuracy and for operators that partition large groups."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hexdemand.models.rhythms import cluster_profiles
from hexdemand.operators.quality import error_quantiles
from hexdemand.operators.ranks import Distribution
from hexdemand.operators.zones import label_zones
from hexdemand.periods import slot_at
from hexdemand.queries import inputs, reports
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def trips(spark, odd_dir):
    columns = "start_date_full", "h3_cell", "latitude_start", "longitude_start"
    return collect_sorted_rows(inputs.exported_trips(spark, odd_dir), *columns)


def assert_quantile_ranks_within_tolerance(predictions_df, estimates):
    errors_by_month = defaultdict(list)
    abs_error = F.abs(col("trip_count") - col("trip_count_predict"))
    for month, error in collect_sorted_rows(predictions_df, "score_month", abs_error):
        errors_by_month[month].append(error)
        errors_by_month["all"].append(error)
    estimates = collect_sorted_rows(estimates)
    assert len(estimates) == len(errors_by_month)
    for month, n_rows, max_error, *quantiles in estimates:
        month_errors = np.array(errors_by_month[month])
        assert (n_rows, max_error) == (len(month_errors), month_errors.max())
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (month_errors < value).sum() <= (probability + 0.002) * n_rows + 1
            assert (month_errors <= value).sum() >= (probability - 0.002) * n_rows - 1


def test_error_quantiles_are_within_tolerance_on_input_tables(
    spark, data_root, odd_dir
):
    for data_dir in (str(data_root / "sf0.1"), odd_dir):
        estimates_df = reports.approx_error_quantiles(spark, data_dir)
        assert_quantile_ranks_within_tolerance(
            inputs.read_past_predictions(spark, data_dir), estimates_df
        )


def test_error_quantiles_are_within_tolerance_on_skewed_partitions(spark):
    predictions_df = (
        spark.range(0, 200_000, numPartitions=70)
        .filter("id % (1 + id div 5000) = 0")
        .selectExpr(
            "if(id % 7 = 0, '2025-01', '2025-02') AS score_month",
            "0L AS trip_count",
            "sqrt(id) AS trip_count_predict",
        )
    )
    assert_quantile_ranks_within_tolerance(
        predictions_df, error_quantiles(predictions_df)
    )


def test_ranks_are_exact_when_group_spans_multiple_blocks(spark):
    rng = random.Random(3)
    values_by_rank = {
        1: [rng.randrange(50) for _ in range(20)],
        700: [rng.randrange(400) for _ in range(2000)],
        30: [7] * 30,
        2: [1],
    }
    rows = [
        (rank, value) for rank, values in values_by_rank.items() for value in values
    ]
    distribution = Distribution(
        create_dataframe(spark, rows, "wanted int, value int"), ["wanted"], "value"
    )
    assert (
        distribution.counts.filter("wanted = 700").select("block").distinct().count()
        > 2
    )
    assert collect_sorted_rows(distribution.at_rank(col("wanted"))) == sorted(
        (rank, sorted(values)[rank - 1], len(values))
        for rank, values in values_by_rank.items()
        if rank <= len(values)
    )


def test_zone_labels_across_tiles_match_flood_fill(spark):
    rng = random.Random(5)
    layers = {
        "patchy": {
            (q, r) for q in range(-20, 20) for r in range(-20, 20) if rng.random() < 0.5
        },
        "chain": {(q, -q) for q in range(-60, 60)} | {(9, 9)},
    }
    expected = []
    for layer, cells in layers.items():
        unvisited = set(cells)
        while unvisited:
            zone = [min(unvisited)]
            unvisited.remove(zone[0])
            for q, r in zone:
                offsets = ((1, 0), (0, 1), (1, -1), (-1, 0), (0, -1), (-1, 1))
                neighbours = {(q + dq, r + dr) for dq, dr in offsets} & unvisited
                unvisited -= neighbours
                zone += neighbours
            expected += [(layer, f"{q}_{r}", "{}_{}".format(*zone[0])) for q, r in zone]
    cells = create_dataframe(
        spark, [row[:2] for row in expected], "name string, h3_cell string"
    )
    assert collect_sorted_rows(label_zones(cells, "name", tile_side=5)) == sorted(
        expected
    )


@pytest.mark.parametrize("query", [reports.worst_cells, reports.hotspot_hit_rate])
def test_rankings_apply_group_limit_before_shuffle(spark, odd_dir, query):
    limits = [
        line
        for line in get_physical_plan(query(spark, odd_dir)).splitlines()
        if "GroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limits)


def test_few_distinct_profiles_get_separate_clusters(spark):
    early, late = np.eye(16)[:2].tolist()
    rows = [("a", early), ("b", late), ("c", early)]
    clustered_df = cluster_profiles(
        create_dataframe(spark, rows, "h3_cell string, profile array<double>")
    )
    assert collect_sorted_rows(clustered_df) == [("a", 1, 0), ("b", 0, 0), ("c", 1, 0)]
