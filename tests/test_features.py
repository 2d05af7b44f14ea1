import random
from collections import Counter
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import col, count, count_if, lit, substring

from hexdemand.columns import CALENDAR_FLAGS, FEATURE_COLUMNS
from hexdemand.operators.anchors import Anchors
from hexdemand.operators.buckets import count_buckets, count_buckets_as_received
from hexdemand.operators.examples import build_model_matrix, random_split
from hexdemand.operators.features import build_features, stage_buckets
from hexdemand.periods import add_months, slot_at
from hexdemand.queries.features import train_test_split
from hexdemand.sources.scratch import stage
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    create_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    create_trips_df,
    utc,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def compute_snapshot_rows(spark, trips, as_of):
    features_df = build_features(
        count_buckets(create_trips_df(spark, trips)), Anchors.at(utc(as_of))
    )
    return collect_sorted_rows(features_df, "h3_cell", *FEATURE_COLUMNS, "trip_count")


def compute_brute_force_features(trips, anchor):
    """Yield reference feature rows for one anchor by counting (cell, start) pairs in Python."""

    def count_trips(cell, window_start, window_end):
        return sum(
            trip_cell == cell and window_start <= start < window_end
            for trip_cell, start in trips
        )

    cells = {cell for cell, _ in trips}
    midnight = utc(str(anchor.date()))
    year_ago = anchor - (anchor.date() - add_months(anchor.date(), -12))
    for cell in cells:
        lags = [
            count_trips(cell, anchor - k * HOUR, anchor - (k - 1) * HOUR)
            for k in (1, 2, 3)
        ]
        counts_by_lag_days = Counter(
            (anchor.date() - start.date()).days
            for trip_cell, start in trips
            for k in range(1, 8)
            if trip_cell == cell and anchor <= start + 7 * k * DAY <= anchor + HOUR
        )
        averages = [
            mean(
                [
                    n
                    for lag_days, n in counts_by_lag_days.items()
                    if 7 * week <= lag_days <= 7 * (week + 3)
                ]
                or [0]
            )
            for week in (1, 2, 3, 4)
        ]
        popularity = [
            count_trips(cell, window_start, midnight)
            / max(1, *[count_trips(c, window_start, midnight) for c in cells])
            for window_start in (
                midnight - 7 * DAY,
                utc(str(add_months(anchor.date(), -1))),
            )
        ]
        if lags[0] or any(averages):
            values = [*(lags if lags[0] else [0, 0, 0]), *averages, *popularity]
            label = count_trips(cell, anchor, anchor + HOUR) or None
            yield anchor, cell, *values, count_trips(
                cell, year_ago, year_ago + HOUR
            ), label


def generate_starts_near_midnights(rng, midnight, n):
    """Generate start times near midnight on feature lookback dates; about half fall on an anchor."""
    lookback_days = [
        0,
        0,
        0,
        1,
        2,
        6,
        7,
        8,
        14,
        21,
        28,
        29,
        30,
        31,
        35,
        42,
        49,
        50,
        364,
        365,
        366,
        367,
    ]
    return [
        midnight
        - rng.choice(lookback_days) * DAY
        + timedelta(minutes=5 * rng.randint(-40, 20))
        for _ in range(n)
    ]


def test_window_boundaries_and_candidate_cells(spark):
    trips = [
        ("A", "2025-05-01T09:10:00", 1),
        ("A", "2025-05-01T10:09:59", 1),
        ("A", "2025-05-01T09:09:59", 1),
        ("A", "2025-05-01T07:10:00", 1),
        ("A", "2025-05-01T10:10:00", 1),
        ("A", "2025-05-01T11:10:00", 1),
        ("A", "2025-04-24T10:10:00", 2),
        ("A", "2025-04-24T11:10:00", 1),
        ("A", "2025-04-10T10:30:00", 1),
        ("A", "2024-05-01T10:10:00", 1),
        ("A", "2024-05-01T11:10:00", 1),
        ("empty last hour", "2025-05-01T08:30:00", 1),
        ("empty last hour", "2025-04-17T10:20:00", 1),
        ("label only", "2025-05-01T10:30:00", 1),
        ("year ago only", "2024-05-01T10:30:00", 1),
        ("busiest", "2025-04-30T03:00:00", 5),
        ("seventh week", "2025-03-13T10:15:00", 1),
    ]
    assert compute_snapshot_rows(spark, trips, "2025-05-01T10:12") == [
        ("A", 2, 1, 1, 2, 1, 1, 0, 0.6, 0.8, 1, 1),
        ("empty last hour", 0, 0, 0, 1, 1, 0, 0, 0, 0.2, 0, None),
        ("seventh week", 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, None),
    ]


def test_window_spanning_midnight_contributes_to_two_dates(spark):
    trips = [
        ("M", "2025-04-24T23:40", 2),
        ("M", "2025-04-25T00:10", 5),
        ("M", "2025-04-17T23:45", 1),
        ("M", "2025-04-18T00:20", 6),
        ("N", "2025-04-25T00:05", 1),
    ]
    assert compute_snapshot_rows(spark, trips, "2025-05-01T23:30") == [
        ("M", 0, 0, 0, 3, 1, 0, 0, 1, 1, 0, None)
    ]


@pytest.mark.parametrize("day", ["2024-02-29", "2024-03-01", "2025-03-01"])
@pytest.mark.parametrize("scattered", [False, True])
def test_features_match_brute_force(spark, day, scattered):
    rng, midnight = random.Random(day), utc(day)
    trips = [
        (rng.choice("aaabbc"), start)
        for start in generate_starts_near_midnights(rng, midnight, 500)
    ]
    anchor_times = [midnight + timedelta(minutes=10 * step) for step in range(-9, 10)]
    anchors = Anchors.between(slot_at(anchor_times[0]), slot_at(anchor_times[-1]))
    if scattered:
        anchor_times = [
            *anchor_times[::4],
            anchor_times[5] - 7 * DAY,
            anchor_times[6] - DAY,
            anchor_times[7] + 365 * DAY,
        ]
        slots_df = create_dataframe(
            spark, [[slot_at(anchor)] for anchor in anchor_times], "slot int"
        )
        anchors = Anchors.from_rows(slots_df, col("slot"))

    trips_df = create_dataframe(
        spark, trips, "h3_cell string, start_date_full timestamp"
    )
    features_df = build_features(stage_buckets(trips_df, anchors), anchors)
    expected = [
        row
        for anchor in anchor_times
        for row in compute_brute_force_features(trips, anchor)
    ]
    actual = collect_sorted_rows(
        features_df,
        "prediction_date_time_start",
        "h3_cell",
        *FEATURE_COLUMNS,
        "trip_count",
    )
    assert actual == sorted(expected)


def test_features_use_only_trips_received_before_anchor(spark):
    rng = random.Random(7)
    midnight = utc("2025-06-10")
    anchor_times = [midnight + timedelta(minutes=10 * step) for step in range(-12, 13)]
    trips = [
        (
            rng.choice("abc"),
            start,
            midnight + timedelta(minutes=5 * rng.randint(-30, 30)),
        )
        for start in generate_starts_near_midnights(rng, midnight, 500)
    ]
    schema = "h3_cell string, start_date_full timestamp, received_at timestamp"
    buckets_df = stage(
        count_buckets_as_received(create_dataframe(spark, trips, schema)), "buckets"
    )
    anchors = Anchors.between(slot_at(anchor_times[0]), slot_at(anchor_times[-1]))
    expected = [
        row[:-1]
        for anchor in anchor_times
        for row in compute_brute_force_features(
            [trip[:2] for trip in trips if trip[2] < anchor], anchor
        )
    ]
    features_df = build_features(buckets_df, anchors, labelled=False)
    assert_scalable_plan(features_df)
    assert collect_sorted_rows(
        features_df, "prediction_date_time_start", "h3_cell", *FEATURE_COLUMNS
    ) == sorted(expected)


def test_feature_rows_are_never_shuffled(spark):
    anchors = Anchors.of_dates(date(2025, 2, 1), date(2025, 4, 30))
    buckets_df = stage_buckets(
        create_trips_df(spark, [("A", "2025-03-01T10:00", 1)]), anchors
    )
    features_df = build_features(buckets_df, anchors)
    assert_scalable_plan(features_df)
    assert "ShuffledHashJoin" not in get_physical_plan(features_df)
    plan_above_scan = get_physical_plan(features_df).split("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1
    assert plan_above_scan.split("Exchange")[0].count("Generate explode") == 2


def test_saturday_4am_sets_only_weekend_flag(spark):
    buckets_df = count_buckets(create_trips_df(spark, [("A", "2025-05-03T03:30", 1)]))
    example = build_model_matrix(
        build_features(buckets_df, Anchors.at(utc("2025-05-03T04:00")))
    ).first()
    assert [flag for flag in CALENDAR_FLAGS if example[flag]] == ["is_weekend"]
    assert example.trip_count == 0


def test_split_is_deterministic_and_holds_out_20_percent_per_group(spark, data_root):
    split_df = train_test_split(spark, str(data_root / "sf0.01"))
    for group_key in (lit("all"), substring("id_timestamp", 1, 7), col("h3_cell")):
        counts_df = split_df.groupBy(group_key).agg(
            count("*"), count_if(col("split_name") == "test")
        )
        for _, n, n_test in counts_df.collect():
            assert abs(n_test - 0.2 * n) <= 2 * n**0.5 + 1
    keys_df = split_df.drop("split_name").repartition(7)
    assert_same_rows(keys_df.select("*", random_split()), split_df)
    assert not keys_df.select("*", random_split(seed=1)).exceptAll(split_df).isEmpty()
