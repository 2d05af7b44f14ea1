"""Tests for change detection between two versions of the feature store."""

from datetime import date

from hexdemand.plans import feature_store
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows, utc

SCHEMA = (
    "id_timestamp string, h3_cell string, prediction_date_time_start timestamp, "
    "h3_cell_1_week_popularity double, prev_1_hour_cnt bigint, trip_count bigint"
)


def create_features_df(spark, *rows):
    timestamped_rows = [
        (f"2025_03_0{day}_10_00_00", cell, utc(f"2025-03-0{day}T10:00"), *values)
        for day, cell, *values in rows
    ]
    return create_dataframe(spark, timestamped_rows, SCHEMA)


def test_counts_unchanged_new_and_expired_dates_without_join(spark):
    unchanged_rows = [(2, "A", 0.5, 1, None), (2, "B", 1.0, 2, 3)]
    old_df = create_features_df(spark, (1, "A", 0.5, 1, 1), *unchanged_rows)
    new_df = create_features_df(spark, *reversed(unchanged_rows), (3, "A", 0.5, 1, 1))
    changes_df = feature_store.compare_features(old_df, new_df)
    assert "Join" not in get_physical_plan(changes_df)
    assert collect_sorted_rows(changes_df) == [
        (date(2025, 3, 1), 0, 0, 1, 0),
        (date(2025, 3, 2), 0, 0, 0, 2),
        (date(2025, 3, 3), 1, 0, 0, 0),
    ]


def test_detects_swapped_nulls_and_values_but_ignores_rounding_error(spark):
    old_rows = [
        (1, "A", 0.5, 1, None),
        (2, "A", 0.5, 1, 1),
        (3, "A", 0.5, 1, 1),
        (3, "B", 0.5, 1, 2),
    ]
    new_rows = [
        (1, "A", 0.5, None, 1),
        (2, "A", 0.5 + 1e-13, 1, 1),
        (3, "A", 0.5, 1, 2),
    ]
    new_rows.append((3, "B", 0.5, 1, 1))
    assert collect_sorted_rows(
        feature_store.compare_features(
            create_features_df(spark, *old_rows), create_features_df(spark, *new_rows)
        )
    ) == [
        (date(2025, 3, 1), 0, 1, 0, 0),
        (date(2025, 3, 2), 0, 0, 0, 1),
        (date(2025, 3, 3), 0, 2, 0, 0),
    ]
