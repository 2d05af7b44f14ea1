"""Map layer tests. Boundaries are the widest column, so only duplicate rows may shuffle them."""

from hexdemand.operators.viewer import map_layer
from hexdemand.sources.tables import read_table
from tests.support import get_physical_plan, collect_sorted_rows, utc, write_tables

RING = [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0], [1.0, 2.0]]


def build_map_layer(spark, data_dir, cells):
    window_bounds = utc("2025-05-01T10:00"), utc("2025-05-01T11:00")
    rows = [
        ("2025_05_01_10_00_00", cell, *window_bounds, *[None] * 10, 1, 0.5, RING)
        for cell in cells
    ]
    return map_layer(
        read_table(spark, write_tables(data_dir, scored_history=rows), "scored_history")
    )


def test_history_without_duplicates_is_not_shuffled(spark, tmp_path):
    layer_df = build_map_layer(spark, tmp_path, ["a", "b"])
    assert "Exchange" not in get_physical_plan(layer_df)
    assert collect_sorted_rows(layer_df, "h3_cell") == [("a",), ("b",)]


def test_duplicate_rows_produce_one_polygon(spark, tmp_path):
    layer_df = build_map_layer(spark, tmp_path, ["a", "b", "b", None, None])
    lat_lon_ring = [pair[::-1] for pair in RING]
    assert collect_sorted_rows(layer_df, "h3_cell", "locations") == [
        (cell, lat_lon_ring) for cell in (None, "a", "b")
    ]
