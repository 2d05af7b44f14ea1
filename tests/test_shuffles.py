"""Test steps that must keep shuffled rows small so shuffle size does not exceed input size."""

import json

from hexdemand.sources import json_layouts
from tests.support import collect_sorted_rows


def test_columnar_json_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    trip_ids = {n: n for n in range(500)}
    json_text = json.dumps(
        {
            "TripId": trip_ids,
            "SpecifiedStartDate": dict.fromkeys(trip_ids, "2025-01-05"),
        }
    )
    for file_name in ("part 0", "part%201"):
        (tmp_path / file_name).write_text(json_text)
    monkeypatch.setattr(json_layouts, "GATHERED_BYTES_PER_TASK", len(json_text) // 5)
    records_df = json_layouts.read_columns(spark, [str(tmp_path)])
    assert records_df.rdd.getNumPartitions() >= 10
    actual_ids = collect_sorted_rows(
        records_df.filter("record IS NOT NULL"), "record.TripId"
    )
    assert actual_ids == [(n,) for n in trip_ids for _ in range(2)]
    assert json_layouts.find_malformed_files(records_df).isEmpty()
