"""End-to-end tests that run every CLI command in typical workflow order."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from hexdemand import cli
from hexdemand.sources.tables import SCHEMAS
from tests.odd_rows import exported, scored
from tests.support import create_arrow_table, record, utc, write_tables

EXPORT_TABLE_ARGS = "--exports @raw_trips.parquet --format parquet --grid flat"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to `tmp_path` and returns stdout with spaces removed."""
    rng = random.Random(1)
    depot_dir = tmp_path / "depots" / "north"
    depot_dir.mkdir(parents=True)
    for month in ("2025-04", "2025-05"):
        starts = [
            utc(f"{month}-01T09:00") + timedelta(days=day, minutes=rng.randrange(120))
            for day in range(30)
            for _ in range(5)
        ]
        records = ",\n".join(
            record(str(start), 37.3615593, -122.0553238) for start in starts
        )
        (depot_dir / f"data-{month}-01.json").write_text(f"[{records}]")
    write_tables(
        tmp_path,
        raw_trips=[exported("2025-04-30T10:05Z")],
        model_nodes=[(date(2025, 5, 1), 0, 0, "leaf", 0.0, -1, -1, 2.5)],
        snapshot_requests=[(1, "2025-04-30", "10:12:00", "score")],
        scored_history=[scored("2025-03-01T10:00", "a", 4, 2.0)],
    )

    def run_command(command: str) -> str:
        cli.main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_end_to_end_from_json_exports_to_cell_detail_view(run):
    common_args = "--exports @depots/north --models @models"
    assert "|train|" in run(
        f"train {common_args} --run-date 2025-05-01 --n-trees 2 --max-leaves 4"
    )
    forecast_output = run(
        f"forecast {common_args} --as-of 2025-05-01T10:12 --snapshots @seen --results @out"
    )
    assert "|2025_05_01_10_10_00|87283472bffffff|" in forecast_output

    run(f"backtest {common_args} --month 2025-05 --scored @scored")
    view_month_cmd = "view --scored @scored --month 2025-05"
    view_anchor_cmd = f"{view_month_cmd} --anchor 2025_05_01_10_10_00"
    assert "|2025-05|all|" in run(view_month_cmd)
    assert "|87283472bffffff|[[37.3" in run(view_anchor_cmd)
    assert "|prev_1_hour_cnt|" in run(f"{view_anchor_cmd} --cell 87283472bffffff")


def test_seasonal_backtest(run):
    common_args = "--month 2025-05 --scored @scored"
    run(
        f"seasonal-backtest {EXPORT_TABLE_ARGS} --models @models --n-trees 1 {common_args}"
    )
    assert "|2025-05|all|24|" in run(f"view {common_args}")


def test_forecasts_from_bucket_store(run, tmp_path):
    run(f"merge-buckets {EXPORT_TABLE_ARGS} --month 2025-04 --buckets @buckets")
    run(
        "adopt-model --nodes @model_nodes.parquet --run-date 2025-05-01 --models @models"
    )
    common_args = "--buckets @buckets --models @models"
    expected = "|2025_05_07_10_00_00|0_0|"
    stored_cmd = f"forecast-stored {common_args} --as-of 2025-05-07T10:02 --snapshots @seen --results @out"
    assert f"{expected}2.5|2|" in run(stored_cmd)

    (tmp_path / "feed").mkdir()
    feed_table = create_arrow_table(
        [(1, utc("2025-05-07T10:00"), None)], SCHEMAS["trip_feed"]
    )
    pq.write_table(feed_table, tmp_path / "feed" / "0.parquet")
    live_cmd = f"forecast-live {common_args} --feed @feed --output @live"
    live_output = run(f"{live_cmd} --replay 2025-05-07T10:00 2025-05-07T10:10")
    assert "|2025_05_07_10_00_00|2025-05-01|NULL|1|2.5|2|" in live_output


def test_feature_commands(run):
    common_args = f"{EXPORT_TABLE_ARGS} --features @features --run-date"
    assert "|2025_04_30_10_10_00|0_0|1|" in run(f"backfill {common_args} 2025-05-01")
    assert "|2025-05-07|6|0|0|0|" in run(f"roll-forward {common_args} 2025-06-01")
    snapshots_cmd = f"snapshots {EXPORT_TABLE_ARGS} --requests @snapshot_requests.parquet --snapshots @seen"
    assert "|score|2025_04_30_10_10_00|0_0|1|" in run(snapshots_cmd)


def test_loading_commands(run):
    ingest_cmd = "ingest --deliveries @depots --run-date 2025-05-01 --output @ingested --grid flat"
    assert "|north|2025-04|" in run(ingest_cmd)
    load_output = run("load-exports --exports @depots/north --output @loaded")
    assert "|array|NULL|150|0|2025-04|" in load_output
    refresh_output = run(
        "refresh-buckets --deliveries @depots --buckets @buckets --grid flat"
    )
    assert "|north/data-2025-05-01.json|" in refresh_output
    assert "|2025-03|1|0|" in run(
        "publish-scored --files @scored_history.parquet --scored @scored"
    )
    assert "|2025-03|all|1|0.5|" in run(
        "query --name accuracy_report --tables @ --save @report"
    )
