"""Test reports and calendar flags against hand-computed expected values."""

from datetime import date
from math import sqrt

import pytest

from hexdemand.columns import CALENDAR_FLAGS
from hexdemand.queries import features, reports
from tests.odd_rows import exported, scored
from tests.support import collect_sorted_rows, utc, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def logged(anchor, cell, prediction, written_at="2025-06-02"):
    return f"{utc(anchor):%Y_%m_%d_%H_%M_%S}", cell, prediction, utc(written_at)


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_model_matrix_sets_every_calendar_flag(run):
    cases = {
        "2025-05-05T02:50": {"is_monday", "is_late_night"},
        "2025-05-06T06:00": {"is_tuesday", "is_morning"},
        "2025-05-07T11:50": {"is_wednesday", "is_late_morning"},
        "2025-05-08T12:00": {"is_thursday", "is_midday"},
        "2025-05-09T17:50": {"is_friday", "is_afternoon"},
        "2025-05-10T03:00": {"is_weekend"},
        "2025-05-10T18:00": {"is_weekend", "is_evening"},
        "2025-05-11T23:50": {"is_weekend", "is_sunday", "is_late_evening"},
    }
    assert set().union(*cases.values()) == set(CALENDAR_FLAGS)
    matrix_df = run(
        features.model_matrix,
        scored_history=[scored(anchor, "a", 1, 1.0) for anchor in cases],
    )
    actual_flags = [
        {flag for flag in CALENDAR_FLAGS if row[flag]}
        for row in sorted(matrix_df.collect())
    ]
    assert actual_flags == list(cases.values())


def test_forecast_interval_margin_uses_previous_month_errors(run):
    history = [
        *(
            scored("2025-01-05T10:00", f"c{error}", 1 + error, 1.0)
            for error in range(11)
        ),
        *(
            scored("2025-02-05T10:00", f"c{actual}", actual, 1.0)
            for actual in (None, 10, 11)
        ),
        scored("2025-02-05T10:00", "busy", 9, 8.5),
        scored("2025-04-05T10:00", "after a gap", 1, 1.0),
    ]
    assert collect_sorted_rows(
        run(reports.forecast_intervals, scored_history=history)
    ) == [
        ("2025-01", 1, 11, 0, None, None),
        ("2025-02", 1, 3, 11, 9.0, 2),
        ("2025-02", 5, 1, 0, None, None),
        ("2025-04", 1, 1, 0, None, None),
    ]


def test_skill_scores_against_baselines(run):
    history = [
        scored("2025-01-05T10:00", "a", 4, 3.0, feature=4),
        scored("2025-01-05T10:00", "b", None, 1.0, feature=None),
        scored("2025-01-05T10:00", "unscored", 50, None),
    ]
    skill_df = run(reports.baseline_skill, scored_history=history).drop("score_month")
    assert collect_sorted_rows(skill_df) == approx_rows(
        ("last_hour", 2, 0, 0, None),
        ("model", 2, 1, 1, 0),
        ("weekly_average", 2, 1.5, sqrt(4.5), 1 / 3),
        ("year_ago", 2, 0, 0, None),
        ("zero", 2, 2, sqrt(8), 0.5),
    )


def test_drift_is_scaled_by_previous_month_stddev(run):
    labels_by_month = {"01": (None, 4), "02": (5, 5), "03": (1, 3), "05": (0, 0)}
    history = [
        scored(f"2025-{month}-05T10:00", cell, actual, 1.0)
        for month, labels in labels_by_month.items()
        for cell, actual in zip("ab", labels)
    ]
    drift_df = run(features.feature_drift, scored_history=[*history, history[0]])
    assert collect_sorted_rows(
        drift_df.filter("feature = 'trip_count'").drop("feature")
    ) == approx_rows(
        ("2025-01", 2, 2, 2, 0.5, None),
        ("2025-02", 2, 5, 0, 0, 1.5),
        ("2025-03", 2, 2, 1, 0, None),
        ("2025-05", 2, 0, 0, 1, None),
    )


def test_cell_active_a_year_ago_is_added_unless_already_a_candidate(run):
    trips = [exported("2024-04-10T10:00Z"), exported("2025-04-28T10:05Z")]
    assert collect_sorted_rows(run(features.year_ago_candidates, raw_trips=trips)) == [
        (date(2025, 4, day), "0_0", *((138, 6, 6) if day == 28 else (144, 0, 0)))
        for day in range(1, 31)
    ]


def test_navigation_stays_within_a_month(run):
    rows = [
        ("01-01T00:00", "a"),
        *[("01-09T00:00", cell) for cell in "aab"],
        ("01-31T23:50", "a"),
    ]
    history = [
        scored(f"2025-{anchor}", cell, 1, None)
        for anchor, cell in [*rows, ("02-01T00:00", "a")]
    ]
    first = "2025_01_01_00_00_00"
    middle = "2025_01_09_00_00_00"
    last = "2025_01_31_23_50_00"
    february_anchor = "2025_02_01_00_00_00"
    assert collect_sorted_rows(
        run(reports.anchor_navigation, scored_history=history)
    ) == [
        (first, "2025-01", 0, first, middle, 1),
        (middle, "2025-01", 1, first, last, 2),
        (last, "2025-01", 2, middle, last, 1),
        (february_anchor, "2025-02", 0, february_anchor, february_anchor, 1),
    ]
