"""Edge-case input rows for the jobs. All are synthetic, and some are deliberately malformed."""

from datetime import date, timedelta
from math import inf, nan

from tests.support import get_cell_centre, record, utc

RING = [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0], [1.0, 2.0]]


def exported(start, coordinates=(15.0, -17.0), file=None, trip_id=1):
    return trip_id, file or f"data-{start[:7]}-01.json", start, *coordinates, None


def scored(anchor, cell, actual, predicted, ring=RING, feature=1):
    start = utc(anchor)
    features = (
        (feature,) * 3 + (None if feature is None else feature / 4,) * 6 + (feature,)
    )
    key = f"{start:%Y_%m_%d_%H_%M_%S}", cell
    return *key, start, start + timedelta(hours=1), *features, actual, predicted, ring


def _build_export_json(*starts):
    return f"[{', '.join(map(record, starts))}]"


_RAW_TRIPS = [
    # Leap days, and one-hour windows that cross into or out of them.
    *[
        exported(f"{day}T{time}Z", get_cell_centre(50, 50))
        for day in (
            "2023-02-28",
            "2023-03-01",
            "2024-02-28",
            "2024-02-29",
            "2024-03-01",
        )
        + ("2025-02-21", "2025-02-22", "2025-02-28", "2025-03-01")
        for time in ("00:00:00", "00:20:00", "23:40:00")
    ],
    # Both sides of the training cutoff and of the forecast anchor.
    exported("2025-04-30T23:59:59.9999999Z"),
    exported("2025-05-01T00:00:00Z", file="data-2025-04-01.json"),
    exported("2025-05-01T10:09:59.999999Z"),
    exported("2025-05-01T10:10:00Z"),
    exported("2025-04-24T11:10:00Z", get_cell_centre(60, -60)),
    # A time in the daylight saving gap of the test session's time zone.
    exported("2024-10-06T02:30:00"),
    exported("2000-01-01T00:00+18:00", file="data-2025-01-01.json"),
    exported("2099-12-31T23:59:59-18:00", file="data-2025-01-01.json"),
    exported("2025-02-30T10:00:00Z"),
    *[
        exported("2025-04-10T12:00:00Z", coordinates)
        for coordinates in [
            (90, 180),
            (-90, -180),
            (0.0, 0.0),
            (-0.0, -0.0),
            (inf, 0),
            (nan, 0),
        ]
    ],
    *[
        exported("2025-04-10T12:00:00Z", file=name)
        for name in (
            "data-2025-13-01.json",
            "data-2025-04-01.json\n",
            " ",
            "data-0000-01-01.json",
        )
    ],
    exported(None, file="only-rejects"),
    *[exported("2025-03-03T08:00:00Z", get_cell_centre(3, 3))] * 300,
]

_SAMPLE_TRIPS_JSON = _build_export_json(
    "2024-01-05T10:00:00Z", "2024-01-05T10:00:00Z", "2023-12-31", "later"
)
_TRIP_FILES = [
    (file_id, depot, name, utc(delivered_at), text)
    for file_id, (depot, name, delivered_at, text) in enumerate(
        [
            ("north", "data-2024-01-01.json", "2024-02-01", _SAMPLE_TRIPS_JSON),
            ("north", "data-2024-01-01.json", "2024-02-02", _SAMPLE_TRIPS_JSON[:-1]),
            ("north", "data-2024-01-01.json", "2024-02-03", _SAMPLE_TRIPS_JSON + " []"),
            ("north", "data-2024-02-01.json", "2024-03-01", _SAMPLE_TRIPS_JSON),
            ("north", "data-2024-02-01.json", "2024-03-01", " [\n] "),
            ("north", "data-2024-03-01.json", "2024-04-01", "[null]"),
            (
                "north",
                "data-2024-04-01.json",
                "2024-05-01",
                f"[{record('2024-04-05')}, 7]",
            ),
            ("north", "data-2024-05-01.json", "2024-06-01", record("2024-05-05")),
            (
                "north",
                "data-2024-06-01.json",
                "2024-07-01",
                "[{}, " + _SAMPLE_TRIPS_JSON[1:],
            ),
            (
                "North ",
                "data-2024-01-01.json",
                "2024-02-01",
                f"[{record('2024-01-05', 15, -17)}]",
            ),
            ("a/b=c", "data-1999-01-01.json", "2024-02-01", _SAMPLE_TRIPS_JSON),
            ("", "data-2024-13-01.json", "2024-02-01", _SAMPLE_TRIPS_JSON),
        ]
    )
]

_TRIP_FEED = [
    (message_id, utc(received_at), payload)
    for message_id, (received_at, payload) in enumerate(
        [
            ("2025-06-01T00:00:00", None),
            ("2025-06-03T10:10:00", record("2025-06-03T10:05:00Z")),
            ("2025-06-03T10:09:59.999999", record("2025-06-03T10:00:00Z")),
            ("2025-06-03T11:30:00", record("2025-06-03T10:55:00Z")),
            ("2025-06-03T12:00:00", record("2025-06-03T12:00:00.5Z")),
            ("2025-06-04T08:00:00", record("2025-06-09T08:00:00Z")),
            ("2025-06-04T08:00:00", record("2099-06-09T08:00:00Z")),
            ("2025-06-05T08:00:00", record("2024-06-05T09:00:00Z")),
            # Late-arriving records that change the week's busiest cell partway through a day.
            *[
                (
                    "2025-06-10T12:04:00",
                    record("2025-06-08T20:30:00Z", *get_cell_centre(9, 9)),
                )
            ]
            * 40,
            ("2025-06-11T00:00:00", record("2025-06-10T23:00:00Z", "15.0")),
            ("2025-06-11T00:00:00", record("2025-06-10T23:00:00Z", True)),
            ("2025-06-11T00:00:00", record("2025-06-10T23:00:00Z") + "}"),
            ("2025-06-11T00:00:00", f"[{record('2025-06-10T23:00:00Z')}]"),
            ("2025-06-21T23:00:00", record("2025-06-21T23:00:00Z")),
            ("2025-06-22T00:00:00", "ping"),
        ]
    )
]

_SNAPSHOT_REQUESTS = [
    (1, "2024-02-29", "23:39:59", None),
    (2, "2025-02-28", "23:30:00", "score"),
    (3, "2025-02-28", "23:31:00", "Score"),
    (4, "2025-02-29", "10:00:00", "train"),
    (5, "2025-02-28", "24:00:00", "train"),
    (6, "2025-02-28 ", "10:00:00", "train"),
    (7, "2000-01-07", "06:00:00", "train"),
]

_MODEL_NODES = [
    (date(2025, 5, 20), 0, 0, "leaf", 0.0, -1, -1, 2.5),
    # Child nodes with lower IDs than their parent, and thresholds exactly equal to input values.
    (date(2025, 6, 15), 0, 0, "prev_1_hour_cnt", 1.0, 4, 3, 0.0),
    (date(2025, 6, 15), 0, 4, "is_weekend", 0.0, 2, 1, 0.0),
    (date(2025, 6, 15), 0, 1, "leaf", 0.0, -1, -1, -1.5),
    (date(2025, 6, 15), 0, 2, "leaf", 0.0, -1, -1, 0.5),
    (date(2025, 6, 15), 0, 3, "leaf", 0.0, -1, -1, 3.5),
    (date(2025, 6, 15), 1, 0, "leaf", 0.0, -1, -1, 1.0),
]

_FORECAST_LOG = [
    ("2025_06_08_01_00_00", "0_0", 1.5, utc("2025-06-08T01:01")),
    ("2025_06_08_01_00_00", "0_0", None, utc("2025-06-08T02:01")),
    ("2025_06_08_01_10_00", "0_0", 2.5, utc("2025-06-08T01:11")),
    ("2025_06_08_01_10_00", "gone", -0.75, utc("2025-06-08T01:11")),
    ("2025_06_08_01_10_00", "between", 1.0, utc("2025-06-08T01:12")),
    *[("2025_06_08_01_10_00", "0_0", 1.5, utc("2025-06-08T01:13"))] * 3,
    ("2025_06_08_01_10_00", "", 1e9, utc("2025-06-08T01:13")),
    ("2025_06_08_01_10_00", 'odd\n"cell"', 1e-300, utc("2025-06-08T01:13")),
]

_SCORED_HISTORY = [
    # A month that predates all models, with constant labels and exact predictions.
    scored("2024-02-29T23:50", "a", 2, 2.0),
    scored("2024-02-29T23:50", "B", 2, 2.0),
    scored("2024-03-01T00:00", "a", None, 0.125, feature=None),
    scored("2024-03-01T00:00", "é", 0, -0.001, ring=[]),
    scored("2024-03-01T00:10", "a", 0, -0.0, ring=RING[:3] + RING[:1] + RING[1:2]),
    scored("2024-07-01T00:00", "a", 1, nan, ring=None),
    scored("2024-07-01T00:00", "b", 1, None),
    *[scored("2024-10-05T16:30", "a", 1, -1.0)] * 3,
    *[
        scored("2024-10-05T16:30", cell, 3, 2.675)
        for cell in ("b", "C", "d", "～", "\U0001f695")
    ],
    scored("2024-10-05T16:30", "g", 40, 2.5),
]

_CELL_LOOKUPS = [
    (1, "2024_10_05_16_30_00", "a"),
    (2, "2024_10_05_16_30_00", "a"),
    (3, "2024_10_05_16_30_00", "A"),
    (4, "2024_07_01_00_00_00", "a"),
    (5, "2024_03_01_00_00_00", "a"),
    (6, None, None),
]

EDGE_CASE_ROWS = {
    "raw_trips": _RAW_TRIPS,
    "trip_files": _TRIP_FILES,
    "trip_feed": _TRIP_FEED + _TRIP_FEED[:3],
    "snapshot_requests": _SNAPSHOT_REQUESTS,
    "model_nodes": _MODEL_NODES,
    "forecast_log": _FORECAST_LOG,
    "scored_history": _SCORED_HISTORY,
    "cell_lookups": _CELL_LOOKUPS,
}
