import json
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, concat_ws, struct

from hexdemand import periods
from hexdemand.functions import clock, display, parsing, records, scores
from tests.support import create_dataframe, record, collect_sorted_rows, utc


def apply(spark, values, value_type, column_fn):
    df = create_dataframe(
        spark, list(enumerate(values)), f"position int, value {value_type}"
    )
    return [
        result
        for _, result in collect_sorted_rows(df, "position", column_fn(col("value")))
    ]


VALID_START_TIMES = {
    "2025-05-01T01:30:00+02:00": "2025-04-30T23:30",
    "2025-05-01T10:00:00": "2025-05-01T10:00",
    "2025-05-01 10:12": "2025-05-01T10:12",
    "2025-05-01T10:12Z": "2025-05-01T10:12",
    "2025-05-01T10:12-00:30": "2025-05-01T10:42",
    "20250501T101200Z": "2025-05-01T10:12",
    "  2024-02-29 ": "2024-02-29T00:00",
    "2025-05-01T10:12:13.9999999999999999999999Z": "2025-05-01T10:12:13.999999",
    "2025-05-01T10:12:13.5": "2025-05-01T10:12:13.5",
    "2000-01-01T00:00:00+18:00": "1999-12-31T06:00",
}
INVALID_START_TIMES = [
    *(
        None,
        "",
        "soon",
        "01/05/2025 10:12",
        "2025-5-1",
        "2025-05",
        "20250501",
        "2025-05-01Z",
    ),
    *(
        "2025-02-29",
        "2025-13-01",
        "2025-00-10",
        "2025-05-00",
        "1999-12-31",
        "2100-01-01",
    ),
    *(
        "2025-05-01T24:00",
        "2025-05-01T10:60",
        "2025-06-30T23:59:60Z",
        "20250501T240000Z",
    ),
    *("2025-05-01T10:12+18:01", "2025-05-01T10:12+05:60", "2025-05-01T10:12+0200"),
    *("2025-05-01t10:12", "2025-05-01T10:12z", "2025-05-01  10:12", "2025-05-01T10"),
    *(
        "2025-05-01T10:12.5",
        "2025-05-01T10:12:13.",
        "2025-05-01T10:12:13,5",
        "20250501T101200",
    ),
    *("2025-05-01\n", "\t2025-05-01", "2025-05-0١"),
]


def test_parses_valid_start_times(spark):
    parsed = apply(
        spark,
        VALID_START_TIMES,
        "string",
        lambda _: parsing.parse_start_timestamp("value"),
    )
    assert parsed == [utc(text) for text in VALID_START_TIMES.values()]


def test_invalid_start_times_parse_to_null(spark):
    parsed = apply(
        spark,
        INVALID_START_TIMES,
        "string",
        lambda _: parsing.parse_start_timestamp("value"),
    )
    assert dict(zip(INVALID_START_TIMES, parsed)) == dict.fromkeys(INVALID_START_TIMES)


def test_clock_functions_match_python_datetime(spark):
    rng = random.Random(1)
    timestamps = [
        datetime(1960, 1, 1, tzinfo=UTC)
        + timedelta(microseconds=rng.randrange(4 * 10**15))
        for _ in range(2000)
    ]

    def format_time_attributes(timestamp):
        slot = clock.timestamp_to_slot(timestamp)
        extractors = (
            clock.month_of,
            clock.day_of_week,
            clock.part_of_day,
            clock.season,
            clock.anchor_id,
        )
        return concat_ws(
            " ",
            *[extract(slot) for extract in extractors],
            clock.format_time_of_day(timestamp),
            clock.anchor_id_to_slot(clock.anchor_id(slot)),
        )

    assert apply(spark, timestamps, "timestamp", format_time_attributes) == [
        f"{t:%Y-%m} {t.weekday()} {t.hour // 3 + 1} {'112223334441'[t.month - 1]} "
        f"{t:%Y_%m_%d_%H}_{t.minute // 10}0_00 {t:%H:%M:%S.%f} {periods.slot_at(t)}"
        for t in timestamps
    ]
    assert apply(spark, [None], "timestamp", format_time_attributes) == [""]


def test_training_period():
    period = periods.TrainingPeriod(date(2025, 6, 1))
    assert (period.first_date, period.cutoff) == (date(2025, 2, 28), date(2025, 5, 31))
    assert (period.dates[::92], len(period.dates)) == (["2025-02-28", "2025-05-31"], 93)
    assert period.export_months[::24] == ["2023-05", "2025-05"]


def test_non_utc_timestamp_maps_to_utc_anchor():
    timestamp = datetime.fromisoformat("2025-05-01T01:19:59+02:00")
    assert periods.anchor_label(periods.slot_at(timestamp)) == "2025_04_30_23_10_00"


def test_rounds_half_to_even(spark):
    values = [0.5, 1.5, 2.5, -0.6, 0.49999999999999994, None]
    assert apply(spark, values, "double", scores.rounded) == [0, 2, 2, -1, 0, None]


def test_accuracy(spark):
    pairs = [[0, 0], [0, 0.25], [4, 2], [0, 3], [1, -1], [1, None]]
    result = apply(
        spark, pairs, "array<double>", lambda pair: scores.accuracy(pair[0], pair[1])
    )
    assert result == [1, 0.75, 0.5, 0, -1, None]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0, 1.0), (1, 1.0), (2, 1.0), (5, 3.0)], (4, 1, 1.5**0.5, 4 / 7)),
        ([(2, 2.0), (2, 2.0)], (2, 0, 0, 1)),
        ([(0, 0.0), (0, 1e-200)], (2, 0, 0, 0)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    metrics = scores.error_metrics(col("actual"), col("predicted"))
    result = (
        create_dataframe(spark, pairs, "actual bigint, predicted double")
        .agg(*metrics)
        .first()
    )
    assert tuple(result) == pytest.approx(expected)


def test_two_decimals_rounds_exact_binary_value(spark):
    values = [step / 1000 for step in range(-3005, 3005, 5)]
    values += [0.125, 2.675, -0.001, -0.0, 1e9, 999999999.995]
    assert apply(spark, values, "double", display.two_decimals) == [
        f"{v:.2f}" for v in values
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        record("then", 15, -1.7e1),
        record(20250501, "15.0", True),
        record(["then"], {"degrees": 15}, None),
        '{"specifiedstartdate": "then", "Extra": {"LatitudeStart": 1}, "LongitudeStart": 2}',
    ]
    decoded = struct(*records.extract_trip_fields(records.decode_record(col("value"))))
    result = apply(spark, payloads, "string", lambda _: decoded)
    assert [tuple(fields.values()) for fields in result] == [
        ("then", 15.0, -17.0),
        ("20250501", None, None),
        ('["then"]', None, None),
        (None, None, 2.0),
    ]


def test_decoding_requires_single_complete_json_value(spark):
    # Deliberately malformed payloads.
    invalid_objects = [None, "", "null", "7", "[{}]", "{} x", "{}, {}", "{}]", "{"]
    invalid_objects += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"LatitudeStart": [x]}',
        '{"LatitudeStart": "a\n}',
    ]
    invalid_arrays = [
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        "[{},]",
        "[{}",
        "[] []",
        "[], []",
        "[]]",
    ]

    def check_decodable(payloads, decode):
        return apply(spark, payloads, "string", lambda text: decode(text).isNotNull())

    assert check_decodable([" {\n} ", *invalid_objects], records.decode_record) == [
        True
    ] + [False] * len(invalid_objects)
    assert check_decodable(["[]", *invalid_arrays], records.decode_records) == [
        True
    ] + [False] * len(invalid_arrays)


def test_decoding_matches_python_parser_on_fuzzed_json(spark):
    rng = random.Random(1)
    values = [
        "15.5",
        "-17",
        "1E2",
        '"15.5"',
        '""',
        '"NaN"',
        "true",
        "null",
        '[1, {"a": "]}"}]',
    ]

    def generate_fuzzed_json() -> str:
        """Generate a synthetic JSON array, then randomly replace, insert or delete one character."""
        objects = [
            f'{{"{rng.choice(["LatitudeStart", "Other"])}": {rng.choice(values)}}}'
            for _ in range(3)
        ]
        text = f"[{', '.join(objects)}]"
        index = rng.randrange(len(text))
        return (
            text[:index]
            + rng.choice(["", *'{}[],:"\\\n x0'])
            + text[index + rng.randrange(2) :]
        )

    def parse_latitudes(text: str) -> list | None:
        try:
            latitudes = [fields.get("LatitudeStart") for fields in json.loads(text)]
        except ValueError:
            return None
        return [value if type(value) in (int, float) else None for value in latitudes]

    payloads = [generate_fuzzed_json() for _ in range(3000)]
    result = apply(
        spark,
        payloads,
        "string",
        lambda text: records.decode_records(text).LatitudeStart,
    )
    assert result == [parse_latitudes(text) for text in payloads]
