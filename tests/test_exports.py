"""Tests for monthly JSON exports in every layout. Malformed inputs are synthetic and deliberate."""

import json

import pytest
from hexdemand.sources import exports, json_layouts, json_parts
from hexdemand.sources.exports import (
    BrokenExportError,
    export_name,
    read_exports,
    scan_exports,
)
from tests.support import record, collect_sorted_rows

RECORDS = [
    record("2025-01-05"),
    record("2025-01-05"),
    record("2025-01-06", "15.0", None),
]
EXPECTED_ROWS = [
    ("2025-01-05", 15.0, -17.0),
    ("2025-01-05", 15.0, -17.0),
    ("2025-01-06", None, None),
]
NESTED_RECORDS = [f'{{"Car": {{"note": "}},{{"}}, {text[1:]}' for text in RECORDS]

JSON_ARRAY = json.dumps([json.loads(text) for text in RECORDS], indent=2)
JSON_LINES = "\n".join(RECORDS)
JSON_COLUMNS = json.dumps(
    {
        "LatitudeStart": {"c": "15.0", "b": 15.0, "a": 15},
        "SpecifiedStartDate": {"a": "2025-01-05", "b": "2025-01-05", "c": "2025-01-06"},
        "LongitudeStart": {"b": -17.0, "a": -17.0},
    }
)
VALID_EXPORTS = [
    ("array", JSON_ARRAY),
    ("array", f"[{','.join(NESTED_RECORDS)}]"),
    ("lines", JSON_LINES),
    ("lines", "\r\n\r\n".join(NESTED_RECORDS) + "\r\n"),
    ("columns", JSON_COLUMNS),
    ("columns", JSON_COLUMNS.replace(", ", ",\n")),
]
MALFORMED_EXPORTS = [
    *(text[:-1] for text in (JSON_ARRAY, JSON_LINES, JSON_COLUMNS)),
    *(
        text + suffix
        for text in (JSON_ARRAY, JSON_LINES, JSON_COLUMNS)
        for suffix in ("}", " x", text)
    ),
    f"{JSON_COLUMNS}\n{JSON_COLUMNS}",
    f"[{RECORDS[0]}, 7, {RECORDS[1]}]",
    f"[{RECORDS[0]}, {RECORDS[1]}",
    f",{RECORDS[0]} [{RECORDS[1]}]",
    f"{JSON_LINES}\n[]",
    JSON_COLUMNS.replace('"b"', '"a"'),
    "ping",
]


def write_monthly_exports(export_dir, contents) -> list[str]:
    names = [
        export_name(f"{2020 + n // 12}-{n % 12 + 1:02d}") for n in range(len(contents))
    ]
    for name, text in zip(names, contents):
        (export_dir / name).write_bytes(text.encode())
    return names


@pytest.mark.parametrize("mark", ["", "\N{BYTE ORDER MARK}"])
def test_each_file_is_fully_read_or_rejected(spark, tmp_path, mark):
    contents = [*(text for _, text in VALID_EXPORTS), *MALFORMED_EXPORTS, " [ ] ", ""]
    names = write_monthly_exports(tmp_path, [mark + text for text in contents])
    (tmp_path / f"{names[0]}.bak").write_text(JSON_ARRAY)
    scan = scan_exports(spark, str(tmp_path))

    valid_layouts = {name: layout for name, (layout, _) in zip(names, VALID_EXPORTS)}
    assert scan.layouts == valid_layouts | {names[-2]: "array", names[-1]: "lines"}
    assert sorted(scan.broken) == names[len(VALID_EXPORTS) : -2]
    expected = [
        (None, *file_info, *values)
        for file_info in valid_layouts.items()
        for values in EXPECTED_ROWS
    ]
    assert collect_sorted_rows(scan.records) == expected


def test_malformed_export_raises_unless_skip_broken_is_set(spark, tmp_path, caplog):
    _, malformed_file = write_monthly_exports(tmp_path, [JSON_LINES, JSON_LINES[:-1]])
    with pytest.raises(BrokenExportError, match=malformed_file):
        read_exports(spark, str(tmp_path))
    valid_df = read_exports(spark, str(tmp_path), skip_broken=True)
    assert valid_df.count() == 3 and f"Leaving out {malformed_file}" in caplog.text
    assert read_exports(spark, str(tmp_path), ["2019-01"]).dtypes == valid_df.dtypes


def test_single_line_array_is_split_across_partitions(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    monkeypatch.setattr(exports, "MAX_UNSPLIT_BYTES", 100)
    text = json.dumps([{"TripId": n, **json.loads(RECORDS[0])} for n in range(1000)])
    flat_file, nested_file = write_monthly_exports(
        tmp_path, [text, VALID_EXPORTS[1][1]]
    )

    assert (
        json_layouts.read_flat_array(
            session, [f"{tmp_path}/{flat_file}"]
        ).rdd.getNumPartitions()
        > 9
    )
    scan = scan_exports(session, str(tmp_path))
    df_by_file = {
        name: scan.records.filter(f"source_file = '{name}'")
        for name in (flat_file, nested_file)
    }
    assert collect_sorted_rows(df_by_file[flat_file], "trip_id") == [
        (n,) for n in range(1000)
    ]
    assert collect_sorted_rows(df_by_file[nested_file]) == [
        (None, nested_file, "array", *values) for values in EXPECTED_ROWS
    ]
    assert scan.broken == {}


@pytest.mark.parametrize(("members", "mark"), [(1, ""), (3, "\N{BYTE ORDER MARK}")])
def test_split_and_unsplit_reads_match(spark, tmp_path, monkeypatch, members, mark):
    edge_case_fields = {
        'a,"{': ["\\", '",[', "é,,}", {"b": [1, 2]}],
        "none": {},
        "number": 1,
    }
    valid_exports = [
        *(text for _, text in VALID_EXPORTS),
        json.dumps(
            [edge_case_fields | json.loads(text) for text in RECORDS * 100],
            ensure_ascii=False,
        ),
        json.dumps(
            {"Car,": edge_case_fields} | json.loads(JSON_COLUMNS) | edge_case_fields,
            indent=1,
        ),
        json.dumps({"SpecifiedStartDate": {f"{n},": '",{' * n**3 for n in range(20)}}),
        '{"SpecifiedStartDate": {}}',
    ]
    malformed_exports = [
        *MALFORMED_EXPORTS,
        *(
            text % NESTED_RECORDS[0]
            for text in ("[%s,]", "[ ,%s]", "[%s, ,{}]", "[%s],", "[%s],[{}]")
        ),
        *(
            JSON_COLUMNS.replace(*replacement)
            for replacement in [("15}", "15,}"), ('{"b"', '{,"b"'), ("}}", "},}")]
        ),
        JSON_COLUMNS.replace("SpecifiedStartDate", "Start").replace(", ", ",\n"),
        JSON_COLUMNS.replace("15}", "15]"),
        JSON_COLUMNS.replace('"15.0"', '"15.0'),
        f"{JSON_COLUMNS},",
    ]
    names = write_monthly_exports(
        tmp_path, [mark + text for text in valid_exports + malformed_exports]
    )
    unsplit_scan = scan_exports(spark, str(tmp_path))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    monkeypatch.setattr(exports, "MAX_UNSPLIT_BYTES", 0)
    monkeypatch.setattr("hexdemand.sources.json_parts.MEMBERS_PER_PART", members)
    split_scan = scan_exports(session, str(tmp_path))
    assert sorted(split_scan.broken) == names[len(valid_exports) :]
    assert (split_scan.layouts, split_scan.broken) == (
        unsplit_scan.layouts,
        unsplit_scan.broken,
    )
    assert collect_sorted_rows(split_scan.records) == collect_sorted_rows(
        unsplit_scan.records
    )


def test_split_file_is_not_staged_as_one_row_per_value(spark, tmp_path, monkeypatch):
    starts = {str(n): "2025-01-05" for n in range(5000)} | {"commas": "a," * 999}
    (name,) = write_monthly_exports(
        tmp_path, [json.dumps({"SpecifiedStartDate": starts})]
    )
    original_stage, staged_dfs = json_parts.stage, []

    def stage_and_capture(df, purpose):
        staged_dfs.append(original_stage(df, purpose))
        return staged_dfs[-1]

    monkeypatch.setattr(json_parts, "stage", stage_and_capture)
    parts = collect_sorted_rows(
        json_parts.split_json_objects(spark, [f"{tmp_path}/{name}"]), "text"
    )
    actual = [
        pair
        for (text,) in parts
        for pair in json.loads(text)["SpecifiedStartDate"].items()
    ]
    assert sorted(actual) == sorted(starts.items())
    assert max(df.count() for df in staged_dfs) < 100


def test_reads_export_from_directory_of_part_files(spark, tmp_path):
    export_dir = tmp_path / export_name("2025-01")
    export_dir.mkdir()
    for name, text in {
        "_SUCCESS": "{}",
        "part-0": JSON_ARRAY,
        "part-1": JSON_ARRAY,
    }.items():
        (export_dir / name).write_text(text)
    assert (
        collect_sorted_rows(read_exports(spark, str(tmp_path)), "layout")
        == [("array",)] * 6
    )
