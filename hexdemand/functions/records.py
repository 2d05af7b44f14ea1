"""Parsers for JSON trip records.

A type mismatch affects only that field, not the rest of the record or other records. A mistyped
coordinate becomes null. A mistyped start time retains its raw JSON, which never parses as a valid
timestamp.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    size,
    transform,
    when,
)

# JSON field names and types for a trip's start time, latitude and longitude.
FIELD_TYPES = {
    "SpecifiedStartDate": "string",
    "LatitudeStart": "double",
    "LongitudeStart": "double",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)

_COLUMNS = ("specified_start_date", "latitude_start", "longitude_start")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_VALUE = "end of the text being decoded"
_SENTINEL_RECORD = f'{{"SpecifiedStartDate": "{_SENTINEL_VALUE}"}}'


def extract_trip_fields(record: Column) -> list[Column]:
    """Return a parsed record's fields, aliased to the trip table column names."""
    return [
        record[field].alias(name)
        for field, name in zip(FIELD_TYPES, _COLUMNS, strict=True)
    ]


def decode_record(text: Column, schema: str = RECORD_SCHEMA) -> Column:
    """Parse exactly one JSON object into a struct, returning null for other input."""
    return _parse_json_strict(
        text,
        f"struct<{schema}>",
        _SENTINEL_RECORD,
        lambda _, sentinel: _is_sentinel(sentinel),
    )


def decode_records(text: Column, schema: str = RECORD_SCHEMA) -> Column:
    """Parse exactly one JSON array of objects, returning null for other input."""

    def is_valid(records: Column, sentinel: Column) -> Column:
        return _is_sentinel(get(sentinel, 0)) & forall(
            records, lambda record: record.isNotNull()
        )

    return _parse_json_strict(
        text, f"array<struct<{schema}>>", f"[{_SENTINEL_RECORD}]", is_valid
    )


def decode_columns(text: Column, fields: Iterable[str]) -> Column:
    """Parse column-oriented JSON into one map of row label to value per field.

    Return null unless `text` is exactly one JSON object.
    """

    def is_valid(_: Column, sentinel: Column) -> Column:
        return map_contains_key(sentinel["SpecifiedStartDate"], _SENTINEL_VALUE)

    schema = ", ".join(f"{name} map<string, variant>" for name in fields)
    sentinel_json = f'{{"SpecifiedStartDate": {{"{_SENTINEL_VALUE}": 0}}}}'
    return _parse_json_strict(text, f"struct<{schema}>", sentinel_json, is_valid)


def _parse_json_strict(
    text: Column,
    value_type: str,
    sentinel_json: str,
    is_valid: Callable[[Column, Column], Column],
) -> Column:
    """Parse `text` if it is exactly one well-formed JSON value, otherwise return null.

    `from_json` ignores trailing content, so the input is wrapped in an array with a sentinel. Only
    a single complete value yields a two-element array ending in `sentinel_json`. `from_json` also
    treats a syntax error inside a field as a type mismatch, so corrupt records are parsed again to
    check syntax only.
    """
    wrapped = concat(
        lit('{"pair": ['), text, lit(f', {sentinel_json}], "complete": true}}')
    )
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "faulty"}
    parsed = from_json(wrapped, f"pair array<{value_type}>, faulty string", options)

    def unwrap(envelope: Column) -> Column:
        pair = envelope["pair"]
        corrupt_record = envelope["faulty"]
        well_formed = (
            corrupt_record.isNull()
            | from_json(corrupt_record, "complete boolean", _STRICT_JSON_OPTIONS)[
                "complete"
            ]
        )
        value = get(pair, 0)
        return when(
            (size(pair) == 2) & is_valid(value, get(pair, 1)) & well_formed, value
        )

    return get(transform(array(parsed), unwrap), 0)


def _is_sentinel(record: Column) -> Column:
    return record["SpecifiedStartDate"] == _SENTINEL_VALUE
