"""Strict parsers for timestamp strings and file names. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the accepted ISO 8601 formats. The subsequent cast rejects invalid dates and times
# and offsets beyond 18 hours.
_DATE = r"20\d\d-\d\d-\d\d"
_DATETIME_MINUTES = rf"{_DATE}[T ]\d\d:\d\d"
_DATETIME_SECONDS = rf"{_DATETIME_MINUTES}:\d\d(?:\.\d+)?"
_UTC_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_COMPACT_DATETIME = r"(20\d\d)(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z"

_TIME = r"\d\d:\d\d:\d\d"
_EXPORT_NAME = r"data-\d{4}-(?:0[1-9]|1[0-2])-01\.json"


def parse_start_timestamp(column: str) -> Column:
    """Parse an ISO 8601 timestamp in the years 2000 to 2099, returning null for other input.

    The zone defaults to UTC and the time to midnight. Spark's cast is too permissive and defaults
    to the session time zone, so each accepted format is normalized before casting.
    """
    text = f"trim({column})"
    return F.expr(f"""try_cast(CASE
            WHEN {_full_match_sql(text, _DATETIME_SECONDS + _UTC_OFFSET)} THEN {text}
            WHEN {_full_match_sql(text, _DATETIME_SECONDS)} THEN {text} || 'Z'
            WHEN {_full_match_sql(text, _DATETIME_MINUTES + _UTC_OFFSET)} THEN overlay({text}, ':00', 17, 0)
            WHEN {_full_match_sql(text, _DATETIME_MINUTES)} THEN {text} || ':00Z'
            WHEN {_full_match_sql(text, _DATE)} THEN {text} || 'T00:00:00Z'
            WHEN {_full_match_sql(text, _COMPACT_DATETIME)}
                THEN regexp_replace({text}, r'{_COMPACT_DATETIME}', '$1-$2-$3T$4:$5:$6Z')
        END AS timestamp)""")


def parse_date_and_time(date: str, time: str) -> Column:
    """Parse strict ``yyyy-MM-dd`` and ``HH:mm:ss`` columns into a UTC timestamp."""
    well_formed = f"{_full_match_sql(date, _DATE)} AND {_full_match_sql(time, _TIME)}"
    return F.expr(
        f"try_cast(if({well_formed}, {date} || 'T' || {time} || 'Z', NULL) AS timestamp)"
    )


def parse_export_month(file_name: str) -> Column:
    """Extract ``YYYY-MM`` from ``data-YYYY-MM-01.json``, returning null for any other file name."""
    return F.expr(
        f"if({_full_match_sql(file_name, _EXPORT_NAME)}, substring({file_name}, 6, 7), NULL)"
    )


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"
