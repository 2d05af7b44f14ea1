"""Parse and validate raw trip records into trips with a UTC start time and a grid cell.

A record has ``specified_start_date``, ``latitude_start`` and ``longitude_start``. Other columns are
passed through. Records are not deduplicated: each one counts as a separate trip.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    month,
    when,
    year,
)

from hexdemand.functions import clock
from hexdemand.functions.evaluation import evaluate_once
from hexdemand.functions.parsing import parse_export_month, parse_start_timestamp
from hexdemand.grids import DEFAULT_GRID, Grid
from hexdemand.grids.base import HAS_VALID_COORDINATES

REJECTION_REASONS = ("missing_start", "bad_start", "missing_position", "bad_position")

_IS_VALID = f"start_date_full IS NOT NULL AND {HAS_VALID_COORDINATES} IS TRUE"
_VERDICT = f"""CASE
    WHEN {_IS_VALID} THEN 'valid'
    WHEN coalesce(trim(specified_start_date), '') = '' THEN 'missing_start'
    WHEN start_date_full IS NULL THEN 'bad_start'
    WHEN latitude_start IS NULL OR isnan(latitude_start)
        OR longitude_start IS NULL OR isnan(longitude_start) THEN 'missing_position'
    ELSE 'bad_position'
END"""


def validate(records: DataFrame) -> DataFrame:
    """Add ``start_date_full`` (UTC) and ``verdict`` (the first rejection reason, or ``valid``)."""
    parsed = records.withColumn(
        "start_date_full", evaluate_once(parse_start_timestamp("specified_start_date"))
    )
    return parsed.withColumn("verdict", expr(_VERDICT))


def is_valid() -> Column:
    """Return a predicate that matches valid trips in the output of `validate`."""
    return expr(_IS_VALID)


def start_slot() -> Column:
    return clock.timestamp_to_slot("start_date_full")


def valid_trips(records: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return the valid records with ``start_date_full`` and ``h3_cell`` added."""
    return grid.with_cell(validate(records).filter(is_valid()).drop("verdict"))


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add the UTC calendar attributes of each trip's start time."""
    slot = start_slot()
    date = clock.slot_to_date(slot)
    return trips.withColumns(
        {
            "start_date": date,
            "start_time": clock.format_time_of_day("start_date_full"),
            "start_date_year": year(date),
            "start_date_month": month(date),
            "start_date_season": clock.season(slot),
            "start_date_dow": clock.day_of_week(slot),
            "is_weekend": clock.is_weekend(slot).cast("int"),
            "is_sunday": clock.is_sunday(slot).cast("int"),
            "start_time_part_of_day": clock.part_of_day(slot),
        }
    )


def audit_exports(exports: DataFrame) -> DataFrame:
    """Count valid, rejected, duplicate and out-of-month rows per ``source_file``.

    A trip is late if it started before its file's month, and early if after. Both counts are null
    if no month can be parsed from the file name.
    """
    start = col("start")
    source_file = col("source_file")
    expected_file = col("own_file")
    # Export file names sort chronologically, so they can be compared directly.
    start_month_file = concat(
        lit("data-"), clock.month_of(start_slot()), lit("-01.json")
    )
    validated = validate(exports).select(
        "source_file",
        "trip_id",
        when(is_valid(), col("start_date_full")).alias("start"),
        when(is_valid(), start_month_file).alias("own_file"),
    )
    n_rows = count("*")
    has_month = parse_export_month("source_file").isNotNull()
    return validated.groupBy("source_file").agg(
        n_rows.alias("n_rows"),
        count(start).alias("n_valid"),
        (n_rows - count(start)).alias("n_rejected"),
        (n_rows - count_distinct("trip_id")).alias("n_repeated_ids"),
        when(has_month, count_if(expected_file < source_file)).alias("n_late"),
        when(has_month, count_if(expected_file > source_file)).alias("n_early"),
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
    )
