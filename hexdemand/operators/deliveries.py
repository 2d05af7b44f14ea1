"""Processing of full monthly files from depots, which may be malformed or redelivered.

A delivery has ``delivery_id``, ``folder`` (the depot), ``file_name``, ``delivered_at`` and
``file_text``. File contents are decoded before any grouping, so only their records are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from hexdemand.functions.evaluation import evaluate_once
from hexdemand.functions.parsing import parse_export_month
from hexdemand.functions.records import decode_records, extract_trip_fields
from hexdemand.operators.trips import validate

DELIVERY_COLUMNS = ("folder", "file_month", "delivered_at", "delivery_id")
UNREADABLE_FILE = "unreadable_file"
EMPTY_FILE = "empty_file"


def delivered_records(
    deliveries: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Return one validated row per record in correctly named files, numbered by ``record_no``.

    A file without records yields one row with the verdict ``unreadable_file`` or ``empty_file``.
    ``file_text`` is retained only for unreadable files.
    """
    records = col("records")
    # Columns selected alongside an explode are copied into every output row, so first reduce the
    # text and the array to what those rows need.
    exploded_df = (
        _decode_deliveries(deliveries, months)
        .select(
            *DELIVERY_COLUMNS,
            records.isNotNull().alias("readable"),
            when(records.isNull(), col("file_text")).alias("file_text"),
            records,
        )
        .select("*", posexplode_outer(records).alias("record_no", "record"))
        .drop("records")
    )
    verdict = (
        when(~col("readable"), UNREADABLE_FILE)
        .when(col("record_no").isNull(), EMPTY_FILE)
        .otherwise(col("verdict"))
    )
    validated_df = validate(
        exploded_df.select("*", *extract_trip_fields(col("record")))
    )
    return validated_df.withColumn("verdict", verdict).drop("readable", "record")


def keep_latest_delivery(df: DataFrame) -> DataFrame:
    """Filter to rows from the latest delivery for each depot and month."""
    deliveries = df.select(*DELIVERY_COLUMNS).distinct()
    latest_df = deliveries.groupBy("folder", "file_month").agg(
        F.max(struct("delivered_at", "delivery_id"))["delivery_id"].alias("delivery_id")
    )
    return df.join(latest_df.select("delivery_id"), "delivery_id", "left_semi").select(
        df.columns
    )


def get_first_readable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest readable delivery for each depot and month."""
    readable_df = _decode_deliveries(deliveries, None).filter(
        col("records").isNotNull()
    )
    earliest_df = readable_df.groupBy("folder", "file_month").agg(
        F.min(struct("delivered_at", "delivery_id"))["delivery_id"].alias("delivery_id")
    )
    return deliveries.join(
        earliest_df.select("delivery_id"), "delivery_id", "left_semi"
    )


def get_monthly_status(deliveries: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return the file status (ok, unreadable or missing) for each depot and month in `months`."""
    records = col("records")
    latest_readable = col("last")
    delivery_info = struct(
        "delivered_at", "delivery_id", size(records).alias("n_records")
    )
    delivered_df = (
        _decode_deliveries(deliveries, months)
        .select(
            "folder",
            "file_month",
            when(records.isNotNull(), delivery_info).alias("readable"),
        )
        .groupBy("folder", "file_month")
        .agg(count("*").alias("n_deliveries"), F.max("readable").alias("last"))
    )
    depots_df = deliveries.select("folder").distinct()
    expected_df = depots_df.withColumn("file_month", explode(lit(list(months))))
    status = (
        when(latest_readable.isNotNull(), "ok")
        .when(col("n_deliveries").isNotNull(), "unreadable")
        .otherwise("missing")
    )
    return expected_df.join(delivered_df, ["folder", "file_month"], "left").select(
        "folder",
        "file_month",
        status.alias("file_status"),
        coalesce("n_deliveries", lit(0)).alias("n_deliveries"),
        latest_readable["delivery_id"].alias("delivery_id"),
        latest_readable["n_records"].cast("long").alias("n_records"),
    )


def _decode_deliveries(
    deliveries: DataFrame, months: Sequence[str] | None
) -> DataFrame:
    month = col("file_month")
    return (
        deliveries.withColumn("file_month", parse_export_month("file_name"))
        .filter(month.isNotNull() if months is None else month.isin(*months))
        .withColumn("records", evaluate_once(decode_records(col("file_text"))))
    )
