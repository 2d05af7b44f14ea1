"""Point-in-time features for every active cell at any set of anchors.

Features read only trips that start before the anchor, so training and scoring share this code.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from hexdemand.columns import FEATURE_COLUMNS, LAG_COLUMNS
from hexdemand.functions import clock
from hexdemand.operators import signals
from hexdemand.operators.anchors import Anchors, Span, start_day_prefilter
from hexdemand.operators.buckets import count_buckets
from hexdemand.operators.popularity import with_popularity
from hexdemand.sources.scratch import stage

# A cell is forecast if it had trips in the last hour, or at the same time in recent weeks.
IS_CANDIDATE = f"{LAG_COLUMNS[0]} > 0 OR {signals.HAS_WEEKLY_DEMAND}"

# Days read by features and labels, as offsets from the anchor's day: the days around the same date
# a year earlier, and the last seven weeks through the next day.
_REQUIRED_DAY_OFFSETS = ((-366, -364), (-7 * signals.WEEKS_BACK, 1))


def get_required_days(anchors: Anchors) -> list[Span]:
    """Return the day spans whose trips can affect the anchors' features or labels."""
    return anchors.days_within(_REQUIRED_DAY_OFFSETS)


def stage_buckets(trips: DataFrame, anchors: Anchors) -> DataFrame:
    """Write the buckets required by `anchors` to a staging table, so trips are scanned once."""
    return stage(
        count_buckets(trips.filter(start_day_prefilter(get_required_days(anchors)))),
        "buckets",
    )


def build_features(
    buckets: DataFrame, anchors: Anchors, labelled: bool = True
) -> DataFrame:
    """Build one `FEATURE_SCHEMA` row per anchor and candidate cell.

    The label ``trip_count`` is null for hours without trips, or everywhere if `labelled` is false.
    `buckets` is read more than once, so it should be materialized.
    """
    required_signals = [signals.RECENT, signals.WEEKLY, signals.YEAR_AGO]
    label = lit(None).cast("long")
    if labelled:
        required_signals.append(signals.LABEL)
        label = when(col("trip_count") > 0, col("trip_count"))
    candidates_df = signals.aggregate_signals(
        buckets, required_signals, anchors
    ).filter(IS_CANDIDATE)
    slot = col("slot")
    return with_popularity(candidates_df, buckets, anchors).select(
        clock.anchor_id(slot),
        "h3_cell",
        *FEATURE_COLUMNS,
        *clock.window_bounds(slot),
        clock.is_weekend(slot).cast("int").alias("is_weekend"),
        clock.is_sunday(slot).cast("int").alias("is_sunday"),
        clock.part_of_day(slot).alias("part_of_day"),
        label.alias("trip_count"),
    )
