"""Trip counts per cell in the week and month before a date, normalized by the busiest cell.

Peak counts are broadcast: with one row per date or anchor, their size is bounded by the date range.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hexdemand.columns import MONTH_POPULARITY_COLUMN, WEEK_POPULARITY_COLUMN
from hexdemand.operators.anchors import (
    ALL_ANCHORS,
    Anchors,
    span_prefilter,
    day_spans_to_slot_spans,
)
from hexdemand.operators.buckets import KNOWN_FROM
from hexdemand.periods import DAY
from hexdemand.session import parallelism
from hexdemand.sources.scratch import stage

_MAX_DAYS_IN_MONTH = 31
_TRIP_SUM_EXPRS = (
    "sum(if(day - trip_day <= 7, n_trips, 0)) AS week_trips",
    "sum(n_trips) AS month_trips",
)
_PEAK_EXPRS = ("max(week_trips) AS week_peak", "max(month_trips) AS month_peak")
_POPULARITY_EXPRS = (
    f"if(week_trips > 0, week_trips / week_peak, 0) AS {WEEK_POPULARITY_COLUMN}",
    f"if(month_trips > 0, month_trips / month_peak, 0) AS {MONTH_POPULARITY_COLUMN}",
)
_DAY_START = f"day * {DAY}"
_DAY_END = f"day * {DAY} + {DAY - 1}"


def daily_popularity(buckets: DataFrame, anchors: Anchors = ALL_ANCHORS) -> DataFrame:
    """Return weekly and monthly trip counts and popularity per date and cell.

    Only cells with a trip in the trailing month are included.
    """
    return _daily_counts(buckets, anchors).selectExpr(
        "date_from_unix_date(day) AS anchor_date",
        "h3_cell",
        "week_trips",
        "month_trips",
        *_POPULARITY_EXPRS,
    )


def with_popularity(df: DataFrame, buckets: DataFrame, anchors: Anchors) -> DataFrame:
    """Add weekly and monthly popularity to `aggregate_signals` output; 0 for cells without trips.

    Counts are joined on cell and day. Their size grows with the number of cells and Spark
    underestimates it, so they are staged to let Spark choose the join strategy by actual size.
    """
    keyed_df = df.selectExpr("*", f"int(slot div {DAY}) AS day")
    join_keys = ["h3_cell", "day"]
    if KNOWN_FROM in buckets.columns:
        versions_df = stage(_point_in_time_counts(buckets, anchors), "popularity")
        join_conditions = [keyed_df[key] == versions_df[key] for key in join_keys]
        join_conditions.append(expr("slot BETWEEN since AND until"))
        joined_df = keyed_df.join(versions_df, join_conditions, "left").drop(
            versions_df["h3_cell"]
        )
        joined_df = joined_df.join(
            broadcast(_running_peaks(versions_df)), "slot", "left"
        )
    else:
        joined_df = keyed_df.join(
            stage(_daily_counts(buckets, anchors), "popularity"), join_keys, "left"
        )
    return joined_df.selectExpr(*df.columns, *_POPULARITY_EXPRS)


def _daily_counts(buckets: DataFrame, anchors: Anchors) -> DataFrame:
    exploded_df = _explode_to_trailing_windows(buckets, anchors)
    counts_df = exploded_df.groupBy("h3_cell", "day").agg(*map(expr, _TRIP_SUM_EXPRS))
    return counts_df.join(
        broadcast(counts_df.groupBy("day").agg(*map(expr, _PEAK_EXPRS))), "day"
    )


def _point_in_time_counts(buckets: DataFrame, anchors: Anchors) -> DataFrame:
    """Return versioned counts, each valid from anchor ``since`` through ``until``.

    Late-arriving trips increase the counts during a day. A cell has one version per anchor at which
    its counts changed, so at most 144 a day.
    """
    # A trip is first counted on the following day, so earlier arrival times can be grouped together.
    since_expr = (
        f"greatest({KNOWN_FROM}, {anchors.first}, slot - slot % {DAY} + {DAY}) AS since"
    )
    over_clause = "OVER (PARTITION BY h3_cell, day ORDER BY since)"
    return (
        _explode_to_trailing_windows(buckets, anchors, since_expr)
        .filter(f"since <= {_DAY_END}")
        .groupBy("h3_cell", "day", expr(f"greatest(since, {_DAY_START}) AS since"))
        .agg(*map(expr, _TRIP_SUM_EXPRS))
        .selectExpr(
            "h3_cell",
            "day",
            "since",
            f"coalesce(lead(since) {over_clause} - 1, {_DAY_END}) AS until",
            f"sum(week_trips) {over_clause} AS week_trips",
            f"sum(month_trips) {over_clause} AS month_trips",
        )
    )


def _running_peaks(versions_df: DataFrame) -> DataFrame:
    """Return peak counts per ``slot`` as a running maximum, since counts only rise within a day."""
    return (
        versions_df.groupBy("day", "since")
        .agg(
            expr("max(week_trips) AS week_trips"),
            expr("max(month_trips) AS month_trips"),
        )
        .selectExpr("*", f"explode(sequence(since, {_DAY_END})) AS slot")
        .groupBy("slot")
        .agg(*map(expr, _PEAK_EXPRS))
    )


def _explode_to_trailing_windows(
    buckets: DataFrame, anchors: Anchors, *extra_keys: str
) -> DataFrame:
    """Explode each cell's daily totals to every ``day`` whose trailing month includes them.

    Totals are repartitioned by cell first, so the exploded rows are never shuffled.
    """
    slot_spans = day_spans_to_slot_spans(
        anchors.days_within([(-_MAX_DAYS_IN_MONTH, -1)])
    )
    window_start = "unix_date(add_months(date_from_unix_date(day), -1))"
    return (
        buckets.filter(span_prefilter("slot", slot_spans))
        .groupBy(
            "h3_cell", *map(expr, (f"int(slot div {DAY}) AS trip_day", *extra_keys))
        )
        .agg(expr("sum(n_trips) AS n_trips"))
        .repartition(parallelism(buckets.sparkSession), "h3_cell")
        .selectExpr(
            "*",
            f"explode(sequence(trip_day + 1, trip_day + {_MAX_DAYS_IN_MONTH})) AS day",
        )
        .filter(f"{anchors.has_day('day')} AND trip_day >= {window_start}")
    )
