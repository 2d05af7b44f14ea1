"""Hourly trip count features and labels, computed for any number of anchors in one query plan.

The label, hourly lags, weekly averages and year-ago count all derive from one-hour windows of a
cell that start a fixed number of slots before the anchor. This avoids a history lookup per anchor:

1. each bucket is aggregated into the sliding one-hour windows that contain it;
2. each window is exploded by every *shift* (offset in slots) to the anchors that use it;
3. the resulting rows are aggregated per anchor.

The data stays sparse: only cells and hours with trips produce rows.

All three steps follow a single shuffle of the buckets by cell and *lane*, the day of week of the
target anchors. Whole-week shifts preserve the lane, so only buckets near midnight or a year back
are replicated to a second lane. Lane size is bounded by the calendar, not by trip volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hexdemand import columns
from hexdemand.operators.anchors import ALL_ANCHORS, Anchors, Span, span_prefilter
from hexdemand.operators.buckets import KNOWN_FROM
from hexdemand.periods import DAY, HOUR, WEEK
from hexdemand.session import parallelism

WEEKS_PER_AVERAGE = 4
WEEKS_BACK = len(columns.MOVING_AVERAGE_COLUMNS) + WEEKS_PER_AVERAGE - 1

HAS_WEEKLY_DEMAND = f"greatest({', '.join(columns.MOVING_AVERAGE_COLUMNS)}) > 0"

_IS_WEEKS_BACK = f"shift >= {WEEK} AND shift <= {WEEKS_BACK * WEEK}"
_IS_YEAR_BACK = f"shift >= {365 * DAY}"
_IS_IN_LANE = f"(slot div {DAY}) % 7 = lane"


@dataclass(frozen=True)
class Signal:
    """Columns aggregated from one-hour windows that start `shifts` slots before an anchor.

    The aggregates are SQL expressions over ``shift``, the window's ``n_trips``, and its
    end-inclusive trip counts on the start date (``n_first_date``) and the next (``n_next_date``).
    """

    shifts: Sequence[int]
    aggregates: Mapping[str, str]

    @property
    def reach(self) -> list[Span]:
        """The slot ranges this signal reads, relative to the anchor."""
        return [(-shift, HOUR - shift) for shift in self.shifts]


def _trips_where(condition: str) -> str:
    return f"sum(if({condition}, n_trips, 0))"


def _hourly_lag_expr(hours_back: int) -> str:
    """Build SQL for an hourly lag, which is 0 if the cell had no trips in the most recent hour."""
    last_hour_trips, lagged_trips = (
        _trips_where(f"shift = {hours * HOUR}") for hours in (1, hours_back)
    )
    return f"if({last_hour_trips} > 0, {lagged_trips}, 0)"


def _weekly_average_expr(min_lag: int) -> str:
    """Build SQL for the mean over dates with trips from `min_lag` to `min_lag` + 3 weeks back.

    A window crossing midnight contributes to two dates; for the most recent week, the second date
    is out of range. Dates with trips are tracked in a bitmask with two bits per week, because a
    window may be split across multiple rows.
    """
    max_lag = min_lag + WEEKS_PER_AVERAGE - 1
    total_trips = f"""sum(if(shift >= {min_lag * WEEK} AND shift <= {max_lag * WEEK},
        n_first_date + if(shift > {min_lag * WEEK}, n_next_date, 0), 0))"""
    active_dates_mask = f"""bit_or(if({_IS_WEEKS_BACK}, shiftleft(
        if(n_first_date > 0, 2, 0) + if(n_next_date > 0, 1, 0), int(2 * shift div {WEEK})), 0))"""
    date_range_mask = (1 << (2 * max_lag + 2)) - (1 << (2 * min_lag + 1))
    return f"{total_trips} / greatest(bit_count({active_dates_mask} & {date_range_mask}), 1)"


LABEL = Signal([0], {"trip_count": _trips_where("shift = 0")})
RECENT = Signal(
    [HOUR, 2 * HOUR, 3 * HOUR],
    {
        name: _hourly_lag_expr(hours)
        for hours, name in enumerate(columns.LAG_COLUMNS, start=1)
    },
)
WEEKLY = Signal(
    [weeks * WEEK for weeks in range(1, WEEKS_BACK + 1)],
    {
        name: _weekly_average_expr(lag)
        for lag, name in enumerate(columns.MOVING_AVERAGE_COLUMNS, start=1)
    },
)
YEAR_AGO = Signal(
    [365 * DAY, 366 * DAY], {columns.YEAR_AGO_COLUMN: _trips_where(_IS_YEAR_BACK)}
)


def aggregate_signals(
    buckets: DataFrame, signals: Sequence[Signal], anchors: Anchors = ALL_ANCHORS
) -> DataFrame:
    """Return one row per ``h3_cell`` and anchor ``slot`` for which any signal has trips.

    The output stays partitioned by cell and ``lane``. If the buckets have a `KNOWN_FROM` column,
    the result is point-in-time correct: each anchor counts only the trips known at that time.
    """
    known_from_cols = [KNOWN_FROM] if KNOWN_FROM in buckets.columns else []
    required_buckets = anchors.keep_within(
        buckets, [span for signal in signals for span in signal.reach]
    )
    hourly_counts = _count_sliding_hours(
        _repartition_by_lane(
            required_buckets, *_anchor_offset_bounds(signals, anchors)
        ),
        known_from_cols,
    )

    conditions = [_IS_IN_LANE, f"n_trips > 0 OR {_IS_WEEKS_BACK}"]
    if YEAR_AGO in signals:
        # Subtract months from the anchor, since both 28 and 29 February map to the 28th.
        year_ago_day = (
            f"unix_date(add_months(date_from_unix_date(int(slot div {DAY})), -12))"
        )
        conditions.append(f"NOT {_IS_YEAR_BACK} OR {year_ago_day} = hour div {DAY}")
    if known_from_cols:
        conditions.append(f"slot >= {KNOWN_FROM}")
    shifts_sql = ", ".join(str(shift) for signal in signals for shift in signal.shifts)
    shifted_counts = (
        hourly_counts.selectExpr("*", f"explode(array({shifts_sql})) AS shift")
        .selectExpr("*", "hour + shift AS slot")
        .transform(anchors.keep)
        .filter(" AND ".join(f"({condition})" for condition in conditions))
    )
    aggregates = [pair for signal in signals for pair in signal.aggregates.items()]
    return shifted_counts.groupBy("h3_cell", "lane", "slot").agg(
        *[expr(f"{sql} AS {name}") for name, sql in aggregates]
    )


def sliding_hours(buckets: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each cell's buckets over a sliding one-hour window starting at each ``slot``."""
    return (
        _repartition_by_lane(buckets, 1 - HOUR, 0)
        .withColumn("slot", expr(f"explode(sequence(slot - {HOUR - 1}, slot))"))
        .filter(_IS_IN_LANE)
        .groupBy("h3_cell", "lane", "slot")
        .agg(*aggregates)
        .drop("lane")
    )


def hourly_demand(buckets: DataFrame, anchors: Anchors = ALL_ANCHORS) -> DataFrame:
    """Compute ``trip_count`` for each cell and anchor with trips in the following hour."""
    required_buckets = anchors.keep_within(buckets, [(0, HOUR - 1)])
    return anchors.keep(
        sliding_hours(required_buckets, F.sum("n_trips").alias("trip_count"))
    )


def recent_lags(buckets: DataFrame, anchors: Anchors = ALL_ANCHORS) -> DataFrame:
    """Compute the three hourly lags for each cell and anchor with trips in the previous hour."""
    return (
        aggregate_signals(buckets, [RECENT], anchors)
        .filter(f"{columns.LAG_COLUMNS[0]} > 0")
        .drop("lane")
    )


def weekly_averages(buckets: DataFrame, anchors: Anchors = ALL_ANCHORS) -> DataFrame:
    """Compute the four moving averages for each cell and anchor where at least one is positive."""
    return (
        aggregate_signals(buckets, [WEEKLY], anchors)
        .filter(HAS_WEEKLY_DEMAND)
        .drop("lane")
    )


def year_ago_demand(buckets: DataFrame, anchors: Anchors = ALL_ANCHORS) -> DataFrame:
    """Count trips in the same hour twelve calendar months earlier, omitting zero counts."""
    return aggregate_signals(buckets, [YEAR_AGO], anchors).drop("lane")


def _anchor_offset_bounds(
    signals: Sequence[Signal], anchors: Anchors
) -> tuple[str, str]:
    """Build SQL for the min and max slot offset from bucket to anchor, ignoring whole weeks."""
    min_offsets, max_offsets = [], []
    for signal in signals:
        spans = [
            (anchors.first + low, anchors.last + high) for low, high in signal.reach
        ]
        is_in_range = span_prefilter("slot", spans)
        shifts_mod_week = [shift % WEEK for shift in signal.shifts]
        min_offsets.append(f"if({is_in_range}, {min(shifts_mod_week) - HOUR}, NULL)")
        max_offsets.append(f"if({is_in_range}, {max(shifts_mod_week)}, NULL)")
    return (
        f"least(NULL, {', '.join(min_offsets)})",
        f"greatest(NULL, {', '.join(max_offsets)})",
    )


def _repartition_by_lane(
    buckets: DataFrame, min_offset: int | str, max_offset: int | str
) -> DataFrame:
    """Replicate each bucket to the lanes of its anchors and repartition by cell and lane.

    The partition count is explicit because the small shuffle size understates the downstream work.
    """
    anchor_days = (
        f"sequence((slot + {min_offset}) div {DAY}, (slot + {max_offset}) div {DAY})"
    )
    return (
        buckets.withColumn("lane", expr(f"explode({anchor_days})"))
        .withColumn("lane", expr("int(lane % 7)"))
        .repartition(parallelism(buckets.sparkSession), "h3_cell", "lane")
    )


def _count_sliding_hours(
    partitioned_buckets: DataFrame, extra_group_cols: Sequence[str]
) -> DataFrame:
    """Compute end-exclusive and end-inclusive trip counts for each sliding ``hour`` window."""
    window_starts = f"sequence(slot - if(n_on_edge > 0, {HOUR}, {HOUR - 1}), slot)"
    is_in_window = f"slot < hour + {HOUR}"
    inclusive_trips = f"if({is_in_window}, n_trips, n_on_edge)"
    is_first_date = f"slot div {DAY} = hour div {DAY}"
    return (
        partitioned_buckets.selectExpr("*", f"explode({window_starts}) AS hour")
        .groupBy("h3_cell", "lane", "hour", *extra_group_cols)
        .agg(
            expr(f"{_trips_where(is_in_window)} AS n_trips"),
            expr(f"sum(if({is_first_date}, {inclusive_trips}, 0)) AS n_first_date"),
            expr(f"sum(if({is_first_date}, 0, {inclusive_trips})) AS n_next_date"),
        )
    )
