"""The set of anchors that a job processes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from hexdemand.functions import clock
from hexdemand.functions.evaluation import evaluate_once
from hexdemand.periods import DAY, SLOT_SECONDS, slot_at
from hexdemand.sources.scratch import stage

Span = tuple[int, int]

# Valid trips start in the years 2000 to 2099, plus or minus a time zone offset, and the maximum
# feature lookback is 366 days. Anchors outside these bounds have no trips in range. A set of
# anchors, or of the slots they read, therefore holds at most 5.4 million integers regardless of
# data volume and is safe to broadcast.
MIN_SLOT = slot_at(date(1999, 12, 30))
MAX_SLOT = slot_at(date(2101, 1, 4))

_MAX_SPANS_IN_FILTER = 12


@dataclass(frozen=True)
class Anchors:
    """Anchor slots from `first` through `last`, optionally restricted to the `chosen` table.

    `days` lists the epoch days that contain an anchor.
    """

    first: int
    last: int
    days: Sequence[int]
    chosen: DataFrame | None = None

    @classmethod
    def between(cls, first: int = MIN_SLOT, last: int = MAX_SLOT) -> Anchors:
        """Create anchors for an inclusive slot range, by default the full supported range."""
        return cls(first, last, range(first // DAY, last // DAY + 1))

    @classmethod
    def at(cls, timestamp: datetime) -> Anchors:
        """Create a single anchor for the slot containing `timestamp`."""
        return cls.between(slot_at(timestamp), slot_at(timestamp))

    @classmethod
    def of_dates(cls, start_date: date, end_date: date) -> Anchors:
        """Create all 144 anchors for each date from `start_date` through `end_date`."""
        return cls.between(slot_at(start_date), slot_at(end_date) + DAY - 1)

    @classmethod
    def from_rows(cls, df: DataFrame, slot: Column) -> Anchors:
        """Create anchors from the distinct `slot` values in `df` within the supported range."""
        slots_df = df.select(evaluate_once(slot).alias("slot")).filter(
            col("slot").between(MIN_SLOT, MAX_SLOT)
        )
        anchors_df = stage(slots_df.distinct(), "anchors")
        days_df = anchors_df.select(clock.slot_to_epoch_day(col("slot"))).distinct()
        days = sorted(day for (day,) in days_df.collect())
        if not days:
            return cls.between(0, -1)
        return cls(days[0] * DAY, (days[-1] + 1) * DAY - 1, days, anchors_df)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with a ``slot`` column and one row per anchor."""
        if self.chosen is not None:
            return self.chosen
        return spark.range(self.first, self.last + 1).select(
            col("id").cast("int").alias("slot")
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``slot`` is an anchor."""
        if self.chosen is None:
            return df.filter(span_prefilter("slot", [(self.first, self.last)]))
        return df.join(broadcast(self.chosen), "slot", "left_semi")

    def keep_within(self, df: DataFrame, offsets: Iterable[Span]) -> DataFrame:
        """Filter to rows whose ``slot`` is in one of the `offsets` spans relative to any anchor."""
        offsets = merge_spans(offsets)
        spans = [(self.first + low, self.last + high) for low, high in offsets]
        df = df.filter(span_prefilter("slot", spans))
        if self.chosen is None:
            return df
        sequences_sql = ", ".join(
            f"sequence(slot + {low}, slot + {high})" for low, high in offsets
        )
        slots_df = self.chosen.selectExpr(
            f"explode(concat({sequences_sql})) AS slot"
        ).distinct()
        return df.join(broadcast(slots_df), "slot", "left_semi")

    def has_day(self, column: str) -> str:
        """Return a SQL predicate testing whether the epoch day in `column` contains an anchor."""
        if self.chosen is None:
            return span_prefilter(column, [(self.first // DAY, self.last // DAY)])
        return f"{column} IN ({', '.join(map(str, self.days))})"

    def days_within(self, day_offsets: Iterable[Span]) -> list[Span]:
        """Return the merged day spans covered by `day_offsets` relative to each anchor's day."""
        anchor_spans = merge_spans((day, day) for day in self.days)
        return merge_spans(
            (first + low, last + high)
            for low, high in day_offsets
            for first, last in anchor_spans
        )


ALL_ANCHORS = Anchors.between()


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent inclusive integer spans."""
    merged: list[Span] = []
    for low, high in sorted(spans):
        if merged and low <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], high))
        else:
            merged.append((low, high))
    return merged


def day_spans_to_slot_spans(day_spans: Iterable[Span]) -> list[Span]:
    return [(first * DAY, (last + 1) * DAY - 1) for first, last in day_spans]


def start_day_prefilter(day_spans: Iterable[Span]) -> str:
    """Return a `span_prefilter` predicate on the trip's start day."""
    seconds_per_day = DAY * SLOT_SECONDS
    spans = [
        (first * seconds_per_day, (last + 1) * seconds_per_day - 1)
        for first, last in day_spans
    ]
    return span_prefilter("unix_seconds(start_date_full)", spans)


def span_prefilter(expr: str, spans: Iterable[Span]) -> str:
    """Return a SQL predicate matching values of `expr` in any of the `spans`.

    If there are too many spans, a single bounding range is used, which also matches the gaps.
    """
    spans = merge_spans(spans)
    if len(spans) > _MAX_SPANS_IN_FILTER:
        spans = [(spans[0][0], spans[-1][1])]
    predicates = [f"{expr} >= {low} AND {expr} <= {high}" for low, high in spans]
    return f"({' OR '.join(predicates) or 'false'})"
