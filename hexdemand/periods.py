"""Date and time utilities for jobs, operating on plain Python values.

Time is measured in *slots*: ten-minute intervals since 1970-01-01 00:00 UTC. The start of a slot is
an *anchor*, the instant at which a one-hour forecast window begins. A *day* is the number of UTC
days since the same epoch. `hexdemand.functions.clock` provides the equivalent column expressions.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

SLOT_SECONDS = 600
HOUR = 6
PART_OF_DAY = 3 * HOUR
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SLOT = timedelta(seconds=SLOT_SECONDS)


def slot_at(timestamp: date | datetime) -> int:
    """Return the slot containing `timestamp`, treating dates as midnight and naive times as UTC."""
    if not isinstance(timestamp, datetime):
        timestamp = datetime(timestamp.year, timestamp.month, timestamp.day)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=UTC)
    return (timestamp - _EPOCH) // _SLOT


def anchor_label(slot: int) -> str:
    """The id of the anchor that opens a slot, such as ``2025_05_01_10_10_00``."""
    return f"{_EPOCH + slot * _SLOT:%Y_%m_%d_%H_%M_%S}"


def date_from_epoch_day(epoch_day: int) -> date:
    return _EPOCH.date() + timedelta(days=epoch_day)


def add_months(start: date, months: int) -> date:
    """Add calendar months, clamping to the last day of a shorter month."""
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )


def month_span(month: str) -> tuple[date, date]:
    """Return the first and last dates of a month given as ``YYYY-MM``."""
    month_start = date.fromisoformat(f"{month}-01")
    return month_start, add_months(month_start, 1) - timedelta(days=1)


def history_months(end_date: date, months_back: int = 24) -> list[str]:
    """List the export months to read: the month of `end_date` and the `months_back` before it."""
    return [
        f"{add_months(end_date, -offset):%Y-%m}"
        for offset in range(months_back, -1, -1)
    ]


@dataclass(frozen=True)
class TrainingPeriod:
    """The date range available to a training run, through the end of the day before `run_date`."""

    run_date: date
    training_months: int = 3

    @property
    def cutoff(self) -> date:
        return self.run_date - timedelta(days=1)

    @property
    def first_date(self) -> date:
        return add_months(self.cutoff, -self.training_months)

    @property
    def dates(self) -> list[str]:
        """The dates whose anchors become training examples."""
        n_days = (self.run_date - self.first_date).days
        return [
            str(self.first_date + timedelta(days=offset)) for offset in range(n_days)
        ]

    @property
    def export_months(self) -> list[str]:
        return history_months(self.cutoff)
