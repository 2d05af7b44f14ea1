"""UTC date and time expressions for slots and anchors. See `hexdemand.periods` for definitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    get,
    lit,
    lpad,
    pmod,
    replace,
    split,
    substring,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

from hexdemand.periods import DAY, HOUR, PART_OF_DAY, SLOT_SECONDS, anchor_label

SATURDAY, SUNDAY = 5, 6
_MICROS_PER_SECOND = 1_000_000


def timestamp_to_slot(timestamp: Column | str) -> Column:
    """Return the ten-minute slot containing a timestamp."""
    return floor(unix_seconds(timestamp) / SLOT_SECONDS).cast("int")


def is_slot_boundary(timestamp: Column | str) -> Column:
    return unix_micros(timestamp) % (SLOT_SECONDS * _MICROS_PER_SECOND) == 0


def slot_to_timestamp(slot: Column) -> Column:
    return timestamp_seconds(slot.cast("long") * SLOT_SECONDS)


def clock_hour(slot: Column) -> Column:
    """Truncate a slot to the first slot of its UTC hour."""
    return slot - pmod(slot, HOUR)


def slot_to_epoch_day(slot: Column) -> Column:
    return floor(slot / DAY).cast("int")


def slot_to_date(slot: Column) -> Column:
    return date_from_unix_date(slot_to_epoch_day(slot))


def month_of(slot: Column) -> Column:
    """Return the slot's month as ``yyyy-MM``."""
    return format_month(slot_to_date(slot))


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    month_suffixes = [f"-{month:02d}" for month in range(13)]
    return concat(
        _zero_pad(year(date), 4), _lookup_string(month_suffixes, F.month(date))
    )


def month_start(month: Column) -> Column:
    """Return the first date of a ``yyyy-MM`` month."""
    return concat(month, lit("-01")).cast("date")


def next_month(month: Column) -> Column:
    return format_month(add_months(month_start(month), 1))


def day_of_week(slot: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(slot_to_date(slot))


def is_weekend(slot: Column) -> Column:
    return day_of_week(slot) >= SATURDAY


def is_sunday(slot: Column) -> Column:
    return day_of_week(slot) == SUNDAY


def part_of_day(slot: Column) -> Column:
    """Return the three-hour interval of the day, numbered 1 to 8 from midnight."""
    return (pmod(slot, DAY) / PART_OF_DAY).cast("int") + 1


def season(slot: Column) -> Column:
    """Return the season: 1 (Dec-Feb), 2 (Mar-May), 3 (Jun-Aug) or 4 (Sep-Nov)."""
    return (F.month(slot_to_date(slot)) % 12 / 3).cast("int") + 1


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format a timestamp as ``HH:mm:ss.SSSSSS`` in UTC."""
    micros = pmod(unix_micros(timestamp), DAY * SLOT_SECONDS * _MICROS_PER_SECOND)
    seconds = floor(micros / _MICROS_PER_SECOND)
    parts = floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    hms = concat_ws(":", *[_zero_pad(part, 2) for part in parts])
    return when(
        micros.isNotNull(),
        concat(hms, lit("."), _zero_pad(micros % _MICROS_PER_SECOND, 6)),
    )


def anchor_id(slot: Column) -> Column:
    """Format an anchor slot as ``yyyy_MM_dd_HH_mm_ss``, which sorts chronologically."""
    date = slot_to_date(slot)
    date_suffixes = [f"_{number:02d}" for number in range(32)]
    time_suffixes = [
        anchor_label(slot_of_day)[len("yyyy_MM_dd") :] for slot_of_day in range(DAY)
    ]
    return concat(
        _zero_pad(year(date), 4),
        _lookup_string(date_suffixes, F.month(date)),
        _lookup_string(date_suffixes, dayofmonth(date)),
        _lookup_string(time_suffixes, pmod(slot, DAY)),
    ).alias("id_timestamp")


def anchor_id_to_slot(anchor: Column | str = "id_timestamp") -> Column:
    """Convert an anchor ID to a slot. This is the inverse of `anchor_id`."""
    hour, minute = (substring(anchor, position, 2).cast("int") for position in (12, 15))
    slot_of_day = hour * HOUR + (minute * 60 / SLOT_SECONDS).cast("int")
    return unix_date(anchor_id_to_date(anchor).cast("date")) * DAY + slot_of_day


def anchor_id_to_date(anchor: Column | str = "id_timestamp") -> Column:
    """Extract the date from an anchor ID as a ``yyyy-MM-dd`` string."""
    return replace(substring(anchor, 1, 10), lit("_"), lit("-"))


def window_bounds(slot: Column) -> list[Column]:
    """Return the start and end timestamps of the one-hour window beginning at an anchor."""
    return [
        slot_to_timestamp(slot).alias("prediction_date_time_start"),
        slot_to_timestamp(slot + HOUR).alias("prediction_date_time_end"),
    ]


def _lookup_string(values: list[str], index: Column) -> Column:
    """Look up a precomputed string, which is several times faster than formatting per row."""
    return get(split(lit(" ".join(values)), " "), index)


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
