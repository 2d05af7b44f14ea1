"""Trip counts per cell and ten-minute slot, the only historical input to features.

A bucket has ``h3_cell``, ``slot``, ``n_trips`` and ``n_on_edge`` (trips starting exactly at the
start of the slot). Counts are additive, so a table may hold several rows per cell and slot.

Counting is the only pass over trips and uses partial aggregation before the shuffle. Each cell
produces at most 144 buckets a day, regardless of trip volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, when

from hexdemand.functions import clock
from hexdemand.operators.trips import start_slot

BUCKET_SCHEMA = "h3_cell string, slot int, n_trips bigint, n_on_edge bigint"

# Optional bucket column: the first anchor at which the bucket's trips are available. ALWAYS_KNOWN
# marks trips that arrived in time for every anchor after their start.
KNOWN_FROM = "known_from"
ALWAYS_KNOWN = 0


def bucket_aggregates() -> list[Column]:
    """Return the expressions that aggregate trips into ``n_trips`` and ``n_on_edge``."""
    return [
        count("*").alias("n_trips"),
        count_if(clock.is_slot_boundary("start_date_full")).alias("n_on_edge"),
    ]


def count_buckets(trips: DataFrame, *extra_keys: Column | str) -> DataFrame:
    return trips.groupBy("h3_cell", start_slot().alias("slot"), *extra_keys).agg(
        *bucket_aggregates()
    )


def count_buckets_as_received(trips: DataFrame) -> DataFrame:
    """Build buckets with `KNOWN_FROM`, so an anchor uses only trips received strictly before it."""
    received_slot = clock.timestamp_to_slot("received_at")
    known_from = when(received_slot > start_slot(), received_slot + 1).otherwise(
        ALWAYS_KNOWN
    )
    return count_buckets(trips, known_from.alias(KNOWN_FROM))


def sum_buckets(buckets: DataFrame) -> DataFrame:
    """Sum the count columns, grouping by all other columns."""
    count_columns = ("n_trips", "n_on_edge")
    group_keys = [name for name in buckets.columns if name not in count_columns]
    return buckets.groupBy(group_keys).agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
