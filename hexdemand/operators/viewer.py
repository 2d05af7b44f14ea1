"""Tables for the scored history map viewer: polygons, navigation and detail panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_distinct, lag, lead, row_number

from hexdemand.columns import (
    FEATURE_COLUMNS,
    KEY_COLUMNS,
    SCORE_COLUMNS,
    WINDOW_BOUND_COLUMNS,
)
from hexdemand.functions import clock, display
from hexdemand.functions.evaluation import hash_shard
from hexdemand.operators.examples import fill_nulls_with_zero
from hexdemand.operators.scored import (
    filter_predicted_rows,
    select_period,
    with_scores,
    deduplicate_scored,
    deduplicate_mostly_unique,
)
from hexdemand.session import parallelism

DETAIL_FIELDS = (*FEATURE_COLUMNS, "trip_count", *SCORE_COLUMNS, "is_weekend")


def map_layer(
    scored: DataFrame, month: str | None = None, anchor: str | None = None
) -> DataFrame:
    """Return each predicted cell's polygon and captions, optionally for one month or anchor id."""
    actual = col("trip_count")
    predicted = col("trip_count_predict")
    return deduplicate_mostly_unique(
        filter_predicted_rows(select_period(scored, month, anchor))
    ).select(
        *KEY_COLUMNS,
        display.to_lat_lon(col("boundary")).alias("locations"),
        display.caption(actual, predicted).alias("caption"),
        display.short_caption(actual, predicted).alias("short_caption"),
    )


def anchor_navigation(scored: DataFrame) -> DataFrame:
    """Return each anchor's index within its month and the previous and next anchor ids.

    At month boundaries, the previous or next id defaults to the anchor's own id. Each window
    partition (one month) has at most 4,464 anchors.
    """
    anchor = col("id_timestamp")
    month_window = Window.partitionBy("score_month").orderBy(anchor)
    return (
        scored.groupBy(anchor)
        .agg(count_distinct("h3_cell").alias("n_cells"))
        .withColumn("score_month", clock.month_of(clock.anchor_id_to_slot()))
        .select(
            anchor,
            "score_month",
            (row_number().over(month_window) - 1).alias("id_index"),
            coalesce(lag(anchor).over(month_window), anchor).alias("previous_id"),
            coalesce(lead(anchor).over(month_window), anchor).alias("next_id"),
            "n_cells",
        )
    )


def cell_details(
    lookups: DataFrame, scored: DataFrame, fields: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Return the detail panel for each (anchor, cell) lookup, with one row per entry in `fields`.

    Many viewers request the same cell, which skews the join key. Lookups are therefore salted, and
    each panel is replicated once per salt value that occurs for its key.
    """
    join_keys = list(KEY_COLUMNS)
    salted_lookups = lookups.withColumn(
        "salt", hash_shard("lookup_id", parallelism(lookups.sparkSession))
    )
    salted_keys = salted_lookups.select(*join_keys, "salt").distinct()
    matched_rows = deduplicate_scored(scored.drop("boundary")).join(
        salted_keys, join_keys, "left_semi"
    )
    panels = with_scores(fill_nulls_with_zero(matched_rows)).select(
        *join_keys,
        *WINDOW_BOUND_COLUMNS,
        *[col(name).cast("double") for name in fields],
    )
    return (
        salted_lookups.join(panels.join(salted_keys, join_keys), [*join_keys, "salt"])
        .unpivot(
            ["lookup_id", "h3_cell", *WINDOW_BOUND_COLUMNS],
            fields,
            "field_name",
            "field_value",
        )
        .select(
            "lookup_id", "field_name", "h3_cell", *WINDOW_BOUND_COLUMNS, "field_value"
        )
    )
