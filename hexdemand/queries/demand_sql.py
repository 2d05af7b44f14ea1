"""DuckDB SQL reference implementations of `hexdemand.queries.demand`."""

from hexdemand.queries.features_sql import HOURLY_DEMAND
from hexdemand.queries.inputs_sql import (
    DELIVERIES,
    EXPORTED,
    FEED,
    ID_FORMAT,
    anchors_around,
    file_month,
    placed,
    record_fields,
    ten_minute_bucket,
    join_trips_in_window,
    select_valid_trips,
)

RESOLUTION_COMPARISON = f"""
WITH {EXPORTED},
points AS (SELECT * EXCLUDE (h3_cell), unnest([6, 7, 8]) AS resolution FROM exported),
hours AS (
    SELECT resolution, h3_cell, count(*) AS n
    FROM {placed("points", "(1.41 * pow(sqrt(7), 7 - resolution))")}
    GROUP BY resolution, h3_cell, date_trunc('hour', start_date_full)
)
SELECT resolution, h3_cell, sum(n)::BIGINT AS n_trips, count(*) AS n_active_hours,
    max(n) AS peak_hour_trips
FROM hours GROUP BY ALL"""

DEMAND_CALENDAR_PROFILE = f"""
WITH {EXPORTED},
profile AS (
    SELECT h3_cell, [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(t)] AS season,
        (isodow(t) - 1)::INT AS day_of_week, (hour(t) // 3 + 1)::INT AS part_of_day,
        count(*) AS n_trips, count(DISTINCT t::DATE) AS n_dates
    FROM (SELECT h3_cell, start_date_full AS t FROM exported
          UNION ALL SELECT 'all', start_date_full FROM exported)
    GROUP BY ALL
)
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY h3_cell) AS trip_share FROM profile"""

LATE_TRIP_CORRECTIONS = f"""
WITH {EXPORTED},
trips AS (
    SELECT *, {file_month("source_file")} AS file_month,
        file_month > strftime(start_date_full, '%Y-%m') AS late
    FROM exported WHERE file_month IS NOT NULL
), anchors AS ({anchors_around("trips WHERE late", "range(-6, 1)")})
SELECT strftime(t, {ID_FORMAT}) AS id_timestamp, h3_cell,
    count(*) FILTER (NOT late) AS count_before, count(*) AS count_after,
    max(file_month) FILTER (late) AS settled_month
FROM {join_trips_in_window("anchors", "t")}
GROUP BY t, h3_cell HAVING bool_or(late)"""

DEMAND_BUCKET_MERGE = f"""
WITH {EXPORTED}, {FEED}
SELECT h3_cell, {ten_minute_bucket("t")} AS bucket_start, count(*) AS n_trips,
    count(*) FILTER (t = {ten_minute_bucket("t")}) AS n_on_edge,
    CASE WHEN bool_and(live) THEN 'inserted' WHEN bool_or(live) THEN 'updated' ELSE 'kept'
    END AS merge_action
FROM (SELECT h3_cell, start_date_full AS t, false AS live FROM exported
      UNION ALL SELECT h3_cell, start_date_full, true FROM feed)
GROUP BY 1, 2"""

DEMAND_ZONES = f"""
WITH RECURSIVE {EXPORTED},
busy AS MATERIALIZED (
    SELECT *, split_part(h3_cell, '_', 1)::INT AS q, split_part(h3_cell, '_', 2)::INT AS r
    FROM (SELECT strftime(start_date_full, '%Y-%m') AS start_month, h3_cell, count(*) AS n_trips
          FROM exported GROUP BY ALL)
    QUALIFY n_trips >= avg(n_trips) OVER (PARTITION BY start_month)
), reached (start_month, h3_cell, q, r) AS (
    SELECT start_month, h3_cell, q, r FROM busy
    UNION
    SELECT start_month, reached.h3_cell, busy.q, busy.r FROM reached JOIN busy USING (start_month)
    WHERE greatest(abs(busy.q - reached.q), abs(busy.r - reached.r),
                   abs(busy.q - reached.q + busy.r - reached.r)) = 1
), members AS (
    SELECT start_month, h3_cell, first(q || '_' || r ORDER BY q, r) AS zone_cell
    FROM reached GROUP BY ALL
)
SELECT start_month, h3_cell, n_trips, zone_cell, count(*) OVER peers AS zone_cells,
    (sum(n_trips) OVER peers)::BIGINT AS zone_trips
FROM busy JOIN members USING (start_month, h3_cell)
WINDOW peers AS (PARTITION BY start_month, zone_cell)"""

DEMAND_QUANTILES = f"""
SELECT h3_cell, len(counts) AS n_windows, counts[-1] AS max_trips,
    counts[(50 * n_windows + 99) // 100] AS p50, counts[(90 * n_windows + 99) // 100] AS p90,
    counts[(99 * n_windows + 99) // 100] AS p99
FROM (SELECT h3_cell, list(trip_count ORDER BY trip_count) AS counts
      FROM ({HOURLY_DEMAND}) GROUP BY ALL)"""

BUCKET_STORE_REFRESH = f"""
WITH {DELIVERIES},
first_deliveries AS (
    SELECT records FROM deliveries WHERE records IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY folder, file_month ORDER BY delivered_at, delivery_id) = 1
), first_records AS (
    SELECT {record_fields("record")} FROM (SELECT unnest(records) AS record FROM first_deliveries)
)
SELECT h3_cell, {ten_minute_bucket("t")} AS bucket_start, count(*) FILTER (earlier) AS n_trips_before,
    count(*) FILTER (NOT earlier) AS n_trips,
    count(*) FILTER (NOT earlier AND t = {ten_minute_bucket("t")}) AS n_on_edge
FROM (SELECT h3_cell, start_date_full AS t, true AS earlier FROM {select_valid_trips("first_records")}
      UNION ALL SELECT h3_cell, start_date_full, false FROM delivered)
GROUP BY 1, 2"""
