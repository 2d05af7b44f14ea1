"""DuckDB SQL equivalents of the final output tables of `hexdemand.queries.streams`."""

from hexdemand.queries.forecasts_sql import FORECAST_RECONCILIATION
from hexdemand.queries.inputs_sql import (
    ALL_TRIPS,
    DELIVERIES,
    EXPORTED,
    FEED,
    FORECAST_COLUMNS,
    ID_FORMAT,
    ACTIVE_MODEL_PREDICTIONS,
    anchors_around,
    anchors_between,
    examples,
    features,
    round_half_even,
    ten_minute_bucket,
    utc,
    weekly,
)

_BUCKET = ten_minute_bucket("start_date_full")

TRIP_INGEST = f"""
WITH {FEED}
SELECT message_id, received_at, start_date_full, latitude_start, longitude_start, h3_cell
FROM feed"""

ARRIVAL_DELAYS = f"""
WITH {FEED}
SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS n_messages,
    count(*) FILTER (start_date_full IS NULL) AS n_rejected,
    count(*) FILTER (received_at < start_date_full) AS n_early,
    count(*) FILTER (received_at >= {_BUCKET} + INTERVAL 10 MINUTE) AS n_missed_forecast,
    floor(max(epoch_us(received_at) - epoch_us(start_date_full)) / 1e6)::BIGINT AS max_delay_seconds
FROM messages LEFT JOIN feed USING (message_id, received_at) GROUP BY 1"""

BUCKET_COUNTS = f"""
WITH {FEED}
SELECT h3_cell, {_BUCKET} AS bucket_start, count(*) AS n_trips,
    count(*) FILTER (start_date_full = {_BUCKET}) AS n_on_edge
FROM feed GROUP BY 1, 2"""

SLIDING_DEMAND = f"""
WITH {FEED}, anchors AS ({anchors_around("feed", "range(-6, 1)")})
SELECT t AS prediction_date_time_start, t + INTERVAL 1 HOUR AS prediction_date_time_end, h3_cell,
    count(*) FILTER (received_at < t + INTERVAL 90 MINUTE) AS trip_count
FROM anchors JOIN feed ON start_date_full >= t AND start_date_full < t + INTERVAL 1 HOUR
WHERE t + INTERVAL 90 MINUTE <= (SELECT max(received_at) FROM messages)
GROUP BY t, h3_cell HAVING trip_count > 0"""

SURGE_ALERTS = f"""
WITH {EXPORTED}, {FEED}, trips AS (SELECT * FROM exported),
arrivals AS (
    SELECT h3_cell, date_trunc('hour', start_date_full) AS t, received_at,
        row_number() OVER (PARTITION BY h3_cell, t ORDER BY received_at) AS nth
    FROM feed
), anchors AS (SELECT DISTINCT t FROM arrivals), {weekly()},
usual AS (
    SELECT t, h3_cell, avg(n) AS mean, (3 * sum(n) + count(*) - 1) // count(*) AS triple
    FROM weekly_dates WHERE days_back BETWEEN 7 AND 28 GROUP BY ALL
)
SELECT h3_cell, t AS hour_start, coalesce(mean, 0) AS usual_trips, nth AS trips_needed,
    received_at AS raised_at
FROM arrivals LEFT JOIN usual USING (t, h3_cell) WHERE nth = greatest(coalesce(triple, 0), 3)"""

FILE_DELIVERIES = f"""
WITH {DELIVERIES}
SELECT folder, start_date_full::DATE AS start_date, count(*) AS n_trips,
    count(DISTINCT h3_cell) AS n_cells
FROM delivered GROUP BY ALL"""

LATEST_FORECAST = f"""
SELECT h3_cell, id_timestamp, {utc("forecast_log.written_at")} AS written_at,
    strptime(id_timestamp, {ID_FORMAT}) + INTERVAL 1 HOUR AS valid_until, trip_count_predict_raw,
    {round_half_even("trip_count_predict_raw")} AS trip_count_predict
FROM forecast_log WHERE trip_count_predict_raw IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY h3_cell ORDER BY id_timestamp DESC, forecast_log.written_at DESC) = 1"""

FORECAST_ACCURACY = f"""
SELECT id_timestamp, count(p) AS n_forecasts,
    coalesce(sum(y) FILTER (p IS NOT NULL), 0)::BIGINT AS forecast_trips,
    coalesce(sum(y) FILTER (p IS NULL), 0)::BIGINT AS unforecast_trips,
    avg(abs(y - p)) AS mae, avg(closeness) AS accuracy
FROM ({FORECAST_RECONCILIATION}) AS reconciled (id_timestamp, h3_cell, y, p, closeness)
GROUP BY id_timestamp"""

ROLLING_FORECAST = f"""
WITH RECURSIVE {ALL_TRIPS},
anchors AS MATERIALIZED (
    SELECT *
    FROM ({anchors_between(ten_minute_bucket("min(received_at)"), "max(received_at)")} FROM messages)
    WHERE t >= (SELECT min(received_at) FROM messages)
), {features(as_received=True)}, {examples("features")}, {ACTIVE_MODEL_PREDICTIONS}
SELECT id_timestamp, h3_cell, id_date, {FORECAST_COLUMNS} FROM predictions
WHERE id_date IS NOT NULL"""

CLOCK_FORECAST = f"""
WITH RECURSIVE {ALL_TRIPS},
anchors AS MATERIALIZED (
    {anchors_between("TIMESTAMP '2025-06-01'", "TIMESTAMP '2025-06-22 23:50:00'")}
), {features(as_received=True)}, {examples("features")}, {ACTIVE_MODEL_PREDICTIONS}
SELECT strftime(t, {ID_FORMAT}) AS id_timestamp,
    (SELECT max(id_date) FROM model_nodes WHERE id_date <= t::DATE) AS id_date,
    (SELECT max(received_at) FROM messages WHERE received_at < t) AS last_received_at,
    count(p) AS n_cells, coalesce(sum(p), 0) AS expected_trips,
    coalesce(sum(whole), 0)::BIGINT AS rounded_trips
FROM anchors LEFT JOIN predictions USING (t) GROUP BY t"""
