"""DuckDB SQL reference implementations of `hexdemand.queries.forecasts`."""

from hexdemand.queries.inputs_sql import (
    ALL_TRIPS,
    EXPORTED,
    FEATURE_LIST,
    FORECAST_COLUMNS,
    ID_FORMAT,
    ACTIVE_MODEL_PREDICTIONS,
    accuracy,
    anchors_between,
    examples,
    features,
    file_month,
    round_half_even,
    trips_per_hour,
)

_PREDICTIONS = f"{features()}, {examples('features')}, {ACTIVE_MODEL_PREDICTIONS}"
_FORECAST_LOG_CTES = f"""
logged AS (
    SELECT DISTINCT id_timestamp, strptime(id_timestamp, {ID_FORMAT}) AS t, h3_cell, written_at,
        trip_count_predict_raw AS p, {round_half_even("p")} AS whole
    FROM forecast_log
), latest AS (
    SELECT * FROM logged QUALIFY written_at = max(written_at) OVER (PARTITION BY t)
)"""

NEXT_HOUR_FORECAST = f"""
WITH RECURSIVE {EXPORTED},
trips AS (SELECT * FROM exported WHERE {file_month("source_file")} BETWEEN '2023-05' AND '2025-05'),
anchors AS (SELECT TIMESTAMP '2025-05-01 10:10:00' AS t), {_PREDICTIONS}
SELECT id_timestamp, h3_cell, {FORECAST_COLUMNS} FROM predictions"""

BUCKET_STORE_FORECAST = NEXT_HOUR_FORECAST

MONTHLY_BACKTEST = f"""
WITH RECURSIVE {EXPORTED}, trips AS (SELECT * FROM exported),
anchors AS ({anchors_between("TIMESTAMP '2025-05-01'", "TIMESTAMP '2025-05-31 23:50:00'")}),
{_PREDICTIONS}
SELECT id_timestamp, h3_cell, t AS prediction_date_time_start,
    t + INTERVAL 1 HOUR AS prediction_date_time_end, {FEATURE_LIST},
    is_weekend::INT AS is_weekend, trip_count, p AS trip_count_predict,
    whole AS trip_count_predict_round, {accuracy("y", "p")} AS trip_count_predict_accuracy,
    {accuracy("y", "whole")} AS trip_count_predict_round_accuracy
FROM predictions"""

PREDICTION_EXPORT = f"WITH {_FORECAST_LOG_CTES} SELECT id_timestamp, h3_cell, {FORECAST_COLUMNS} FROM latest"

FORECAST_CATCH_UP = f"""
WITH RECURSIVE {ALL_TRIPS}, {_FORECAST_LOG_CTES},
anchors AS MATERIALIZED (
    SELECT * FROM ({anchors_between("min(logged.t)", "max(logged.t)")} FROM logged)
    WHERE t NOT IN (SELECT t FROM logged)
), {_PREDICTIONS}
SELECT id_timestamp, h3_cell, {FORECAST_COLUMNS} FROM predictions WHERE id_date IS NOT NULL"""

FORECAST_GAPS = f"""
WITH {_FORECAST_LOG_CTES}
SELECT t + INTERVAL 10 MINUTE AS first_missing,
    lead(t) OVER (ORDER BY t) - INTERVAL 10 MINUTE AS last_missing,
    date_diff('minute', t, last_missing) // 10 AS n_anchors,
    count(DISTINCT h3_cell) AS n_cells_before
FROM logged GROUP BY t QUALIFY n_anchors > 0"""

FORECAST_REVISIONS = f"""
WITH {_FORECAST_LOG_CTES},
earliest AS (SELECT * FROM logged QUALIFY written_at = min(written_at) OVER (PARTITION BY t)),
reruns AS (
    SELECT id_timestamp, count(DISTINCT written_at) AS n_runs FROM logged
    GROUP BY ALL HAVING n_runs > 1
)
SELECT id_timestamp, n_runs, count(*) FILTER (earliest.t IS NULL) AS n_added,
    count(*) FILTER (latest.t IS NULL) AS n_dropped,
    count(*) FILTER (earliest.t = latest.t AND earliest.whole IS DISTINCT FROM latest.whole)
        AS n_changed,
    max(abs(latest.p - earliest.p)) AS max_shift
FROM earliest FULL JOIN latest USING (id_timestamp, h3_cell) JOIN reruns USING (id_timestamp)
GROUP BY 1, 2"""

FORECAST_RECONCILIATION = f"""
WITH {ALL_TRIPS}, {_FORECAST_LOG_CTES}, anchors AS (SELECT DISTINCT t FROM logged)
SELECT strftime(t, {ID_FORMAT}) AS id_timestamp, h3_cell, coalesce(n, 0) AS trip_count,
    p AS trip_count_predict_raw, {accuracy("trip_count", "p")} AS accuracy
FROM (SELECT t, h3_cell, p FROM latest WHERE p IS NOT NULL)
FULL JOIN ({trips_per_hour("t")}) USING (t, h3_cell)"""
