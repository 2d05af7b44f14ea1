"""DuckDB SQL equivalents of the `hexdemand.queries.trips` queries."""

from hexdemand.queries.inputs_sql import (
    DELIVERIES,
    EXPORTED,
    with_verdict,
    file_month,
    placed,
)

TRIP_VALIDATION = f"""
SELECT trip_id, source_file, start_date_full, verdict FROM {with_verdict("raw_trips")}"""

TRIP_ENRICHMENT = f"""
WITH {EXPORTED}
SELECT trip_id, t AS start_date_full, t::DATE AS start_date,
    strftime(t, '%H:%M:%S.%f') AS start_time,
    year(t)::INT AS start_date_year, month(t)::INT AS start_date_month,
    [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(t)] AS start_date_season,
    (isodow(t) - 1)::INT AS start_date_dow,
    (isodow(t) >= 6)::INT AS is_weekend, (isodow(t) = 7)::INT AS is_sunday,
    (hour(t) // 3 + 1)::INT AS start_time_part_of_day, h3_cell
FROM (SELECT trip_id, start_date_full AS t, h3_cell FROM exported)"""

TRIP_LOAD_AUDIT = f"""
SELECT source_file, count(*) AS n_rows, count(t) AS n_valid, count(*) - count(t) AS n_rejected,
    count(*) - count(DISTINCT trip_id) AS n_repeated_ids,
    CASE WHEN opens IS NOT NULL THEN count(*) FILTER (t < opens) END AS n_late,
    CASE WHEN opens IS NOT NULL THEN count(*) FILTER (t >= opens + INTERVAL 1 MONTH) END AS n_early,
    min(t) AS first_start, max(t) AS last_start
FROM (
    SELECT *, CASE WHEN verdict = 'valid' THEN start_date_full END AS t,
        ({file_month("source_file")} || '-01')::DATE AS opens
    FROM {with_verdict("raw_trips")})
GROUP BY source_file, opens"""

CELL_ASSIGNMENT = f"SELECT trip_id, h3_cell FROM {placed('raw_trips')}"

CELL_OUTLINES = f"""
WITH {EXPORTED},
vertices AS (
    SELECT h3_cell, split_part(h3_cell, '_', 1)::INT AS q, split_part(h3_cell, '_', 2)::INT AS r,
        unnest([0, 1, 2, 3, 4, 5, 6]) AS vertex_no
    FROM (SELECT DISTINCT h3_cell FROM exported)
)
SELECT h3_cell, vertex_no,
    1.41 * (sqrt(3) * (q + r / 2) + cos(radians(30 + 60 * vertex_no))) / 107.5 - 17 AS longitude,
    1.41 * (1.5 * r + sin(radians(30 + 60 * vertex_no))) / 110.6 + 15 AS latitude
FROM vertices"""

MONTHLY_FILE_INGEST = f"""
WITH {DELIVERIES}
SELECT folder, file_month, start_date_full, latitude_start, longitude_start, h3_cell
FROM delivered WHERE file_month BETWEEN '2023-04' AND '2025-04'"""

MISSING_MONTH_REPORT = f"""
WITH {DELIVERIES},
needed AS (
    SELECT folder, strftime(unnest(generate_series(
        TIMESTAMP '2023-04-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH)), '%Y-%m') AS file_month
    FROM (SELECT DISTINCT folder FROM trip_files)
), counts AS (SELECT folder, file_month, count(*) AS n FROM deliveries GROUP BY ALL)
SELECT folder, file_month,
    CASE WHEN n IS NULL THEN 'missing' WHEN delivery_id IS NULL THEN 'unreadable' ELSE 'ok'
    END AS file_status,
    coalesce(n, 0) AS n_deliveries, delivery_id, len(records) AS n_records
FROM needed LEFT JOIN counts USING (folder, file_month)
LEFT JOIN last_deliveries USING (folder, file_month)"""
