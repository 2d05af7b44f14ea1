"""DuckDB SQL reference implementations of `hexdemand.queries.features`."""

from hexdemand.queries.inputs_sql import (
    EXPORTED,
    FEATURE_LIST,
    ID_FORMAT,
    PAST_EXAMPLES,
    anchors_around,
    features,
    recent,
    ten_minute_bucket,
    training_features,
    trips_per_hour,
    weekly,
)

_TRIPS = f"{EXPORTED}, trips AS (SELECT * FROM exported)"
_TRAINING = training_features("2025-05-01")
_KEYED_COLUMNS = f"strftime(t, {ID_FORMAT}) AS id_timestamp, * EXCLUDE (t)"
_WEEKLY_OFFSETS = [1008 * week - step for week in range(1, 8) for step in range(7)]
_YEARLY_OFFSETS = [
    144 * days - step for days in (364, 365, 366, 367) for step in range(7)
]

HOURLY_DEMAND = f"""
WITH {_TRIPS}, anchors AS ({anchors_around("trips", "range(-6, 1)")})
SELECT strftime(t, {ID_FORMAT}) AS id_timestamp, h3_cell, t AS prediction_date_time_start,
    t + INTERVAL 1 HOUR AS prediction_date_time_end, n AS trip_count
FROM ({trips_per_hour("t")})"""

RECENT_LAGS = f"""
WITH {_TRIPS}, anchors AS ({anchors_around("trips", "range(0, 8)")}), {recent()}
SELECT {_KEYED_COLUMNS} FROM recent"""

WEEKLY_MOVING_AVERAGES = f"""
WITH {_TRIPS}, anchors AS ({anchors_around("trips", str(_WEEKLY_OFFSETS))}), {weekly()}
SELECT {_KEYED_COLUMNS} FROM weekly"""

YEAR_AGO_DEMAND = f"""
WITH {_TRIPS}, anchors AS ({anchors_around("trips", str(_YEARLY_OFFSETS))}),
year_ago (t, h3_cell, trip_count_1_year_back) AS ({trips_per_hour("t - INTERVAL 12 MONTH")})
SELECT {_KEYED_COLUMNS} FROM year_ago"""

CELL_POPULARITY = f"""
WITH {_TRIPS},
daily AS (SELECT start_date_full::DATE AS d, h3_cell, count(*) AS n FROM trips GROUP BY ALL),
dates AS (SELECT DISTINCT d + unnest(range(0, 33))::INT AS anchor_date FROM daily),
counts AS (
    SELECT anchor_date, h3_cell,
        coalesce(sum(n) FILTER (d >= anchor_date - 7), 0)::BIGINT AS week_trips,
        sum(n)::BIGINT AS month_trips
    FROM dates JOIN daily ON d >= anchor_date - INTERVAL 1 MONTH AND d < anchor_date
    GROUP BY anchor_date, h3_cell
)
SELECT *, week_trips / greatest(max(week_trips) OVER peers, 1) AS h3_cell_1_week_popularity,
    month_trips / max(month_trips) OVER peers AS h3_cell_1_month_popularity
FROM counts WINDOW peers AS (PARTITION BY anchor_date)"""

TRAINING_BACKFILL = f"WITH {_TRAINING} SELECT * EXCLUDE (t) FROM features"

_PACKED = f"SELECT t, h3_cell, [{FEATURE_LIST}, coalesce(trip_count, 0)] AS packed FROM features"

FEATURE_STORE_ROLL_FORWARD = f"""
SELECT t::DATE AS anchor_date, count(*) FILTER (earlier.packed IS NULL) AS n_inserted,
    count(*) FILTER (earlier.packed <> later.packed) AS n_updated,
    count(*) FILTER (later.packed IS NULL) AS n_deleted,
    count(*) FILTER (earlier.packed = later.packed) AS n_unchanged
FROM (WITH {training_features("2025-04-01")} {_PACKED}) AS earlier
FULL JOIN (WITH {_TRAINING} {_PACKED}) AS later USING (t, h3_cell)
GROUP BY 1"""

FEATURE_SNAPSHOTS = rf"""
WITH {_TRIPS},
requests AS (
    SELECT DISTINCT CASE data_type WHEN 'score' THEN 'score' ELSE 'train' END AS data_type,
        {ten_minute_bucket("TRY_CAST(check_date || ' ' || check_time AS TIMESTAMP)")} AS t
    FROM snapshot_requests
    WHERE regexp_full_match(check_date, '20\d\d-\d\d-\d\d')
        AND regexp_full_match(check_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
), anchors AS (SELECT DISTINCT t FROM requests WHERE t IS NOT NULL), {features()}
SELECT data_type, features.* EXCLUDE (t, trip_count),
    CASE data_type WHEN 'train' THEN trip_count END AS trip_count
FROM requests JOIN features USING (t)"""

LABEL_HISTOGRAM = f"""
WITH {_TRAINING}
SELECT coalesce(trip_count, 0) AS trip_count, count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM features) AS row_share
FROM features GROUP BY 1"""

CANDIDATE_COVERAGE = f"""
WITH {_TRAINING},
cells AS (
    SELECT t, id_timestamp IS NOT NULL AS candidate, coalesce(outcomes.trip_count, 0) AS n
    FROM features FULL JOIN outcomes USING (t, h3_cell)
)
SELECT strftime(t, {ID_FORMAT}) AS id_timestamp, count(*) FILTER (candidate) AS n_candidates,
    coalesce(sum(n), 0)::BIGINT AS n_trips,
    coalesce(sum(n) FILTER (candidate), 0)::BIGINT AS n_covered_trips,
    count(*) FILTER (NOT candidate) AS n_missed_cells,
    n_covered_trips / nullif(n_trips, 0) AS coverage
FROM anchors LEFT JOIN cells USING (t) GROUP BY t"""

YEAR_AGO_CANDIDATES = f"""
WITH {_TRAINING},
active AS (SELECT DISTINCT date_trunc('month', start_date_full) AS opens, h3_cell FROM trips),
added AS (
    SELECT t, h3_cell FROM anchors JOIN active ON opens = date_trunc('month', t - INTERVAL 1 YEAR)
    EXCEPT SELECT t, h3_cell FROM features
)
SELECT t::DATE AS anchor_date, h3_cell, count(*) AS n_added,
    count(trip_count) AS n_added_with_trips, coalesce(sum(trip_count), 0)::BIGINT AS added_label_sum
FROM added LEFT JOIN outcomes USING (t, h3_cell) GROUP BY ALL"""

MODEL_MATRIX = f"WITH {PAST_EXAMPLES} SELECT * EXCLUDE (t) FROM examples"

FEATURE_DRIFT = f"""
WITH {PAST_EXAMPLES},
monthly AS (
    SELECT date_trunc('month', t) AS opens, feature, count(*) AS n_rows, avg(x) AS mean_value,
        stddev_pop(x) AS std_value, avg((x = 0)::INT) AS zero_share, min(x) < max(x) AS varies
    FROM examples UNPIVOT (x FOR feature IN ({FEATURE_LIST}, trip_count)) GROUP BY ALL
)
SELECT strftime(later.opens, '%Y-%m') AS score_month, later.* EXCLUDE (opens, varies),
    (later.mean_value - earlier.mean_value) / earlier.std_value AS mean_shift
FROM monthly AS later LEFT JOIN monthly AS earlier ON earlier.feature = later.feature
    AND earlier.opens + INTERVAL 1 MONTH = later.opens AND earlier.varies"""
