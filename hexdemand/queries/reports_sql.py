"""DuckDB SQL equivalents of the `hexdemand.queries.reports` queries."""

from hexdemand.columns import FEATURE_COLUMNS, SCORE_COLUMNS
from hexdemand.queries.inputs_sql import (
    HISTORY,
    MEAN_ERRORS,
    R_SQUARED,
    accuracy,
    round_half_even,
)

_SCORE_COLUMNS = f"""
    (isodow(t) >= 6)::INT AS is_weekend, y AS trip_count, p AS trip_count_predict,
    whole AS trip_count_predict_round, {accuracy("y", "p")} AS trip_count_predict_accuracy,
    {accuracy("y", "whole")} AS trip_count_predict_round_accuracy"""
_PANEL_FIELDS = [*FEATURE_COLUMNS, "is_weekend", "trip_count", *SCORE_COLUMNS]

SCORED_HISTORY_PUBLISH = f"""
WITH {HISTORY} SELECT DISTINCT id_timestamp, h3_cell, score_month, {_SCORE_COLUMNS} FROM history"""

SCORED_HISTORY_AUDIT = f"""
WITH {HISTORY}
SELECT score_month, sum(copies)::BIGINT AS n_rows, n_rows - count(*) AS n_copies,
    144 * day(last_day(min(t))) - count(DISTINCT t) AS n_missing_anchors,
    count(*) FILTER (p IS NULL) AS n_no_prediction, count(*) FILTER (p < 0) AS n_negative,
    count(*) FILTER ({" + ".join(FEATURE_COLUMNS)} IS NULL) AS n_null_feature,
    count(*) FILTER (boundary IS NULL OR len(boundary) < 4 OR boundary[1] <> boundary[-1])
        AS n_bad_ring
FROM (SELECT *, count(*) AS copies FROM history GROUP BY ALL) GROUP BY score_month"""

MAP_LAYER = f"""
WITH {HISTORY}
SELECT DISTINCT id_timestamp, h3_cell, [[pair[2], pair[1]] FOR pair IN boundary] AS locations,
    'A: ' || y || chr(10) || 'Pr: ' || whole || printf(' (%.2f)', p) AS caption,
    y || printf(' (%.2f)', p) AS short_caption
FROM predicted"""

ANCHOR_NAVIGATION = f"""
WITH {HISTORY}
SELECT id_timestamp, score_month, (row_number() OVER in_order - 1)::INT AS id_index,
    lag(id_timestamp, 1, id_timestamp) OVER in_order AS previous_id,
    lead(id_timestamp, 1, id_timestamp) OVER in_order AS next_id,
    count(DISTINCT h3_cell) AS n_cells
FROM history GROUP BY id_timestamp, score_month, t
WINDOW in_order AS (PARTITION BY score_month ORDER BY t)"""

CELL_DETAIL_LOOKUP = f"""
WITH {HISTORY},
panels AS (
    SELECT DISTINCT id_timestamp, h3_cell, t, {_SCORE_COLUMNS},
        {", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURE_COLUMNS)}
    FROM history
)
SELECT lookup_id, unnest({_PANEL_FIELDS}) AS field_name, h3_cell, t AS prediction_date_time_start,
    t + INTERVAL 1 HOUR AS prediction_date_time_end,
    unnest([{", ".join(_PANEL_FIELDS)}]::DOUBLE[]) AS field_value
FROM cell_lookups JOIN panels USING (id_timestamp, h3_cell)"""

ACCURACY_REPORT = f"""
WITH {HISTORY}
SELECT score_month, coalesce(id_timestamp, 'all') AS id_timestamp, count(*) AS n_rows,
    avg({accuracy("y", "p")}) AS accuracy, avg({accuracy("y", "whole")}) AS round_accuracy
FROM predicted GROUP BY GROUPING SETS ((score_month, predicted.id_timestamp), (score_month))"""

ACCURACY_CONFIDENCE = f"""
WITH {HISTORY},
dates AS (
    SELECT score_month, t::DATE, count(*) AS n, sum({accuracy("y", "p")}) AS total
    FROM predicted GROUP BY ALL
), monthly AS (
    SELECT score_month, count(*) AS n_rows, avg({accuracy("y", "p")}) AS accuracy
    FROM predicted GROUP BY ALL
)
SELECT score_month, n_rows, count(*) AS n_dates, accuracy,
    CASE WHEN n_dates > 1 THEN sqrt(sum(pow(total - accuracy * n, 2))) / n_rows END AS std_error
FROM dates JOIN monthly USING (score_month) GROUP BY score_month, n_rows, accuracy"""

REGRESSION_METRICS = f"""
WITH {HISTORY}
SELECT score_month, {MEAN_ERRORS}, {R_SQUARED}
FROM (SELECT unnest([score_month, 'all']) AS score_month, y, p FROM predicted) GROUP BY 1"""

ACTUAL_VS_PREDICTED = f"""
WITH {HISTORY}
SELECT y AS trip_count, {round_half_even("(10 * p)")} AS predicted_tenths, count(*) AS n_rows,
    min(y) OVER () AS label_min, max(y) OVER () AS label_max
FROM predicted GROUP BY 1, 2"""

BASELINE_SKILL = f"""
WITH {HISTORY},
errors AS (
    SELECT score_month, predictor, {MEAN_ERRORS}
    FROM (
        SELECT score_month, y,
            unnest(['model', 'zero', 'last_hour', 'weekly_average', 'year_ago']) AS predictor,
            unnest([p, 0, coalesce(prev_1_hour_cnt, 0), coalesce(moving_avg_1_weeks_back, 0),
                    coalesce(trip_count_1_year_back, 0)]) AS p
        FROM predicted)
    GROUP BY ALL
)
SELECT *, CASE predictor WHEN 'model' THEN 0 ELSE
    1 - max(mae) FILTER (predictor = 'model') OVER (PARTITION BY score_month) / nullif(mae, 0)
    END AS model_skill
FROM errors"""

ERROR_BY_CALENDAR = f"""
WITH {HISTORY}
SELECT (isodow(t) - 1)::INT AS day_of_week, (hour(t) // 3 + 1)::INT AS part_of_day,
    count(*) AS n_rows, avg(y) AS mean_actual, avg(p) AS mean_predicted, avg(abs(y - p)) AS mae,
    count(*) FILTER (whole > y) AS n_over, count(*) FILTER (whole < y) AS n_under
FROM predicted GROUP BY ALL"""

WORST_CELLS = f"""
WITH {HISTORY}
SELECT score_month, h3_cell,
    (row_number() OVER (PARTITION BY score_month ORDER BY sum(abs(y - whole)) DESC, h3_cell))::INT
        AS rank_no,
    count(*) AS n_rows, sum(y)::BIGINT AS total_actual, sum(abs(y - whole))::BIGINT AS total_error,
    avg({accuracy("y", "whole")}) AS round_accuracy
FROM predicted GROUP BY score_month, h3_cell QUALIFY rank_no <= 20"""

HOTSPOT_HIT_RATE = f"""
WITH {HISTORY},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_timestamp ORDER BY p DESC, h3_cell) AS picked,
        row_number() OVER (PARTITION BY id_timestamp ORDER BY y DESC, h3_cell) AS best
    FROM (SELECT DISTINCT id_timestamp, h3_cell, y, p FROM predicted)
)
SELECT id_timestamp, arg_min(h3_cell, picked) AS top_cell,
    count(*) FILTER (picked <= 5 AND best <= 5) AS n_hits,
    (sum(y) FILTER (picked <= 5))::BIGINT AS picked_trips,
    (sum(y) FILTER (best <= 5))::BIGINT AS best_trips,
    picked_trips / nullif(best_trips, 0) AS capture_rate
FROM ranked GROUP BY id_timestamp"""

FORECAST_INTERVALS = f"""
WITH {HISTORY},
errors AS (
    SELECT score_month, t, least(greatest(whole, 0), 5)::INT AS demand_band, abs(y - p) AS miss
    FROM predicted
), margins AS (
    SELECT strftime(t + INTERVAL 1 MONTH, '%Y-%m') AS score_month, demand_band, count(*) AS n,
        list(miss ORDER BY miss)[(9 * count(*) + 9) // 10] AS margin
    FROM errors GROUP BY 1, 2
)
SELECT score_month, demand_band, count(*) AS n_rows, coalesce(n, 0) AS n_calibration, margin,
    sum((miss <= margin)::INT)::BIGINT AS n_covered
FROM errors LEFT JOIN margins USING (score_month, demand_band)
GROUP BY score_month, demand_band, n, margin"""
