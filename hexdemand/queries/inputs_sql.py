"""Shared CTEs and expressions for the DuckDB reference queries.

They implement the definitions directly, using range joins and nearest-centre searches, so they
share no optimizations with the Spark plans they validate. Timestamps are timezone-naive UTC.
"""

from hexdemand.columns import (
    FEATURE_COLUMNS,
    MODEL_INPUTS,
    MOVING_AVERAGE_COLUMNS,
    PART_OF_DAY_FLAGS,
    WEEKDAY_FLAGS,
)

ID_FORMAT = "'%Y_%m_%d_%H_%M_%S'"
FEATURE_LIST = ", ".join(FEATURE_COLUMNS)
HAS_VALID_COORDINATES = "abs(latitude_start) <= 90 AND abs(longitude_start) <= 180"


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def ten_minute_bucket(timestamp: str) -> str:
    return f"time_bucket(INTERVAL 10 MINUTE, {timestamp})"


def round_half_even(value: str) -> str:
    return f"""CAST(CASE WHEN abs({value} - trunc({value})) = 0.5 THEN 2 * round({value} / 2)
        ELSE round({value}) END AS BIGINT)"""


def accuracy(actual: str, predicted: str) -> str:
    return f"1 - abs({actual} - {predicted}) / greatest(abs({actual}), abs({predicted}), 1)"


def file_month(name: str) -> str:
    return f"nullif(regexp_extract({name}, '^data-(\\d{{4}}-(0[1-9]|1[0-2]))-01\\.json$', 1), '')"


def with_verdict(source: str) -> str:
    """Add the parsed ``start_date_full`` and the validation status ``verdict`` to `source`."""
    return rf"""(
    WITH split AS (
        SELECT *, regexp_extract(
            regexp_replace(trim(specified_start_date, ' '),
                '^(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z$', '\1-\2-\3T\4:\5:\6Z'),
            '^(20\d\d-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?'
                || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
            ['d', 'h', 'm', 's', 'f', 'sign', 'zh', 'zm']) AS part
        FROM {source}
    ), numbers AS (
        SELECT * EXCLUDE (part), TRY_CAST(part.d AS DATE) AS d, ('0' || part.h)::BIGINT AS h,
            ('0' || part.m)::BIGINT AS m, ('0' || part.s)::BIGINT AS s,
            left(part.f || '000000', 6)::BIGINT AS f,
            (('0' || part.zh)::BIGINT * 60 + ('0' || part.zm)::BIGINT)
                * CASE part.sign WHEN '-' THEN -1 ELSE 1 END AS east
        FROM split
    )
    SELECT * EXCLUDE (d, h, m, s, f, east),
        CASE WHEN h < 24 AND m < 60 AND s < 60 AND abs(east) <= 18 * 60
            THEN d::TIMESTAMP + to_microseconds(((h * 60 + m - east) * 60 + s) * 1000000 + f)
        END AS start_date_full,
        CASE WHEN coalesce(trim(specified_start_date, ' '), '') = '' THEN 'missing_start'
            WHEN start_date_full IS NULL THEN 'bad_start'
            WHEN coalesce(isnan(latitude_start) OR isnan(longitude_start), true)
                THEN 'missing_position'
            WHEN NOT ({HAS_VALID_COORDINATES}) THEN 'bad_position'
            ELSE 'valid' END AS verdict
    FROM numbers)"""


def placed(source: str, edge_km: str = "1.41::DOUBLE") -> str:
    """Add ``h3_cell`` to `source` using the nearest of the four cell centres around each point."""
    centres = ", ".join(
        f"""{{'distance': pow(x - {edge_km} * sqrt(3) * (q + {dq} + (r + {dr}) / 2), 2)
            + pow(y - 1.5 * {edge_km} * (r + {dr}), 2), 'cell': (q + {dq}) || '_' || (r + {dr})}}"""
        for dq in (0, 1)
        for dr in (0, 1)
    )
    return f"""(
    SELECT * EXCLUDE (x, y, q, r), least({centres}).cell AS h3_cell
    FROM (
        SELECT *, CASE WHEN {HAS_VALID_COORDINATES} THEN 107.5 * (longitude_start + 17) END AS x,
            CASE WHEN {HAS_VALID_COORDINATES} THEN 110.6 * (latitude_start - 15) END AS y,
            floor((x / sqrt(3) - y / 3) / {edge_km})::BIGINT AS q,
            floor(y / (1.5 * {edge_km}))::BIGINT AS r
        FROM {source}))"""


def select_valid_trips(source: str) -> str:
    return placed(f"(SELECT * FROM {with_verdict(source)} WHERE verdict = 'valid')")


def record_fields(record: str) -> str:
    coordinates = {
        "LatitudeStart": "latitude_start",
        "LongitudeStart": "longitude_start",
    }
    coordinate_exprs = ", ".join(
        f"""CASE WHEN json_type({record}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string({record}, '$.{field}')::DOUBLE END AS {name}"""
        for field, name in coordinates.items()
    )
    return f"""CASE WHEN json_type({record}, '$.SpecifiedStartDate') = 'VARCHAR'
        THEN json_extract_string({record}, '$.SpecifiedStartDate') END AS specified_start_date,
        {coordinate_exprs}"""


EXPORTED = f"exported AS MATERIALIZED {select_valid_trips('raw_trips')}"

FEED = f"""
messages AS MATERIALIZED (
    SELECT message_id, {utc("received_at")} AS received_at, {record_fields("record")}
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS record
          FROM trip_feed)
), feed AS MATERIALIZED {select_valid_trips("messages")}"""

ALL_TRIPS = f"""{EXPORTED}, {FEED},
trips AS MATERIALIZED (
    SELECT start_date_full, h3_cell, TIMESTAMP '1900-01-01' AS received_at FROM exported
    UNION ALL SELECT start_date_full, h3_cell, received_at FROM feed
)"""

DELIVERIES = f"""
deliveries AS MATERIALIZED (
    SELECT delivery_id, folder, delivered_at, file_month,
        CASE WHEN json_type(document) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
        THEN json_extract(document, '$[*]') END AS records
    FROM (SELECT *, {file_month("file_name")} AS file_month,
              CASE WHEN json_valid(file_text) THEN file_text END AS document FROM trip_files)
    WHERE file_month IS NOT NULL
), last_deliveries AS (
    SELECT * FROM deliveries WHERE records IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY folder, file_month ORDER BY delivered_at DESC, delivery_id DESC) = 1
), delivered_records AS (
    SELECT folder, file_month, {record_fields("record")}
    FROM (SELECT folder, file_month, unnest(records) AS record FROM last_deliveries)
), delivered AS {select_valid_trips("delivered_records")}"""


def anchors_between(start: str, end: str) -> str:
    return f"SELECT unnest(generate_series({start}, {end}, INTERVAL 10 MINUTE)) AS t"


def anchors_around(trips: str, offsets: str) -> str:
    """Select the distinct anchors at the given ten-minute `offsets` from each trip's bucket."""
    return f"""SELECT DISTINCT bucket + to_minutes(10 * steps) AS t
    FROM (SELECT bucket, unnest({offsets}) AS steps
          FROM (SELECT DISTINCT {ten_minute_bucket("start_date_full")} AS bucket FROM {trips}))"""


def join_trips_in_window(
    anchors: str, window_start: str, hours: int = 1, before: str = "<"
) -> str:
    """Range-join anchors to ``trips`` in a window. The equi-join on hour is only an optimization."""
    return f"""(
        SELECT t, {window_start} AS opens, opens + INTERVAL {hours} HOUR AS closes,
            date_trunc('hour', opens) + to_hours(unnest(range({hours + 1}))) AS clock_hour
        FROM {anchors})
    JOIN trips ON date_trunc('hour', start_date_full) = clock_hour
        AND start_date_full >= opens AND start_date_full {before} closes"""


def trips_per_hour(window_start: str) -> str:
    """Count ``trips`` as ``n`` per anchor ``t`` and cell in the hour from `window_start`."""
    return f"SELECT t, h3_cell, count(*) AS n FROM {join_trips_in_window('anchors', window_start)} GROUP BY ALL"


def weekly(trip_filter: str = "true") -> str:
    """Build the CTEs ending in ``weekly`` from ``anchors`` and ``trips`` matching `trip_filter`."""
    averages = ", ".join(
        f"coalesce(avg(n) FILTER (days_back BETWEEN {7 * week} AND {7 * (week + 3)}), 0) AS {name}"
        for week, name in enumerate(MOVING_AVERAGE_COLUMNS, start=1)
    )
    anchor_weeks = "(SELECT t, unnest([1, 2, 3, 4, 5, 6, 7]) AS k FROM anchors)"
    return f"""
weekly_dates AS (
    SELECT t, h3_cell, t::DATE - start_date_full::DATE AS days_back, count(*) FILTER ({trip_filter}) AS n
    FROM {join_trips_in_window(anchor_weeks, "t - to_days(7 * k)", before="<=")}
    GROUP BY ALL HAVING n > 0
), weekly AS (
    SELECT t, h3_cell, {averages} FROM weekly_dates GROUP BY ALL
    HAVING greatest({", ".join(MOVING_AVERAGE_COLUMNS)}) > 0
)"""


def recent(trip_filter: str = "true") -> str:
    counts = ", ".join(
        f"""count(*) FILTER ({trip_filter} AND start_date_full >= t - INTERVAL {hour} HOUR
            AND start_date_full < t - INTERVAL {hour - 1} HOUR) AS prev_{hour}_hour_cnt"""
        for hour in (1, 2, 3)
    )
    return f"""
recent AS (
    SELECT t, h3_cell, {counts}
    FROM {join_trips_in_window("anchors", "t - INTERVAL 3 HOUR", hours=3)}
    GROUP BY t, h3_cell HAVING prev_1_hour_cnt > 0
)"""


def features(as_received: bool = False) -> str:
    """Build the CTEs ending in ``features`` from ``trips`` and ``anchors``."""
    trip_filter = "received_at < t" if as_received else "true"
    as_of = "t" if as_received else "t::DATE"
    coalesced_features = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in FEATURE_COLUMNS
    )
    return f"""{recent(trip_filter)}, {weekly(trip_filter)},
trailing_trips AS (
    SELECT t AS moment, h3_cell, count(*) FILTER ({trip_filter}) AS month_trips,
        count(*) FILTER ({trip_filter} AND start_date_full >= t::DATE - 7) AS week_trips
    FROM (SELECT DISTINCT {as_of} AS t FROM anchors)
    JOIN trips ON start_date_full >= t::DATE - INTERVAL 1 MONTH AND start_date_full < t::DATE
    GROUP BY t, h3_cell
), popularity AS (
    SELECT moment, h3_cell AS cell,
        week_trips / nullif(max(week_trips) OVER peers, 0) AS h3_cell_1_week_popularity,
        month_trips / nullif(max(month_trips) OVER peers, 0) AS h3_cell_1_month_popularity
    FROM trailing_trips WINDOW peers AS (PARTITION BY moment)
), year_ago (t, h3_cell, trip_count_1_year_back) AS ({trips_per_hour("t - INTERVAL 12 MONTH")}
), outcomes (t, h3_cell, trip_count) AS ({trips_per_hour("t")}
), features AS MATERIALIZED (
    SELECT t, strftime(t, {ID_FORMAT}) AS id_timestamp, h3_cell, {coalesced_features},
        t AS prediction_date_time_start, t + INTERVAL 1 HOUR AS prediction_date_time_end,
        (isodow(t) >= 6)::INT AS is_weekend, (isodow(t) = 7)::INT AS is_sunday,
        (hour(t) // 3 + 1)::INT AS part_of_day, trip_count
    FROM (SELECT * FROM recent FULL JOIN weekly USING (t, h3_cell))
    LEFT JOIN year_ago USING (t, h3_cell)
    LEFT JOIN outcomes USING (t, h3_cell)
    LEFT JOIN popularity ON moment = {as_of} AND cell = h3_cell
)"""


def training_features(run_date: str) -> str:
    cutoff = f"(DATE '{run_date}' - 1)"
    last_anchor = f"TIMESTAMP '{run_date}' - INTERVAL 10 MINUTE"
    return f"""{EXPORTED},
trips AS MATERIALIZED (
    SELECT * FROM exported
    WHERE start_date_full::DATE <= {cutoff} AND {file_month("source_file")}
        BETWEEN strftime({cutoff} - INTERVAL 24 MONTH, '%Y-%m') AND strftime({cutoff}, '%Y-%m')
), anchors AS MATERIALIZED ({anchors_between(f"{cutoff} - INTERVAL 3 MONTH", last_anchor)}),
{features()}"""


def examples(source: str) -> str:
    """Build the ``examples`` CTE of model inputs from `source`, which must have an anchor ``t``."""
    inputs = [f"coalesce({name}, 0) AS {name}" for name in FEATURE_COLUMNS]
    inputs.append("isodow(t) >= 6 AS is_weekend")
    inputs += [
        f"hour(t) // 3 + 1 = {part} AS {name}"
        for name, part in PART_OF_DAY_FLAGS.items()
    ]
    inputs += [
        f"isodow(t) - 1 = {day} AS {name}" for name, day in WEEKDAY_FLAGS.items()
    ]
    return f"""
examples AS MATERIALIZED (
    SELECT DISTINCT t, id_timestamp, h3_cell, {", ".join(inputs)},
        coalesce(trip_count, 0) AS trip_count
    FROM {source}
)"""


HISTORY = f"""
history AS (
    SELECT *, {utc("prediction_date_time_start")} AS t, strftime(t, '%Y-%m') AS score_month,
        coalesce(trip_count, 0) AS y,
        CASE WHEN NOT isnan(trip_count_predict) THEN trip_count_predict END AS p,
        {round_half_even("p")} AS whole
    FROM scored_history
), predicted AS (SELECT * FROM history WHERE p IS NOT NULL)"""

PAST_EXAMPLES = f"{HISTORY}, {examples('history')}"


def traverse_trees(pairs: str) -> str:
    """Build recursive tree-traversal CTEs that score `pairs` of example and model ``id_date``."""
    feature_cases = " ".join(
        f"WHEN '{name}' THEN {name}::DOUBLE" for name in MODEL_INPUTS
    )
    return f"""
pairs AS MATERIALIZED (SELECT row_number() OVER () AS pair_no, * FROM ({pairs})),
walk (pair_no, id_date, tree_no, node_no) AS (
    SELECT pair_no, id_date, tree_no, node_no FROM pairs JOIN model_nodes USING (id_date)
    WHERE node_no = 0
    UNION ALL
    SELECT pair_no, walk.id_date, tree_no,
        CASE WHEN CASE feature {feature_cases} END <= threshold THEN left_no ELSE right_no END
    FROM walk JOIN model_nodes USING (id_date, tree_no, node_no) JOIN pairs USING (pair_no)
    WHERE feature <> 'leaf'
), leaves AS (
    SELECT pair_no, tree_no, leaf_value
    FROM walk JOIN model_nodes USING (id_date, tree_no, node_no) WHERE feature = 'leaf'
), predictions AS (
    SELECT *, {round_half_even("p")} AS whole, trip_count AS y
    FROM pairs LEFT JOIN (SELECT pair_no, sum(leaf_value) AS p FROM leaves GROUP BY ALL)
    USING (pair_no)
)"""


ACTIVE_MODEL_PREDICTIONS = traverse_trees("""SELECT examples.*, id_date FROM examples
    ASOF LEFT JOIN (SELECT DISTINCT id_date FROM model_nodes) ON t::DATE >= id_date""")

FORECAST_COLUMNS = "p AS trip_count_predict_raw, whole AS trip_count_predict"
MEAN_ERRORS = (
    "count(*) AS n_samples, avg(abs(y - p)) AS mae, sqrt(avg(pow(y - p, 2))) AS rmse"
)
R_SQUARED = """CASE WHEN min(y) = max(y) THEN bool_and(y = p)::DOUBLE
    ELSE 1 - avg(pow(y - p, 2)) / var_pop(y) END AS r2"""
