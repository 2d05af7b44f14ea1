"""Model input column names and table schemas."""

LAG_COLUMNS = ("prev_1_hour_cnt", "prev_2_hour_cnt", "prev_3_hour_cnt")
MOVING_AVERAGE_COLUMNS = tuple(
    f"moving_avg_{weeks}_weeks_back" for weeks in (1, 2, 3, 4)
)
WEEK_POPULARITY_COLUMN = "h3_cell_1_week_popularity"
MONTH_POPULARITY_COLUMN = "h3_cell_1_month_popularity"
YEAR_AGO_COLUMN = "trip_count_1_year_back"

# The ten numeric features, in model input order.
FEATURE_COLUMNS = (
    *LAG_COLUMNS,
    *MOVING_AVERAGE_COLUMNS,
    WEEK_POPULARITY_COLUMN,
    MONTH_POPULARITY_COLUMN,
    YEAR_AGO_COLUMN,
)

# One-hot flags for the three-hour parts of the day. Part 2 (03:00 to 05:59) is the baseline.
PART_OF_DAY_FLAGS = {
    "is_late_night": 1,
    "is_morning": 3,
    "is_late_morning": 4,
    "is_midday": 5,
    "is_afternoon": 6,
    "is_evening": 7,
    "is_late_evening": 8,
}

# One-hot flags for the day of the week (Monday = 0). Saturday is the baseline.
WEEKDAY_FLAGS = {
    "is_monday": 0,
    "is_tuesday": 1,
    "is_wednesday": 2,
    "is_thursday": 3,
    "is_friday": 4,
    "is_sunday": 6,
}

CALENDAR_FLAGS = ("is_weekend", *PART_OF_DAY_FLAGS, *WEEKDAY_FLAGS)
MODEL_INPUTS = (*FEATURE_COLUMNS, *CALENDAR_FLAGS)

INPUT_GROUPS = {
    "recent": LAG_COLUMNS,
    "weekly": MOVING_AVERAGE_COLUMNS,
    "popularity": (WEEK_POPULARITY_COLUMN, MONTH_POPULARITY_COLUMN),
    "year_ago": (YEAR_AGO_COLUMN,),
    "calendar": CALENDAR_FLAGS,
}

KEY_COLUMNS = ("id_timestamp", "h3_cell")
RAW_PREDICTION_COLUMN = "trip_count_predict_raw"
WINDOW_BOUND_COLUMNS = ("prediction_date_time_start", "prediction_date_time_end")
SCORE_COLUMNS = (
    "trip_count_predict",
    "trip_count_predict_round",
    "trip_count_predict_accuracy",
    "trip_count_predict_round_accuracy",
)

_KEY_FIELDS = "id_timestamp string, h3_cell string"
_WINDOW_FIELDS = (
    "prediction_date_time_start timestamp, prediction_date_time_end timestamp"
)
_FEATURE_FIELDS = ", ".join(
    f"{name} {'bigint' if name in (*LAG_COLUMNS, YEAR_AGO_COLUMN) else 'double'}"
    for name in FEATURE_COLUMNS
)

FEATURE_SCHEMA = (
    f"{_KEY_FIELDS}, {_FEATURE_FIELDS}, {_WINDOW_FIELDS}, "
    "is_weekend int, is_sunday int, part_of_day int, trip_count bigint"
)
FORECAST_SCHEMA = (
    f"{_KEY_FIELDS}, trip_count_predict_raw double, trip_count_predict bigint"
)
SCORED_SCHEMA = (
    f"{_KEY_FIELDS}, {_WINDOW_FIELDS}, {_FEATURE_FIELDS}, "
    "trip_count bigint, trip_count_predict double, boundary array<array<double>>"
)
PUBLISHED_SCHEMA = (
    f"{_KEY_FIELDS}, {_WINDOW_FIELDS}, {_FEATURE_FIELDS}, is_weekend int, trip_count bigint, "
    "trip_count_predict double, trip_count_predict_round bigint, "
    "trip_count_predict_accuracy double, trip_count_predict_round_accuracy double, "
    "boundary array<array<double>>"
)
NODE_SCHEMA = (
    "id_date date, tree_no int, node_no int, feature string, threshold double, "
    "left_no int, right_no int, leaf_value double"
)
