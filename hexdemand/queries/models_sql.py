"""DuckDB SQL equivalents of the `hexdemand.queries.models` queries that need no training."""

from hexdemand.columns import MODEL_INPUTS
from hexdemand.queries.inputs_sql import (
    FORECAST_COLUMNS,
    MEAN_ERRORS,
    PAST_EXAMPLES,
    ACTIVE_MODEL_PREDICTIONS,
    R_SQUARED,
    traverse_trees,
)

_EXAMPLES_WITH_PRIOR_MODELS = """
SELECT * FROM examples JOIN (SELECT DISTINCT id_date FROM model_nodes) ON id_date <= t::DATE"""
_EXAMPLES_WITH_LATEST_MODEL = (
    "SELECT *, (SELECT max(id_date) FROM model_nodes) AS id_date FROM examples"
)

FEATURE_IMPORTANCE = f"""
WITH inputs AS (
    SELECT id_date, unnest({list(MODEL_INPUTS)}) AS feature
    FROM (SELECT DISTINCT id_date FROM model_nodes)
), uses AS (
    SELECT id_date, feature, count(node_no) AS importance
    FROM inputs LEFT JOIN model_nodes USING (id_date, feature) GROUP BY ALL
)
SELECT id_date, feature,
    (row_number() OVER (PARTITION BY id_date ORDER BY importance DESC, feature))::INT AS rank_no,
    importance,
    100 * importance / greatest(sum(importance) OVER (PARTITION BY id_date), 1) AS importance_pct
FROM uses QUALIFY rank_no <= 20"""

HISTORY_RESCORING = f"""
WITH RECURSIVE {PAST_EXAMPLES}, {ACTIVE_MODEL_PREDICTIONS}
SELECT id_timestamp, h3_cell, id_date, {FORECAST_COLUMNS} FROM predictions"""

MODEL_AGEING = f"""
WITH RECURSIVE {PAST_EXAMPLES}, {traverse_trees(_EXAMPLES_WITH_PRIOR_MODELS)}
SELECT id_date, strftime(t, '%Y-%m') AS score_month,
    date_diff('month', id_date, t::DATE)::INT AS age_months, {MEAN_ERRORS}, {R_SQUARED}
FROM predictions GROUP BY 1, 2, 3"""

BOOSTING_CURVE = f"""
WITH RECURSIVE {PAST_EXAMPLES}, {traverse_trees(_EXAMPLES_WITH_LATEST_MODEL)},
stages AS (
    SELECT tree_no + 1 AS n_trees, id_date, trip_count AS y,
        sum(leaf_value) OVER (PARTITION BY pair_no ORDER BY tree_no) AS p
    FROM leaves JOIN pairs USING (pair_no)
)
SELECT n_trees, id_date, {MEAN_ERRORS} FROM stages GROUP BY 1, 2"""

_EFFECTS = ", ".join(
    f"coalesce(sum(credit) FILTER (starts_with(tested, '{prefix}')), 0) AS {group}_effect"
    for group, prefix in {
        "recent": "prev_",
        "weekly": "moving_avg_",
        "popularity": "h3_cell_",
        "year_ago": "trip_count_",
        "calendar": "is_",
    }.items()
)

FORECAST_EXPLANATIONS = f"""
WITH RECURSIVE {PAST_EXAMPLES}, {ACTIVE_MODEL_PREDICTIONS},
node_values AS MATERIALIZED (
    SELECT id_date, tree_no, node_no, avg(leaf_value) AS level
    FROM walk JOIN leaves USING (pair_no, tree_no) GROUP BY ALL
), steps AS (
    SELECT id_date, tree_no, unnest([left_no, right_no]) AS node_no, feature AS tested,
        level AS parent_level
    FROM model_nodes JOIN node_values USING (id_date, tree_no, node_no) WHERE feature <> 'leaf'
), parts AS (
    SELECT pair_no, sum(level) FILTER (node_no = 0) AS base_value, {_EFFECTS}
    FROM (SELECT *, level - parent_level AS credit
          FROM walk JOIN node_values USING (id_date, tree_no, node_no)
          LEFT JOIN steps USING (id_date, tree_no, node_no))
    GROUP BY pair_no
)
SELECT id_timestamp, h3_cell, id_date, p AS trip_count_predict_raw, parts.* EXCLUDE (pair_no)
FROM predictions JOIN parts USING (pair_no)"""
