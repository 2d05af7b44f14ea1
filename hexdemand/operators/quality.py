"""Quality metrics for historical forecasts.

Unless noted otherwise, functions take the output of
`hexdemand.operators.scored.filter_predicted_rows`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hexdemand.columns import (
    FEATURE_COLUMNS,
    KEY_COLUMNS,
    LAG_COLUMNS,
    MOVING_AVERAGE_COLUMNS,
    YEAR_AGO_COLUMN,
)
from hexdemand.functions import clock
from hexdemand.functions.evaluation import task_group
from hexdemand.functions.scores import accuracy, error_metrics, rounded
from hexdemand.operators.demand import PERCENTILES
from hexdemand.operators.examples import anchor_month, anchor_slot
from hexdemand.operators.ranks import Distribution
from hexdemand.operators.scored import deduplicate_scored
from hexdemand.sources.scratch import stage

# Naive baselines a model should beat, mapped to the feature each uses as its prediction.
_BASELINES = {
    "last_hour": LAG_COLUMNS[0],
    "weekly_average": MOVING_AVERAGE_COLUMNS[0],
    "year_ago": YEAR_AGO_COLUMN,
}
# The relative rank error of an approximate quantile is at most 1 / _SKETCH_QUANTILES.
_SKETCH_QUANTILES = 1_000
_MAX_DEMAND_BAND = 5


def _actual() -> Column:
    return col("trip_count")


def _predicted() -> Column:
    return col("trip_count_predict")


def _absolute_error() -> Column:
    return F.abs(_actual() - _predicted())


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Compute mean raw and rounded accuracy per anchor and per month (anchor id ``all``)."""
    by_anchor = predictions.groupBy("id_timestamp").agg(
        count("*").alias("n"),
        F.sum(accuracy(_actual(), _predicted())).alias("raw"),
        F.sum(accuracy(_actual(), rounded(_predicted()))).alias("whole"),
    )
    return (
        by_anchor.withColumn("score_month", clock.month_of(clock.anchor_id_to_slot()))
        .withColumn("id_timestamp", explode(array("id_timestamp", lit("all"))))
        .groupBy("score_month", "id_timestamp")
        .agg(
            F.sum("n").alias("n_rows"),
            (F.sum("raw") / F.sum("n")).alias("accuracy"),
            (F.sum("whole") / F.sum("n")).alias("round_accuracy"),
        )
    )


def accuracy_confidence(predictions: DataFrame) -> DataFrame:
    """Compute each month's mean accuracy and its standard error, clustered by date.

    Rows from the same date share weather and events, so dates are the independent units. The
    standard error is the closed-form limit of a cluster bootstrap, so no sampling is needed.
    """
    month_window = Window.partitionBy("score_month")
    by_date = (
        predictions.groupBy("score_month", clock.slot_to_epoch_day(anchor_slot()))
        .agg(
            count("*").alias("n"),
            F.sum(accuracy(_actual(), _predicted())).alias("total"),
        )
        .withColumn(
            "mean", F.sum("total").over(month_window) / F.sum("n").over(month_window)
        )
    )
    residual = col("total") - col("mean") * col("n")
    return by_date.groupBy("score_month").agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_dates"),
        F.max("mean").alias("accuracy"),
        when(count("*") > 1, sqrt(F.sum(residual * residual)) / F.sum("n")).alias(
            "std_error"
        ),
    )


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and R squared per month and overall (``all``)."""
    metrics = predictions.rollup("score_month").agg(
        *error_metrics(_actual(), _predicted())
    )
    return metrics.fillna("all", "score_month")


def error_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of absolute error per month and for ``all``.

    Each task group summarizes its errors as a sketch of evenly spaced quantiles. The sketches are
    then merged, weighted by row count.
    """
    probabilities_sql = ", ".join(
        f"{(step + 0.5) / _SKETCH_QUANTILES}D" for step in range(_SKETCH_QUANTILES)
    )
    sketches = (
        predictions.withColumn("error", _absolute_error())
        .groupBy("score_month", task_group())
        .agg(
            count("*").alias("n"),
            F.max("error").alias("max_error"),
            expr(
                f"percentile_approx(error, array({probabilities_sql}), {2 * _SKETCH_QUANTILES}) AS kept"
            ),
        )
        .select(
            "score_month", "n", "max_error", posexplode("kept").alias("step", "error")
        )
    )
    estimates = F.percentile(
        "error", [percentile / 100 for percentile in PERCENTILES], col("n")
    )
    return (
        sketches.rollup("score_month")
        .agg(
            F.sum(when(col("step") == 0, col("n"))).alias("n_rows"),
            F.max("max_error").alias("max_error"),
            *[
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ],
        )
        .fillna("all", "score_month")
    )


def actual_vs_predicted(
    predictions: DataFrame, prediction_col: str = "trip_count_predict"
) -> DataFrame:
    """Build scatter plot data: counts per label and prediction (in tenths), plus label range."""
    predicted_tenths = rounded(10 * col(prediction_col)).alias("predicted_tenths")
    points = stage(
        predictions.groupBy(_actual(), predicted_tenths).agg(
            count("*").alias("n_rows")
        ),
        "scatter",
    )
    return points.withColumns(
        {
            "label_min": points.agg(F.min(_actual())).scalar(),
            "label_max": points.agg(F.max(_actual())).scalar(),
        }
    )


def baseline_skill(predictions: DataFrame) -> DataFrame:
    """Compute monthly model and baseline errors, and the model's MAE skill score against each."""
    predictors = {"model": _predicted(), "zero": lit(0.0)}
    predictors |= {name: col(feature) for name, feature in _BASELINES.items()}
    metric_structs = [
        struct(lit(name).alias("predictor"), *error_metrics(_actual(), prediction)[:3])
        for name, prediction in predictors.items()
    ]
    skill = when(col("predictor") == "model", 0.0).otherwise(
        1 - try_divide("model_mae", "mae")
    )
    return (
        predictions.groupBy("score_month")
        .agg(
            avg(_absolute_error()).alias("model_mae"),
            array(*metric_structs).alias("results"),
        )
        .select("score_month", "model_mae", inline("results"))
        .select(
            "score_month",
            "predictor",
            "n_samples",
            "mae",
            "rmse",
            skill.alias("model_skill"),
        )
    )


def error_by_calendar(predictions: DataFrame) -> DataFrame:
    """Compute bias and error per day of week and part of day."""
    slot = anchor_slot()
    rounded_prediction = rounded(_predicted())
    return predictions.groupBy(
        clock.day_of_week(slot).alias("day_of_week"),
        clock.part_of_day(slot).alias("part_of_day"),
    ).agg(
        count("*").alias("n_rows"),
        avg(_actual()).alias("mean_actual"),
        avg(_predicted()).alias("mean_predicted"),
        avg(_absolute_error()).alias("mae"),
        count_if(rounded_prediction > _actual()).alias("n_over"),
        count_if(rounded_prediction < _actual()).alias("n_under"),
    )


def worst_cells(predictions: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's `top_n` cells by total absolute error of the rounded predictions."""
    rounded_prediction = rounded(_predicted())
    totals = predictions.groupBy("score_month", "h3_cell").agg(
        count("*").alias("n_rows"),
        F.sum(_actual()).alias("total_actual"),
        F.sum(F.abs(_actual() - rounded_prediction)).alias("total_error"),
        avg(accuracy(_actual(), rounded_prediction)).alias("round_accuracy"),
    )
    ranked = _top_cells(totals, ["score_month"], col("total_error"), top_n)
    return ranked.select("score_month", "h3_cell", "rank_no", *totals.columns[2:])


def hotspot_hit_rate(predictions: DataFrame, top_n: int = 5) -> DataFrame:
    """Compare each anchor's predicted and actual `top_n` cells by overlap and trips captured."""
    rankings = [
        struct(lit(True).alias("picked"), _predicted().alias("score")),
        struct(lit(False).alias("picked"), _actual().cast("double").alias("score")),
    ]
    candidates = deduplicate_scored(predictions).select(
        *KEY_COLUMNS, _actual(), inline(array(*rankings))
    )
    top_cells = _top_cells(candidates, ["id_timestamp", "picked"], col("score"), top_n)

    # collect_list is bounded: at most `top_n` cells remain per anchor and ranking.
    is_predicted = col("picked")
    cell = col("h3_cell")
    overlap = array_intersect(
        *[
            collect_list(when(condition, cell))
            for condition in (is_predicted, ~is_predicted)
        ]
    )
    return (
        top_cells.groupBy("id_timestamp")
        .agg(
            F.max(when(is_predicted & (col("rank_no") == 1), cell)).alias("top_cell"),
            size(overlap).cast("long").alias("n_hits"),
            F.sum(when(is_predicted, _actual())).alias("picked_trips"),
            F.sum(when(~is_predicted, _actual())).alias("best_trips"),
        )
        .withColumn("capture_rate", try_divide("picked_trips", "best_trips"))
    )


def forecast_intervals(predictions: DataFrame, percentile: int = 90) -> DataFrame:
    """Compute prediction interval margins and their coverage per month and predicted demand band.

    Each margin is the exact `percentile` of the band's absolute errors in the previous month.
    """
    group_cols = ["score_month", "demand_band"]
    band = least(greatest(rounded(_predicted()), lit(0)), lit(_MAX_DEMAND_BAND)).cast(
        "int"
    )
    errors = Distribution(
        predictions.select(
            "score_month", band.alias("demand_band"), _absolute_error().alias("error")
        ),
        group_cols,
        "error",
    )
    margins = errors.at_rank(expr(f"(n_total * {percentile:d} + 99) div 100")).select(
        clock.next_month(col("score_month")).alias("score_month"),
        "demand_band",
        "n_total",
        col("error").alias("margin"),
    )
    is_covered = (col("error") <= col("margin")).cast("long")
    # Safe to broadcast: there are at most six margins per calendar month.
    return (
        errors.counts.join(broadcast(margins), group_cols, "left")
        .groupBy(group_cols)
        .agg(
            F.sum("n").alias("n_rows"),
            coalesce(F.max("n_total"), lit(0)).alias("n_calibration"),
            F.max("margin").alias("margin"),
            F.sum(col("n") * is_covered).alias("n_covered"),
        )
    )


def feature_drift(examples: DataFrame) -> DataFrame:
    """Compute monthly summary statistics for each feature and the label in a table of examples.

    ``mean_shift`` is the change in the mean since the previous calendar month, divided by the
    previous month's standard deviation.
    """
    value = col("value")
    stddev = when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))
    monthly_stats = (
        examples.withColumn("score_month", anchor_month())
        .unpivot("score_month", [*FEATURE_COLUMNS, "trip_count"], "feature", "value")
        .groupBy("score_month", "feature")
        .agg(
            count("*").alias("n_rows"),
            avg(value).alias("mean_value"),
            stddev.alias("std_value"),
            (count_if(value == 0) / count("*")).alias("zero_share"),
        )
    )

    def lag_column(name: str) -> Column:
        return lag(name).over(Window.partitionBy("feature").orderBy("score_month"))

    mean_shift = try_divide(
        col("mean_value") - lag_column("mean_value"), lag_column("std_value")
    )
    is_consecutive = clock.next_month(lag_column("score_month")) == col("score_month")
    return monthly_stats.withColumn("mean_shift", when(is_consecutive, mean_shift))


def _top_cells(
    df: DataFrame, group_cols: list[str], score: Column, top_n: int
) -> DataFrame:
    """Return the `top_n` cells by `score` in each group.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    rank_window = Window.partitionBy(group_cols).orderBy(score.desc(), "h3_cell")
    return df.withColumn("rank_no", row_number().over(rank_window)).filter(
        col("rank_no") <= top_n
    )
