"""Queries that publish scored history, build map views and evaluate forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession

from hexdemand.columns import KEY_COLUMNS, SCORE_COLUMNS
from hexdemand.operators import quality, viewer
from hexdemand.operators.scored import audit_months, deduplicate_scored
from hexdemand.plans.backtest import ScoredHistory, record_monthly_metrics
from hexdemand.queries.inputs import read_past_predictions
from hexdemand.sources.scratch import new_scratch_path
from hexdemand.sources.tables import read_table


def scored_history_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scored rows by month and return them with rounded predictions and accuracy."""
    history = ScoredHistory(spark, new_scratch_path(spark, "scored"))
    history.publish(deduplicate_scored(_read_scored_history(spark, data_dir)))
    return history.read().select(
        *KEY_COLUMNS, "score_month", "is_weekend", "trip_count", *SCORE_COLUMNS
    )


def scored_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, missing anchors and invalid values per month."""
    return audit_months(_read_scored_history(spark, data_dir))


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored cell's polygon in drawing order, with its captions."""
    return viewer.map_layer(_read_scored_history(spark, data_dir))


def anchor_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each month's anchors chronologically, with the previous and next anchor IDs."""
    return viewer.anchor_navigation(_read_scored_history(spark, data_dir))


def cell_detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail panel for each requested cell as field/value rows."""
    lookups = read_table(spark, data_dir, "cell_lookups")
    return viewer.cell_details(lookups, _read_scored_history(spark, data_dir))


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean accuracy of raw and rounded predictions per month and per anchor."""
    return quality.accuracy_report(read_past_predictions(spark, data_dir))


def accuracy_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of monthly accuracy to separate real changes from daily noise."""
    return quality.accuracy_confidence(read_past_predictions(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly and overall regression metrics as JSON records and return them."""
    return record_monthly_metrics(
        _read_scored_history(spark, data_dir), new_scratch_path(spark, "metrics")
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail error quantiles, per month and overall."""
    return quality.error_quantiles(read_past_predictions(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency table for the chart of actual vs. predicted trips."""
    return quality.actual_vs_predicted(read_past_predictions(spark, data_dir))


def baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with naive baselines, such as the previous hour's count, per month."""
    return quality.baseline_skill(read_past_predictions(spark, data_dir))


def error_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forecast bias and error by day of week and time of day."""
    return quality.error_by_calendar(read_past_predictions(spark, data_dir))


def worst_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 cells by total absolute error of the rounded forecasts."""
    return quality.worst_cells(read_past_predictions(spark, data_dir))


def hotspot_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the demand captured by each anchor's five highest-forecast cells."""
    return quality.hotspot_hit_rate(read_past_predictions(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate 90% prediction intervals on the previous month's errors and report coverage."""
    return quality.forecast_intervals(read_past_predictions(spark, data_dir))


def _read_scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_history")
