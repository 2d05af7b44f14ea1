"""Queries for trip ingestion, validation and grid cell assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from hexdemand.grids import CITY_GRID, H3Grid
from hexdemand.operators.deliveries import get_monthly_status
from hexdemand.operators.trips import audit_exports
from hexdemand.plans import ingest
from hexdemand.queries.inputs import TRAINING, exported_trips
from hexdemand.sources.scratch import new_scratch_path
from hexdemand.sources.tables import read_table


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported row's UTC start time and validation result; quarantine rejected rows."""
    exports = read_table(spark, data_dir, "raw_trips")
    validation = ingest.validate_exports(exports, new_scratch_path(spark, "quarantine"))
    return validation.rows.select(
        "trip_id", "source_file", "start_date_full", "verdict"
    )


def trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar attributes and cells to valid trips, store them by month and return them."""
    exports = read_table(spark, data_dir, "raw_trips").drop(
        "pickup_note", "source_file"
    )
    return ingest.store_enriched_trips(
        exports, new_scratch_path(spark, "trips"), CITY_GRID
    ).trips.select(
        "trip_id",
        "start_date_full",
        "start_date",
        "start_time",
        "start_date_year",
        "start_date_month",
        "start_date_season",
        "start_date_dow",
        "is_weekend",
        "is_sunday",
        "start_time_part_of_day",
        "h3_cell",
    )


def trip_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, rejected, duplicate, late and early trips per export."""
    return audit_exports(read_table(spark, data_dir, "raw_trips"))


def cell_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup point to a cell of the city's planar grid."""
    trips_with_cells = CITY_GRID.with_cell(read_table(spark, data_dir, "raw_trips"))
    return trips_with_cells.select("trip_id", "h3_cell")


def cell_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed boundary of each planar grid cell with trips, one row per vertex."""
    cells = exported_trips(spark, data_dir).select("h3_cell").distinct()
    return _explode_vertices(CITY_GRID.with_boundary(cells))


def true_h3_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid trip to a resolution-7 cell of the global H3 grid."""
    return exported_trips(spark, data_dir, H3Grid()).select(
        "trip_id", "start_date_full", "latitude_start", "longitude_start", "h3_cell"
    )


def true_h3_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed boundary of each resolution-7 H3 cell with trips, one row per vertex."""
    cells = exported_trips(spark, data_dir, H3Grid()).select("h3_cell").distinct()
    return _explode_vertices(H3Grid().outlines(cells))


def monthly_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid trips from the latest readable delivery of each depot's 25 monthly files."""
    deliveries = read_table(spark, data_dir, "trip_files")
    folder = new_scratch_path(spark, "delivered")
    return ingest.ingest_deliveries(
        deliveries, TRAINING.export_months, folder, CITY_GRID
    ).trips


def missing_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each depot's 25 required training files as ok, unreadable or missing."""
    return get_monthly_status(
        read_table(spark, data_dir, "trip_files"), TRAINING.export_months
    )


def _explode_vertices(outlines: DataFrame) -> DataFrame:
    vertex = col("vertex")
    return outlines.select(
        "h3_cell", posexplode_outer("boundary").alias("vertex_no", "vertex")
    ).select(
        "h3_cell",
        "vertex_no",
        vertex[0].alias("longitude"),
        vertex[1].alias("latitude"),
    )
