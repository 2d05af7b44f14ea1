"""Spark jobs for hour-ahead demand forecasting on a hexagonal grid."""

__version__ = "0.1.0"
