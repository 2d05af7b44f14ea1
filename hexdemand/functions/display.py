"""Expressions for rendering and labelling scored cells on a map."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, reverse, transform

from hexdemand.functions.scores import rounded


def to_lat_lon(ring: Column) -> Column:
    """Convert a ring of [longitude, latitude] pairs to [latitude, longitude] order."""
    return transform(ring, lambda pair: reverse(pair))


def two_decimals(value: Column) -> Column:
    """Format a double's exact binary value to two decimals (half-even), preserving its sign."""
    return call_function("format_number", value, lit("0.00"))


def caption(actual: Column, predicted: Column) -> Column:
    """Build a two-line caption, such as ``A: 3`` followed by ``Pr: 2 (2.41)``."""
    second_line = short_caption(rounded(predicted), predicted)
    return concat(lit("A: "), actual.cast("string"), lit("\nPr: "), second_line)


def short_caption(actual: Column, predicted: Column) -> Column:
    """Build a one-line caption, such as ``3 (2.41)``."""
    return concat(actual.cast("string"), lit(" ("), two_decimals(predicted), lit(")"))
