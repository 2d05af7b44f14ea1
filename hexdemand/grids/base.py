"""Grid protocol and shared geometry helpers."""

from typing import Protocol

from pyspark.sql import DataFrame

# Also false for NaN, which Spark treats as greater than any other number.
HAS_VALID_COORDINATES = "(abs(latitude_start) <= 90 AND abs(longitude_start) <= 180)"


class Grid(Protocol):
    def with_cell(self, points: DataFrame) -> DataFrame:
        """Add ``h3_cell`` from ``latitude_start`` and ``longitude_start``; null if out of range."""

    def with_boundary(self, df: DataFrame) -> DataFrame:
        """Add ``boundary``: the closed [longitude, latitude] ring of each row's ``h3_cell``."""


def snap_to_hexagon(points: DataFrame) -> DataFrame:
    """Round the axial coordinates ``_q`` and ``_r`` to the nearest hexagon centre.

    The axes are 60 degrees apart. Lines through centres and vertices divide each hexagon into six
    triangles. Three ``ceil`` values identify the point's triangle, which determines its hexagon.
    """
    return points.selectExpr(
        "* EXCEPT (_q, _r)",
        "ceil(_q - _r) AS _a",
        "ceil(_q + 2 * _r) AS _b",
        "ceil(-2 * _q - _r) AS _c",
    ).selectExpr(
        "* EXCEPT (_a, _b, _c)",
        "floor((_a - _c + 1) / 3) AS _q",
        "floor((_b - _a + 1) / 3) AS _r",
    )
