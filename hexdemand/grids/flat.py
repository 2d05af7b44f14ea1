"""A planar grid of uniform hexagons covering a single city or region."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, substring_index

from hexdemand.grids.base import HAS_VALID_COORDINATES, snap_to_hexagon

_EDGE_KM_AT_RESOLUTION_7 = 1.41

# Vertex offsets as (half widths east, half edges north), counter-clockwise from 30 degrees.
_CORNERS = ((1, 1), (0, 2), (-1, 1), (-1, -1), (0, -2), (1, -1))


@dataclass(frozen=True)
class FlatGrid:
    """A planar hexagonal grid around an origin, using the mean cell size of an H3 resolution.

    Cell IDs are axial coordinates formatted as ``q_r``. They are not H3 IDs, so use `H3Grid` when
    results must be joined with data from other systems.
    """

    resolution: int = 7
    origin_latitude: float = 15.0
    origin_longitude: float = -17.0
    km_per_degree_north: float = 110.6
    km_per_degree_east: float = 107.5

    def with_cell(self, points: DataFrame) -> DataFrame:
        return self._place(points, f"{edge_length_km(self.resolution)!r}D")

    def with_cell_per_resolution(
        self, points: DataFrame, resolutions: Sequence[int]
    ) -> DataFrame:
        """Assign cells using this grid's origin, returning one row per point and ``resolution``."""
        sizes_sql = ", ".join(
            f"({res:d}, {edge_length_km(res)!r}D)" for res in resolutions
        )
        exploded = points.selectExpr(
            "*", f"inline(array({sizes_sql})) AS (resolution, _edge)"
        )
        return self._place(exploded, "_edge").drop("_edge")

    def with_boundary(self, df: DataFrame) -> DataFrame:
        """Add ``boundary``, using integer offsets so adjacent cells share identical vertices."""
        half_width = (
            math.sqrt(3) * edge_length_km(self.resolution) / 2 / self.km_per_degree_east
        )
        half_edge = edge_length_km(self.resolution) / 2 / self.km_per_degree_north
        ring_sql = ", ".join(
            f"""array((2 * _q + _r + {east}) * {half_width!r}D + {self.origin_longitude!r}D,
                (3 * _r + {north}) * {half_edge!r}D + {self.origin_latitude!r}D)"""
            for east, north in (*_CORNERS, _CORNERS[0])
        )
        q, r = parse_axial_coordinates(col("h3_cell"))
        return (
            df.withColumns({"_q": q, "_r": r})
            .withColumn(
                "boundary", expr(f"if(h3_cell IS NULL, NULL, array({ring_sql}))")
            )
            .drop("_q", "_r")
        )

    def _place(self, points: DataFrame, edge_length_sql: str) -> DataFrame:
        x = f"{self.km_per_degree_east!r}D * (longitude_start - {self.origin_longitude!r}D)"
        y = f"{self.km_per_degree_north!r}D * (latitude_start - {self.origin_latitude!r}D)"
        axial_df = points.selectExpr(
            "*",
            f"if({HAS_VALID_COORDINATES}, {y} / (1.5D * {edge_length_sql}), NULL) AS _r",
        ).selectExpr("*", f"{x} / (sqrt(3) * {edge_length_sql}) - _r / 2 AS _q")
        indexed_df = snap_to_hexagon(axial_df).withColumn(
            "h3_cell", expr("concat(_q, '_', _r)")
        )
        return indexed_df.drop("_q", "_r")


def edge_length_km(resolution: int) -> float:
    """Return the hexagon edge length in km. Each finer resolution divides the cell area by 7."""
    return _EDGE_KM_AT_RESOLUTION_7 * math.sqrt(7) ** (7 - resolution)


def parse_axial_coordinates(cell: Column) -> tuple[Column, Column]:
    """Parse a ``q_r`` cell ID into its axial coordinates."""
    q = substring_index(cell, "_", 1)
    r = substring_index(cell, "_", -1)
    return q.cast("long"), r.cast("long")


CITY_GRID = FlatGrid()
