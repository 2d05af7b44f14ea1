"""Hexagonal grids. Features treat a cell as an opaque key, so every job can use either grid."""

from hexdemand.grids.base import Grid
from hexdemand.grids.flat import CITY_GRID, FlatGrid
from hexdemand.grids.h3 import H3Grid

GRID_TYPES = {"h3": H3Grid, "flat": FlatGrid}
DEFAULT_GRID = H3Grid()

__all__ = ["CITY_GRID", "DEFAULT_GRID", "GRID_TYPES", "FlatGrid", "Grid", "H3Grid"]
