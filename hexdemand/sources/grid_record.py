"""Per-folder grid metadata, stored in ``_grid.json`` to prevent jobs from mixing grids."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from hexdemand.grids import DEFAULT_GRID, GRID_TYPES, Grid
from hexdemand.sources import files

_GRID_METADATA_FILE = "_grid.json"


class GridMismatchError(ValueError):
    """A job's inputs, outputs and settings specify conflicting grids."""


def grid_name(grid: Grid) -> str:
    return next(
        name for name, grid_type in GRID_TYPES.items() if isinstance(grid, grid_type)
    )


def grid_to_json(grid: Grid) -> str:
    return json.dumps({"grid_name": grid_name(grid), **asdict(grid)})


def grid_from_json(text: str) -> Grid:
    settings = json.loads(text)
    return GRID_TYPES[settings.pop("grid_name")](**settings)


def read_recorded_grid(spark: SparkSession, folder: str) -> Grid | None:
    path = f"{folder}/{_GRID_METADATA_FILE}"
    return (
        grid_from_json(files.read_text(spark, path))
        if files.exists(spark, path)
        else None
    )


def resolve_grid(*grids: Grid | None) -> Grid:
    """Return the grid shared by all non-None arguments, or `DEFAULT_GRID` if there are none."""
    distinct_grids = set(grids) - {None}
    if len(distinct_grids) > 1:
        raise GridMismatchError(
            f"These grids cannot be mixed: {sorted(map(str, distinct_grids))}"
        )
    return distinct_grids.pop() if distinct_grids else DEFAULT_GRID


def resolve_and_record_grid(
    spark: SparkSession, output_folders: Sequence[str], *grids: Grid | None
) -> Grid:
    """Resolve the grid shared by `grids` and `output_folders`, writing metadata where missing.

    Jobs call this before writing any output.
    """
    recorded_grids = {
        folder: read_recorded_grid(spark, folder) for folder in output_folders
    }
    grid = resolve_grid(*grids, *recorded_grids.values())
    for folder in recorded_grids:
        if recorded_grids[folder] is None:
            files.create_text(
                spark, f"{folder}/{_GRID_METADATA_FILE}", grid_to_json(grid) + "\n"
            )
    return grid
