"""The global H3 grid as Spark expressions, with no Python or native library needed on executors.

A point is projected onto the nearest face of an icosahedron and snapped to that face's hexagonal
lattice. Each coarser lattice has a seventh of the cells, so a cell is either its parent's centre
child or adjacent to that child in one of six directions. The id encodes the base cell followed by
those directions.
"""

from __future__ import annotations

import cmath
import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hexdemand.functions.evaluation import with_codegen_barrier, evaluate_once
from hexdemand.grids import icosahedron
from hexdemand.grids.base import HAS_VALID_COORDINATES, snap_to_hexagon
from hexdemand.grids.icosahedron import EDGE_NORMALS, NO_DIRECTION, ROTATION_60_DEGREES
from hexdemand.sources.scratch import stage

# H3 id layout: the bit offset of each field, and the digit that encodes each direction.
_MODE_BIT = 59
_RESOLUTION_BIT = 52
_BASE_CELL_BIT = 45
_DIRECTION_DIGITS = (4, 6, 2, 3, 1, 5)
_MAX_RESOLUTION = 15

# Neighbour offset for each direction, in axial coordinates (two axes 60 degrees apart).
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1))
# For even and odd levels, the matrix that maps coordinates to the parent lattice, scaled by 7.
_PARENT_TRANSFORMS = (((3, 1), (-1, 2)), ((2, -1), (1, 3)))

_EDGE_TOLERANCE = 1e-12
_LEVELS_PER_CODEGEN_STAGE = 7


@dataclass(frozen=True)
class H3Grid:
    """Cells named by their H3 id, such as ``87283472bffffff``."""

    resolution: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.resolution <= _MAX_RESOLUTION:
            raise ValueError(f"H3 resolutions run from 0 to {_MAX_RESOLUTION}")

    def with_cell(self, points: DataFrame) -> DataFrame:
        """Add ``h3_cell`` using only projections, so it needs no shuffle and supports streaming."""
        lattice_df = self._snap_to_lattice(points)
        for level in reversed(self._levels):
            lattice_df = _climb_to_parent(lattice_df, level)

        offset = icosahedron.MAX_BASE_COORDINATE
        table = _array_literal_sql(icosahedron.encoding_table(), "bigint")
        base = f"{table}[_face][_q + {offset}][_r + {offset}][{self._first_direction}]"
        digits = _array_literal_sql(_DIRECTION_DIGITS, "bigint")
        fields = [f"{self._fixed_bits}", f"shiftleft(_base[0], {_BASE_CELL_BIT})"] + [
            f"shiftleft(coalesce({digits}[(_direction_{n} + _base[1]) % 6], 0), {_digit_bit_offset(n)})"
            for n in self._levels
        ]
        cell = evaluate_once(expr(f"lower(hex({' | '.join(fields)}))")).alias("h3_cell")
        passthrough_columns = [name for name in points.columns if name != "h3_cell"]
        return lattice_df.withColumn("_base", expr(base)).select(
            *passthrough_columns, cell
        )

    def outlines(self, cells: DataFrame) -> DataFrame:
        """Add each cell's ``boundary`` as a closed, counter-clockwise ring.

        A side that crosses an icosahedron edge gets an extra vertex at the intersection.
        """
        corners = [self._corner(direction) for direction in range(7)]
        offsets = _array_literal_sql(
            [[corner.real, corner.imag] for corner in corners], "double"
        )
        hexagon = (
            f"transform({offsets}, offset -> array(_x + offset[0], _y + offset[1]))"
        )
        side = _side_vertices_sql("_corners[n]", "_corners[n + 1]")
        planar_ring = f"flatten(transform(sequence(0, 5), n -> {side}))"
        pentagons = json.dumps(self._pentagon_rings())
        pentagon = f"CAST(parse_json('{pentagons}') AS map<string, array<array<double>>>)[h3_cell]"
        ring = evaluate_once(
            expr(f"coalesce({pentagon}, {_ring_to_degrees_sql(planar_ring)})")
        ).alias("boundary")
        return (
            self._with_centre(cells)
            .withColumn("_corners", expr(hexagon))
            .select(*cells.columns, ring)
            .withColumn("boundary", expr("boundary || slice(boundary, 1, 1)"))
        )

    def with_boundary(self, df: DataFrame) -> DataFrame:
        """Add ``boundary``, computed once per distinct cell. Both sides of the join are staged."""
        df = stage(df, "placed")
        outlines = stage(
            self.outlines(df.select("h3_cell").distinct().dropna()), "outlines"
        )
        return df.join(outlines, "h3_cell", "left").select(*df.columns, "boundary")

    @property
    def _levels(self) -> range:
        return range(1, self.resolution + 1)

    @property
    def _first_direction(self) -> str:
        directions = "".join(f"_direction_{level}, " for level in self._levels)
        return f"coalesce({directions}{NO_DIRECTION})"

    @property
    def _fixed_bits(self) -> int:
        """The bits shared by all ids: the mode, the resolution, and unused digits set to ones."""
        unused_bits = (1 << _digit_bit_offset(self.resolution)) - 1
        return (1 << _MODE_BIT) + (self.resolution << _RESOLUTION_BIT) + unused_bits

    def _corner(self, direction: int) -> complex:
        """Return the offset from a cell's centre to the corner counter-clockwise of `direction`."""
        return (
            _basis_vector(self.resolution)
            * (1 + ROTATION_60_DEGREES)
            / 3
            * ROTATION_60_DEGREES**direction
        )

    def _snap_to_lattice(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``_face`` and the cell's axial coordinates on it, ``_q`` and ``_r``."""
        frames = icosahedron.frames()
        plane = (frames[:, 0] + 1j * frames[:, 1]) * icosahedron.FACE_DISTANCE
        plane /= _basis_vector(self.resolution)
        r_axis = plane.imag / ROTATION_60_DEGREES.imag
        axes = np.stack(
            [plane.real - r_axis * ROTATION_60_DEGREES.real, r_axis, frames[:, 2]],
            axis=1,
        )

        latitude = f"if({HAS_VALID_COORDINATES}, radians(latitude_start), NULL)"
        longitude = "radians(longitude_start)"
        heights = [
            f"_x * {x!r}D + _y * {y!r}D + _z * {z!r}D"
            for x, y, z in frames[:, 2].tolist()
        ]
        q, r, height = (
            _dot_product_sql(f"_axes[{axis}]", ("_x", "_y", "_z")) for axis in range(3)
        )
        return (
            points.withColumn("_z", with_codegen_barrier(expr(f"sin({latitude})")))
            .selectExpr("*", f"cos({latitude}) AS _radius")
            .selectExpr(
                "*",
                f"_radius * cos({longitude}) AS _x",
                f"_radius * sin({longitude}) AS _y",
            )
            .selectExpr("*", f"array({', '.join(heights)}) AS _heights")
            .selectExpr(
                "*", "array_position(_heights, array_max(_heights)) - 1 AS _face"
            )
            .selectExpr("*", f"{_array_literal_sql(axes, 'double')}[_face] AS _axes")
            .selectExpr("*", f"{q} / {height} AS _q")
            .withColumn("_r", with_codegen_barrier(expr(f"{r} / {height}")))
            .transform(snap_to_hexagon)
        )

    def _with_centre(self, cells: DataFrame) -> DataFrame:
        """Add the ``_frame`` of a face, and the cell's centre ``_x``, ``_y`` in its plane."""
        direction_by_digit = _array_literal_sql(
            [None, *map(_DIRECTION_DIGITS.index, range(1, 7))], "int"
        )
        directions = [
            f"{direction_by_digit}[shiftright(_id, {_digit_bit_offset(level)}) % 8] AS _direction_{level}"
            for level in self._levels
        ]
        table = _array_literal_sql(icosahedron.decoding_table(), "double")
        base = (
            f"{table}[shiftright(_id, {_BASE_CELL_BIT}) % 128][{self._first_direction}]"
        )
        face, rotations, x, y = (f"_base[{field}]" for field in range(4))
        for level in self._levels:
            length, angle = cmath.polar(_basis_vector(level))
            heading = f"(_direction_{level} + {rotations}) * pi() / 3 + {angle!r}D"
            x += f" + coalesce({length!r}D * cos({heading}), 0)"
            y += f" + coalesce({length!r}D * sin({heading}), 0)"
        frame = f"{_array_literal_sql(icosahedron.frames().transpose(0, 2, 1), 'double')}[int({face})]"
        return (
            cells.selectExpr("*", "bigint(conv(h3_cell, 16, 10)) AS _id")
            .selectExpr("*", *directions)
            .selectExpr("*", f"{base} AS _base")
            .selectExpr("*", f"inline(array(({frame}, {x}, {y}))) AS (_frame, _x, _y)")
        )

    def _pentagon_rings(self) -> dict[str, list]:
        """Return the open rings of the twelve pentagons by cell id. Each spans five faces."""
        offsets = [self._corner(-1)]
        if self.resolution % 2:
            # Odd resolutions are rotated, so each side crosses the face edge at 30 degrees.
            start, end = (
                (self._corner(direction) / cmath.rect(1, math.pi / 6)).imag
                for direction in (-1, 0)
            )
            offsets.append(
                (self._corner(0) * start - self._corner(-1) * end) / (start - end)
            )
        return {
            f"{(base_index << _BASE_CELL_BIT) + self._fixed_bits:x}": [
                icosahedron.to_degrees(
                    icosahedron.project_to_surface(
                        face, (offset - 2) * ROTATION_60_DEGREES**inward
                    )
                )
                for face, inward in icosahedron.faces_around(base).items()
                for offset in offsets
            ]
            for base_index, base in enumerate(icosahedron.base_cells())
            if base.is_pentagon
        }


def _digit_bit_offset(level: int) -> int:
    return 3 * (_MAX_RESOLUTION - level)


def _basis_vector(level: int) -> complex:
    """Return the neighbour offset in direction 0. Odd levels are rotated by 19.1 degrees."""
    return 7 ** -(level // 2) / (3 - ROTATION_60_DEGREES) ** (level % 2)


def _climb_to_parent(lattice_df: DataFrame, level: int) -> DataFrame:
    """Replace ``_q`` and ``_r`` with the parent's, and add the direction from parent to child.

    Each of the seven children has a distinct remainder mod 7. The centre child's direction is null.
    """
    matrix = _PARENT_TRANSFORMS[level % 2]
    direction_by_remainder: list[int | None] = [None] * 7
    for direction_index, offset in enumerate(_NEIGHBOUR_OFFSETS):
        direction_by_remainder[np.dot(matrix[1], offset) % 7] = direction_index
    scaled_q, scaled_r = (
        f"{q_coeff} * _q + {r_coeff} * _r" for q_coeff, r_coeff in matrix
    )
    direction = expr(
        f"{_array_literal_sql(direction_by_remainder, 'int')}[pmod({scaled_r}, 7)]"
    )
    if level % _LEVELS_PER_CODEGEN_STAGE == 1:
        direction = with_codegen_barrier(direction)
    return lattice_df.withColumns(
        {
            f"_direction_{level}": direction,
            "_q": expr(f"floor(({scaled_q} + 3) / 7)"),
            "_r": expr(f"floor(({scaled_r} + 3) / 7)"),
        }
    )


def _array_literal_sql(values, element_type: str) -> str:
    """Build a nested array literal from JSON, so the planner sees one node instead of thousands."""
    values = np.asarray(values)
    array_type = "array<" * values.ndim + element_type + " >" * values.ndim
    return f"CAST(parse_json('{json.dumps(values.tolist())}') AS {array_type})"


def _dot_product_sql(vector: str, coordinates: tuple[str, ...]) -> str:
    terms = [f"{vector}[{axis}] * {value}" for axis, value in enumerate(coordinates)]
    return f"({' + '.join(terms)})"


def _distance_past_edge_sql(position: str, normal: complex) -> str:
    """Build SQL for an [x, y] position's signed distance from a face edge, positive outside."""
    return f"({_dot_product_sql(position, (f'{normal.real!r}D', f'{normal.imag!r}D'))} - 1)"


def _side_vertices_sql(start: str, end: str) -> str:
    """Build SQL for a side's start vertex and its intersection with a face edge, if any."""
    cases = []
    for normal in EDGE_NORMALS:
        start_dist = _distance_past_edge_sql(start, normal)
        end_dist = _distance_past_edge_sql(end, normal)
        cases.append(
            f"""WHEN least({start_dist}, {end_dist}) < -{_EDGE_TOLERANCE} AND greatest({start_dist}, {end_dist}) > {_EDGE_TOLERANCE}
            THEN array({start},
                zip_with({start}, {end}, (a, b) -> a + (b - a) * {start_dist} / ({start_dist} - {end_dist})))"""
        )
    return f"CASE {' '.join(cases)} ELSE array({start}) END"


def _ring_to_degrees_sql(ring: str) -> str:
    """Build SQL that converts an array of [x, y] positions to [longitude, latitude].

    Equivalent to `icosahedron.project_to_surface` followed by `icosahedron.to_degrees`.
    """
    x = "p[0]"
    y = "p[1]"
    height = f"{icosahedron.FACE_DISTANCE!r}D"
    for normal in EDGE_NORMALS:
        overshoot = f"greatest({_distance_past_edge_sql('p', normal)}, 0)"
        inward_scale = 1 - icosahedron.BEND_COSINE
        x += f" - {overshoot} * {inward_scale * normal.real!r}D"
        y += f" - {overshoot} * {inward_scale * normal.imag!r}D"
        height += f" - {overshoot} * {icosahedron.BEND_SINE!r}D"
    local_points = f"transform({ring}, p -> array({x}, {y}, {height}))"
    rotated = _dot_product_sql("axis", ("p[0]", "p[1]", "p[2]"))
    global_points = (
        f"transform({local_points}, p -> transform(_frame, axis -> {rotated}))"
    )
    degrees = (
        "array(degrees(atan2(p[1], p[0])), degrees(atan2(p[2], hypot(p[0], p[1]))))"
    )
    return f"transform({global_points}, p -> {degrees})"
