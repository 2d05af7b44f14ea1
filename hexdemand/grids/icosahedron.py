"""Icosahedron geometry for the H3 grid, and the lookup tables derived from it.

A position on a face is a complex number. The face's centre is 0, base cells lie one unit apart, and
its vertices are at 2, 2w**2 and 2w**4, where w is a 60-degree rotation. A *direction* counts these
rotations counter-clockwise from the face's first axis.
"""

from __future__ import annotations

import cmath
import math
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np

# The twenty faces as defined by the H3 specification, in radians: the latitude and longitude of
# each centre, and the azimuth of its first axis.
_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# A base cell is indexed in the frame of its home face. For each band of five faces, these are the
# directions of the edges whose midpoint cell belongs to the face.
_OWNED_EDGES = ((1, 3), (5,), (1,), (3, 5))
# The home faces of the pentagons. Each pentagon lies on its home face's first vertex.
_PENTAGON_HOME_FACES = (0, *range(5, 15), 19)
# The directions of a pentagon's five outer children, counter-clockwise from the home face.
_PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)

ROTATION_60_DEGREES = cmath.rect(1, math.pi / 3)
EDGE_NORMALS = (ROTATION_60_DEGREES, ROTATION_60_DEGREES**3, ROTATION_60_DEGREES**5)
# The distance from the icosahedron's centre to a face, and the angle between adjacent face normals.
FACE_DISTANCE = 2 / (3 - math.sqrt(5))
BEND_COSINE, BEND_SINE = math.sqrt(5) / 3, 2 / 3

NO_DIRECTION = 6
MAX_BASE_COORDINATE = 2


class BaseCell(NamedTuple):
    face: int
    position: complex

    @property
    def is_pentagon(self) -> bool:
        return self.position == 2


@cache
def frames() -> np.ndarray:
    """Return each face's orthonormal basis: its first axis, second axis and outward normal."""
    bases = []
    for latitude, longitude, azimuth in _FACES:
        east = np.array([-math.sin(longitude), math.cos(longitude), 0])
        normal = math.cos(latitude) * np.cross(east, [0, 0, 1]) + [
            0,
            0,
            math.sin(latitude),
        ]
        first_axis = (
            math.cos(azimuth) * np.cross(normal, east) + math.sin(azimuth) * east
        )
        bases.append([first_axis, np.cross(normal, first_axis), normal])
    return np.array(bases)


def project_to_surface(face: int, position: complex) -> np.ndarray:
    """Convert a face position to 3D. A position past an edge is folded onto the adjacent face."""
    normal = max(EDGE_NORMALS, key=lambda edge: (position / edge).real)
    overshoot = max((position / normal).real - 1, 0)
    planar = position - normal * overshoot * (1 - BEND_COSINE)
    return (
        np.array([planar.real, planar.imag, FACE_DISTANCE - overshoot * BEND_SINE])
        @ frames()[face]
    )


@cache
def base_cells() -> list[BaseCell]:
    """Return the 122 resolution 0 cells on their home faces, ordered from north to south."""
    cells = [BaseCell(face, 2) for face in _PENTAGON_HOME_FACES]
    for face in range(len(_FACES)):
        cells.append(BaseCell(face, 0))
        cells += [
            BaseCell(face, ROTATION_60_DEGREES**direction)
            for direction in (0, 2, 4, *_OWNED_EDGES[face // 5])
        ]
    return sorted(cells, key=lambda cell: -to_degrees(project_to_surface(*cell))[1])


def to_degrees(point: np.ndarray) -> list[float]:
    """Convert a 3D point to [longitude, latitude] in degrees."""
    x, y, z = point
    return [
        math.degrees(math.atan2(y, x)),
        math.degrees(math.atan2(z, math.hypot(x, y))),
    ]


@cache
def faces_around(pentagon: BaseCell) -> dict[int, int]:
    """Map a pentagon's faces to their inward directions, counter-clockwise from its home face."""
    face = pentagon.face
    inward = 3
    inward_by_face = {}
    while face not in inward_by_face:
        inward_by_face[face] = inward
        next_neighbour = project_to_surface(
            face, ROTATION_60_DEGREES**inward * (ROTATION_60_DEGREES - 2)
        )
        face, inward = next(
            (candidate_face, direction)
            for candidate_face, direction in product(range(len(_FACES)), (1, 3, 5))
            if _is_same_point(
                project_to_surface(candidate_face, -(ROTATION_60_DEGREES**direction)),
                next_neighbour,
            )
        )
    return inward_by_face


@cache
def encoding_table() -> np.ndarray:
    """Build the lookup table of base cell numbers and rotations into each base cell's frame.

    Indexed by face, the base position's two axial coordinates plus `MAX_BASE_COORDINATE`, and the
    cell's first direction, which matters because the faces at a pentagon span under 360 degrees.
    """
    coords = range(-MAX_BASE_COORDINATE, MAX_BASE_COORDINATE + 1)
    table = np.zeros((len(_FACES), len(coords), len(coords), NO_DIRECTION + 1, 2), int)
    centres = np.array([project_to_surface(*cell) for cell in base_cells()])
    for face, q, r in product(range(len(_FACES)), coords, coords):
        position, entries = (
            q + r * ROTATION_60_DEGREES,
            table[face, q + MAX_BASE_COORDINATE, r + MAX_BASE_COORDINATE],
        )
        if max((position / edge).real for edge in EDGE_NORMALS) > 1.6:
            continue
        base_index = np.linalg.norm(
            centres - project_to_surface(face, position), axis=1
        ).argmin()
        base = base_cells()[base_index]
        entries[:, 0] = base_index
        if base.is_pentagon:
            sector = list(faces_around(base)).index(face)
            inward = faces_around(base)[face]
            for offset in (-1, 0, 1):
                direction = (inward + offset) % 6
                entries[direction, 1] = (
                    _PENTAGON_DIRECTIONS[(sector + offset) % 5] - direction
                ) % 6
        else:
            reference_point = project_to_surface(face, position + 0.1)
            entries[:, 1] = next(
                rotations
                for rotations in range(6)
                if _is_same_point(
                    project_to_surface(
                        base.face, base.position + 0.1 * ROTATION_60_DEGREES**rotations
                    ),
                    reference_point,
                )
            )
    return table


@cache
def decoding_table() -> np.ndarray:
    """Build the lookup table of (face, rotations into its frame, base cell x, base cell y).

    Indexed by base cell and first direction. The cell lies on that face or across one of its edges.
    """
    table = np.zeros((len(base_cells()), NO_DIRECTION + 1, 4))
    for base_index, base in enumerate(base_cells()):
        table[base_index] = base.face, 0, base.position.real, base.position.imag
        if base.is_pentagon:
            for direction, (face, inward) in zip(
                _PENTAGON_DIRECTIONS, faces_around(base).items()
            ):
                corner = -2 * ROTATION_60_DEGREES**inward
                table[base_index, direction] = (
                    face,
                    (inward - direction) % 6,
                    corner.real,
                    corner.imag,
                )
    return table


def _is_same_point(left: np.ndarray, right: np.ndarray) -> bool:
    return math.dist(left, right) < 1e-6
