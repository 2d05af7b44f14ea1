import math
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from hexdemand.grids import CITY_GRID, H3Grid, icosahedron
from hexdemand.queries import trips
from tests.support import get_cell_centre, create_dataframe, collect_sorted_rows

POINT_SCHEMA = "latitude_start double, longitude_start double"
INVALID_COORDINATES = [
    (None, 0.0),
    (0.0, None),
    (math.nan, 0.0),
    (90.1, 0.0),
    (0.0, -math.inf),
]


def to_unit_vectors(lon_lat_pairs) -> np.ndarray:
    lon, lat = np.radians(lon_lat_pairs).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )


def assert_points_inside_ring(points, ring):
    """Assert that the ring has a winding number of 1 (counter-clockwise) around each point."""
    points = to_unit_vectors(points)
    vertices = to_unit_vectors(ring)
    bearings = np.cross(points[:, None], vertices[None])
    sines = (np.cross(bearings[:, :-1], bearings[:, 1:]) * points[:, None]).sum(2)
    winding_angles = np.arctan2(sines, (bearings[:, :-1] * bearings[:, 1:]).sum(2)).sum(
        1
    )
    np.testing.assert_allclose(winding_angles, 2 * math.pi)


def get_verified_cell_rings(spark, grid, vectors):
    """Map vectors to cells and return each cell's ring, asserting that it contains its points."""
    points = [icosahedron.to_degrees(vector)[::-1] for vector in vectors]
    assigned_df = grid.with_cell(
        create_dataframe(spark, points, POINT_SCHEMA).repartition(4)
    )
    points_by_cell = defaultdict(list)
    for latitude, longitude, cell in collect_sorted_rows(assigned_df):
        points_by_cell[cell].append((longitude, latitude))
    cells_df = create_dataframe(
        spark, [[cell] for cell in points_by_cell], "h3_cell string"
    )
    rings = dict(collect_sorted_rows(grid.outlines(cells_df.repartition(4))))
    for cell, ring in rings.items():
        assert ring[0] == ring[-1]
        assert_points_inside_ring(points_by_cell[cell], ring)
    return rings


def test_planar_grid_assigns_points_to_nearest_cell_centre(spark):
    rng = np.random.default_rng(1)
    points = [tuple(point) for point in rng.uniform(-0.05, 0.05, (500, 2)) + (15, -17)]
    centres = {
        f"{q}_{r}": get_cell_centre(q, r) for q, r in product(range(-6, 7), repeat=2)
    }
    assigned_df = CITY_GRID.with_cell(
        create_dataframe(spark, [*points, *centres.values()], POINT_SCHEMA)
    )
    for latitude, longitude, cell in collect_sorted_rows(assigned_df):
        distances = {
            cell_id: math.hypot(
                110.6 * (latitude - centre_lat), 107.5 * (longitude - centre_lon)
            )
            for cell_id, (centre_lat, centre_lon) in centres.items()
        }
        assert cell == min(distances, key=distances.get)


def test_planar_grid_neighbours_share_exactly_two_vertices(spark):
    cells = ["7_-3", "8_-3", "7_-2", "8_-4"]
    boundaries_df = CITY_GRID.with_boundary(
        create_dataframe(spark, [[cell] for cell in cells], "h3_cell string")
    )
    rings = dict(collect_sorted_rows(boundaries_df))
    for cell in cells[1:]:
        assert rings[cell][0] == rings[cell][6]
        assert len(set(map(tuple, rings[cell])) & set(map(tuple, rings[cells[0]]))) == 2


@pytest.mark.parametrize("grid", [CITY_GRID, H3Grid()])
def test_invalid_coordinates_yield_null_cell_and_boundary(spark, grid):
    assigned_df = grid.with_cell(
        create_dataframe(spark, INVALID_COORDINATES, POINT_SCHEMA)
    )
    assert (
        collect_sorted_rows(grid.with_boundary(assigned_df), "h3_cell", "boundary")
        == [(None, None)] * 5
    )


@pytest.mark.parametrize(
    ("latitude", "longitude", "cell"),
    [
        (37.3615593, -122.0553238, "87283472bffffff"),
        (40.689167, -74.044444, "8a2a1072b59ffff"),
        (52.516262, 13.377704, "881f1d4887fffff"),
        (20.0, 123.0, "824b9ffffffffff"),
        (0.0, 0.0, "8075fffffffffff"),
        (0.0, 0.0, "8f754e64992d6d8"),
    ],
)
def test_h3_ids_match_reference_values(spark, latitude, longitude, cell):
    grid = H3Grid(resolution=int(cell[1], 16))
    assert (
        grid.with_cell(create_dataframe(spark, [(latitude, longitude)], POINT_SCHEMA))
        .first()
        .h3_cell
        == cell
    )


def test_h3_boundary_matches_reference_values(spark):
    boundary_df = H3Grid(5).outlines(
        create_dataframe(spark, [["85283473fffffff"]], "h3_cell string")
    )
    expected = [
        (-121.91508032705622, 37.2713558667319),
        (-121.86222328902491, 37.353926450852256),
        (-121.92354999630156, 37.42834118609435),
        (-122.03773496427027, 37.42012867767778),
        (-122.090428929044, 37.33755608435298),
        (-122.02910130919, 37.26319797461824),
    ]
    np.testing.assert_allclose(
        boundary_df.first().boundary[:-1], expected, rtol=0, atol=1e-9
    )


@pytest.mark.parametrize("resolution", [1, 2])
def test_h3_cells_tile_the_globe(spark, resolution):
    index = np.arange(30_000)
    height = 1 - (2 * index + 1) / len(index)
    angle = index * math.pi * (3 - math.sqrt(5))
    radius = np.sqrt(1 - height**2)
    fibonacci_lattice = np.stack(
        [radius * np.cos(angle), radius * np.sin(angle), height], 1
    )
    rings = get_verified_cell_rings(spark, H3Grid(resolution), fibonacci_lattice)

    assert len(rings) == 2 + 120 * 7**resolution
    ring_vertices = [
        map(tuple, to_unit_vectors(ring).round(7).tolist()) for ring in rings.values()
    ]
    edge_counts = Counter(edge for ring in ring_vertices for edge in pairwise(ring))
    assert all(
        count == 1 and edge_counts[edge[::-1]] == 1
        for edge, count in edge_counts.items()
    )


def test_h3_cells_at_icosahedron_vertices_and_edges(spark):
    rng = np.random.default_rng(2)
    edge_points = [
        icosahedron.project_to_surface(
            face,
            (2 + fraction * (2 * icosahedron.ROTATION_60_DEGREES**2 - 2)) * normal**2,
        )
        for face, normal, fraction in product(
            range(20), icosahedron.EDGE_NORMALS, (0, 0.1, 0.3, 0.5)
        )
    ]
    jitter_centres = np.repeat(edge_points, 8, axis=0)
    rings = get_verified_cell_rings(
        spark, H3Grid(), [*edge_points[::4], *rng.normal(jitter_centres, 1e-3)]
    )
    assert sum(len(ring) == 11 for ring in rings.values()) == 12


def test_every_trip_is_inside_its_h3_boundary(spark, odd_dir):
    rings = defaultdict(list)
    points_by_cell = defaultdict(list)
    for cell, _, *vertex in collect_sorted_rows(trips.true_h3_outlines(spark, odd_dir)):
        rings[cell].append(vertex)
    assigned_df = trips.true_h3_assignment(spark, odd_dir)
    for cell, *point in collect_sorted_rows(
        assigned_df, "h3_cell", "longitude_start", "latitude_start"
    ):
        points_by_cell[cell].append(point)
    assert points_by_cell.keys() == rings.keys()
    for cell, points in points_by_cell.items():
        assert_points_inside_ring(points, rings[cell])
