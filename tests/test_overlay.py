import math
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from roadplume.operators import joins, layers, overlay
from roadplume.operators.grid import Grid
from tests.builders import METRES, make_df, ring, road, make_square
from tests.comparing import collect_sorted_rows


def compute_grid_ratios(spark, *roads):
    grid = Grid(0, 0, 1000, 1000, nx=3, ny=2, projection=METRES)
    overlay_df = overlay.overlay_grid(make_df(spark, "roads", roads), grid)
    return {(row.road_id, row.grid_id): row.ratio for row in overlay_df.collect()}


def compute_region_overlay(spark, roads, regions, value_col="ratio"):
    overlay_df = overlay.overlay_regions(
        make_df(spark, "roads", roads),
        make_df(spark, "districts", regions),
        projection=METRES,
    )
    return {
        (row.road_id, row.region_id): row[value_col] for row in overlay_df.collect()
    }


def test_cells_are_numbered_northwards_then_eastwards(spark):
    roads_df = make_df(spark, "roads", [road(1, [(0, 0), (2500, 900)])])
    cells_df = Grid.covering(roads_df, 1000, 500, METRES).cells(spark)
    assert collect_sorted_rows(cells_df, "grid_id", "xmin", "ymin", "xmax", "ymax") == [
        (1, 0, 0, 1000, 500),
        (2, 0, 500, 1000, 1000),
        (3, 1000, 0, 2000, 500),
        (4, 1000, 500, 2000, 1000),
        (5, 2000, 0, 3000, 500),
        (6, 2000, 500, 3000, 1000),
    ]


def test_grid_has_one_cell_for_point_and_none_for_empty_layer(spark):
    for rows, n_cells in [([road(1, [(5, 5), (5, 5)])], 1), ([road(1), (2,)], 0)]:
        roads_df = make_df(spark, "roads", rows)
        grid = Grid.covering(roads_df, projection=METRES)
        assert grid.cells(spark).count() == n_cells
        assert overlay.overlay_grid(roads_df, grid).isEmpty()


def test_roads_are_split_across_cells_without_double_counting_boundaries(spark):
    ratios = compute_grid_ratios(
        spark,
        road(1, [(500, 500), (2500, 500)]),
        road(2, [(1000, 100), (1000, 900)]),
        road(3, [(100, 1000), (900, 1000)]),
        road(4, [(3000, 1500), (3000, 2000), (2500, 2000)]),
        road(5, [(2000, 2000), (0, 0)]),
        road(6, [(100, 100), (100, 100), (400, 100)], [(2100, 100), (2200, 100)]),
        road(7, [(10, 10), (10, 10)]),
    )
    assert ratios == pytest.approx(
        {(1, 1): 0.25, (1, 3): 0.5, (1, 5): 0.25, (2, 3): 1, (3, 2): 1, (4, 6): 1}
        | {(5, 1): 0.5, (5, 4): 0.5, (6, 1): 0.75, (6, 5): 0.25}
    )


def test_area_ignores_winding_and_subtracts_holes(spark):
    polygon_with_hole = [make_square(0, 0, 4000), make_square(1000, 1000, 1000)]
    distant_polygon = [make_square(20_500_000, 4_000_000, 1)[::-1]]
    districts_df = make_df(
        spark,
        "districts",
        [("holed", [polygon_with_hole]), ("two", [polygon_with_hole, distant_polygon])],
    )
    metrics_df = layers.measure_polygons(districts_df, METRES)
    assert collect_sorted_rows(
        metrics_df, "region_id", "n_polygons", "n_holes", "area_km2"
    ) == [
        ("holed", 1, 1, 15),
        ("two", 2, 1, 15.000001),
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_ROWS, 0])
def test_overlay_handles_holes_concave_polygons_and_multipolygons(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    u_shape = ring(
        (0, 0), (30, 0), (30, 30), (20, 30), (20, 10), (10, 10), (10, 30), (0, 30)
    )
    regions = [
        ("holed", [[make_square(0, 1000, 4000), make_square(1000, 2000, 1000)]]),
        ("bay", [[u_shape[::-1]]]),
        ("two", [[make_square(0, -20, 10)], [make_square(20, -20, 10)]]),
    ]
    roads = [
        road(1, [(-1000, 2500), (5000, 2500)]),
        road(2, [(-5, 20), (35, 20)]),
        road(3, [(0, -15), (40, -15)]),
        road(4, [(1200, 2200), (1800, 2800)]),
        road(5, [(100, 1100), (100, 1100)]),
        road(6),
    ]
    expected = {(1, "holed"): 0.5, (2, "bay"): 0.5, (3, "two"): 0.5}
    assert compute_region_overlay(spark, roads, regions) == pytest.approx(expected)


def test_road_on_boundary_is_assigned_to_east_or_north_region(spark):
    regions = [
        ("west", [[ring((0, 0), (10, 0), (13, 10), (0, 10))]]),
        ("east", [[ring((10, 0), (20, 0), (20, 10), (13, 10))]]),
        ("north", [[ring((0, 10), (13, 10), (20, 10), (20, 20), (0, 20))]]),
    ]
    roads = [
        road(1, [(13, 10), (10, 0)]),
        road(2, [(1, 10), (5, 10)]),
        road(3, [(20, 2), (20, 8)]),
        road(4, [(0, 2), (0, 8)]),
        road(5, [(5, 20), (8, 20)]),
    ]
    expected = {(1, "east"): 1, (2, "north"): 1, (4, "west"): 1}
    assert compute_region_overlay(spark, roads, regions) == pytest.approx(expected)


def exact_length_inside(start, end, rings):
    """Return the length of the segment that lies inside the polygon.

    Split the segment at every edge and run a point-in-polygon test on each midpoint,
    perturbed east and then north to break ties on the boundary.
    """
    (x0, y0), (dx, dy) = start, (end[0] - start[0], end[1] - start[1])
    edges = [(a["x"], a["y"], b["x"], b["y"]) for r in rings for a, b in pairwise(r)]
    split_fractions = {Fraction(0), Fraction(1)}
    for ax, ay, bx, by in edges:
        if cross := dx * (by - ay) - dy * (bx - ax):
            split_fractions.add(
                Fraction((ax - x0) * (by - ay) - (ay - y0) * (bx - ax), cross)
            )
    epsilon, inside_fraction = Fraction(1, 10**20), 0
    for t0, t1 in pairwise(sorted(t for t in split_fractions if 0 <= t <= 1)):
        x, y = x0 + dx * (t0 + t1) / 2 + epsilon, y0 + dy * (t0 + t1) / 2 + epsilon**2
        crossings = sum(
            (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay)
            for ax, ay, bx, by in edges
        )
        inside_fraction += (t1 - t0) * (crossings % 2)
    return float(inside_fraction) * math.hypot(dx, dy)


@pytest.mark.parametrize("spacing", [1, 256, 7000, 65536])
def test_overlays_match_exact_arithmetic_on_lattice(spark, spacing):
    """Use a coarse lattice so roads often overlap edges and pass through vertices and corners."""
    rng = random.Random(spacing)
    rays = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]

    def make_star_ring(cx, cy, min_radius, max_radius):
        radii = [rng.randint(min_radius, max_radius) for _ in rays]
        vertices = [
            (cx + r * u, cy + r * v) for r, (u, v) in zip(radii, rays, strict=True)
        ]
        return ring(*[(x * spacing, y * spacing) for x, y in vertices])[
            :: rng.choice([1, -1])
        ]

    centres = [(rng.randint(-4, 4), rng.randint(-4, 4)) for _ in range(6)]
    regions = [
        (f"r{i}", [[make_star_ring(*c, 2, 5), make_star_ring(*c, 1, 1)]])
        for i, c in enumerate(centres)
    ]
    paths = [
        [(rng.randint(-7, 7) * spacing, rng.randint(-7, 7) * spacing) for _ in range(3)]
        for _ in range(150)
    ]
    paths += [[(p["x"], p["y"]) for p in r] for _, (rings,) in regions for r in rings]
    roads = [road(i, path) for i, path in enumerate(paths)]

    def compute_expected_lengths(zones):
        lengths = Counter()
        for road_id, path in enumerate(paths):
            for zone_id, (rings,) in zones:
                for start, end in pairwise(path):
                    lengths[road_id, zone_id] += exact_length_inside(start, end, rings)
        return pytest.approx(dict(+lengths))

    assert compute_region_overlay(
        spark, roads, regions, "length_m"
    ) == compute_expected_lengths(regions)

    cell_size, origin = 5 * spacing, -10 * spacing
    cells = [
        (
            4 * ix + iy + 1,
            [
                [
                    make_square(
                        origin + ix * cell_size, origin + iy * cell_size, cell_size
                    )
                ]
            ],
        )
        for ix in range(4)
        for iy in range(4)
    ]
    grid = Grid(origin, origin, cell_size, cell_size, 4, 4, METRES)
    overlay_rows = overlay.overlay_grid(make_df(spark, "roads", roads), grid).collect()
    assert {
        (row.road_id, row.grid_id): row.length_m for row in overlay_rows
    } == compute_expected_lengths(cells)
