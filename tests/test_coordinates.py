import math

import numpy as np
import pytest

from roadplume.functions import datums
from roadplume.functions.geometry import POINT_TYPE
from roadplume.functions.projection import TransverseMercator
from roadplume.operators import layers
from roadplume.operators.layers import BD09, GCJ02, WGS84
from roadplume.sources.tables import read_table
from tests.builders import METRES, NAN, make_df, point, road, make_square
from tests.comparing import collect_sorted_rows

CITY_COORDINATES = [(117.08, 34.93), (116.4, 39.9), (121.5, 31.2), (87.6, 43.8)]


def points(spark, positions):
    rows = [(i, position and point(*position)) for i, position in enumerate(positions)]
    return make_df(spark, f"id int, geometry {POINT_TYPE}", rows)


def coordinates(points_df):
    return [
        row[1:]
        for row in collect_sorted_rows(points_df, "id", "geometry.x", "geometry.y")
    ]


def test_central_meridian_northing_matches_integrated_arc_length(spark):
    flattening = 1 / 298.257
    e2 = flattening * (2 - flattening)
    nodes, weights = np.polynomial.legendre.leggauss(40)

    def integrate_meridian_arc(latitude):
        half_angle = math.radians(latitude) / 2
        radius = (
            6378140 * (1 - e2) / (1 - e2 * np.sin(half_angle * (nodes + 1)) ** 2) ** 1.5
        )
        return half_angle * weights @ radius

    latitudes = [0, 10, 34.9, -45, 80, 90]
    projected = coordinates(
        layers.to_metres(points(spark, [(117, lat) for lat in latitudes]))
    )
    np.testing.assert_allclose(
        projected,
        [(20_500_000, integrate_meridian_arc(lat)) for lat in latitudes],
        0,
        1e-6,
    )


def test_projection_is_conformal_away_from_central_meridian(spark):
    step = 1e-3
    latitude = 35.0
    e2 = 0.00669438499958795
    neighbours = [(123 - step, latitude), (123 + step, latitude)]
    neighbours += [(123, latitude - step), (123, latitude + step)]
    west, east, south, north = (
        complex(*p) for p in coordinates(layers.to_metres(points(spark, neighbours)))
    )
    sin_lat = math.sin(math.radians(latitude))
    cos_lat = math.cos(math.radians(latitude))
    meridian_parallel_ratio = (1 - e2) / (1 - e2 * sin_lat**2) / cos_lat
    assert (north - south) / (east - west) == pytest.approx(
        meridian_parallel_ratio * 1j, abs=1e-8
    )


def test_projection_supports_utm_parameters(spark):
    zone_17 = TransverseMercator(
        "EPSG:32617", 6378137, 298.257223563, -81, scale=0.9996
    )
    cn_tower_df = points(spark, [(-79.387139, 43.642567)])
    np.testing.assert_allclose(
        coordinates(layers.to_metres(cn_tower_df, zone_17)), [(630084, 4833438)], 0, 1
    )


def test_projection_round_trips_all_geometry_types(spark):
    polygons_df = make_df(
        spark,
        "districts",
        [("a", [[make_square(110, 20, 16), make_square(112, 22, 1)]])],
    )
    lines_df = make_df(
        spark,
        "roads",
        [road(1, CITY_COORDINATES[:2], CITY_COORDINATES[1:3]), road(2), (3,)],
    )
    for layer_df in (
        points(spark, [*CITY_COORDINATES[:3], None]),
        lines_df,
        polygons_df,
    ):
        round_trip_df = layers.to_degrees(layers.to_metres(layer_df))
        assert round_trip_df.dtypes == layer_df.dtypes
        assert (
            round_trip_df.filter("geometry IS NULL").count()
            == layer_df.filter("geometry IS NULL").count()
        )
        before, after = (
            layers.compute_extent(df, METRES).first()
            for df in (layer_df, round_trip_df)
        )
        assert after == pytest.approx(before, abs=1e-10)


def test_point_and_line_vertex_projections_are_bit_identical(spark, small_dir):
    """Projections must match exactly so a road sharing a boundary's vertices stays on it."""
    roads_df = read_table(spark, small_dir, "roads")
    vertices_df = layers.to_metres(layers.explode_line_vertices(roads_df, "road_id"))
    assert collect_sorted_rows(vertices_df) == collect_sorted_rows(
        layers.explode_line_vertices(layers.to_metres(roads_df), "road_id")
    )


def test_invalid_coordinates_project_to_null(spark):
    # The last point is the city wrapped over the pole; unguarded formulas would map it onto the city.
    invalid_coords = [
        (34.9, 117.1),
        (NAN, 35),
        (None, None),
        (math.inf, 35),
        (477.08, 34.93),
        (-63, 145.07),
    ]
    assert coordinates(layers.to_metres(points(spark, invalid_coords))) == [
        (None, None)
    ] * len(invalid_coords)


@pytest.mark.parametrize("source", [WGS84, GCJ02, BD09])
def test_datum_conversion_preserves_points_outside_china_and_nulls_incomplete_points(
    spark, source
):
    points_df = points(
        spark, [(2.35, 48.85), (34.9, 117.1), None, (117, None), (NAN, 35)]
    )
    for target in {WGS84, GCJ02, BD09} - {source}:
        converted = coordinates(layers.convert_datum(points_df, source, target))
        assert converted == [(2.35, 48.85), (34.9, 117.1)] + [(None, None)] * 3


def test_china_bounding_box_is_inclusive(spark):
    points_df = points(
        spark, [(72.004, 0.8293), (137.8347, 55.8271), (72.0039, 30), (100, NAN)]
    )
    flags_df = points_df.selectExpr("id", datums.outside_china("geometry"))
    assert [flag for _, flag in collect_sorted_rows(flags_df)] == [
        False,
        False,
        True,
        None,
    ]


def test_bisection_inverse_is_more_accurate_than_single_step(spark):
    gcj_df = layers.convert_datum(points(spark, CITY_COORDINATES), WGS84, GCJ02)

    def compute_max_error(exact):
        wgs_coords = coordinates(
            layers.convert_datum(gcj_df, GCJ02, WGS84, exact=exact)
        )
        return np.abs(np.subtract(wgs_coords, CITY_COORDINATES)).max()

    assert compute_max_error(exact=True) < 2e-6 < compute_max_error(exact=False) < 5e-5


@pytest.mark.parametrize("frequency", [math.pi, math.pi * 3000 / 180])
def test_bd09_round_trips_at_either_perturbation_frequency(spark, frequency):
    bd_df = layers.convert_datum(
        points(spark, CITY_COORDINATES), GCJ02, BD09, bd_frequency=frequency
    )
    round_trip_df = layers.convert_datum(bd_df, BD09, GCJ02, bd_frequency=frequency)
    assert np.abs(np.subtract(coordinates(bd_df), CITY_COORDINATES)).min() > 0.005
    np.testing.assert_allclose(coordinates(round_trip_df), CITY_COORDINATES, 0, 3e-6)


def test_rejects_unknown_datum(spark):
    with pytest.raises(ValueError, match="Cannot convert"):
        layers.convert_datum(points(spark, CITY_COORDINATES), WGS84, "Mercator")


def test_great_circle_distance(spark):
    pairs = [((0, 0), (1, 0)), ((117.1, 34.9), (117.1, 34.9)), ((0, 0), (180, 0))]
    pairs += [((0, None), (1, 0)), ((0, 0), (NAN, 0))]
    rows = [(i, point(*a), point(*b)) for i, (a, b) in enumerate(pairs)]
    pairs_df = make_df(spark, f"id int, a {POINT_TYPE}, b {POINT_TYPE}", rows)
    distances_m = [
        m
        for _, m in collect_sorted_rows(
            pairs_df.selectExpr("id", datums.great_circle_distance("a", "b"))
        )
    ]
    assert distances_m[:3] == pytest.approx(
        [111194.927, 0, math.pi * 6371000], abs=0.15
    )
    assert distances_m[3:] == [None, None]
