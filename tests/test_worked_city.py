"""Test reports against hand-calculated values for a city with three roads and two districts."""

import pytest

from roadplume.operators.emission_model import FleetChange
from roadplume.plans import cameras, reports, scenarios, traffic
from roadplume.plans.reports import MapSettings
from tests.builders import METRES, NAN, at, make_data_dir, point, road, make_square
from tests.comparing import collect_sorted_rows

DAY = "2020-09-01"
PLANAR_SETTINGS = MapSettings(projection=METRES)


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    """Build a dataset whose west district has 75% of road 1 (2 km) and all of road 2 (500 m)."""
    return make_data_dir(
        tmp_path_factory.mktemp("city"),
        roads=[
            road(1, [(0, 0), (2000, 0)], name="Long", road_class="rd00"),
            road(2, [(0, 500), (500, 500)], name="Short"),
            road(3),
        ],
        districts=[
            ("west", [[make_square(-500, -500, 2000)]]),
            ("east", [[make_square(1500, -500, 2000)]]),
        ],
        cameras=[(1, "gate", "EW", point(100, 500))],
        emissions=[
            at(1, DAY, 8, "Long", 400.0, 3600.0, 4000.0),
            at(2, DAY, 9, "Short", 100.0, 900.0, 5000.0),
            at(9, DAY, 9, None, 1.0, 1.0, NAN),
        ],
        volume_predictions=[
            at(1, DAY, 8, 6, 100),
            at(1, DAY, 9, 6, 200),
            at(2, DAY, 8, 0, 40),
        ],
        share_predictions=[
            at(1, DAY, 8, 6, 0.5),
            at(1, DAY, 9, 6, 0.75),
            at(2, DAY, 8, 0, 1.0),
        ],
        congestion=[at(1, "2020-08-31", 9, 40.0)],
        congestion_backfill=[at(1, DAY, 8, 1.0), at(1, DAY, 8, 3.0)],
        emission_factors=[
            (1, "small", 6, 0.0, 1.0),
            (2, "small", 6, 2.0, 99.0),
            (3, "small", 6, 2.0, 2.0),
            (4, "small", 6, 30.0, 4.0),
            (5, "large", 6, 0.0, 10.0),
        ],
    )


def collect_rounded_rows(df, *columns):
    def round_if_float(value):
        return round(value, 6) if isinstance(value, float) else value

    return [
        tuple(map(round_if_float, row)) for row in collect_sorted_rows(df, *columns)
    ]


def test_apportions_emissions_to_grid_cells(spark, city):
    apportioned_df = reports.apportion_by_length(spark, city, settings=PLANAR_SETTINGS)
    assert collect_rounded_rows(
        apportioned_df, "road_id", "grid_id", "small_g", "total_g"
    ) == [
        (1, 1, 200, 2000),
        (1, 2, 200, 2000),
        (2, 1, 100, 5000),
    ]


def test_apportions_emissions_to_districts(spark, city):
    apportioned_df = reports.apportion_by_district(
        spark, city, settings=PLANAR_SETTINGS
    )
    assert collect_rounded_rows(apportioned_df, "road_id", "region_id", "large_g") == [
        (1, "east", 900),
        (1, "west", 2700),
        (2, "west", 900),
    ]


def test_hotspots_count_only_road_length_within_district(spark, city):
    hotspots_df = reports.emission_hotspots(spark, city, settings=PLANAR_SETTINGS)
    assert collect_rounded_rows(
        hotspots_df, "region_id", "rank", "road_id", "total_t"
    ) == [
        ("east", 1, 1, 0.365),
        ("west", 1, 2, 1.825),
        ("west", 2, 1, 1.095),
    ]


def test_camera_coverage(spark, city):
    assert collect_rounded_rows(
        cameras.region_camera_coverage(spark, city, projection=METRES)
    ) == [
        ("east", 1, 0, 0.5, 0, 0),
        ("west", 2, 1, 2, 0.5, 0.25),
    ]


def test_vehicle_kilometres(spark, city):
    vehicle_km_df = traffic.region_vehicle_km(spark, city, projection=METRES)
    assert collect_rounded_rows(
        vehicle_km_df, "region_id", "n_roads", "small_km", "large_km"
    ) == [
        ("east", 1, (50 + 150) * 0.5, (25 + 25) * 0.5),
        ("west", 2, (50 + 150) * 1.5 + 40 * 0.5, (25 + 25) * 1.5),
    ]


def test_traffic_profile(spark, city):
    profile_df = traffic.traffic_profile(spark, city)
    assert collect_rounded_rows(
        profile_df, "dimension", "value", "n_rows", "small_mean", "large_mean"
    ) == [
        ("hour", "8", 2, 45, 12.5),
        ("hour", "9", 1, 150, 25),
        ("road_class", "0", 1, 1, 0),
        ("road_class", "高速公路", 2, 0.625, 0.375),
        ("weekday", "1", 3, 0.75, 0.25),
    ]


def test_emissions_use_latest_factor_for_congestion_band(spark, city):
    emissions_df = traffic.flows_to_emissions(spark, city, projection=METRES)
    assert collect_rounded_rows(
        emissions_df, "road_id", "hour", "cong", "cong_source", "small_g", "total_g"
    ) == [
        (1, 8, 2, "observed", 50 * 2 * 2, 200 + 25 * 2 * 10),
        (1, 9, 40, "typical", 150 * 2 * 4, 1200 + 25 * 2 * 10),
        (2, 8, 1, "free_flow", None, None),
    ]


def test_grid_totals_apply_reduced_large_vehicle_factor(spark, city):
    fleet = FleetChange(large_factor=0.5)
    grid_totals_df = scenarios.modelled_grid_year_total(
        spark, city, fleet=fleet, settings=PLANAR_SETTINGS
    )
    assert collect_rounded_rows(grid_totals_df) == [
        (grid_id, 0.2555, 0.09125, 0.34675) for grid_id in (1, 2)
    ]


def test_inventories_are_compared_where_both_have_a_value(spark, city):
    assert collect_rounded_rows(
        traffic.compare_emission_inventories(spark, city, projection=METRES)
    ) == [
        (2020, 9, 0, 0, 0, 1, 0, 0, None, None),
        (2020, 9, 6, 1, 1, 0, 700, 4000, 0.175, 3300),
    ]
