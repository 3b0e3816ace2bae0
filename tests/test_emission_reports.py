import datetime

import pytest

from roadplume.plans import maps, reports, reports_sql, scenarios, traffic
from roadplume.plans.reports import MapSettings
from tests.builders import (
    METRES,
    NAN,
    NOON,
    at,
    make_data_dir,
    road,
    make_shapefile,
    make_square,
)
from tests.comparing import collect_sorted_rows, run_sql, read_geojson_features

PLANAR_SETTINGS = MapSettings(projection=METRES)
MONDAY = "2020-09-07"
TUESDAY = "2020-09-08"
SATURDAY = "2020-09-12"
NEXT_MONTH = "2020-10-07"
ROADS = [
    road(1, [(0, 0), (500, 0)], name="A"),
    road(2, [(500, 10), (2500, 10)], name="A"),
]


def grams(road_id, date, hour, total, name="A", small=None, large=None):
    return at(road_id, date, hour, name, small, large, total)


def values(report_df, *columns):
    """Return a dict of the last column's values, keyed by a tuple of the preceding columns."""
    return {row[:-1]: row[-1] for row in collect_sorted_rows(report_df, *columns)}


def test_averages_each_road_over_its_observed_days(spark, tmp_path):
    rows = [grams(1, MONDAY, 1, 5), grams(1, MONDAY, 1, 5), grams(1, NEXT_MONTH, 1, 50)]
    rows += [
        grams(1, TUESDAY, 1, NAN),
        grams(2, MONDAY, 1, 100),
        grams(9, MONDAY, 1, 7),
    ]
    data_dir = make_data_dir(tmp_path, roads=ROADS, emissions=rows)
    totals_by_cell = values(
        reports.grid_year_total(spark, data_dir, settings=PLANAR_SETTINGS),
        "grid_id",
        "total_t",
    )
    assert totals_by_cell == pytest.approx(
        {(1,): 45 * 365e-6, (2,): 50 * 365e-6, (3,): 25 * 365e-6}
    )
    assert collect_sorted_rows(
        reports.road_year_total(spark, data_dir, settings=PLANAR_SETTINGS)
    ) == [("A", 0, 0, pytest.approx(127 * 365e-6))]


def test_date_with_conflicting_weekdays_counts_once(spark, tmp_path):
    rows = [
        (1, 2020, 9, 30, weekday, 1, "A", None, None, 10.0) for weekday in (2, 6, 9)
    ]
    data_dir = make_data_dir(tmp_path, roads=ROADS, emissions=rows)
    yearly_df = reports.grid_year_total(spark, data_dir, settings=PLANAR_SETTINGS)
    assert values(yearly_df, "grid_id", "total_t") == pytest.approx({(1,): 30 * 365e-6})
    daily_df = reports.road_day_average(spark, data_dir, settings=MapSettings(days=1))
    assert collect_sorted_rows(daily_df, "day_type", "total_kg") == [
        ("weekday", 0.01),
        ("weekend", 0.01),
    ]


def test_peak_average_is_mean_of_hourly_means(spark, tmp_path):
    rows = [grams(1, MONDAY, 7, 10), grams(1, TUESDAY, 7, 30), grams(1, MONDAY, 8, 50)]
    rows += [
        grams(1, MONDAY, 9, None),
        grams(1, MONDAY, 10, 999),
        grams(1, SATURDAY, 19, NAN),
    ]
    data_dir = make_data_dir(tmp_path, roads=ROADS, emissions=rows)
    peaks_df = reports.road_peak_hour_average(spark, data_dir)
    assert collect_sorted_rows(peaks_df, "day_type", "peak", "total_g") == [
        ("weekday", "am", 35),
        ("weekend", "pm", 0),
    ]


def test_hourly_profile_assigns_timestamps_and_computes_share_without_total(
    spark, tmp_path
):
    rows = [grams(1, MONDAY, 2, 100, small=30, large=10), grams(1, MONDAY, 24, 5)]
    data_dir = make_data_dir(tmp_path, roads=ROADS, emissions=rows)
    dst_settings = MapSettings(profile_date=datetime.date(2021, 3, 14))
    profile_df = reports.road_hourly_profile(spark, data_dir, settings=dst_settings)
    assert collect_sorted_rows(profile_df, "datetime", "small_contribution") == [
        (datetime.datetime(2021, 3, 14, 2), 0.75),
        (datetime.datetime(2021, 3, 15, 0), None),
    ]


def test_mass_is_dropped_outside_districts_and_double_counted_for_two_road_names(
    spark, tmp_path
):
    data_dir = make_data_dir(
        tmp_path,
        roads=[*ROADS, road(3, name="B")],
        districts=[("town", [[make_square(-500, -500, 2000)]])],
        emissions=[grams(2, MONDAY, 1, 1000), grams(2, TUESDAY, 1, 1000, name="B")],
    )
    balance_df = reports.emission_mass_balance(
        spark, data_dir, settings=PLANAR_SETTINGS
    )
    assert values(balance_df, "layer", "n_zones", "mapped_share") == pytest.approx(
        {("grid", 3): 1, ("region", 1): 0.5, ("road", 2): 2}
    )
    density_row = reports.region_year_density(
        spark, data_dir, settings=PLANAR_SETTINGS
    ).first()
    assert density_row.total_t_per_km2 == pytest.approx(0.365 / 2 / 4)


def test_planned_zones_use_latest_geometry_and_may_overlap(spark, tmp_path):
    large_polygon = [make_square(-500, -500, 2000)[::-1]]
    small_polygon = [make_square(0, -500, 1000)[::-1]]
    records = [
        ("one", small_polygon),
        ("one", large_polygon),
        ("two", small_polygon),
        ("kept", large_polygon),
        ("kept", None),
    ]
    zone_files = make_shapefile(
        "zones/1/z", 5, {"县": "C"}, [*records, (None, large_polygon)]
    )
    data_dir = make_data_dir(
        tmp_path,
        roads=ROADS,
        emissions=[grams(2, MONDAY, 1, 1000)],
        raw_files=[(path, NOON, content) for path, content in zone_files.items()],
    )
    density_df = scenarios.planned_zone_density(
        spark, data_dir, settings=PLANAR_SETTINGS
    )
    assert values(density_df, "region_id", "total_t_per_km2") == pytest.approx(
        {("one",): 0.365 / 2 / 4, ("two",): 0.365 / 4, ("kept",): 0.365 / 2 / 4}
    )


def test_flow_emissions_scale_with_road_length_and_congestion(spark, tmp_path):
    base_rows = [at(2, MONDAY, hour, 0) for hour in (7, 8, 9)]
    data_dir = make_data_dir(
        tmp_path,
        roads=ROADS,
        volume_predictions=[(*row, 100.0) for row in base_rows],
        share_predictions=[(*row, 0.8) for row in base_rows],
        congestion=[at(2, MONDAY, 7, 4.0)] * 2
        + [at(2, TUESDAY, 8, 2.25), at(2, SATURDAY, 9, 4.0)],
        emission_factors=[
            (
                round(100 * multiplier * free_flow_factor),
                size,
                0,
                cong_from,
                multiplier * free_flow_factor,
            )
            for size, free_flow_factor in [("small", 0.15), ("large", 4.0)]
            for cong_from, multiplier in [(0.0, 1), (2.25, 1.5), (3.0, 2)]
        ],
    )
    free_flow_g = 2 * (80 * 0.15 + 10 * 4)
    emissions_df = traffic.flows_to_emissions(spark, data_dir, projection=METRES)
    assert collect_sorted_rows(emissions_df, "hour", "cong_source", "total_g") == [
        (7, "observed", pytest.approx(2 * free_flow_g)),
        (8, "typical", pytest.approx(1.5 * free_flow_g)),
        (9, "free_flow", pytest.approx(free_flow_g)),
    ]


def test_writes_yearly_road_map_and_grid(spark, tiny_dir, tmp_path):
    totals = values(
        reports.road_year_total(spark, tiny_dir, tmp_path), "road_name", "total_t"
    )
    properties = [
        f["properties"] for f in read_geojson_features(tmp_path / "road_year_total")
    ]
    assert {(p["road_name"],): p["total_t"] for p in properties} == totals

    cells = read_geojson_features(tmp_path / "grid")
    assert sorted(f["properties"]["grid_id"] for f in cells) == list(
        range(1, len(cells) + 1)
    )
    (west, south), _, (east, north), *_ = cells[0]["geometry"]["coordinates"][0]
    assert (east - west, north - south) == pytest.approx((1000, 1000))
    assert cells[0]["crs"]["properties"]["name"] == "EPSG:2334"


MAP_QUERIES = {
    ("grid", "grid_id"): (
        reports_sql.GRID_YEAR_TOTAL,
        reports_sql.GRID_DAY_AVERAGE,
        reports_sql.GRID_PEAK_HOUR_AVERAGE,
        reports_sql.GRID_HOURLY_PROFILE,
    ),
    ("region", "region_id"): (
        reports_sql.REGION_YEAR_DENSITY,
        reports_sql.REGION_DAY_DENSITY,
        reports_sql.REGION_PEAK_DENSITY,
        reports_sql.REGION_HOURLY_DENSITY,
    ),
    ("road", "road_name"): (
        reports_sql.ROAD_YEAR_TOTAL,
        reports_sql.ROAD_DAY_AVERAGE,
        reports_sql.ROAD_PEAK_HOUR_AVERAGE,
        reports_sql.ROAD_HOURLY_PROFILE,
    ),
}


def test_published_maps_match_reports_and_are_overwritten_on_rerun(
    spark, small_dir, tmp_path
):
    index_rows = maps.publish_emission_maps(spark, small_dir, tmp_path).collect()
    entries = {(entry.layer, entry.report): entry for entry in index_rows}
    assert len(index_rows) == len(entries) == 15
    for (layer, key_col), (*summary_queries, hourly_sql) in MAP_QUERIES.items():
        hourly_queries = [
            f"FROM ({hourly_sql}) WHERE day_type = '{day_type}'"
            for day_type in ("weekday", "weekend")
        ]
        for report, sql in zip(
            maps.REPORTS, summary_queries + hourly_queries, strict=True
        ):
            rows = run_sql(small_dir, sql).to_pylist()
            (total_col,) = [name for name in rows[0] if name.startswith("total_")]
            entry = entries[layer, report]
            assert entry.total_sum == pytest.approx(sum(row[total_col] for row in rows))
            assert entry.n_zones == len({row[key_col] for row in rows})
            features = read_geojson_features(tmp_path / entry.path)
            assert entry.n_features == len(rows) == len(features)
            assert set(rows[0]) <= set(features[0]["properties"])

    rerun_index_df = maps.publish_emission_maps(
        spark, make_data_dir(tmp_path), tmp_path
    )
    assert (
        collect_sorted_rows(rerun_index_df, "n_features", "n_zones", "total_sum")
        == [(0, 0, 0)] * 15
    )
