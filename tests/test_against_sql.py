"""Check that each job with a SQL equivalent returns the same rows as its DuckDB reference query."""

import pytest

from roadplume.plans import (
    cameras,
    cameras_sql,
    coordinates,
    coordinates_sql,
    exports,
    exports_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    running_totals,
    running_totals_sql,
    scenarios,
    scenarios_sql,
    spatial,
    spatial_sql,
    traffic,
    traffic_sql,
)
from roadplume.streaming import counts, counts_sql, hourly, hourly_sql
from tests.comparing import assert_same_rows, run_sql

ROUNDING_TOLERANCE = 1e-9
# Eastings of 2e7 m have 4 nm precision; the error propagates to lengths and length-weighted values.
METRIC_TOLERANCE = 1e-6
# Error in metres of the spherical law of cosines for nearly coincident points.
ARC_TOLERANCE = 0.2

CASES = [
    (coordinates.wgs_to_gcj, coordinates_sql.WGS_TO_GCJ, ROUNDING_TOLERANCE),
    (coordinates.gcj_to_wgs, coordinates_sql.GCJ_TO_WGS, ROUNDING_TOLERANCE),
    (
        coordinates.gcj_to_wgs_exact,
        coordinates_sql.GCJ_TO_WGS_EXACT,
        ROUNDING_TOLERANCE,
    ),
    (coordinates.gcj_to_bd, coordinates_sql.GCJ_TO_BD, ROUNDING_TOLERANCE),
    (coordinates.bd_to_gcj, coordinates_sql.BD_TO_GCJ, ROUNDING_TOLERANCE),
    (coordinates.wgs_to_bd, coordinates_sql.WGS_TO_BD, ROUNDING_TOLERANCE),
    (coordinates.bd_to_wgs, coordinates_sql.BD_TO_WGS, ROUNDING_TOLERANCE),
    (
        coordinates.great_circle_distance,
        coordinates_sql.GREAT_CIRCLE_DISTANCE,
        ARC_TOLERANCE,
    ),
    (coordinates.reproject_roads, coordinates_sql.REPROJECT_ROADS, METRIC_TOLERANCE),
    (spatial.layer_bounds, spatial_sql.LAYER_BOUNDS, METRIC_TOLERANCE),
    (spatial.make_grid, spatial_sql.MAKE_GRID, METRIC_TOLERANCE),
    (spatial.line_length, spatial_sql.LINE_LENGTH, METRIC_TOLERANCE),
    (spatial.polygon_area, spatial_sql.POLYGON_AREA, METRIC_TOLERANCE),
    (spatial.overlay_grid, spatial_sql.OVERLAY_GRID, METRIC_TOLERANCE),
    (spatial.overlay_regions, spatial_sql.OVERLAY_REGIONS, METRIC_TOLERANCE),
    (spatial.dissolve_by_name, spatial_sql.DISSOLVE_BY_NAME, METRIC_TOLERANCE),
    (cameras.roads_within_radius, cameras_sql.ROADS_WITHIN_RADIUS, METRIC_TOLERANCE),
    (cameras.clip_to_window, cameras_sql.CLIP_TO_WINDOW, METRIC_TOLERANCE),
    (
        cameras.match_points_to_roads,
        cameras_sql.MATCH_POINTS_TO_ROADS,
        ROUNDING_TOLERANCE,
    ),
    (cameras.hourly_road_volume, cameras_sql.HOURLY_ROAD_VOLUME, ROUNDING_TOLERANCE),
    (cameras.reconcile_counts, cameras_sql.RECONCILE_COUNTS, ROUNDING_TOLERANCE),
    (
        cameras.region_camera_coverage,
        cameras_sql.REGION_CAMERA_COVERAGE,
        METRIC_TOLERANCE,
    ),
    (preparation.minmax_scale, preparation_sql.MINMAX_SCALE, ROUNDING_TOLERANCE),
    (preparation.road_pca, preparation_sql.ROAD_PCA, ROUNDING_TOLERANCE),
    (preparation.training_table, preparation_sql.TRAINING_TABLE, ROUNDING_TOLERANCE),
    (
        preparation.training_table_pca,
        preparation_sql.TRAINING_TABLE_PCA,
        ROUNDING_TOLERANCE,
    ),
    (
        preparation.prediction_input,
        preparation_sql.PREDICTION_INPUT,
        ROUNDING_TOLERANCE,
    ),
    (
        preparation.faulty_road_days,
        preparation_sql.FAULTY_ROAD_DAYS,
        ROUNDING_TOLERANCE,
    ),
    (preparation.model_targets, preparation_sql.MODEL_TARGETS, ROUNDING_TOLERANCE),
    (
        preparation.prediction_scaffold,
        preparation_sql.PREDICTION_SCAFFOLD,
        ROUNDING_TOLERANCE,
    ),
    (preparation.standardize, preparation_sql.STANDARDIZE, ROUNDING_TOLERANCE),
    (
        preparation.limit_scoring_rows,
        preparation_sql.LIMIT_SCORING_ROWS,
        ROUNDING_TOLERANCE,
    ),
    (traffic.final_flows, traffic_sql.FINAL_FLOWS, ROUNDING_TOLERANCE),
    (traffic.vehicle_mix, traffic_sql.VEHICLE_MIX, ROUNDING_TOLERANCE),
    (traffic.traffic_profile, traffic_sql.TRAFFIC_PROFILE, ROUNDING_TOLERANCE),
    (traffic.region_vehicle_km, traffic_sql.REGION_VEHICLE_KM, METRIC_TOLERANCE),
    (traffic.flows_to_emissions, traffic_sql.FLOWS_TO_EMISSIONS, METRIC_TOLERANCE),
    (
        traffic.compare_emission_inventories,
        traffic_sql.INVENTORY_COMPARISON,
        METRIC_TOLERANCE,
    ),
    (traffic.regression_metrics, traffic_sql.REGRESSION_METRICS, ROUNDING_TOLERANCE),
    (traffic.calibration_line, traffic_sql.CALIBRATION_LINE, ROUNDING_TOLERANCE),
    (reports.apportion_by_length, reports_sql.APPORTION_BY_LENGTH, METRIC_TOLERANCE),
    (
        reports.apportion_by_district,
        reports_sql.APPORTION_BY_DISTRICT,
        METRIC_TOLERANCE,
    ),
    (reports.grid_year_total, reports_sql.GRID_YEAR_TOTAL, METRIC_TOLERANCE),
    (reports.grid_day_average, reports_sql.GRID_DAY_AVERAGE, METRIC_TOLERANCE),
    (
        reports.grid_peak_hour_average,
        reports_sql.GRID_PEAK_HOUR_AVERAGE,
        METRIC_TOLERANCE,
    ),
    (reports.grid_hourly_profile, reports_sql.GRID_HOURLY_PROFILE, METRIC_TOLERANCE),
    (reports.region_year_density, reports_sql.REGION_YEAR_DENSITY, METRIC_TOLERANCE),
    (reports.region_day_density, reports_sql.REGION_DAY_DENSITY, METRIC_TOLERANCE),
    (reports.region_peak_density, reports_sql.REGION_PEAK_DENSITY, METRIC_TOLERANCE),
    (
        reports.region_hourly_density,
        reports_sql.REGION_HOURLY_DENSITY,
        METRIC_TOLERANCE,
    ),
    (reports.road_year_total, reports_sql.ROAD_YEAR_TOTAL, ROUNDING_TOLERANCE),
    (reports.road_day_average, reports_sql.ROAD_DAY_AVERAGE, ROUNDING_TOLERANCE),
    (
        reports.road_peak_hour_average,
        reports_sql.ROAD_PEAK_HOUR_AVERAGE,
        ROUNDING_TOLERANCE,
    ),
    (reports.road_hourly_profile, reports_sql.ROAD_HOURLY_PROFILE, ROUNDING_TOLERANCE),
    (
        reports.emission_mass_balance,
        reports_sql.EMISSION_MASS_BALANCE,
        METRIC_TOLERANCE,
    ),
    (reports.emission_hotspots, reports_sql.EMISSION_HOTSPOTS, METRIC_TOLERANCE),
    (
        scenarios.modelled_grid_year_total,
        scenarios_sql.MODELLED_GRID_YEAR_TOTAL,
        METRIC_TOLERANCE,
    ),
    (
        running_totals.refresh_year_totals,
        running_totals_sql.REFRESH_YEAR_TOTALS,
        ROUNDING_TOLERANCE,
    ),
    (
        quality.validate_hourly_inputs,
        quality_sql.VALIDATE_HOURLY_INPUTS,
        ROUNDING_TOLERANCE,
    ),
    (exports.sink_monthly_csv, exports_sql.EXPORTED_EMISSIONS, ROUNDING_TOLERANCE),
    (counts.stream_new_sites, counts_sql.NEW_SITES, ROUNDING_TOLERANCE),
    (
        counts.stream_hourly_site_counts,
        counts_sql.HOURLY_SITE_COUNTS,
        ROUNDING_TOLERANCE,
    ),
    (counts.stream_faulty_days, counts_sql.FAULTY_DAYS, ROUNDING_TOLERANCE),
    (hourly.stream_training_rows, hourly_sql.TRAINING_ROWS, ROUNDING_TOLERANCE),
    (
        hourly.stream_grid_daily_emissions,
        hourly_sql.GRID_DAILY_EMISSIONS,
        METRIC_TOLERANCE,
    ),
]


@pytest.mark.parametrize(
    ("job", "sql", "atol"), CASES, ids=[job.__name__ for job, _, _ in CASES]
)
def test_job_matches_reference_sql(spark, small_dir, job, sql, atol):
    expected = run_sql(small_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, small_dir), expected, atol)
