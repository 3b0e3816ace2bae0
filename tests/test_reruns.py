"""Test that reruns into the same directory match a fresh run and leave other months unchanged."""

from roadplume.plans import cameras, preparation
from roadplume.sources import monthly_csv
from tests.builders import (
    METRES,
    add_table_file,
    at,
    make_data_dir,
    point,
    road,
    make_camera_count_row,
)
from tests.comparing import collect_sorted_rows


def test_rerun_clears_month_partition_with_no_remaining_training_rows(spark, tmp_path):
    def make_data_for_dates(name, *dates):
        return make_data_dir(
            tmp_path / name,
            roads=[road(1)],
            congestion=[at(1, date, hour, 2.0) for date in dates for hour in (8, 9)],
            road_volumes=[at(1, date, 8, 5, 1) for date in dates],
        )

    preparation.training_table(
        spark, make_data_for_dates("earlier", "2020-03-01"), tmp_path
    )
    data_dir = make_data_for_dates("later", "2020-09-01", "2020-11-01")
    assert collect_sorted_rows(
        preparation.training_table(spark, data_dir, tmp_path), "month"
    ) == [(9,), (11,)]
    add_table_file(data_dir, "road_volumes", [at(1, "2020-11-01", 9, 0, 0)])
    assert collect_sorted_rows(
        preparation.training_table(spark, data_dir, tmp_path), "month"
    ) == [(9,)]
    assert collect_sorted_rows(
        monthly_csv.read_months(spark, f"{tmp_path}/training"), "month"
    ) == [(3,), (9,)]


def test_rerun_accepts_rejected_count_after_camera_is_added(spark, tmp_path):
    def run_and_count_volumes_and_rejects():
        volumes_df = cameras.hourly_road_volume(
            spark, data_dir, tmp_path, projection=METRES
        )
        rejected_df = monthly_csv.read_months(spark, f"{tmp_path}/set_aside_counts")
        return volumes_df.count(), rejected_df.count()

    roads = [road(1, [(0, 0), (900, 0)])]
    camera_counts = [make_camera_count_row("a", "2020-09-01 08:00", 5, 1)]
    data_dir = make_data_dir(tmp_path, roads=roads, camera_counts=camera_counts)
    assert run_and_count_volumes_and_rejects() == (0, 1)
    add_table_file(data_dir, "cameras", [(1, "a", "EW", point(100, 0))])
    assert run_and_count_volumes_and_rejects() == (1, 0)
