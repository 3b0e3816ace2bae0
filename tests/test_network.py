import pytest
from roadplume.plans import cameras_sql
from roadplume.plans.preparation_sql import MODEL_TARGETS, PREDICTION_INPUT, ROAD_HOUR
from roadplume.sources import tables
from tests.builders import add_table_file, arrow, at, make_data_dir


def with_camera_volumes_cte(sql: str) -> str:
    return f"WITH road_volumes AS MATERIALIZED ({cameras_sql.HOURLY_ROAD_VOLUME}) FROM ({sql})"


def test_fingerprint_changes_when_input_file_is_added(spark, tmp_path):
    data_dir = make_data_dir(tmp_path)
    initial_fingerprint = tables.fingerprint(spark, data_dir, ["roads", "congestion"])
    assert (
        tables.fingerprint(spark, data_dir, ["roads", "congestion"])
        == initial_fingerprint
    )
    add_table_file(data_dir, "congestion", [at(1, "2020-09-01", 0, 1.0)])
    assert (
        tables.fingerprint(spark, data_dir, ["roads", "congestion"])
        != initial_fingerprint
    )
