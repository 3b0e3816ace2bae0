import pytest

from roadplume.functions.calendar import ROAD_HOUR_COLS
from roadplume.plans import first_load, ingest
from roadplume.sources import tables
from tests.comparing import collect_sorted_rows


def test_builds_valid_tables_from_sample_files(spark, small_dir, tmp_path):
    row_counts = dict(
        collect_sorted_rows(
            first_load.build_tables_from_files(spark, small_dir, tmp_path)
        )
    )
    tables.check_tables(spark, tmp_path / "tables", row_counts)
    road_ids_df = (
        ingest.scan_road_shapefiles(spark, small_dir).select("road_id").distinct()
    )
    assert row_counts["roads"] == road_ids_df.dropna().count()
    assert (
        row_counts["camera_counts"] == ingest.scan_workbooks(spark, small_dir).count()
    )
    assert row_counts["emissions"] == ingest.scan_emission_csv(spark, small_dir).count()
    source_road_hours_df = ingest.scan_months(spark, small_dir, months=None).select(
        *ROAD_HOUR_COLS
    )
    assert row_counts["congestion"] == source_road_hours_df.distinct().count()
