import datetime
import json
import os

import pyarrow.parquet as pq
import pytest

from roadplume.plans import running_totals, running_totals_sql, updates
from roadplume.sources.partitioned import PartitionedTable
from tests.builders import (
    METRES,
    NAN,
    NOON,
    add_table_file,
    arrow,
    at,
    make_data_dir,
    make_df,
    line,
    point,
    road,
    make_shapefile,
)
from tests.comparing import (
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)

LATER = NOON + datetime.timedelta(hours=1)


def read_quarantine(spark, output_dir, name):
    return collect_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine" / name)), "path", "reason"
    )


def test_latest_congestion_record_replaces_all_rows_with_same_key(spark, tmp_path):
    def make_raw_file(subdir, modified_at, *records):
        lines = ["year,month,day,weekday,OBJECTID,hour,cong"] + [
            f"2020,9,1,1,{r}" for r in records
        ]
        return (
            f"congestion/{subdir}/congestion_2020_09.csv",
            modified_at,
            "\n".join(lines).encode(),
        )

    data_dir = make_data_dir(
        tmp_path,
        congestion=[at(1, "2020-09-01", hour, 1.0) for hour in (0, 0, 1, 9, 9)]
        + [at(1, "2020-11-01", 0, NAN)],
        raw_files=[
            make_raw_file("a", LATER, "1,0,"),
            make_raw_file("b", NOON, "1,0,9.0", "1,1,8.0"),
            make_raw_file(
                "c", NOON, "1,1,2.0", "1,1,3.0", "1,1,NaN", "2,0,4.0", ",0,5.0"
            ),
        ],
    )
    expected = [
        at(1, "2020-09-01", 0, None, "updated"),
        at(1, "2020-09-01", 1, 3.0, "updated"),
        *[at(1, "2020-09-01", 9, 1.0, "kept")] * 2,
        at(1, "2020-11-01", 0, None, "kept"),
        at(2, "2020-09-01", 0, 4.0, "inserted"),
    ]
    assert (
        collect_sorted_rows(updates.upsert_congestion(spark, data_dir, tmp_path))
        == expected
    )
    assert read_quarantine(spark, tmp_path, "congestion_updates") == [
        ("congestion/c/congestion_2020_09.csv", "incomplete_key")
    ]

    november_dir = tmp_path / "merged_congestion" / "year=2020" / "month=11"
    mtimes_before = get_file_mtimes(november_dir)
    assert (
        collect_sorted_rows(updates.upsert_congestion(spark, data_dir, tmp_path))
        == expected
    )
    assert get_file_mtimes(november_dir) == mtimes_before


def test_upsert_into_existing_output_matches_full_recompute(spark, tmp_path):
    def run_upsert(name, congestion_rows, records=""):
        content = f"OBJECTID,year,month,day,weekday,hour,cong\n{records}".encode()
        raw_file = ("congestion/congestion_2020_09.csv", NOON, content)
        data_dir = make_data_dir(
            tmp_path / name, congestion=congestion_rows, raw_files=[raw_file]
        )
        return [
            row[:-1]
            for row in collect_sorted_rows(
                updates.upsert_congestion(spark, data_dir, tmp_path)
            )
        ]

    rows = [
        at(1, f"{month}-01", 0, 1.0)
        for month in ("2020-09", "2020-11", "2021-03", "2021-07")
    ]
    run_upsert("first", rows, "1,2020,9,1,1,0,5")
    mtimes_before = get_file_mtimes(
        tmp_path / "merged_congestion" / "year=2021" / "month=3"
    )
    # Remove the September update, add a November row and drop July.
    changed_rows = [*rows[:3], at(2, "2020-11-01", 0, 2.0)]
    assert run_upsert("second", changed_rows) == changed_rows
    assert (
        get_file_mtimes(tmp_path / "merged_congestion" / "year=2021" / "month=3")
        == mtimes_before
    )


def test_road_upsert_replaces_name_and_geometry_but_preserves_features(spark, tmp_path):
    fields = {"OBJECTID": "N", "PathName": "C", "rdClass": "C"}
    geometry = [line((0, 0), (3, 4))]
    older_records = [
        (1, "outdated", "rd01", geometry),
        (4, "first", None, None),
        (4, "New", "rd02", geometry),
    ]
    newer_records = [
        (1, None, None, None),
        (2, "deleted", None, None),
        (None, "no id", None, geometry),
    ]
    shapefiles = [(make_shapefile("roads/z/r", 3, fields, older_records), NOON)]
    shapefiles += [
        (make_shapefile("roads/a/r", 3, fields, newer_records, deleted={2}), LATER)
    ]
    data_dir = make_data_dir(
        tmp_path,
        roads=[(1, "Old", "rd00", geometry, 7.5), (2, "Stays", "rd03", geometry, NAN)],
        raw_files=[
            (path, mtime, content)
            for files, mtime in shapefiles
            for path, content in files.items()
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            updates.upsert_road_layer(spark, data_dir, tmp_path, projection=METRES)
        ) == [
            (1, None, None, 7.5, 0, 0, "updated"),
            (2, "Stays", "rd03", None, 2, 5, "kept"),
            (4, "New", "rd02", None, 2, 5, "inserted"),
        ]
    stored_df = spark.read.parquet(str(tmp_path / "merged_roads"))
    assert {"geometry", "speed_limit"} <= set(stored_df.columns)


def test_camera_correction_updates_position_and_preserves_unset_fields(spark, tmp_path):
    def make_feature(coordinates, geometry_type="Point", **properties):
        return {
            "properties": properties,
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }

    features = [
        make_feature([9, 9], PntID=1, address="overruled"),
        make_feature([5, 500], PntID=1, address=None, direction="东西"),
        make_feature([5, 2], PntID=3),
        make_feature([5, 2], address="no id"),
        make_feature([[5, 2], [6, 2]], "LineString", PntID=2),
    ]
    content = json.dumps({"type": "FeatureCollection", "features": features}).encode()
    data_dir = make_data_dir(
        tmp_path,
        roads=[road(7, [(0, 0), (99, 0)]), road(8, [(0, 500), (99, 500)])],
        cameras=[(1, "one", "NS", point(5, 0)), (2, "two", "南北", None)],
        raw_files=[
            ("points/a.geojson", NOON, content),
            ("layers/b.geojson", LATER, b""),
        ],
    )
    assert collect_sorted_rows(
        updates.apply_camera_corrections(spark, data_dir, tmp_path, projection=METRES)
    ) == [
        (1, "one", "东西", 5, 500, 8, "updated"),
        (2, "two", "南北", None, None, None, "kept"),
        (3, None, None, 5, 2, 7, "inserted"),
    ]
    assert read_quarantine(spark, tmp_path, "camera_corrections") == [
        ("points/a.geojson", "no_point_id"),
        ("points/a.geojson", "not_a_point"),
    ]


def grams(road_id, date, total_g):
    return at(road_id, date, 0, None, 1.0, NAN, total_g)


SEPTEMBER_EMISSIONS = [
    grams(1, "2020-09-01", 10),
    grams(1, "2020-09-01", 10),
    grams(2, "2020-09-02", 5),
]
NOVEMBER_EMISSIONS = [grams(1, "2020-11-01", 40)]
MARCH_EMISSIONS = [grams(3, "2021-03-01", 7)]


def test_refresh_handles_incremental_out_of_order_and_reloaded_months(spark, tmp_path):
    def run_refresh(name, rows, **options):
        data_dir = make_data_dir(tmp_path / name, emissions=rows)
        return running_totals.refresh_year_totals(spark, data_dir, tmp_path, **options)

    def compute_expected(name, rows):
        data_dir = make_data_dir(tmp_path / name, emissions=rows)
        return run_sql(data_dir, running_totals_sql.REFRESH_YEAR_TOTALS)

    run_refresh("first", SEPTEMBER_EMISSIONS + MARCH_EMISSIONS)
    september_mtimes = get_file_mtimes(tmp_path / "running_totals" / "2020-09")
    assert_same_rows(
        run_refresh("gap", NOVEMBER_EMISSIONS),
        compute_expected(
            "all", SEPTEMBER_EMISSIONS + NOVEMBER_EMISSIONS + MARCH_EMISSIONS
        ),
    )

    corrected_rows = [grams(2, "2020-11-05", 99)]
    expected = compute_expected(
        "all corrected", SEPTEMBER_EMISSIONS + corrected_rows + MARCH_EMISSIONS
    )
    assert_same_rows(run_refresh("again", corrected_rows, months=["2020-11"]), expected)
    assert get_file_mtimes(tmp_path / "running_totals" / "2020-09") == september_mtimes


def test_late_file_refreshes_affected_month(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path, emissions=SEPTEMBER_EMISSIONS + NOVEMBER_EMISSIONS + MARCH_EMISSIONS
    )
    running_totals.refresh_year_totals(spark, data_dir, tmp_path)
    march_mtimes = get_file_mtimes(tmp_path / "month_totals" / "2021-03")
    add_table_file(
        data_dir, "emissions", [grams(1, "2020-11-01", 3), grams(4, "2020-11-02", 8)]
    )
    expected = run_sql(data_dir, running_totals_sql.REFRESH_YEAR_TOTALS)
    for _ in range(2):
        assert_same_rows(
            running_totals.refresh_year_totals(spark, data_dir, tmp_path), expected
        )
    assert get_file_mtimes(tmp_path / "month_totals" / "2021-03") == march_mtimes


def test_refresh_detects_backdated_replacement_and_deleted_file(spark, tmp_path):
    def assert_refresh_matches_full_recompute():
        expected = run_sql(data_dir, running_totals_sql.REFRESH_YEAR_TOTALS)
        assert_same_rows(
            running_totals.refresh_year_totals(spark, data_dir, tmp_path), expected
        )

    data_dir = make_data_dir(tmp_path, emissions=SEPTEMBER_EMISSIONS + MARCH_EMISSIONS)
    november_path = data_dir / "emissions.parquet" / "november.parquet"
    pq.write_table(arrow("emissions", NOVEMBER_EMISSIONS), november_path)
    assert_refresh_matches_full_recompute()
    september_mtimes = get_file_mtimes(tmp_path / "month_totals" / "2020-09")

    pq.write_table(
        arrow("emissions", [grams(1, "2020-11-01", 4000)] * 2), november_path
    )
    os.utime(november_path, (1, 1))
    assert_refresh_matches_full_recompute()
    november_path.unlink()
    assert_refresh_matches_full_recompute()
    assert get_file_mtimes(tmp_path / "month_totals" / "2020-09") == september_mtimes


def test_interrupted_refresh_resumes_from_last_completed_month(
    spark, tmp_path, monkeypatch
):
    data_dir = make_data_dir(
        tmp_path, emissions=SEPTEMBER_EMISSIONS + NOVEMBER_EMISSIONS + MARCH_EMISSIONS
    )
    original_write_sum = running_totals._write_sum

    def write_then_fail_in_november(spark, parts, month, path):
        original_write_sum(spark, parts[:1], month, path)
        if month == "2020-11":
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(running_totals, "_write_sum", write_then_fail_in_november)
        running_totals.refresh_year_totals(spark, data_dir, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path / "month_totals")
    expected = run_sql(data_dir, running_totals_sql.REFRESH_YEAR_TOTALS)
    assert_same_rows(
        running_totals.refresh_year_totals(spark, data_dir, tmp_path), expected
    )
    assert get_file_mtimes(tmp_path / "month_totals") == mtimes_before


def test_interrupted_merge_recovers_without_data_loss(spark, tmp_path, monkeypatch):
    def make_table_df(*rows):
        return make_df(spark, "id int, day int, value int", rows)

    table = PartitionedTable(
        spark, str(tmp_path / "table"), make_table_df().schema, ["day"]
    )
    table.write(make_table_df((1, 1, 0), (2, 1, 0), (3, 2, 0), (4, 3, 0)))
    mtimes_before = get_file_mtimes(tmp_path / "table" / "day=3")
    keys_df = make_table_df((1, 1), (3, 2), (5, 4)).drop("value")
    merge_args = (make_table_df((1, 1, 9), (5, 4, 9)), keys_df, [(1,), (2,), (4,)])

    def truncate_partition_then_fail(self, _):
        make_table_df().drop("day").write.parquet(
            f"{self.path}/day=1", mode="overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "write", truncate_partition_then_fail)
        table.merge(*merge_args)
    for _ in range(2):
        table.merge(*merge_args)
        assert collect_sorted_rows(table.read()) == [
            (1, 1, 9),
            (2, 1, 0),
            (4, 3, 0),
            (5, 4, 9),
        ]
    assert get_file_mtimes(tmp_path / "table" / "day=3") == mtimes_before
