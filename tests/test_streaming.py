from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadplume.functions.calendar import ROAD_DAY_COLS
from roadplume.plans.preparation_sql import ROAD_HOUR
from roadplume.sources.partitioned import PartitionedTable
from roadplume.sources.tables import SCHEMAS, table_path
from roadplume.streaming import counts, counts_sql, hourly, hourly_sql, incremental
from tests.builders import (
    METRES,
    add_table_file,
    at,
    make_data_dir,
    make_df,
    point,
    road,
    make_camera_count_row,
)
from tests.comparing import (
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)


def simulate_deliveries(
    source_dir: str, parent_dir: Path, feeds: list[str], n_deliveries: int = 3
):
    """Append the feeds' rows in random batches, yielding the data directory after each one."""
    tables = {name: pq.read_table(table_path(source_dir, name)) for name in SCHEMAS}
    data_dir = make_data_dir(
        parent_dir, **{name: t for name, t in tables.items() if name not in feeds}
    )
    rng = np.random.default_rng(4)
    delivery_ids = {
        name: rng.integers(n_deliveries, size=tables[name].num_rows) for name in feeds
    }
    for delivery_id in range(n_deliveries):
        for name in feeds:
            add_table_file(
                data_dir, name, tables[name].filter(delivery_ids[name] == delivery_id)
            )
        yield data_dir


@pytest.mark.parametrize(
    ("job", "feeds", "sql"),
    [
        (
            counts.stream_hourly_site_counts,
            ["camera_counts"],
            counts_sql.HOURLY_SITE_COUNTS,
        ),
        (counts.stream_faulty_days, ["camera_counts"], counts_sql.FAULTY_DAYS),
        (
            hourly.stream_training_rows,
            ["road_volumes", "congestion"],
            hourly_sql.TRAINING_ROWS,
        ),
        (
            hourly.stream_grid_daily_emissions,
            ["emissions"],
            hourly_sql.GRID_DAILY_EMISSIONS,
        ),
    ],
    ids=["site_counts", "faulty_days", "training_rows", "cell_days"],
)
def test_output_is_unaffected_by_arrival_order_batching_or_crash(
    spark, small_dir, tmp_path, monkeypatch, job, feeds, sql
):
    original_merge = PartitionedTable.merge

    def merge_then_fail_before_commit(table, *args):
        original_merge(table, *args)
        if not table.path.endswith("_journal"):
            raise InterruptedError

    for delivery_id, data_dir in enumerate(
        simulate_deliveries(small_dir, tmp_path, feeds)
    ):
        if delivery_id == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(PartitionedTable, "merge", merge_then_fail_before_commit)
                job(spark, data_dir, tmp_path)
        else:
            result_df = job(spark, data_dir, tmp_path)
    assert_same_rows(result_df, run_sql(small_dir, sql), atol=1e-6)


def test_new_site_is_emitted_once_across_restarts(spark, small_dir, tmp_path):
    for data_dir in simulate_deliveries(small_dir, tmp_path, ["camera_counts"]):
        sites_df = counts.stream_new_sites(spark, data_dir, tmp_path)
    assert_same_rows(sites_df, run_sql(small_dir, counts_sql.NEW_SITES))


def test_deduplicates_records_across_batches(spark, tmp_path):
    duplicate_row = make_camera_count_row("a", "2020-09-01 08:00", 5, 1, heading=None)
    data_dir = make_data_dir(
        tmp_path, camera_counts=[duplicate_row, make_camera_count_row("a", None, 1, 1)]
    )
    counts.stream_hourly_site_counts(spark, data_dir, tmp_path)
    add_table_file(
        data_dir,
        "camera_counts",
        [duplicate_row, make_camera_count_row("a", "2020-09-01 08:15", 2, 0)],
    )
    hourly_df = counts.stream_hourly_site_counts(spark, data_dir, tmp_path)
    assert collect_sorted_rows(hourly_df, "n_records", "small", "large") == [(2, 7, 1)]
    rejected_df = spark.read.parquet(str(tmp_path / "site_hours_set_aside"))
    assert collect_sorted_rows(rejected_df, "reason") == [("no_time",)]


def test_late_data_rewrites_only_affected_partition(spark, tmp_path):
    times = ["2020-09-01 08:00", "2020-09-02 08:00"]
    uploads = [
        make_camera_count_row(f"site {i}", time, 1, 0)
        for i in range(30)
        for time in times
    ]
    data_dir = make_data_dir(tmp_path, camera_counts=uploads)
    counts.stream_hourly_site_counts(spark, data_dir, tmp_path, buckets=3)
    mtimes_before = get_file_mtimes(tmp_path / "site_hours")

    add_table_file(
        data_dir,
        "camera_counts",
        [make_camera_count_row("site 7", "2020-09-01 08:30", 5, 0)],
    )
    hourly_df = counts.stream_hourly_site_counts(spark, data_dir, tmp_path)
    assert_same_rows(hourly_df, run_sql(data_dir, counts_sql.HOURLY_SITE_COUNTS))
    unchanged_files = (
        mtimes_before.items() & get_file_mtimes(tmp_path / "site_hours").items()
    )
    assert (len(mtimes_before), len(unchanged_files)) == (6, 5)


def test_journal_file_count_is_bounded_and_replay_is_idempotent(spark, tmp_path):
    batch_df = make_df(spark, "congestion", [at(1, "2020-09-01", 8, 1.0)])

    def count_by_road_day(history_df, _dates):
        return history_df.groupBy(*ROAD_DAY_COLS).count()

    table = incremental.IncrementalTable(
        spark, f"{tmp_path}/days", batch_df, ROAD_DAY_COLS, count_by_road_day
    )
    file_counts = []
    for batch_id in [0, 1, 2, 3, 4, 5, 5, 6]:
        table.add(batch_df, batch_id)
        file_counts.append(len(get_file_mtimes(tmp_path / "days_journal")))
    assert file_counts == [1, 2, 3, 4, 4, 4, 4, 4]
    assert collect_sorted_rows(table.read(), "count") == [(7,)]


def test_late_counts_retract_alert(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path,
        roads=[road(1, [(0, 0), (900, 0)])],
        cameras=[(1, "a", "EW", point(100, 0))],
        congestion=[at(1, "2020-09-01", hour, 2.0) for hour in (8, 8, 9, 10)],
        camera_counts=[
            make_camera_count_row("a", f"2020-09-01 0{hour}:00", 0, 0)
            for hour in (7, 8, 9)
        ],
    )

    def run_and_collect_alerts():
        return collect_sorted_rows(
            counts.stream_faulty_days(spark, data_dir, tmp_path, projection=METRES)
        )

    assert run_and_collect_alerts() == [(1, 2020, 9, 1, 2, 8)]
    add_table_file(
        data_dir,
        "camera_counts",
        [make_camera_count_row("a", "2020-09-01 08:45", 0, 1)],
    )
    assert run_and_collect_alerts() == [(1, 2020, 9, 1, 1, 9)]
    add_table_file(
        data_dir,
        "camera_counts",
        [make_camera_count_row("a", "2020-09-01 09:45", 3, 0)],
    )
    assert run_and_collect_alerts() == []


def test_faulty_hour_permanently_excludes_road_day_from_training(spark, tmp_path):
    day, next_day = "2020-09-01", "2020-09-02"
    data_dir = make_data_dir(
        tmp_path,
        roads=[road(1)],
        road_volumes=[
            at(1, day, 7, 5, 1),
            at(1, day, 8, 0, 0),
            at(1, next_day, 7, 6, 1),
        ],
        congestion=[at(1, day, 7, 1.5)],
    )

    def run_and_collect_rows():
        return collect_sorted_rows(
            hourly.stream_training_rows(spark, data_dir, tmp_path)
        )

    assert run_and_collect_rows() == [at(1, day, 7, 1.5, 5, 1)]
    add_table_file(data_dir, "congestion", [at(1, day, 8, 1.5)])
    assert run_and_collect_rows() == []
    add_table_file(
        data_dir, "congestion", [at(1, day, 7, 1.2), at(1, next_day, 7, 1.2)]
    )
    assert run_and_collect_rows() == [at(1, next_day, 7, 1.2, 6, 1)]
