"""Test that task memory is bounded by a fixed row count, regardless of file compression."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from roadplume import parallel, storage
from roadplume.functions.calendar import ROAD_HOUR_COLS
from roadplume.operators import joins, merging, quality, training
from roadplume.plans import maps
from roadplume.sources import monthly_csv
from roadplume.streaming import counts as streams
from tests.builders import (
    at,
    make_data_dir,
    make_df,
    point,
    road,
    make_camera_count_row,
)
from tests.comparing import collect_sorted_rows

DAY = "2020-09-01"
HOURS = [at(road_id, DAY, hour) for road_id in range(10) for hour in range(24)]
UPLOADS = [
    make_camera_count_row(f"site {i}", f"{DAY} {hour:02d}:05", 1, 0)
    for i, *_, hour in HOURS
]
MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with parallelism 1, 40 narrow rows per task and auto-broadcast disabled."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(parallel, "_ROWS_PER_TASK", 40, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def shuffles(rows) -> list[int]:
    """Return the partition count of each hash shuffle in the plan, last shuffle first."""
    return [
        int(n)
        for n in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", get_physical_plan(rows)
        )
    ]


def spy_on(monkeypatch, target, name, capture_fn) -> list:
    """Patch a callable and return a list that records ``capture_fn(result)`` after each call."""
    captured, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        captured.append(capture_fn(result))
        return result

    monkeypatch.setattr(target, name, wrapper)
    return captured


def test_scoring_rows_broadcasts_roads_only_within_row_limit(session, monkeypatch):
    roads_df = session.range(10).toDF("road_id")
    congestion_df = make_df(session, "congestion", HOURS)
    assert shuffles(training.scoring_rows(roads_df, congestion_df)) == []
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 9)
    assert "Broadcast" not in get_physical_plan(
        training.scoring_rows(roads_df, congestion_df)
    )


def test_map_export_uses_concurrent_writers(session, tmp_path, monkeypatch):
    writer_limits = spy_on(
        monkeypatch,
        DataFrameWriter,
        "text",
        lambda _: session.conf.get(MAX_WRITERS_KEY),
    )
    maps.publish_emission_maps(session, make_data_dir(tmp_path))
    assert writer_limits == ["48"]


def test_unsorted_writes_restores_session_config(session):
    with pytest.raises(InterruptedError), storage.unsorted_writes(session):
        with storage.unsorted_writes(session):
            pass
        assert session.conf.get(MAX_WRITERS_KEY) == "48"
        raise InterruptedError
    assert session.conf.get(MAX_WRITERS_KEY) == "0"
    session.conf.set(MAX_WRITERS_KEY, 3)
    with storage.unsorted_writes(session):
        assert session.conf.get(MAX_WRITERS_KEY) == "3"
    assert session.conf.get(MAX_WRITERS_KEY) == "3"


def test_road_day_summary_sizes_partitions_by_row_count(session):
    congestion_df = make_df(session, "congestion", [(*hour, 2.0) for hour in HOURS])
    volumes_df = make_df(
        session, "road_volumes", [(*hour, hour[-1], 0) for hour in HOURS]
    )
    roads_df = make_df(session, "road_id bigint", [(3,)]).hint("broadcast")
    daily_df = training.summarize_road_days(roads_df, congestion_df, volumes_df)
    assert shuffles(daily_df) == [12]
    assert collect_sorted_rows(daily_df) == [(3, 2020, 9, 1, 24, 1, 0, 276, 0)]


def test_monthly_csv_export_uses_concurrent_writers(session, tmp_path, monkeypatch):
    writer_limits = spy_on(
        monkeypatch, DataFrameWriter, "csv", lambda _: session.conf.get(MAX_WRITERS_KEY)
    )
    rows = [at(i, day, 8, 1.5) for i in range(3) for day in (DAY, "2020-11-01")]
    monthly_csv.write_months(
        make_df(session, "congestion", rows).coalesce(1), str(tmp_path)
    )
    assert writer_limits == ["48"]
    assert collect_sorted_rows(monthly_csv.read_months(session, str(tmp_path))) == rows


def test_large_upsert_sizes_partitions_by_row_count(session, monkeypatch):
    target_df = make_df(session, "congestion", HOURS + HOURS[:2])
    changes_df = make_df(session, "congestion", [(*HOURS[0], 2.0), at(99, DAY, 0, 3.0)])
    expected = [(*HOURS[0], 2.0, "updated"), (*HOURS[1], None, "kept")]
    expected += [(*hour, None, "kept") for hour in HOURS[1:]] + [
        at(99, DAY, 0, 3.0, "inserted")
    ]
    assert (
        collect_sorted_rows(merging.replace_rows(target_df, changes_df, ROAD_HOUR_COLS))
        == expected
    )
    monkeypatch.setattr(merging, "_FEW_CHANGES", 1)
    monkeypatch.setattr(parallel, "_ROWS_PER_TASK", 20)
    merged_df = merging.replace_rows(target_df, changes_df, ROAD_HOUR_COLS)
    assert set(shuffles(merged_df)) == {13}
    assert collect_sorted_rows(merged_df) == expected


def test_feed_quality_check_sizes_partitions_by_row_count(session):
    feeds = {
        "congestion": make_df(session, "congestion", HOURS + [at(None, DAY, 8)] * 40)
    }
    roads_df = session.range(10).toDF("road_id").hint("broadcast")
    report_df = quality.check_feeds(feeds, {"congestion": ["cong"]}, roads_df)
    assert shuffles(report_df)[-1] == 7
    assert collect_sorted_rows(report_df) == [
        ("congestion", 2020, 9, 280, 40, 0, 280, 39)
    ]


def test_alert_stream_sizes_partitions_by_row_count(session, tmp_path, monkeypatch):
    partition_counts = spy_on(monkeypatch, training, "faulty_hours", shuffles)
    data_dir = make_data_dir(
        tmp_path,
        roads=[road(1, [(117.0, 35.0), (117.01, 35.0)])],
        cameras=[(1, "gate", None, point(117.005, 35.0))],
        camera_counts=[make_camera_count_row("gate", f"{DAY} 08:05", 0, 0)] * 40,
        congestion=[(*hour, 2.0) for hour in HOURS],
    )
    assert collect_sorted_rows(streams.stream_faulty_days(session, data_dir)) == [
        (1, 2020, 9, 1, 1, 8)
    ]
    assert partition_counts[-1] == [7, 7]


def make_inputs_with_one_counted_road(session) -> tuple:
    """Return road and congestion DataFrames for ten roads, and volumes for only one of them."""
    congestion_df = make_df(
        session, "congestion", [(*hour, 2.0) for hour in HOURS + HOURS[:1]]
    )
    volume_rows = [(*hour, 5, 1) for hour in HOURS[:24]] + [at(None, DAY, 8, 5, 1)]
    return (
        session.range(10).toDF("road_id"),
        congestion_df,
        make_df(session, "road_volumes", volume_rows),
    )


@pytest.mark.parametrize(("most_keys", "n_shuffled"), [(10, 25), (1, 241)])
def test_prefilters_congestion_when_volume_keys_fit_broadcast_limit(
    session, monkeypatch, most_keys, n_shuffled
):
    row_counts = []
    original_join = training.sound_pairs
    monkeypatch.setattr(
        training,
        "sound_pairs",
        lambda a, b: row_counts.append(a.count()) or original_join(a, b),
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_keys)
    labeled_df = training.build_labeled_rows(
        *make_inputs_with_one_counted_road(session)
    )
    assert row_counts == [n_shuffled]
    assert collect_sorted_rows(labeled_df, *ROAD_HOUR_COLS, "pcu") == [
        (*hour, 7) for hour in HOURS[:1] + HOURS[:24]
    ]


def test_labeled_rows_join_sizes_partitions_by_row_count(session):
    congestion_df = make_df(session, "congestion", [(*hour, 2.0) for hour in HOURS])
    volumes_df = make_df(
        session, "road_volumes", [(*hour, hour[0], 0) for hour in HOURS]
    )
    labeled_df = training.build_labeled_rows(
        session.range(10).toDF("road_id"), congestion_df, volumes_df
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*hour#\d+, (\d+)\), ",
        get_physical_plan(labeled_df),
    )
    assert set(partition_counts) == {"12"}
    assert collect_sorted_rows(labeled_df, *ROAD_HOUR_COLS) == HOURS[24:]


def test_excluding_faulty_days_does_not_repeat_hourly_join(session):
    congestion_df = make_df(session, "congestion", [(*hour, 2.0) for hour in HOURS])
    volume_rows = [(*HOURS[0], 0, 0), *[(*hour, None, 1) for hour in HOURS[1:]]]
    joined_df = training.sound_pairs(
        congestion_df, make_df(session, "road_volumes", volume_rows)
    )
    assert get_physical_plan(joined_df).count("SortMergeJoin") == 1
    assert collect_sorted_rows(joined_df, *ROAD_HOUR_COLS) == HOURS[24:]
