import datetime
import json

import pytest

from roadplume.operators import geocoding
from roadplume.plans import cameras, cameras_sql, coordinates_sql, ingest
from tests.builders import (
    METRES,
    NOON,
    at,
    make_data_dir,
    make_df,
    point,
    road,
    make_camera_count_row,
)
from tests.comparing import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_geojson_features,
)

LATER = NOON + datetime.timedelta(days=90)


def body(lng=2.0, **overrides) -> str:
    defaults = {"precise": 1, "confidence": 80, "comprehension": 90, "level": "道路"}
    return json.dumps(
        {"result": {"location": {"lng": lng, "lat": 48}, **defaults, **overrides}}
    )


def test_response_parsing_requires_valid_json_and_field_types(spark):
    # Synthetic geocoder responses, most of them deliberately malformed.
    usable = [
        body(),
        f"\n {body(lng=2)} \n",
        body(lng=1e-7),
        body(level=""),
        body(hints=[{}]),
    ]
    location_only = [
        body(precise=1.5),
        body(precise=True),
        body(confidence="80"),
        body(level=3),
    ]
    location_only += [body(level=None)]
    invalid = [
        None,
        "",
        "null",
        "[]",
        "<html>",
        body()[:-1],
        body() + "}",
        body() + body(),
    ]
    invalid += [body(lng="2.0"), body(lng=None), body(lng=float("nan")), f"[{body()}]"]
    invalid += [
        body().replace('"', "'"),
        '{"result": []}',
        body()[:-1] + ', "x": oops}',
    ]
    rows = [
        (i, "a", NOON, 200, text)
        for i, text in enumerate(usable + location_only + invalid)
    ]
    responses_df = make_df(
        spark, "geocoder_responses", [*rows, (98, "a", NOON, 503, body())]
    )

    def collect_response_ids(df):
        return [i for (i,) in collect_sorted_rows(df, "response_id")]

    assert collect_response_ids(geocoding.parse_usable_responses(responses_df)) == list(
        range(len(usable))
    )
    assert collect_response_ids(
        geocoding.parse_located_responses(responses_df)
    ) == list(range(len(usable + location_only)))


def test_geocode_uses_latest_usable_response_and_allows_missing_prefix(spark):
    responses = [
        (1, "Townx", LATER, 200, body(lng=1.0)),
        (2, "Townx", LATER, 200, body(lng=2.0)),
        (3, "Townx", NOON, 200, body(lng=3.0)),
        (4, "Townx", LATER, 200, body(lng=4.0, level=None)),
    ]
    sites_df = geocoding.get_distinct_sites(
        make_df(spark, "camera_counts", [("x",), ("x",), ("x ",), ()])
    )
    geocoded_df = geocoding.geocode(
        sites_df, make_df(spark, "geocoder_responses", responses), None, "Town"
    )
    assert collect_sorted_rows(
        geocoded_df, "full_address", "status", "lng_wgs", "level"
    ) == [
        ("Townx", "ok", 2.0, "道路"),
        ("Townx ", "no_result", None, None),
    ]


def test_geocodes_and_exports_sites_from_counts_and_workbooks(
    spark, small_dir, tmp_path
):
    geocoded_by_site = {
        row.site: row
        for row in cameras.geocode_sites(spark, small_dir, tmp_path).collect()
    }
    expected = run_sql(
        small_dir,
        f"""SELECT DISTINCT ON (site) site, lng, lat
            FROM (SELECT site FROM camera_counts UNION SELECT site FROM sheets)
            LEFT JOIN ({coordinates_sql.RESPONSES_IN_WGS})
                ON full_address = '云岫省澜汀市' || site AND len(json_keys(answer, '$.result')) = 5
            WHERE site IS NOT NULL ORDER BY site, fetched_at DESC, response_id DESC""",
        sheets=ingest.scan_workbooks(spark, small_dir).toArrow(),
    ).to_pylist()
    features = read_geojson_features(tmp_path / "sites")
    geometry_by_site = {
        feature["properties"]["address"]: feature["geometry"] for feature in features
    }
    assert (
        set(geocoded_by_site)
        == set(geometry_by_site)
        == {row["site"] for row in expected}
    )
    for site, lng, lat in map(dict.values, expected):
        row = geocoded_by_site[site]
        assert (row.lng_wgs, row.lat_wgs) == pytest.approx((lng, lat), abs=1e-10)
        expected_geometry = {"type": "Point", "coordinates": [row.lng_wgs, row.lat_wgs]}
        assert (row.status, geometry_by_site[site]) == (
            ("ok", expected_geometry) if lng else ("no_result", None)
        )


def test_workbook_road_volume_matches_camera_count_sql(spark, small_dir):
    sheets = (
        ingest.scan_workbooks(spark, small_dir)
        .drop("path", "sheet", "row_no")
        .toArrow()
    )
    reference_sql = f"""WITH camera_counts AS (SELECT *, NULL AS loaded_at FROM sheets)
                     FROM ({cameras_sql.HOURLY_ROAD_VOLUME})"""
    expected = run_sql(small_dir, reference_sql, sheets=sheets)
    assert expected.num_rows > 0
    assert_same_rows(cameras.workbook_road_volume(spark, small_dir), expected)


def test_camera_counts_are_deduplicated_or_quarantined_with_reason(spark, tmp_path):
    # 02:00 on this date falls in a DST gap in the test session's time zone.
    timestamp = "2021-03-14 02:15"
    data_dir = make_data_dir(
        tmp_path,
        roads=[road(1, [(0, 0), (900, 0)]), road(2, [(0, 500), (900, 500)])],
        cameras=[
            (1, "a", "EW", point(100, 0)),
            (2, "a", "EW", point(100, 500)),
            (3, "b", "EW", point(700, 0)),
            (4, "lost", "EW", None),
            (5, "lost", "EW", point(100, 500)),
        ],
        camera_counts=[
            make_camera_count_row("a", timestamp, 10, 1),
            make_camera_count_row("a", timestamp, 10, 1, loaded_at=LATER),
            make_camera_count_row("a", timestamp, 10, 1, heading=None),
            make_camera_count_row("a", timestamp, 10, 1, heading=None),
            make_camera_count_row("b", "2021-03-14 02:59:59.999", 5, 0),
            make_camera_count_row("b", "2021-04-01 00:00", 0, 0),
            make_camera_count_row(None, timestamp, 1, 1),
            make_camera_count_row("a", None, 1, 1),
            make_camera_count_row("a", timestamp, None, 1),
            make_camera_count_row("a", timestamp, 1, -1),
            make_camera_count_row("a ", timestamp, 1, 1),
            make_camera_count_row("lost", timestamp, 1, 1),
        ],
    )
    volumes_df = cameras.hourly_road_volume(
        spark, data_dir, tmp_path, projection=METRES
    )
    assert collect_sorted_rows(volumes_df) == [
        at(1, "2021-03-14", 2, 25, 2),
        at(1, "2021-04-01", 0, 0, 0),
    ]

    april_df = cameras.hourly_road_volume(
        spark, data_dir, tmp_path, months=["2021-04"], projection=METRES
    )
    assert collect_sorted_rows(april_df) == [at(1, "2021-04-01", 0, 0, 0)]
    assert list((tmp_path / "road_volumes" / "period=2021-03").glob("*.csv"))
    reasons = collect_sorted_rows(
        spark.read.csv(str(tmp_path / "set_aside_counts"), header=True), "reason"
    )
    assert [reason for (reason,) in reasons] == [
        "missing_count",
        "negative_count",
        "no_camera",
        "no_road",
        "no_site",
        "no_time",
    ]
