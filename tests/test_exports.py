import csv
import json
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from roadplume.plans import cameras, exports
from roadplume.sources import geojson, monthly_csv
from tests.builders import NAN, at, make_data_dir, make_df, point, road, make_square
from tests.comparing import (
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    read_geojson_features,
)

# Synthetic road names that a naive writer or reader would corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    'a,"b"',
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "\\",
]
EDGE_CASE_STRINGS += [
    '\\"',
    "#a",
    "null",
    "NaN",
    "\\N",
    "𡶴",
    "\ufeffa",
    "\u2028",
    "\t",
]
EDGE_CASE_STRINGS += ["a\0b", "\0", "x" * 50_000]


def test_csv_export_round_trips_arbitrary_road_names(spark, tmp_path):
    rng = random.Random(2)
    random_names = [
        "".join(rng.choices('a ,"\r\n\\#', k=rng.randint(1, 6))) for _ in range(2000)
    ]
    names = EDGE_CASE_STRINGS + random_names
    dates = ["2020-09-01", "2021-03-01"]
    rows = [
        at(i, dates[i % 2], 0, name, 0.1 + 0.2, 5e-324, NAN)
        for i, name in enumerate(names)
    ]
    round_trip_df = exports.sink_monthly_csv(
        spark, make_data_dir(tmp_path, emissions=rows * 2), tmp_path
    )
    assert Counter(collect_sorted_rows(round_trip_df)) == Counter(
        [(*row[:-1], None) for row in rows] * 2
    )

    exported_names = {}
    for part_path in (tmp_path / "emissions").glob("period=*/*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            exported_names |= {
                int(row["road_id"]): row["road_name"]
                for row in csv.DictReader(csv_file)
            }
    assert exported_names == {i: name or "" for i, name in enumerate(names)}


def test_write_months_overwrites_or_clears_only_selected_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    old_rows = [
        at(1, date, 0, 1.0) for date in ("2020-09-01", "2020-11-01", "2021-09-01")
    ]
    new_rows = [at(2, "2020-09-02", 0, 2.0)]
    schema = monthly_csv.publish(make_df(spark, "congestion", old_rows), path).schema
    original_mtimes = get_file_mtimes(tmp_path / "table" / "period=2021-09")

    monthly_csv.write_months(
        make_df(spark, "congestion", new_rows), path, ["2020-09", "2020-11"]
    )
    assert collect_sorted_rows(monthly_csv.read_months(spark, path, schema)) == [
        old_rows[2],
        *new_rows,
    ]
    assert get_file_mtimes(tmp_path / "table" / "period=2021-09") == original_mtimes


def assert_features_match_roads(spark, data_dir, output_dir):
    round_trip_df = exports.sink_geojson(spark, data_dir, output_dir)
    exported_by_id = {row.road_id: row for row in round_trip_df.collect()}
    roads = run_sql(
        data_dir, "SELECT road_id, road_name, road_class, geometry FROM roads"
    )
    assert (
        len(read_geojson_features(output_dir / "roads"))
        == len(exported_by_id)
        == roads.num_rows
    )
    for properties in roads.to_pylist():
        lines = [
            [[p["x"], p["y"]] for p in line]
            for line in properties.pop("geometry") or []
        ]
        geometry_type = [None, "LineString", "MultiLineString"][min(len(lines), 2)]
        geometry = geometry_type and {
            "type": geometry_type,
            "coordinates": lines if len(lines) > 1 else lines[0],
        }
        *column_values, feature_json = exported_by_id[properties["road_id"]]
        assert column_values == [
            *properties.values(),
            geometry_type,
            len(lines),
            sum(map(len, lines)),
        ]
        assert json.loads(feature_json) == {
            "type": "Feature",
            "properties": properties,
            "geometry": geometry,
        }


def test_geojson_export_round_trips_roads_and_overwrites_on_rerun(
    spark, small_dir, tmp_path
):
    assert_features_match_roads(spark, small_dir, tmp_path)
    vertices = [(0.1 + 0.2, 1e-7), (-117.00000000000001, 35), (-117.00000000000001, 35)]
    edge_case_roads = [
        road(i, *[vertices] * (i % 3), name=name)
        for i, name in enumerate(EDGE_CASE_STRINGS)
    ] + [(99,)]
    assert_features_match_roads(
        spark, make_data_dir(tmp_path, roads=edge_case_roads), tmp_path
    )


def test_geojson_polygons_use_standard_winding_order(spark, tmp_path):
    exterior = make_square(0, 0, 9)
    hole = make_square(1, 1, 2)
    districts_df = make_df(
        spark,
        "districts",
        [("a", [[exterior[::-1], hole]]), ("b", [[exterior, hole[::-1]]])],
    )
    geojson.write_layer(districts_df, str(tmp_path / "zones"))
    expected_rings = [
        [[p["x"], p["y"]] for p in ring] for ring in (exterior, hole[::-1])
    ]
    geometries = [
        feature["geometry"] for feature in read_geojson_features(tmp_path / "zones")
    ]
    assert geometries == [{"type": "Polygon", "coordinates": expected_rings}] * 2
    with pytest.raises(AnalysisException, match="already exists"):
        geojson.write_layer(districts_df, str(tmp_path / "zones"))


def test_export_includes_unmatched_cameras(spark, tmp_path):
    locations = [point(0.0, 0.0), point(NAN, 35), point(None, None), None]
    data_dir = make_data_dir(
        tmp_path, cameras=[(i, "a", None, p) for i, p in enumerate(locations)]
    )
    cameras.match_points_to_roads(spark, data_dir, tmp_path)
    features = read_geojson_features(tmp_path / "matched_cameras")
    assert {f["properties"]["point_id"]: f["geometry"] for f in features} == {
        0: {"type": "Point", "coordinates": [0, 0]},
        **dict.fromkeys([1, 2, 3]),
    }
