"""Tests for custom column mappings, source coordinate systems and passing data between steps."""

import json

import pytest
from roadplume.plans import cameras, imports, reports
from roadplume.sources import tables
from roadplume.sources.headings import SourceColumnMapping
from tests.builders import (
    NOON,
    arrow,
    at,
    make_data_dir,
    files,
    make_df,
    line,
    road,
    make_shapefile,
    make_camera_count_row,
)
from tests.comparing import collect_sorted_rows, read_geojson_features

ANGULAR_WKT = 'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]'
AIRY_WKT = f'GEOGCS["OSGB",DATUM["OSGB",SPHEROID["Airy 1830",6377563.396,299.3249646]],{ANGULAR_WKT}]'
BRITISH_GRID_WKT = f"""PROJCS["Grid", {AIRY_WKT}, PROJECTION["Transverse_Mercator"],
    PARAMETER["latitude_of_origin", 49], PARAMETER["central_meridian", -2],
    PARAMETER["scale_factor", 0.9996012717], PARAMETER["false_easting", 400000],
    PARAMETER["false_northing", -100000], UNIT["metre", 1, AUTHORITY["EPSG", "9001"]]]"""


def read_quarantine(spark, output_dir, name):
    rejects = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine/{name}"), "path", "reason"
    )
    return [(path, reason.partition(":")[0]) for path, reason in rejects]


def test_each_shapefile_is_reprojected_from_its_crs_or_quarantined(spark, tmp_path):
    # Coordinates from the worked example in the Ordnance Survey's guide to coordinate systems.
    metres = (651409.903, 313177.270)
    degrees = (1.717921583, 52.657570306)
    crs_cases = {
        "grid": (BRITISH_GRID_WKT, metres),
        "degrees": (AIRY_WKT, degrees),
        "unstated": ("", degrees),
        "unstated_metres": ("", metres),
        "conic": (BRITISH_GRID_WKT.replace("Transverse_Mercator", "Albers"), metres),
        "nonsense": ("hello", degrees),
    }
    input_files = {}
    for stem, (wkt, vertex) in crs_cases.items():
        records = [(7, stem, [line(vertex, vertex)])]
        input_files |= make_shapefile(stem, 3, {"LINK": "N", "街": "C"}, records)
        input_files |= {f"{stem}.prj": wkt.encode()} if wkt else {}

    column_mapping = SourceColumnMapping(road_id="LINK", road_name="街")
    roads_df = imports.import_roads(files(spark, input_files), tmp_path, column_mapping)
    expected_position = [pytest.approx(value, abs=2e-8) for value in degrees]
    assert collect_sorted_rows(
        roads_df, "road_name", "road_id", "file_x", "lng", "lat"
    ) == [
        (stem, 7, crs_cases[stem][1][0], *expected_position)
        for stem in ("degrees", "grid", "unstated")
    ]
    assert read_quarantine(spark, tmp_path, "road_files") == [
        ("conic.shp", "unknown_system"),
        ("nonsense.shp", "unknown_system"),
        ("unstated_metres.shp", "not_in_degrees"),
    ]


def test_map_sections_supports_custom_column_mapping(spark, tmp_path):
    header = "link,PathName,year,month,day,weekday,hour,nox.car,sp2,sp1\n"
    records = [
        "1,,2020,9,1,,,1e6,NaN,3e6",
        "1,,2020,9,1,,,1e6,,3e6",
        "1,,2020,9,2,,,0,0,2e6",
    ]
    records += ["1,,2020,9,,,,9,9,9", "1,,2020,9,3,,,many,9,9", "2,,2020,9,1,,,9,9,9"]
    input_files = {
        "a.csv": (header + "\n".join(records)).encode(),
        "b.csv": b"OBJECTID\n1",
    }
    roads_df = make_df(
        spark, "roads", [road(1, [(117, 35), (117, 36)], name="High St"), road(3)]
    )
    column_mapping = SourceColumnMapping(
        road_id="link", small_g="nox.car", total_g="sp1"
    )

    sections_df = imports.map_sections(
        files(spark, input_files), roads_df, tmp_path, column_mapping
    )
    assert collect_sorted_rows(sections_df) == [(1, "High St", 2, 365, 0, 4 * 365)]
    (feature,) = read_geojson_features(tmp_path / "section_year_total")
    assert feature["geometry"]["coordinates"] == [[117, 35], [117, 36]]
    assert read_quarantine(spark, tmp_path, "section_emissions") == [
        ("a.csv", "bad_small_g"),
        ("b.csv", "missing_heading"),
    ]


def test_missing_columns_raise_schema_error(spark, tmp_path):
    incomplete_table = arrow(
        f"{tables.ROAD_HOUR_SCHEMA}, small_g double, large_g double", []
    )
    with pytest.raises(
        tables.SchemaError, match="lacks the columns road_name, total_g"
    ):
        reports.grid_year_total(
            spark, make_data_dir(tmp_path, emissions=incomplete_table)
        )


def test_geocoded_sites_can_be_corrected_and_reloaded_as_cameras(spark, tmp_path):
    details = {"precise": 1, "confidence": 80, "comprehension": 90, "level": "road"}
    body = json.dumps(
        {"result": {"location": {"lng": 10.123456789, "lat": 50.1}, **details}}
    )
    site_directions = [
        ("a", "由南向北"),
        ("a", "由北向南"),
        ("a", "由东向西"),
        ("b", "由西向东"),
        ('"\n', None),
    ]
    data_dir = make_data_dir(
        tmp_path,
        roads=[
            road(7, [(117, 35), (117, 35.001)]),
            road(8, [(116.999, 35), (117.001, 35)]),
        ],
        camera_counts=[
            make_camera_count_row(site, None, 0, 0, direction)
            for site, direction in site_directions
        ],
        geocoder_responses=[(1, "云岫省澜汀市a", NOON, 200, body)],
        raw_files=[("workbooks/cut.xlsx", NOON, b"PK")],
    )
    (position,) = collect_sorted_rows(
        cameras.geocode_sites(spark, data_dir).dropna(), "lng_wgs", "lat_wgs"
    )
    located_df = cameras.locate_sites_on_roads(spark, data_dir, tmp_path)
    assert collect_sorted_rows(located_df.drop("point_id")) == [
        ('"\n', "no_result", None, None, None, None),
        ("a", "ok", "NS", None, *position),
        ("b", "no_result", "EW", None, None, None),
    ]
    assert located_df.select("point_id").dropna().distinct().count() == 3
    assert read_quarantine(spark, tmp_path, "workbook_counts") == [
        ("workbooks/cut.xlsx", "unreadable")
    ]

    (path,) = (tmp_path / "sites").glob("*.geojson")
    layer = json.loads(path.read_bytes())
    for feature in layer["features"]:
        feature["geometry"] = {"type": "Point", "coordinates": [117, 35]}
    path.write_text(json.dumps(layer))
    corrected_df = cameras.locate_sites_on_roads(
        spark, data_dir, tmp_path, sites_dir=path.parent
    )
    assert collect_sorted_rows(corrected_df, "site", "road_id") == [
        ('"\n', 8),
        ("a", 7),
        ("b", 8),
    ]
