"""Tests for the file readers, using synthetic files. All corruption is intentional."""

import csv
import datetime
import io
import json
import random

import pytest

from roadplume.operators.layers import explode_feature_vertices
from roadplume.plans import ingest
from roadplume.sources import delimited, deliveries, geojson, shapefiles, workbooks
from roadplume.sources.delimited import Field
from roadplume.sources.deliveries import split_rejects
from tests.builders import (
    make_archive,
    files,
    line,
    ring,
    make_shapefile,
    make_square,
    workbook,
)
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("shared", [True, False])
def test_sheets_are_unioned_by_column_name(spark, shared):
    sheets = {
        "一": [
            ["分析时间", "备注", "卡口名称", "小型汽车号牌"],
            [44104.302083, "x", " a<b ", 12.0],
            [],
            [None, "only a remark"],
            ["2021-03-14 02:30:00", None, None, "7"],
            ["2021-02-30 00:00:00", None, 17, 1.5],
            [1e12, None, "", "many"],
        ],
        "empty": [],
        "二": [["其它号牌", "卡口名称 "], [-1, "unknown heading"]],
    }
    scan = split_rejects(
        workbooks.read_counts(files(spark, {"a.xlsx": workbook(sheets, shared)}))
    )
    assert collect_sorted_rows(
        scan.rows, "sheet", "row_no", "site", "ts", "small", "other"
    ) == [
        ("一", 2, " a<b ", datetime.datetime(2020, 9, 30, 7, 15), 12, None),
        ("一", 5, None, datetime.datetime(2021, 3, 14, 2, 30), 7, None),
        ("一", 6, "17", None, None, None),
        ("一", 7, None, None, None, None),
        ("二", 2, None, None, None, -1),
    ]


def test_reads_rich_text_formulas_and_cells_without_references(spark):
    sheet = """<worksheet><sheetData>
        <row><c t="inlineStr"><is><t>卡口名称</t></is></c><c t="str"><v>交通流量</v></c></row>
        <row><c t="s"><v>0</v></c><c><f>6*7</f><v>42</v></c></row></sheetData></worksheet>"""
    runs = "<r><rPr/><t>North </t></r><r><t>gate</t></r><rPh><t>guide</t></rPh>"
    parts = {
        "xl/workbook.xml": '<workbook><sheets><sheet name="s" id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<all><Relationship Id="a" Target="/xl/one.xml"/></all>',
        "xl/sharedStrings.xml": f"<sst><si>{runs}</si></sst>",
        "xl/one.xml": sheet,
    }
    counts_df = workbooks.read_counts(files(spark, {"a.xlsx": make_archive(parts)}))
    assert collect_sorted_rows(counts_df, "row_no", "site", "total") == [
        (2, "North gate", 42)
    ]


def test_corrupt_workbook_is_rejected_entirely(spark):
    valid_xlsx = workbook({"s": [["卡口名称"], ["a"]]})
    input_files = {
        "sound.xlsx": valid_xlsx,
        "cut.xlsx": valid_xlsx[:-40],
        "~$lock.xlsx": b"\x05owner",
        "other_archive.xlsx": make_archive({"readme": "hello"}),
        "second_sheet_bad.xlsx": workbook(
            {"s": [["卡口名称"], ["a"]], "t": [["\x01"]]}, False
        ),
        "notes.txt": valid_xlsx,
    }
    scan = split_rejects(workbooks.read_counts(files(spark, input_files)))
    assert collect_sorted_rows(scan.rows, "path") == [("sound.xlsx",)]
    rejected_paths = {path for (path,) in collect_sorted_rows(scan.rejects, "path")}
    assert rejected_paths == set(input_files) - {"sound.xlsx", "notes.txt"}


def test_single_byte_workbook_corruption_does_not_fail_job(spark):
    valid_xlsx = workbook({"s": [["卡口名称"], ["a"]]})
    # The byte values include the ZIP compression method IDs for bzip2 (12) and LZMA (14).
    corrupt_files = {
        f"{offset}-{value}.xlsx": valid_xlsx[:offset]
        + bytes([value])
        + valid_xlsx[offset + 1 :]
        for offset in range(len(valid_xlsx))
        for value in (12, 14, 255)
    }
    records_df = workbooks.read_counts(files(spark, corrupt_files))
    assert records_df.filter("reason LIKE '%Invalid data stream%'").count() > 0


FIELDS = [
    Field("ID", "id", "int"),
    Field("名称", "name", "string"),
    Field("v", "v", "double"),
]


@pytest.mark.parametrize("charset", ["UTF-8", "GB18030"])
def test_csv_records_are_parsed_or_quarantined(spark, charset):
    invalid_records = [
        "1.5,a",
        "1,a,7,extra",
        "缺测,a,7",
        "1d,a,7",
        "inf,a,7",
        "1,a,7.5",
        "1,a,3000000000",
    ]
    valid_records = [
        '1e3,"𡶴,""x""\r\ny",1',
        'NaN, b\\ ,"2"',
        ',"",3',
        '-.5,"open,4',
        '0,mid"quote,5',
    ]
    text = "\ufeff" + "\r\n".join(['v,"名称",ID', *invalid_records, "", *valid_records])
    input_files = {
        "a": text.encode(charset),
        "b": b",ID\nx,6\n\n",
        "empty": b"",
        "header": b"ID",
    }
    scan = split_rejects(delimited.read_csv(files(spark, input_files), FIELDS, charset))
    assert collect_sorted_rows(scan.rows, "id", "name", "v") == [
        (1, '𡶴,"x"\r\ny', 1000),
        (2, " b\\ ", None),
        (3, None, None),
        (4, '"open', -0.5),
        (5, 'mid"quote', 0),
        (6, None, None),
    ]
    assert collect_sorted_rows(scan.rejects, "path", "text") == [
        ("a", record) for record in sorted(invalid_records)
    ]


def test_quoted_csv_fields_round_trip(spark, monkeypatch):
    monkeypatch.setattr(delimited, "_CHUNK_BYTES", 500)
    rng = random.Random(1)
    names = [
        "".join(rng.choices('a ,"\r\n\\路', k=rng.randint(1, 9))) for _ in range(2000)
    ]
    names.append('long",\n' * 50_000)
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("ID", "名称"), *enumerate(names)])
    scan = split_rejects(
        delimited.read_csv(files(spark, {"a": buffer.getvalue().encode()}), FIELDS)
    )
    assert collect_sorted_rows(scan.rows, "id", "name") == list(enumerate(names))


@pytest.mark.parametrize("charset", ["UTF-8", "GB18030"])
def test_invalid_encoding_rejects_only_affected_record(spark, charset):
    content = 'ID,名称\n1,"a\n\ufffd"\n2,'.encode(charset) + b"\xff\r\n3,c"
    scan = split_rejects(
        delimited.read_csv(files(spark, {"a": content}), FIELDS, charset)
    )
    assert collect_sorted_rows(scan.rows, "id", "name") == [(1, "a\n\ufffd"), (3, "c")]
    assert collect_sorted_rows(scan.rejects) == [("a", "bad_encoding", "2,\ufffd")]


def test_streamed_large_csv_matches_whole_file_read(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    records = [
        f"{i},{''.join(rng.choices('a,\"\r\n𡶴', k=rng.randint(0, 5)))}"
        for i in range(3000)
    ]
    content = (
        "\r\n".join(["\ufeffID,名称", *records]).encode("GB18030") + b"\n9,\xff\n10,end"
    )
    whole_file_rows = collect_sorted_rows(
        delimited.read_csv(files(spark, {"nox/a+%.csv": content}), FIELDS, "GB18030")
    )

    (tmp_path / "raw_files" / "nox").mkdir(parents=True)
    (tmp_path / "raw_files" / "nox" / "a+%.csv").write_bytes(content)
    monkeypatch.setattr(deliveries, "_MAX_WHOLE_CSV_BYTES", 1000)
    monkeypatch.setattr(delimited, "_CHUNK_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    raw_df = deliveries.read_raw_csv_files(session, tmp_path, "nox")
    streamed_rows = collect_sorted_rows(
        delimited.read_csv(raw_df, FIELDS, "GB18030").drop("modified_at")
    )
    assert streamed_rows == [(path, *values) for path, _, *values in whole_file_rows]


def read_csv_in_small_splits(spark, tmp_path, monkeypatch, contents: dict[str, bytes]):
    (tmp_path / "raw_files" / "nox").mkdir(parents=True)
    for path, content in contents.items():
        (tmp_path / "raw_files" / path).write_bytes(content)
    monkeypatch.setattr(deliveries, "_MAX_WHOLE_CSV_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    return deliveries.read_raw_csv_files(session, tmp_path, "nox")


def test_large_csv_lines_are_decoded_before_shuffle(spark, tmp_path, monkeypatch):
    content = "".join(["ID,名称\n", *[f'{i},"a,b"\n' for i in range(100)]]).encode()
    lines_df = read_csv_in_small_splits(
        spark, tmp_path, monkeypatch, {"nox/a.csv": content}
    )
    records_df = delimited.read_csv(lines_df, FIELDS)
    plan = records_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert all("chunk_no" in node for node in plan if "Exchange" in node)
    assert collect_sorted_rows(records_df, "id", "name") == [
        (i, "a,b") for i in range(100)
    ]


def test_quoted_fields_and_headers_can_span_input_splits(spark, tmp_path, monkeypatch):
    # Synthetic files, some with intentionally malformed quoting.
    filler = "7,x\n" * 170
    texts = {
        "field": f'ID,名称\n1,"{filler}""{filler}"\r\n2,b',
        "stray": f'ID,名称\n1,"open\n{filler}2,"b"\n3,"never closed\n{filler}',
        "header": f'"{filler}",ID\nx,1\n',
        "late": "\n" * 400 + "名称,ID\na,1\n",
        "blank": "\n" * 400,
        "lacking": f"other,名称\n{filler}",
        "small": "ID\n1\n",
    }
    contents = {f"nox/{name}.csv": text.encode() for name, text in texts.items()}
    lines_df = read_csv_in_small_splits(spark, tmp_path, monkeypatch, contents)
    split_rows, whole_file_rows = (
        collect_sorted_rows(
            delimited.read_csv(source_df, FIELDS, required=["ID"]).drop("modified_at")
        )
        for source_df in (lines_df, files(spark, contents))
    )
    assert split_rows == whole_file_rows


def test_scan_months_filters_raw_files_by_name(spark, tmp_path):
    names = [
        "congestion_2020_09.csv",
        "congestion_2020_11.csv",
        "old_congestion_2020_09.csv",
    ]
    for source_dir in ("congestion", "elsewhere"):
        batch_dir = tmp_path / "raw_files" / source_dir / "第 1 批"
        batch_dir.mkdir(parents=True)
        for name in names:
            (batch_dir / name).write_text("OBJECTID,month\n1,3\nx,3\n")
    congestion_df = ingest.scan_months(spark, tmp_path, tmp_path / "out")
    path = "congestion/第 1 批/congestion_2020_09.csv"
    assert collect_sorted_rows(congestion_df, "path", "road_id", "month", "cong") == [
        (path, 1, 3, None)
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "delivered_congestion")
    )
    assert collect_sorted_rows(quarantine_df) == [(path, "bad_road_id", "x,3")]


def collection(*geometries, **properties) -> bytes:
    features = [
        {"geometry": geom, "properties": properties, "type": "Feature"}
        for geom in geometries
    ]
    return json.dumps(
        {"features": features, "type": "FeatureCollection"}, indent=1
    ).encode()


def test_geojson_vertices_are_indexed_at_each_nesting_level(spark):
    a, b = [1, 2], [3.5, 4, 99]
    geometries = [
        ("Point", b),
        ("LineString", [a, b]),
        ("MultiLineString", [[a], [b]]),
        ("Polygon", [[a], [b]]),
        ("MultiPolygon", [[[a]], [[b]]]),
        ("MultiPoint", [a]),
        ("LineString", []),
        ("Point", []),
        ("LineString", [a, ["x", 1]]),
    ]
    content = collection(
        *[
            {"coordinates": coords, "type": geom_type}
            for geom_type, coords in geometries
        ],
        None,
    )
    features_df = geojson.read_collections(
        files(spark, {"a.geojson": b"\xef\xbb\xbf" + content})
    )
    assert collect_sorted_rows(
        explode_feature_vertices(features_df, "feature_no", "geometry_type")
    ) == [
        (1, "Point", 1, 1, 1, 3.5, 4),
        (2, "LineString", 1, 1, 1, 1, 2),
        (2, "LineString", 1, 1, 2, 3.5, 4),
        (3, "MultiLineString", 1, 1, 1, 1, 2),
        (3, "MultiLineString", 1, 2, 1, 3.5, 4),
        (4, "Polygon", 1, 1, 1, 1, 2),
        (4, "Polygon", 1, 2, 1, 3.5, 4),
        (5, "MultiPolygon", 1, 1, 1, 1, 2),
        (5, "MultiPolygon", 2, 1, 1, 3.5, 4),
        *[(feature_no, None, 0, 0, 0, None, None) for feature_no in range(6, 11)],
    ]


def test_invalid_geojson_files_are_rejected(spark):
    valid_json = collection(None, PntID=7, address='路"口 ')
    not_utf8 = valid_json.replace(b"7", b'"\xff"')
    invalid_contents = [
        valid_json[:-2],
        valid_json + b"]",
        b"",
        b'{"type": "Feature"}',
        not_utf8,
        valid_json + b',"x":1',
    ]
    invalid_files = {
        f"{i}.geojson": content for i, content in enumerate(invalid_contents)
    }
    records_df = geojson.read_collections(
        files(
            spark,
            {
                **invalid_files,
                "sound.geojson": valid_json,
                "none.geojson": collection(),
            },
        )
    )
    scan = split_rejects(records_df.withColumns(geojson.extract_camera_properties()))
    assert collect_sorted_rows(scan.rows, "point_id", "site", "direction") == [
        (7, '路"口 ', None)
    ]
    assert [path for (path,) in collect_sorted_rows(scan.rejects, "path")] == list(
        invalid_files
    )


ROAD_FIELDS = {"OBJECTID": "N", "PathName": "C", "rdClass": "C"}


@pytest.mark.parametrize("charset", ["UTF-8", "GB18030"])
def test_read_roads_preserves_record_numbers_and_text(spark, charset):
    two_lines = [line((1, 2), (1, 2), (3, 4)), line((5, 6), (7, 8))]
    records = [(7, " 𡶴路\u3000", "rd01", two_lines), (8, "gone", None, two_lines)]
    records.append((None, "", "x", None))
    input_files = make_shapefile(
        "d/roads", 3, ROAD_FIELDS, records, charset, deleted={2}
    )
    roads_df = shapefiles.read_roads(files(spark, input_files))
    assert collect_sorted_rows(
        roads_df, "path", "record_no", "road_id", "road_name", "geometry"
    ) == [
        (
            "d/roads.shp",
            1,
            7,
            " 𡶴路\u3000",
            [[(1, 2), (1, 2), (3, 4)], [(5, 6), (7, 8)]],
        ),
        ("d/roads.shp", 3, None, None, None),
    ]


def test_point_shapefiles_are_read_with_all_attributes(spark):
    input_files = make_shapefile("p", 1, {"height": "N"}, [(6.5, [line((117, 35))])])
    points_df = shapefiles.read_shapefiles(files(spark, input_files), "point")
    assert collect_sorted_rows(points_df, "geometry", "attributes") == [
        ((117, 35), {"height": "6.5"})
    ]


def test_incomplete_and_corrupt_shapefiles_are_rejected(spark):
    records = [(1, "a", "rd01", [line((1, 2), (3, 4))])] * 2
    stems = [
        "bad_charset",
        "cut_dbf",
        "cut_shp",
        "no_cpg",
        "no_shp",
        "polygons",
        "sound",
    ]
    input_files = {}
    for stem in stems:
        input_files |= make_shapefile(
            stem, 5 if stem == "polygons" else 3, ROAD_FIELDS, records
        )
    del input_files["no_cpg.cpg"], input_files["no_shp.shp"]
    input_files["bad_charset.cpg"] = b"Martian"
    for path in ("cut_dbf.dbf", "cut_shp.shp"):
        input_files[path] = input_files[path][:-9]
    scan = split_rejects(shapefiles.read_roads(files(spark, input_files)))
    assert collect_sorted_rows(scan.rows, "path") == [("sound.shp",)] * 2
    assert collect_sorted_rows(scan.rejects, "path") == [
        (f"{stem}.shp",) for stem in stems[:-1]
    ]


def test_hole_is_assigned_to_smallest_enclosing_ring(spark):
    outer_shell = make_square(0, 0, 100)[::-1]
    inner_shell = make_square(20, 20, 30)[::-1]
    outer_hole = make_square(10, 10, 60)
    inner_hole = make_square(30, 30, 5)
    orphan_hole = make_square(500, 0, 5)
    boundary_hole = ring((100, 80), (90, 85), (90, 75))
    input_files = make_shapefile(
        "z",
        5,
        {"县": "C"},
        [
            (
                "湖区",
                [
                    inner_hole,
                    outer_shell,
                    orphan_hole,
                    inner_shell,
                    outer_hole,
                    boundary_hole,
                ],
            )
        ],
    )
    (zone,) = shapefiles.read_zones(files(spark, input_files)).collect()
    assert zone.region_id == "湖区"
    assert zone.asDict(recursive=True)["geometry"] == [
        [outer_shell, outer_hole, boundary_hole],
        [inner_shell, inner_hole],
    ]
