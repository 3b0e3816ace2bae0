"""Builders for small test tables, layers and files. All data is synthetic."""

import datetime
import io
import struct
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadplume.functions.projection import AlreadyMetric
from roadplume.sources.tables import SCHEMAS

NAN = float("nan")
METRES = AlreadyMetric("local")
NOON = datetime.datetime(2021, 8, 1, 12)

_SCHEMAS = {
    **SCHEMAS,
    "roads": f"{SCHEMAS['roads']}, width_m double, speed_limit double",
}


def arrow(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema or input table name, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, r, strict=False)) for r in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows), _SCHEMAS.get(schema, schema))


def add_table_file(data_dir: Path, table_name: str, rows) -> None:
    """Write a new Parquet part file to a table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow(table_name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def make_data_dir(parent: Path, **tables) -> Path:
    """Create a data directory with the given rows per table, leaving all other tables empty."""
    data_dir = parent / "data"
    for table_name in SCHEMAS:
        add_table_file(data_dir, table_name, tables.get(table_name, []))
    return data_dir


def at(road_id, date: str, hour: int, *values) -> tuple:
    """Build a row for an hourly table, deriving the weekday from the date."""
    day = datetime.date.fromisoformat(date)
    return (road_id, day.year, day.month, day.day, day.weekday(), hour, *values)


def make_camera_count_row(
    site, ts: str | None, small_count, large_count, heading="north", loaded_at=NOON
) -> tuple:
    """Build a ``camera_counts`` row."""
    timestamp = ts and datetime.datetime.fromisoformat(ts)
    return (site, heading, timestamp, None, small_count, large_count, 0, loaded_at)


def point(x, y) -> dict:
    return {"x": x, "y": y}


def line(*vertices) -> list[dict]:
    return [point(x, y) for x, y in vertices]


def ring(*vertices) -> list[dict]:
    return line(*vertices, vertices[0])


def make_square(x, y, side) -> list[dict]:
    """Build a square as a counter-clockwise ring."""
    return ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def road(road_id, *lines, name=None, road_class=None) -> tuple:
    """Build a ``roads`` row. Each line is a list of (x, y) vertices."""
    return (road_id, name, road_class, [line(*vertices) for vertices in lines])


def files(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    return make_df(
        spark, "raw_files", [(path, NOON, data) for path, data in contents.items()]
    )


def workbook(sheets: dict[str, list[list]], use_shared_strings: bool = True) -> bytes:
    """Build an .xlsx file. ``None`` leaves a cell empty and an empty list omits the row."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    parts, sheet_entries, rels_xml = {}, "", ""
    for number, (name, rows) in enumerate(sheets.items(), 1):
        body = ""
        for r, row in enumerate(rows, 1):
            cells = "".join(
                render_cell(f"{chr(65 + c)}{r}", value) for c, value in enumerate(row)
            )
            body += f'<row r="{r}">{cells}</row>' if row else ""
        target = f"worksheets/sheet{number}.xml"
        parts[target] = (
            f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
        )
        sheet_entries += f'<sheet name="{name}" sheetId="{number}" r:id="rId{number}"/>'
        rels_xml += f'<Relationship Id="rId{number}" Type="{rels_ns}/worksheet" Target="{target}"/>'
    sheets_xml = f"<sheets>{sheet_entries}</sheets>"
    parts["workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{sheets_xml}</workbook>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    if use_shared_strings:
        parts["sharedStrings.xml"] = (
            f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
        )
    return make_archive({f"xl/{name}": text for name, text in parts.items()})


def make_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_shapefile(
    stem: str, shape_type: int, fields: dict, records, charset="UTF-8", deleted=()
):
    """Build the four component files of a shapefile and return their contents keyed by path.

    ``fields`` maps field names to the DBF type ``C`` or ``N``. Each record holds its attribute
    values followed by a list of parts (each a list of points), or by ``None`` for a null shape.
    """
    shp_body, shx_body, dbf_body = b"", b"", b""
    for record_number, (*values, parts) in enumerate(records, 1):
        coordinates = [p[axis] for part in parts or [] for p in part for axis in "xy"]
        body = struct.pack("<i", shape_type if parts else 0)
        if parts and shape_type != 1:
            offsets = [sum(map(len, parts[:i])) for i in range(len(parts))]
            body += struct.pack(
                f"<32xii{len(parts)}i", len(parts), len(coordinates) // 2, *offsets
            )
        body += struct.pack(f"<{len(coordinates)}d", *coordinates)
        shx_body += struct.pack(">ii", 50 + len(shp_body) // 2, len(body) // 2)
        shp_body += struct.pack(">ii", record_number, len(body) // 2) + body
        dbf_body += b"*" if record_number in deleted else b" "
        for field_type, value in zip(fields.values(), values, strict=True):
            text = ("" if value is None else str(value)).encode(charset)
            dbf_body += text.ljust(40) if field_type == "C" else text.rjust(40)

    def with_header(body: bytes) -> bytes:
        header_prefix = struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        return header_prefix + struct.pack("<ii64x", 1000, shape_type) + body

    dbf_header = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), 1 + 40 * len(fields)
    )
    for name, field_type in fields.items():
        dbf_header += struct.pack(
            "<11sc4xB15x", name.encode(charset), field_type.encode(), 40
        )
    return {
        f"{stem}.shp": with_header(shp_body),
        f"{stem}.shx": with_header(shx_body),
        f"{stem}.dbf": dbf_header + b"\r" + dbf_body + b"\x1a",
        f"{stem}.cpg": charset.encode(),
    }
