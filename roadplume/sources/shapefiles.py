"""Readers for point, line and polygon shapefiles."""

import codecs
import struct
from collections.abc import Iterator
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplume.functions.geometry import POLYGONS_TYPE
from roadplume.functions.projection import TransverseMercator
from roadplume.functions.values import parse_bigint
from roadplume.operators import layers
from roadplume.sources import prj
from roadplume.sources.deliveries import decode_files, flag_rejects
from roadplume.sources.headings import SourceColumnMapping

_REQUIRED_EXTENSIONS = ("shp", "shx", "dbf", "cpg")
_ALL_EXTENSIONS = (*_REQUIRED_EXTENSIONS, "prj")
# Shape type codes from the shapefile spec. Codes above 10 add Z or M values, which are ignored.
_SHAPE_TYPES = {
    **dict.fromkeys((1, 11, 21), "point"),
    **dict.fromkeys((3, 13, 23), "line"),
    **dict.fromkeys((5, 15, 25), "polygon"),
}
_FILE_CODE = 9994
_HEADER_BYTES = 100


class _DbfField(NamedTuple):
    name: str
    is_numeric: bool
    place: slice


def read_roads(
    files: DataFrame, column_mapping: SourceColumnMapping = SourceColumnMapping()
) -> DataFrame:
    """Read road records with their ``road_id``, ``road_name``, ``road_class`` and line geometry."""
    names = ("road_id", "road_name", "road_class")
    attribute_cols = {
        name: F.col("attributes")[getattr(column_mapping, name)] for name in names
    }
    records = read_shapefiles(files, "line").withColumns(attribute_cols)
    return records.withColumn("road_id", parse_bigint("road_id"))


def extract_numeric_attributes(
    records: DataFrame, column_mapping: SourceColumnMapping = SourceColumnMapping()
) -> dict[str, Column]:
    """Return a double column for each numeric attribute in the files, except the road ID."""
    fields = records.select(F.explode("numeric_fields")).distinct().collect()
    names = sorted({name for (name,) in fields} - {column_mapping.road_id})
    return {name: F.col("attributes")[name].try_cast("double") for name in names}


def read_zones(
    files: DataFrame, column_mapping: SourceColumnMapping = SourceColumnMapping()
) -> DataFrame:
    """Read district records with their polygons, using the district name as ``region_id``."""
    name = F.col("attributes")[column_mapping.region_id]
    return read_shapefiles(files, "polygon").withColumn("region_id", name)


def reject_unknown_crs(records: DataFrame) -> DataFrame:
    """Set a reject ``reason`` on lines or polygons that ``to_wgs84`` cannot reproject.

    Either their ``.prj`` is unsupported, or their coordinates should be degrees but are out of range.
    """
    vertices = {2: "flatten(geometry)", 3: "flatten(flatten(geometry))"}[
        layers.get_nesting_depth(records)
    ]
    not_degrees = (
        f"crs IS NULL AND exists({vertices}, p -> abs(p.x) > 360 OR abs(p.y) > 90)"
    )
    flagged = records.withColumn("reason", F.coalesce("reason", "crs_fault"))
    return flag_rejects(flagged, not_degrees, "not_in_degrees")


def to_wgs84(records: DataFrame) -> DataFrame:
    """Reproject materialized records from their source CRS to WGS 84, without a datum shift."""
    subsets = [records.filter("crs IS NULL")]
    for (crs,) in records.select("crs").dropna().distinct().collect():
        crs_records = records.filter(F.col("crs") == F.struct(*map(F.lit, crs)))
        subsets.append(
            layers.to_degrees(
                crs_records, TransverseMercator("as delivered", **crs.asDict())
            )
        )
    return reduce(DataFrame.unionByName, subsets).drop("crs", "crs_fault")


def read_shapefiles(files: DataFrame, shape_type: str) -> DataFrame:
    """Read the non-deleted records of each shapefile (.shp, .shx, .dbf and .cpg with one stem).

    Rows have the .shp's ``path`` and ``modified_at``, ``record_no``, all ``attributes`` as strings,
    the names of the ``numeric_fields``, and a ``geometry`` of the given ``shape_type``: ``point``,
    ``line`` or ``polygon``. A shapefile that is incomplete, corrupt or of another type yields one
    row with a reject ``reason`` instead. Coordinates are not reprojected: ``crs`` holds the
    projection from the optional .prj, and ``crs_fault`` holds the error if that file is unusable.
    """
    cloudpickle.register_pickle_by_value(prj)
    path_pattern = rf"(?s)^(.*)\.({'|'.join(_ALL_EXTENSIONS)})\z"
    file_sets = (
        files.filter(F.col("path").rlike(path_pattern))
        .withColumn("kind", F.regexp_extract("path", path_pattern, 2))
        .groupBy(F.regexp_replace("path", path_pattern, "$1.shp").alias("path"))
        .agg(
            F.expr("max(modified_at) FILTER (WHERE kind = 'shp') AS modified_at"),
            *[
                F.expr(f"max(content) FILTER (WHERE kind = '{ext}') AS {ext}")
                for ext in _ALL_EXTENSIONS
            ],
        )
    )

    def decode(*contents: bytes | None) -> Iterator[dict[str, Any]]:
        return _parse_records(
            shape_type, dict(zip(_ALL_EXTENSIONS, contents, strict=True))
        )

    schema = f"""record_no int, attributes map<string, string>, numeric_fields array<string>,
                 geometry array<array<struct<x: array<double>, y: array<double>>>>,
                 crs {prj.PROJECTED_CRS_SCHEMA}, crs_fault string"""
    zipped = "transform(geometry, parts -> transform(parts, part -> arrays_zip(part.x, part.y)))"
    subscript = {"point": "[0][0][0]", "line": "[0]", "polygon": ""}[shape_type]
    records = decode_files(file_sets, _ALL_EXTENSIONS, decode, schema)
    return records.withColumn(
        "geometry", F.expr(f"cast({zipped} AS {POLYGONS_TYPE}){subscript}")
    )


def _parse_records(
    shape_type: str, contents: dict[str, bytes | None]
) -> Iterator[dict[str, Any]]:
    if missing := [f".{ext}" for ext in _REQUIRED_EXTENSIONS if contents[ext] is None]:
        raise ValueError(f"the set lacks its {' and '.join(missing)}")
    for ext in ("shp", "shx"):
        file_code, n_words = struct.unpack_from(">i20xi", contents[ext])
        if file_code != _FILE_CODE or 2 * n_words > len(contents[ext]):
            raise ValueError(f"the .{ext} is cut off or of another format")

    index_entries = struct.iter_unpack(">II", contents["shx"][_HEADER_BYTES:])
    charset = _parse_charset(contents["cpg"])
    crs_info = _parse_crs(contents["prj"])
    fields = _parse_dbf_fields(contents["dbf"], charset)
    numeric_fields = [field.name for field in fields if field.is_numeric]
    dbf_records = _iter_dbf_records(contents["dbf"], fields, charset)
    for record_no, ((offset, n_words), attributes) in enumerate(
        zip(index_entries, dbf_records, strict=True), 1
    ):
        if attributes is None:
            continue
        start = 2 * offset + 8
        parts = _parse_shape_parts(
            contents["shp"][start : start + 2 * n_words], shape_type
        )
        groups = _assemble_polygons(parts) if shape_type == "polygon" else [parts]
        geometry = [
            [{"x": p[:, 0], "y": p[:, 1]} for p in group] for group in groups if group
        ]
        yield {
            "record_no": record_no,
            "attributes": attributes,
            "numeric_fields": numeric_fields,
            "geometry": geometry or None,
            **crs_info,
        }


def _parse_crs(content: bytes | None) -> dict[str, Any]:
    try:
        return {"crs": prj.parse(content.decode(errors="replace")) if content else None}
    except ValueError as error:
        return {"crs_fault": f"unknown_system: {error}"}


def _parse_charset(cpg: bytes) -> str:
    """Return the codec for the encoding name or code page number in a .cpg file."""
    name = cpg.decode("utf-8-sig").strip()
    return codecs.lookup(f"cp{name}" if name.isdigit() else name).name


def _parse_dbf_fields(dbf: bytes, charset: str) -> list[_DbfField]:
    fields, offset = [], 1
    for descriptor_offset in range(32, len(dbf), 32):
        if dbf[descriptor_offset] == ord("\r"):
            break
        name, field_type, size = struct.unpack_from("<11sc4xB", dbf, descriptor_offset)
        byte_range = slice(offset, offset + size)
        fields.append(
            _DbfField(
                name.split(b"\0")[0].decode(charset), field_type in b"NF", byte_range
            )
        )
        offset += size
    return fields


def _iter_dbf_records(
    dbf: bytes, fields: list[_DbfField], charset: str
) -> Iterator[dict[str, str | None] | None]:
    """Yield each record's fields as strings (blanks as ``None``), or ``None`` if it is deleted."""
    n_records, start, record_size = struct.unpack_from("<4xIHH", dbf)
    end = start + n_records * record_size
    if end > len(dbf) or any(field.place.stop > record_size for field in fields):
        raise ValueError("the .dbf is cut off")

    for offset in range(start, end, record_size):
        record = dbf[offset : offset + record_size]
        if record.startswith(b"*"):
            yield None
            continue
        row = {}
        for name, is_numeric, byte_range in fields:
            value = (
                record[byte_range].strip(b" ")
                if is_numeric
                else record[byte_range].rstrip(b" ")
            )
            row[name] = value.decode(charset) or None
        yield row


def _parse_shape_parts(record: bytes, shape_type: str) -> list[np.ndarray]:
    """Parse a shape's lines or rings into (x, y) arrays. A null shape has no parts."""
    (type_code,) = struct.unpack_from("<i", record)
    if type_code == 0:
        return []
    if _SHAPE_TYPES.get(type_code) != shape_type:
        raise ValueError(f"shape type {type_code} is not a {shape_type}")
    if shape_type == "point":
        return [np.frombuffer(record, "<f8", 2, 4).reshape(1, 2)]
    n_parts, n_points = struct.unpack_from("<II", record, 36)
    part_starts = np.frombuffer(record, "<i4", n_parts, 44)
    points = np.frombuffer(record, "<f8", 2 * n_points, 44 + 4 * n_parts).reshape(-1, 2)
    return [part for part in np.split(points, part_starts[1:]) if len(part)]


def _assemble_polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Build polygons by assigning each hole to the smallest clockwise ring that contains it."""
    areas = [_clockwise_area(ring) for ring in rings]
    exteriors = [
        (area, [ring]) for ring, area in zip(rings, areas, strict=True) if area > 0
    ]
    polygons_by_area = [
        polygon for _, polygon in sorted(exteriors, key=lambda entry: entry[0])
    ]
    for ring, area in zip(rings, areas, strict=True):
        if area <= 0:
            enclosing = (
                polygon for polygon in polygons_by_area if _contains(polygon[0], ring)
            )
            next(enclosing, []).append(ring)
    return [polygon for _, polygon in exteriors]


def _clockwise_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[1:] @ y[:-1] - x[:-1] @ y[1:]) / 2


def _contains(exterior: np.ndarray, ring: np.ndarray) -> bool:
    """Test if ``ring`` is inside ``exterior`` by ray casting from its first non-boundary point."""
    if (ring.min(axis=0) < exterior.min(axis=0)).any() or (
        ring.max(axis=0) > exterior.max(axis=0)
    ).any():
        return False
    for point in np.concatenate([ring, (ring[1:] + ring[:-1]) / 2]):
        x0, y0 = (exterior - point).T
        x1, y1 = np.roll(x0, -1), np.roll(y0, -1)
        cross_product = x0 * y1 - x1 * y0
        if not ((cross_product == 0) & (x0 * x1 + y0 * y1 <= 0)).any():
            crossings = ((y0 > 0) != (y1 > 0)) & ((cross_product > 0) == (y1 > y0))
            return bool(crossings.sum() % 2)
    return True
