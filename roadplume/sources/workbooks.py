"""Reader for vehicle counts in ``.xlsx`` workbooks."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from typing import Any, NamedTuple
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplume.functions.values import parse_bigint
from roadplume.parallel import repartition_if_small
from roadplume.sources.deliveries import decode_files

# Maps the headers of a count sheet to output column names.
HEADER_TO_COLUMN = {
    "卡口名称": "site",
    "卡口方向": "site_direction",
    "分析时间": "ts",
    "交通流量": "total",
    "小型汽车号牌": "small",
    "大型汽车号牌": "large",
    "其它号牌": "other",
}
_COUNT_COLUMNS = ("total", "small", "large", "other")
# Excel serial dates count days from this epoch; the maximum falls in the year 9999.
_SERIAL_EPOCH = "1899-12-30"
_MAX_SERIAL_DATE = 2_958_465


class _Cell(NamedTuple):
    text: str
    is_number: bool


def read_counts(files: DataFrame) -> DataFrame:
    """Union all sheets of all ``.xlsx`` files by header, adding a reject ``reason`` column.

    Missing columns, empty cells and unparseable timestamps or counts become null.
    """
    workbooks = repartition_if_small(
        files.filter(F.col("path").endswith(".xlsx")), "path"
    )
    string_fields = ", ".join(f"{name} string" for name in HEADER_TO_COLUMN.values())
    schema = f"sheet string, row_no int, {string_fields}, ts_is_serial boolean"
    return (
        decode_files(workbooks, ["content"], _parse_count_rows, schema)
        .withColumns(
            {
                "ts": _parse_timestamp(),
                **{name: parse_bigint(name) for name in _COUNT_COLUMNS},
            }
        )
        .drop("ts_is_serial")
    )


def _parse_timestamp() -> Column:
    days = "try_cast(ts AS double)"
    return F.expr(
        rf"""CASE WHEN ts_is_serial AND {days} BETWEEN 0 AND {_MAX_SERIAL_DATE}
                  THEN TIMESTAMP_NTZ '{_SERIAL_EPOCH}'
                       + make_dt_interval(0, 0, 0, bigint(round({days} * 86400)))
                  WHEN NOT ts_is_serial AND ts RLIKE r'^\d{{4}}-\d\d?-\d\d? \d\d?:\d\d:\d\d$'
                  THEN try_cast(ts AS timestamp_ntz) END"""
    )


def _parse_count_rows(content: bytes) -> Iterator[dict[str, Any]]:
    """Yield each row's values under the recognized headers, as strings."""
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        shared_strings = []
        if "xl/sharedStrings.xml" in workbook.namelist():
            shared_strings = [
                _extract_rich_text(item)
                for item in _iter_elements(workbook, "xl/sharedStrings.xml", "si")
            ]
        for sheet, part_path in _iter_sheets(workbook):
            positions: dict[str, int] = {}
            for row_no, cells in _iter_rows(workbook, part_path, shared_strings):
                if row_no == 1:
                    for position, cell in cells.items():
                        if cell.text in HEADER_TO_COLUMN:
                            positions.setdefault(HEADER_TO_COLUMN[cell.text], position)
                elif cells_by_name := {
                    name: cells[pos] for name, pos in positions.items() if pos in cells
                }:
                    yield {
                        "sheet": sheet,
                        "row_no": row_no,
                        "ts_is_serial": "ts" in cells_by_name
                        and cells_by_name["ts"].is_number,
                        **{name: cell.text for name, cell in cells_by_name.items()},
                    }


def _iter_sheets(workbook: zipfile.ZipFile) -> Iterator[tuple[str, str]]:
    """Yield each sheet's name and its path in the archive."""
    relationships = _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
    for sheet in _iter_elements(workbook, "xl/workbook.xml", "sheet"):
        attributes = {
            _strip_namespace(name): value for name, value in sheet.attrib.items()
        }
        part_path = posixpath.normpath(posixpath.join("/xl", targets[attributes["id"]]))
        yield attributes["name"], part_path.lstrip("/")


def _iter_rows(
    workbook: zipfile.ZipFile, part_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, _Cell]]]:
    """Yield each row's number and non-empty cells. A missing address means the next row or cell."""
    row_no = 0
    for row in _iter_elements(workbook, part_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells, position = {}, 0
        for cell in row:
            address = cell.get("r")
            position = _parse_column_number(address) if address else position + 1
            cell_type = cell.get("t", "n")
            text = _extract_rich_text(cell)
            if cell_type == "s" and text:
                text = shared_strings[int(text)]
            if text:
                cells[position] = _Cell(text, cell_type == "n")
        yield row_no, cells


def _iter_elements(
    workbook: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the ``tag`` elements of an XML part to avoid holding a large sheet in memory."""
    with workbook.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _strip_namespace(element.tag) == tag:
                yield element
                element.clear()


def _extract_rich_text(element: ElementTree.Element) -> str:
    """Concatenate the text runs of a cell or string, skipping formulas and phonetic guides."""
    text = ""
    for child in element:
        tag = _strip_namespace(child.tag)
        if tag in ("v", "t"):
            text += child.text or ""
        elif tag in ("is", "r"):
            text += _extract_rich_text(child)
    return text


def _strip_namespace(name: str) -> str:
    """Strip the namespace from an XML name, since it differs between OOXML editions."""
    return name.rpartition("}")[2]


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number
