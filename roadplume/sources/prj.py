"""Parse the coordinate reference system (CRS) from the well-known text (WKT) in a ``.prj`` file."""

import math
import re

# The ``TransverseMercator`` fields other than its name, with lengths in the file's linear unit.
PROJECTED_CRS_SCHEMA = """struct<semi_major_axis: double, inverse_flattening: double, central_meridian: double,
    scale: double, false_easting: double, false_northing: double, origin_latitude: double>"""

_TRANSVERSE_MERCATOR = ("transverse_mercator", "gauss_kruger")
_WKT_ENTRY_RE = re.compile(r'(\w+)\s*[\[(]\s*"([^"]*)"((?:\s*,\s*[-+.\d][-+.\de]*)*)')


def parse(wkt: str) -> dict[str, float] | None:
    """Return the ``PROJECTED_CRS_SCHEMA`` fields, or ``None`` for a geographic CRS.

    Only geographic and Transverse Mercator systems with angles in degrees from Greenwich are
    supported. The datum is ignored. An unsupported or incomplete CRS raises ``ValueError``.
    """
    entries = [
        (keyword, name, [float(number) for number in numbers.split(",")[1:]])
        for keyword, name, numbers in _WKT_ENTRY_RE.findall(wkt.lower())
    ]

    def get_values(keyword: str) -> list[float]:
        return [
            value
            for entry_keyword, _, values in entries
            if entry_keyword == keyword
            for value in values
        ]

    crs_type = entries[0][0] if entries else None
    units = get_values("unit")
    ellipsoid = get_values("spheroid")
    in_degrees = (
        units
        and math.isclose(units[0], math.pi / 180)
        and not any(get_values("primem"))
    )
    if crs_type not in ("geogcs", "projcs") or not in_degrees:
        raise ValueError("expected GEOGCS or PROJCS, in degrees from Greenwich")
    if crs_type == "geogcs":
        return None

    method = next(
        (name for keyword, name, _ in entries if keyword == "projection"), None
    )
    if method not in _TRANSVERSE_MERCATOR:
        raise ValueError(f"cannot convert the projection {method}")
    params = {
        name: values[0]
        for keyword, name, values in entries
        if keyword == "parameter" and values
    }
    crs_constants = [*ellipsoid, *units[1:], params.get("scale_factor", 1.0)]
    if (
        len(crs_constants) != 4
        or min(crs_constants) <= 0
        or crs_constants[1] <= 1
        or "central_meridian" not in params
    ):
        raise ValueError("the ellipsoid, the unit or the central meridian is missing")
    semi_major_axis, inverse_flattening, metres_per_unit, scale = crs_constants
    return {
        "semi_major_axis": semi_major_axis / metres_per_unit,
        "inverse_flattening": inverse_flattening,
        "central_meridian": params["central_meridian"],
        "scale": scale,
        "false_easting": params.get("false_easting", 0.0),
        "false_northing": params.get("false_northing", 0.0),
        "origin_latitude": params.get("latitude_of_origin", 0.0),
    }
