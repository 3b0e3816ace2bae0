"""Coordinate conversions between WGS-84 and the Chinese web map systems GCJ-02 and BD-09.

All functions take and return SQL expression strings. Points store longitude in ``x``. Conversions
leave points outside China unchanged and return null for points with a missing coordinate.
"""

import math

from roadplume.functions.formulas import double, let
from roadplume.functions.geometry import point

# Bounding box, in degrees, within which the offsets apply.
CHINA_LNG = (72.004, 137.8347)
CHINA_LAT = (0.8293, 55.8271)

# GCJ-02 offset in metres on the Krasovsky ellipsoid, where x and y are degrees east and north of
# the origin. It is a trend plus harmonics a * sin(k * pi * degrees), listed as (a, k) pairs.
_GCJ_ORIGIN = (105, 35)
_EAST_TREND = (
    "300 + {x} + 2 * {y} + 0.1D * {x} * {x} + 0.1D * {x} * {y} + 0.1D * sqrt(abs({x}))"
)
_NORTH_TREND = "-100 + 2 * {x} + 3 * {y} + 0.2D * {y} * {y} + 0.1D * {x} * {y} + 0.2D * sqrt(abs({x}))"
_SHARED_HARMONICS = ((20, 6), (20, 2))
_EAST_HARMONICS = ((20, 1), (40, 1 / 3), (150, 1 / 12), (300, 1 / 30))
_NORTH_HARMONICS = ((20, 1), (40, 1 / 3), (160, 1 / 12), (320, 1 / 30))
_HARMONIC_WEIGHT = 2 / 3
_KRASOVSKY_AXIS = 6378245.0
_KRASOVSKY_E2 = 0.00669342162296594323

# BD-09 perturbs a GCJ-02 point's polar radius and angle, then adds a fixed shift in degrees.
_BD_RADIUS_AMPLITUDE = 0.00002
_BD_ANGLE_AMPLITUDE = 0.000003
_BD_LNG_SHIFT = 0.0065
_BD_LAT_SHIFT = 0.006
# Perturbation frequency in radians per degree. Many other tools use pi * 3000 / 180, so their
# results differ by a few metres.
BD_FREQUENCY = math.pi

EARTH_RADIUS_M = 6_371_000


def is_missing(p: str) -> str:
    """Check whether the point is null or has a null or NaN coordinate."""
    return f"(nanvl({p}.x, NULL) IS NULL OR nanvl({p}.y, NULL) IS NULL)"


def outside_china(p: str) -> str:
    """Check whether the point is outside China's bounding box; null if the point is missing."""
    return f"IF({is_missing(p)}, NULL, NOT {_in_china(p)})"


def wgs_to_gcj(p: str) -> str:
    """Convert WGS-84 to GCJ-02 by adding the offset."""
    lng_offset, lat_offset = _gcj_offset(p)
    return _transform_if_in_china(
        p, point(f"{p}.x + {lng_offset}", f"{p}.y + {lat_offset}")
    )


def gcj_to_wgs(p: str) -> str:
    """Convert GCJ-02 to WGS-84 by subtracting the offset at ``p``; accurate to a few metres."""
    lng_offset, lat_offset = _gcj_offset(p)
    return _transform_if_in_china(
        p, point(f"{p}.x - {lng_offset}", f"{p}.y - {lat_offset}")
    )


def gcj_to_wgs_bisection(
    p: str, search_radius: float = 0.01, tolerance: float = 1e-6, max_steps: int = 30
) -> str:
    """Convert GCJ-02 to WGS-84 by bisection within ``search_radius`` degrees of ``p``.

    Returns ``struct<found, steps, converged>``: the last midpoint, the iteration count, and
    whether that midpoint converts back to within ``tolerance`` degrees of ``p`` on both axes.
    """
    radius_deg = double(search_radius)
    tolerance_deg = double(tolerance)
    initial_state = f"""named_struct(
        'west', {p}.x - {radius_deg}, 'east', {p}.x + {radius_deg},
        'south', {p}.y - {radius_deg}, 'north', {p}.y + {radius_deg},
        'found', {p}, 'steps', 0, 'converged', false)"""
    next_state = f"""named_struct(
        'west', IF(hit.x > {p}.x, box.west, mid.x), 'east', IF(hit.x > {p}.x, mid.x, box.east),
        'south', IF(hit.y > {p}.y, box.south, mid.y), 'north', IF(hit.y > {p}.y, mid.y, box.north),
        'found', mid, 'steps', step,
        'converged', greatest(abs(hit.x - {p}.x), abs(hit.y - {p}.y)) < {tolerance_deg})"""
    midpoint = point("(box.west + box.east) / 2", "(box.south + box.north) / 2")
    bisection_step = let("mid", midpoint, let("hit", wgs_to_gcj("mid"), next_state))
    return f"""IF({is_missing(p)}, NULL, aggregate(
        sequence(1, {max_steps}), {initial_state},
        (box, step) -> IF(box.converged, box, {bisection_step}),
        box -> named_struct('found', box.found, 'steps', box.steps, 'converged', box.converged)))"""


def gcj_to_bd(p: str, frequency: float = BD_FREQUENCY) -> str:
    """Convert GCJ-02 to BD-09 by applying the perturbation and the fixed shift."""
    x, y = _apply_bd_perturbation(f"{p}.x", f"{p}.y", 1, frequency)
    transformed = point(
        f"{x} + {double(_BD_LNG_SHIFT)}", f"{y} + {double(_BD_LAT_SHIFT)}"
    )
    return _transform_if_in_china(p, transformed)


def bd_to_gcj(p: str, frequency: float = BD_FREQUENCY) -> str:
    """Convert BD-09 to GCJ-02 by removing the fixed shift and the perturbation."""
    x = f"({p}.x - {double(_BD_LNG_SHIFT)})"
    y = f"({p}.y - {double(_BD_LAT_SHIFT)})"
    return _transform_if_in_china(
        p, point(*_apply_bd_perturbation(x, y, -1, frequency))
    )


def great_circle_distance(a: str, b: str) -> str:
    """Compute distance in metres by the spherical law of cosines; null if a point is missing."""
    cosine = f"""sin(radians({a}.y)) * sin(radians({b}.y))
        + cos(radians({a}.y)) * cos(radians({b}.y)) * cos(radians({a}.x - {b}.x))"""
    return f"""IF({is_missing(a)} OR {is_missing(b)}, NULL,
                  {EARTH_RADIUS_M} * acos(greatest(-1D, least(1D, {cosine}))))"""


def _in_china(p: str) -> str:
    west, east, south, north = map(double, CHINA_LNG + CHINA_LAT)
    return f"({p}.x >= {west} AND {p}.x <= {east} AND {p}.y >= {south} AND {p}.y <= {north})"


def _transform_if_in_china(p: str, transformed: str) -> str:
    return f"CASE WHEN {_in_china(p)} THEN {transformed} WHEN NOT {is_missing(p)} THEN {p} END"


def _gcj_offset(p: str) -> tuple[str, str]:
    """Compute the GCJ-02 offset at ``p`` in degrees of longitude and latitude."""
    x = f"({p}.x - {_GCJ_ORIGIN[0]})"
    y = f"({p}.y - {_GCJ_ORIGIN[1]})"
    shared = _sum_harmonics(x, _SHARED_HARMONICS)
    east_m = f"{_EAST_TREND.format(x=x, y=y)} + {shared} + {_sum_harmonics(x, _EAST_HARMONICS)}"
    north_m = f"{_NORTH_TREND.format(x=x, y=y)} + {shared} + {_sum_harmonics(y, _NORTH_HARMONICS)}"

    curvature = f"(1 - {double(_KRASOVSKY_E2)} * pow(sin(radians({p}.y)), 2))"
    parallel_radius = (
        f"{double(_KRASOVSKY_AXIS)} * cos(radians({p}.y)) / sqrt({curvature})"
    )
    meridian_radius = (
        f"{double(_KRASOVSKY_AXIS * (1 - _KRASOVSKY_E2))} / pow({curvature}, 1.5D)"
    )
    return (
        f"degrees(({east_m}) / ({parallel_radius}))",
        f"degrees(({north_m}) / ({meridian_radius}))",
    )


def _sum_harmonics(degrees: str, terms: tuple[tuple[float, float], ...]) -> str:
    return " + ".join(
        f"{double(_HARMONIC_WEIGHT * a)} * sin({double(k * math.pi)} * {degrees})"
        for a, k in terms
    )


def _apply_bd_perturbation(
    x: str, y: str, sign: int, frequency: float
) -> tuple[str, str]:
    k = double(frequency)
    radius = (
        f"(hypot({x}, {y}) + {double(sign * _BD_RADIUS_AMPLITUDE)} * sin({k} * {y}))"
    )
    angle = f"(atan2({y}, {x}) + {double(sign * _BD_ANGLE_AMPLITUDE)} * cos({k} * {x}))"
    return f"{radius} * cos({angle})", f"{radius} * sin({angle})"
