"""Planar measurements for geometries stored as nested arrays.

A point is ``struct<x, y>``. A line layer stores an array of lines, each an array of points. A
polygon layer stores an array of polygons, each an array of closed rings, exterior ring first.
All functions take and return SQL expression strings, so they also work inside SQL lambdas.
"""

from collections.abc import Callable

from roadplume.functions.formulas import array_sum

POINT_TYPE = "struct<x:double,y:double>"
LINES_TYPE = f"array<array<{POINT_TYPE}>>"
POLYGONS_TYPE = f"array<{LINES_TYPE}>"

# Differences in length or distance below this many metres are treated as rounding error.
TOLERANCE_M = 1e-6

VertexFormula = Callable[[str], str]


def point(x: str, y: str) -> str:
    """Build a point struct from two coordinates."""
    return f"named_struct('x', {x}, 'y', {y})"


def box(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Build a rectangular polygon geometry with counter-clockwise winding."""
    corners = [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]
    return f"array(array(array({', '.join(point(x, y) for x, y in corners)})))"


def map_vertices(geometry: str, depth: int, *transforms: VertexFormula) -> str:
    """Apply ``transforms`` in order to every vertex; ``depth`` is the array nesting depth."""
    if depth > 1:
        part = f"part{depth}"
        return f"transform({geometry}, {part} -> {map_vertices(part, depth - 1, *transforms)})"
    for transform in transforms:
        geometry = f"transform({geometry}, vertex -> {transform('vertex')})"
    return geometry


def size_or_zero(array: str) -> str:
    """Return the size of an array, or 0 if it is null."""
    return f"coalesce(array_size({array}), 0)"


def distance(a: str, b: str) -> str:
    """Compute the Euclidean distance between two points."""
    return f"hypot({a}.x - {b}.x, {a}.y - {b}.y)"


def sum_over_edges(line: str, edge_fn: Callable[[str, str], str]) -> str:
    """Sum ``edge_fn(start, end)`` over the consecutive vertex pairs of a line or ring."""
    edge_value = edge_fn(f"{line}[i - 1]", "vertex")
    return array_sum(f"transform({line}, (vertex, i) -> IF(i = 0, 0D, {edge_value}))")


def length(lines: str) -> str:
    """Compute the total length of a line geometry, excluding gaps between lines; 0 if null."""
    line_lengths = f"transform({lines}, line -> {sum_over_edges('line', distance)})"
    return f"coalesce({array_sum(line_lengths)}, 0D)"


def signed_area(ring: str) -> str:
    """Compute the signed area of a ring, positive for counter-clockwise winding.

    x is relative to the first vertex, since eastings of 2e7 m would lose precision on small areas.
    """
    return sum_over_edges(
        ring,
        lambda a, b: f"(({a}.x - {ring}[0].x) + ({b}.x - {ring}[0].x)) * ({b}.y - {a}.y) / 2",
    )


def area(polygons: str) -> str:
    """Compute the area of a polygon geometry, excluding holes, regardless of winding order."""
    ring_areas = (
        f"transform(rings, (ring, r) -> IF(r = 0, 1, -1) * abs({signed_area('ring')}))"
    )
    return array_sum(f"flatten(transform({polygons}, rings -> {ring_areas}))")
