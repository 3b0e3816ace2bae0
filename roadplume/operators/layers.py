"""Whole-layer operations on a ``geometry`` column of points, lines or polygons."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roadplume.functions import datums, geometry
from roadplume.functions.formulas import with_column_evaluated_once
from roadplume.functions.geometry import VertexFormula
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection

WGS84, GCJ02, BD09 = "WGS-84", "GCJ-02", "BD-09"


def get_nesting_depth(layer: DataFrame) -> int:
    """How many arrays surround a vertex: 0 for points, 2 for lines and 3 for polygons."""
    depth, kind = 0, layer.schema["geometry"].dataType
    while isinstance(kind, ArrayType):
        depth, kind = depth + 1, kind.elementType
    return depth


def to_metres(layer: DataFrame, projection: Projection = GAUSS_KRUGER_20) -> DataFrame:
    """Project a layer from degrees to metres."""
    return _map_vertices(layer, projection.forward())


def to_degrees(layer: DataFrame, projection: Projection = GAUSS_KRUGER_20) -> DataFrame:
    """Project a layer from metres back to degrees."""
    return _map_vertices(layer, projection.inverse())


def convert_datum(
    layer: DataFrame,
    source: str,
    target: str,
    *,
    exact: bool = False,
    bd_frequency: float = datums.BD_FREQUENCY,
) -> DataFrame:
    """Move a layer between WGS-84, GCJ-02 and BD-09, always by way of GCJ-02.

    ``exact`` finds WGS-84 by bisection, to a decimetre, instead of in one step.
    """

    def by_bisection(vertex: str) -> str:
        return f"{datums.gcj_to_wgs_bisection(vertex)}.found"

    to_gcj = {
        WGS84: [datums.wgs_to_gcj],
        GCJ02: [],
        BD09: [partial(datums.bd_to_gcj, frequency=bd_frequency)],
    }
    from_gcj = {
        WGS84: [by_bisection if exact else datums.gcj_to_wgs],
        GCJ02: [],
        BD09: [partial(datums.gcj_to_bd, frequency=bd_frequency)],
    }
    if source not in to_gcj or target not in from_gcj:
        raise ValueError(
            f"Cannot convert {source} to {target}; known: {', '.join(to_gcj)}."
        )
    return (
        layer
        if source == target
        else _map_vertices(layer, to_gcj[source] + from_gcj[target])
    )


def explode_line_vertices(lines: DataFrame, *keep: str) -> DataFrame:
    """A line layer as a point layer, with ``line_no`` and ``vertex_no`` counted from 1."""
    return (
        lines.selectExpr(*keep, "posexplode_outer(geometry) AS (line_index, line)")
        .selectExpr(*keep, "line_index", "posexplode(line) AS (vertex_index, geometry)")
        .selectExpr(
            *keep,
            "line_index + 1 AS line_no",
            "vertex_index + 1 AS vertex_no",
            "geometry",
        )
    )


def explode_feature_vertices(features: DataFrame, *keep: str) -> DataFrame:
    """One row per vertex of triply nested geometry, numbered from 1 at each level.

    A feature without geometry keeps one row, numbered 0, with null ``x`` and ``y``.
    """
    numbered = """flatten(flatten(
        transform(geometry, (part, p) -> transform(part, (line, l) -> transform(line, (at, v) ->
            struct(p + 1 AS polygon_no, l + 1 AS line_no, v + 1 AS vertex_no, at.x, at.y))))))"""
    rows = features.selectExpr(*keep, f"inline_outer({numbered})")
    return rows.fillna(0, ["polygon_no", "line_no", "vertex_no"])


def compute_extent(
    layer: DataFrame, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """One row: the layer's numbers of features and vertices and its bounds in metres, if any."""
    points = "IF(geometry IS NULL, NULL, array(geometry))"
    for _ in range(get_nesting_depth(layer)):
        points = f"flatten({points})"
    each = layer.selectExpr(f"posexplode_outer({points}) AS (position, geometry)")
    return to_metres(each, projection).selectExpr(
        "count_if(nvl(position, 0) = 0) AS n_features",
        "count(position) AS n_vertices",
        "min(geometry.x) AS xmin",
        "min(geometry.y) AS ymin",
        "max(geometry.x) AS xmax",
        "max(geometry.y) AS ymax",
    )


def measure_lines(
    lines: DataFrame, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Add ``n_lines``, ``n_vertices`` and ``length_m`` to a line layer in degrees."""
    metric = geometry.map_vertices("geometry", 2, *projection.forward())
    return lines.selectExpr(
        "*",
        f"{geometry.size_or_zero('geometry')} AS n_lines",
        f"{geometry.size_or_zero('flatten(geometry)')} AS n_vertices",
        f"{geometry.length(metric)} AS length_m",
    )


def measure_polygons(
    polygons: DataFrame, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Add ``n_polygons``, ``n_holes`` and ``area_km2`` to a polygon layer in degrees."""
    metric = geometry.map_vertices("geometry", 3, *projection.forward())
    n_polygons = geometry.size_or_zero("geometry")
    return polygons.selectExpr(
        "*",
        f"{n_polygons} AS n_polygons",
        f"{geometry.size_or_zero('flatten(geometry)')} - {n_polygons} AS n_holes",
        f"{geometry.area(metric)} / 1e6 AS area_km2",
    )


def transform_points(
    rows: DataFrame, steps: Sequence[VertexFormula], *columns: str
) -> DataFrame:
    """Put point columns through ``steps``.

    With a projection for each step this compiles, and is several times faster than the lambdas
    that nested geometry needs.
    """

    def moved(step: VertexFormula, name: str) -> Column:
        return F.expr(f"IF({name} IS NULL, NULL, {step(name)})")

    if not steps:
        return rows
    for step in steps[:-1]:
        rows = rows.withColumns({name: moved(step, name) for name in columns})
    for name in columns:
        rows = with_column_evaluated_once(rows, name, moved(steps[-1], name))
    return rows


def _map_vertices(layer: DataFrame, steps: Sequence[VertexFormula]) -> DataFrame:
    depth = get_nesting_depth(layer)
    if depth == 0:
        return transform_points(layer, steps, "geometry")
    return layer.withColumn(
        "geometry", F.expr(geometry.map_vertices("geometry", depth, *steps))
    )
