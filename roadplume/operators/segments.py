"""Split lines into straight segments and assign them to the grid cells they intersect.

Keying segments by cell turns every spatial join into an equi-join. A segment runs from
``(x0, y0)`` to ``(x1, y1)``; ``t0`` and ``t1`` bound an interval on it as fractions of its length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume.functions.formulas import double
from roadplume.functions.geometry import VertexFormula
from roadplume.functions.projection import Projection
from roadplume.operators import layers

SEGMENT_LENGTH_EXPR = "hypot(x1 - x0, y1 - y0)"


def position(axis: str, fraction: str) -> str:
    """Return SQL to interpolate the ``x`` or ``y`` coordinate at ``fraction`` along the segment."""
    return f"({axis}0 + {fraction} * ({axis}1 - {axis}0))"


def build_road_segments(roads: DataFrame, projection: Projection) -> DataFrame:
    """Split roads into segments in metres, keyed by ``road_id``, ``line_no`` and ``segment_no``."""
    return split_segments(
        split_lines(roads.select("road_id", "geometry")), projection.forward()
    )


def split_lines(layer: DataFrame) -> DataFrame:
    """Explode ``geometry`` into one row per ``line``, with a 1-based ``line_no``.

    Null or empty geometry produces one row with a null ``line``.
    """
    lines = layer.selectExpr(
        "* EXCEPT (geometry)", "posexplode_outer(geometry) AS (index, line)"
    )
    return lines.selectExpr("* EXCEPT (index)", "nvl(index, 0) + 1 AS line_no")


def split_segments(lines: DataFrame, steps: Sequence[VertexFormula] = ()) -> DataFrame:
    """Explode ``line`` into segments numbered from 1, applying ``steps`` to their endpoints."""
    endpoints = "arrays_zip(slice(line, 1, greatest(size(line) - 1, 0)), slice(line, 2, size(line)))"
    pairs = lines.selectExpr(
        "* EXCEPT (line)", f"posexplode({endpoints}) AS (index, ends)"
    ).selectExpr(
        "* EXCEPT (index, ends)",
        "index + 1 AS segment_no",
        "ends.`0` AS head",
        "ends.`1` AS tail",
    )
    return layers.transform_points(pairs, steps, "head", "tail").selectExpr(
        "* EXCEPT (head, tail)",
        "head.x AS x0",
        "head.y AS y0",
        "tail.x AS x1",
        "tail.y AS y1",
    )


def split_by_cells(
    segments: DataFrame,
    width: float | str,
    height: float | str,
    origin: tuple[float, float] = (0.0, 0.0),
    margin: float = 0.0,
) -> DataFrame:
    """Return one row per segment and intersected cell ``(ix, iy)``, clipped to ``[t0, t1]``.

    The cell size is a number or a column name. Cells include their west and south edges, and
    ``margin`` buffers them on all sides. An existing ``[t0, t1]`` interval is clipped further.
    The row count scales with a segment's length, not with the area of its bounding box.
    """
    if "t0" not in segments.columns:
        segments = segments.selectExpr("*", "0D AS t0", "1D AS t1")
    x_strips = _split_along_axis(segments, "x", width, origin[0], margin)
    return _split_along_axis(x_strips, "y", height, origin[1], margin)


def _split_along_axis(
    segments: DataFrame, axis: str, cell_size: float | str, origin: float, margin: float
) -> DataFrame:
    step = cell_size if isinstance(cell_size, str) else double(cell_size)
    pad = double(margin)
    start = f"({axis}0 - {double(origin)})"
    delta = f"({axis}1 - {axis}0)"
    endpoints = f"{start} + t0 * {delta}, {start} + t1 * {delta}"
    first_index = f"floor((least({endpoints}) - {pad}) / {step})"
    last_index = f"floor((greatest({endpoints}) + {pad}) / {step})"
    strips = segments.selectExpr(
        "*", f"explode(sequence({first_index}, {last_index})) AS i{axis}"
    )

    # Both bounds are null for a segment parallel to the strip, so least and greatest ignore them.
    t_bounds = f"""try_divide(i{axis} * {step} - {pad} - {start}, {delta}),
                try_divide((i{axis} + 1) * {step} + {pad} - {start}, {delta})"""
    return strips.withColumns(
        {
            "t0": F.expr(f"greatest(t0, least({t_bounds}))"),
            "t1": F.expr(f"least(t1, greatest({t_bounds}))"),
        }
    )
