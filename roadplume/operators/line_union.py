"""Geometric union of lines by road name: dissolve overlaps and split at every junction.

1. Deduplicate segments within each road name, ignoring direction.
2. Compare segments that share a cell, and split each where another crosses it or ends on it.
   Dense cells are subdivided first to limit the number of pairwise comparisons.
3. Deduplicate again, since splitting turns partial overlaps into identical segments.
4. Merge the segments between junctions along the first source line that contains them.

Segments are treated as straight in the layer's own coordinates, so input vertices never move.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.functions import geometry
from roadplume.functions.formulas import double
from roadplume.operators import segments
from roadplume.operators.joins import salted_inner_join

# Snap tolerance in degrees (about 0.1 mm): a vertex this close to a segment counts as on it.
SNAP_DEGREES = 1e-9
_INITIAL_CELL_DEGREES = 2.0**-10
_SUBDIVISION_FACTOR = 8
_MAX_SUBDIVISIONS = 4
_CELL_SPLIT_THRESHOLD = 64

_ENDPOINT_COLS = ["x0", "y0", "x1", "y1"]
_SEGMENT_COLS = ["road_name", "place", *_ENDPOINT_COLS]
_CELL_COLS = ["road_name", "depth", "ix", "iy"]


def union_by_name(roads: DataFrame, tolerance: float = SNAP_DEGREES) -> DataFrame:
    """Union a layer in degrees by road name, returning one row per resulting line.

    Each line is identified by the ``road_id`` and ``line_no`` of its first source line and its
    ``piece_no`` along that line. Unnamed roads and zero-length lines are dropped.
    """
    named_roads = roads.filter("road_name IS NOT NULL").select(
        "road_name", "road_id", "geometry"
    )
    segments_df = segments.split_segments(segments.split_lines(named_roads)).selectExpr(
        "road_name",
        "struct(road_id, line_no, segment_no, 0 AS cut_no) AS place",
        *_ENDPOINT_COLS,
    )
    deduped_df = storage.materialize(_deduplicate_segments(segments_df), "segments")
    split_points = _find_split_points(
        _build_spatial_index(deduped_df, tolerance), tolerance
    )
    pieces = storage.materialize(
        _deduplicate_segments(_split_segments(deduped_df, split_points)), "pieces"
    )
    return _merge_segments(pieces)


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Deduplicate segments by road name and unordered endpoints, keeping the lowest ``place``."""
    start = geometry.point("x0", "y0")
    end = geometry.point("x1", "y1")
    return (
        segments_df.filter("x0 != x1 OR y0 != y1")
        .groupBy(
            "road_name",
            F.expr(f"least({start}, {end})"),
            F.expr(f"greatest({start}, {end})"),
        )
        .agg(F.min(F.struct("place", *_ENDPOINT_COLS)).alias("first"))
        .select("road_name", "first.*")
    )


def _build_spatial_index(segments_df: DataFrame, tolerance: float) -> DataFrame:
    """Index segments by cell, subdividing dense cells and dropping cells with only one segment."""
    leaf_dfs, pending_df = [], segments_df
    for depth in range(_MAX_SUBDIVISIONS + 1):
        cell_size = _INITIAL_CELL_DEGREES / _SUBDIVISION_FACTOR**depth
        indexed_df = segments.split_by_cells(
            pending_df, cell_size, cell_size, margin=tolerance
        )
        if depth:
            indexed_df = indexed_df.filter(
                f"floor(ix / {_SUBDIVISION_FACTOR}) = outer_ix AND floor(iy / {_SUBDIVISION_FACTOR}) = outer_iy"
            )
        indexed_df = indexed_df.selectExpr(
            *_SEGMENT_COLS, "t0", "t1", f"{depth} AS depth", "ix", "iy"
        )
        shared_cells = indexed_df.groupBy(*_CELL_COLS).count().filter("count > 1")
        counted_df = storage.materialize(
            indexed_df.join(shared_cells, _CELL_COLS), "cells"
        )
        dense_df = counted_df.filter(f"count > {_CELL_SPLIT_THRESHOLD}")
        if depth == _MAX_SUBDIVISIONS or dense_df.isEmpty():
            leaf_dfs.append(counted_df)
            break
        leaf_dfs.append(counted_df.filter(f"count <= {_CELL_SPLIT_THRESHOLD}"))
        pending_df = dense_df.selectExpr(
            *_SEGMENT_COLS, "t0", "t1", "ix AS outer_ix", "iy AS outer_iy"
        )
    return reduce(DataFrame.unionByName, leaf_dfs).select(
        *_CELL_COLS, "count", "place", *_ENDPOINT_COLS
    )


def _find_split_points(indexed_df: DataFrame, tolerance: float) -> DataFrame:
    """Return each segment's ``cuts``: points where others cross or end on it, ordered along it."""
    other_df = indexed_df.selectExpr(
        *_CELL_COLS,
        "count",
        "place AS other_place",
        "x0 AS u0",
        "y0 AS v0",
        "x1 AS u1",
        "y1 AS v1",
    )
    eps = double(tolerance)

    def signed_distance(x: str, y: str) -> str:
        return f"((x1 - x0) * ({y} - y0) - (y1 - y0) * ({x} - x0)) / {segments.SEGMENT_LENGTH_EXPR}"

    def signed_distance_to_other(x: str, y: str) -> str:
        return f"((u1 - u0) * ({y} - v0) - (v1 - v0) * ({x} - u0)) / hypot(u1 - u0, v1 - v0)"

    def on_opposite_sides(a: str, b: str) -> str:
        return f"least({a}, {b}) < -{eps} AND greatest({a}, {b}) > {eps}"

    def point_if(condition: str, x: str, y: str, computed: bool) -> str:
        return f"IF({condition}, named_struct('computed', {computed}, 'x', {x}, 'y', {y}), NULL)"

    crosses = f"{on_opposite_sides('other0', 'other1')} AND {on_opposite_sides('own0', 'own1')}"
    crossing_xy = [
        _snap_to_grid(segments.position(axis, "own0 / (own0 - own1)"), tolerance)
        for axis in "xy"
    ]
    intersections_sql = f"""array(
        {point_if(f"abs(other0) <= {eps}", "u0", "v0", computed=False)},
        {point_if(f"abs(other1) <= {eps}", "u1", "v1", computed=False)},
        {point_if(crosses, *crossing_xy, computed=True)})"""
    distance_along = f"((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / {segments.SEGMENT_LENGTH_EXPR}"
    # A junction's cell stays dense even at the smallest size, so salt the join to handle the skew.
    interior_intersections = (
        salted_inner_join(
            indexed_df,
            other_df,
            _CELL_COLS,
            f"ceil(count / {_CELL_SPLIT_THRESHOLD})",
            spread_by="place",
        )
        .filter("place != other_place")
        .selectExpr(
            "*",
            f"{signed_distance('u0', 'v0')} AS other0",
            f"{signed_distance('u1', 'v1')} AS other1",
            f"{signed_distance_to_other('x0', 'y0')} AS own0",
            f"{signed_distance_to_other('x1', 'y1')} AS own1",
        )
        .selectExpr("place", *_ENDPOINT_COLS, f"inline({intersections_sql})")
        .selectExpr("*", f"{distance_along} AS along")
        .filter(f"along > {eps} AND along < {segments.SEGMENT_LENGTH_EXPR} - {eps}")
    )
    # Prefer an input vertex over a computed intersection when both snap to the same point.
    return (
        interior_intersections.groupBy(
            "place", *[F.expr(_snap_to_grid(axis, tolerance)) for axis in "xy"]
        )
        .agg(
            F.expr(
                "min_by(struct(along, struct(x, y) AS at), struct(computed, x, y)) AS cut"
            )
        )
        .groupBy("place")
        .agg(F.expr("sort_array(collect_list(cut)).at AS cuts"))
    )


def _snap_to_grid(coordinate: str, tolerance: float) -> str:
    """Return SQL that rounds to ``tolerance``, so all segments at a junction get the same point.

    The rounding threshold is 0.618 rather than 0.5, where round-number coordinates would often tie.
    """
    scale = double(round(1 / tolerance))
    return f"(floor({coordinate} * {scale} + 0.381966D) / {scale})"


def _split_segments(segments_df: DataFrame, split_points: DataFrame) -> DataFrame:
    start = geometry.point("x0", "y0")
    end = geometry.point("x1", "y1")
    vertices_sql = f"concat(array({start}), coalesce(cuts, array()), array({end}))"
    joined_df = segments_df.join(split_points, "place", "left")
    lines = joined_df.selectExpr("road_name", "place", f"{vertices_sql} AS line")
    pieces = segments.split_segments(lines)
    piece_key = F.col("place").withField("cut_no", F.col("segment_no"))
    return pieces.withColumn("place", piece_key).select(*_SEGMENT_COLS)


def _merge_segments(pieces: DataFrame) -> DataFrame:
    """Merge each line's consecutive pieces, breaking at gaps and junctions (node degree > 2)."""
    junctions = (
        pieces.selectExpr("road_name", "stack(2, x0, y0, x1, y1) AS (x0, y0)")
        .groupBy("road_name", "x0", "y0")
        .agg(F.count("*").alias("n_meeting"))
        .filter("n_meeting > 2")
    )
    line_key = ["road_name", "road_id", "line_no"]
    window = Window.partitionBy(*line_key).orderBy("place")
    is_contiguous = (F.lag("x1").over(window) == F.col("x0")) & (
        F.lag("y1").over(window) == F.col("y0")
    )
    start = geometry.point("x0", "y0")
    end = geometry.point("x1", "y1")
    piece_sql = f"struct(place, {start} AS head, {end} AS tail)"
    return (
        pieces.join(junctions, ["road_name", "x0", "y0"], "left")
        .selectExpr("*", "place.road_id", "place.line_no")
        .withColumn(
            "starts", F.when(is_contiguous & F.isnull("n_meeting"), 0).otherwise(1)
        )
        .withColumn("piece_no", F.sum("starts").over(window).cast("int"))
        .groupBy(*line_key, "piece_no")
        .agg(F.expr(f"sort_array(collect_list({piece_sql})) AS run"))
        .selectExpr(
            *line_key,
            "piece_no",
            "array(concat(array(run[0].head), run.tail)) AS geometry",
        )
    )
