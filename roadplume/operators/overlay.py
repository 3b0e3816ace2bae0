"""Spatial overlays that compute the length of each road per grid cell or district.

Both overlays return ``road_id``, the zone key, ``length_m`` and ``ratio``, the fraction of the
road's total length. To avoid double counting, a segment on a boundary is assigned to the zone to
its east, or to its north if the boundary runs east-west.
"""

from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.functions import geometry
from roadplume.functions.formulas import array_sum, double, with_column_evaluated_once
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import joins, segments
from roadplume.operators.grid import Grid
from roadplume.parallel import repartition_if_small

# Each polygon is indexed at the largest square block size that does not exceed its extent. This
# keeps both blocks per polygon and polygons per block low, even when polygon sizes vary widely.
_BLOCK_SIZES_M = "array(512, 4096, 32768, 262144, 2097152)"
# Upper bound on the average number of rows per edge after exploding by band.
_BANDS_PER_EDGE = 3


def overlay_grid(roads: DataFrame, grid: Grid) -> DataFrame:
    """Intersect roads in degrees with ``grid``, computing cells arithmetically without a join."""
    road_segments = segments.build_road_segments(roads, grid.projection)
    pieces = segments.split_by_cells(
        road_segments, grid.width, grid.height, (grid.xmin, grid.ymin)
    )
    cell_pieces = pieces.selectExpr(
        "*",
        f"{grid.cell_id('ix', 'iy')} AS grid_id",
        "greatest(t1 - t0, 0D) AS fraction",
    )
    road_m = F.sum("length_m").over(Window.partitionBy("road_id"))
    return _compute_length_ratios(
        _lengths(cell_pieces, "grid_id").withColumn("road_m", road_m), "grid_id"
    )


def overlay_regions(
    roads: DataFrame,
    regions: DataFrame,
    key: str = "region_id",
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Intersect roads with polygons, both in degrees, excluding length outside all regions.

    Uses the winding number: a ray cast east from an interior point exits the polygon once more
    than it enters, while for an exterior point the crossings cancel. A segment's interior length
    is therefore the signed sum of its length west of each edge that overlaps its y range. This
    takes one join and one aggregation, with no sorting of crossings and no special cases for
    holes or touching vertices.
    """
    polygons = _prepare_polygons(
        repartition_if_small(regions.select(key, "geometry"), key), key, projection
    )
    polygons = storage.materialize(polygons, "polygons")
    road_segments = segments.build_road_segments(roads, projection)

    def join_segments_to_edges(strategy: str, block_sizes: list[int]) -> DataFrame:
        subset_df = polygons.filter(F.col("block_m").isin(block_sizes))
        pieces = _find_candidate_segments(
            road_segments,
            _explode_polygon_blocks(subset_df).hint(strategy),
            block_sizes,
        )
        return pieces.join(
            _explode_edges_by_band(subset_df, key).hint(strategy),
            [key, "polygon_no", "band"],
        )

    pairs = reduce(
        DataFrame.union,
        starmap(
            join_segments_to_edges,
            _group_block_sizes_by_join_strategy(polygons).items(),
        ),
    )
    unique_pairs = pairs.filter("band = greatest(first_piece_band, first_edge_band)")
    clipped_lengths = _lengths(_add_signed_fraction_west_of_edge(unique_pairs), key)
    total_lengths = road_segments.groupBy("road_id").agg(
        F.expr(f"sum({segments.SEGMENT_LENGTH_EXPR}) AS road_m")
    )
    return _compute_length_ratios(clipped_lengths.join(total_lengths, "road_id"), key)


def _group_block_sizes_by_join_strategy(polygons: DataFrame) -> dict[str, list[int]]:
    """Group the block sizes in use by join strategy: broadcast or sort-merge.

    The largest sizes get broadcast priority: they have few polygons, and a shuffle would be
    skewed because an entire city can fall under one join key.
    """
    n_blocks = "((xmax - xmin) / block_m + 2) * ((ymax - ymin) / block_m + 2)"
    row_estimate = F.expr(
        f"sum(nvl({n_blocks}, 0) + {_BANDS_PER_EDGE} * size(flatten(geometry)))"
    )
    strategies = {}
    row_budget = joins.MAX_BROADCAST_ROWS
    for size, n_rows in sorted(
        polygons.groupBy("block_m").agg(row_estimate).collect(), reverse=True
    ):
        can_broadcast = n_rows <= row_budget
        strategies.setdefault("broadcast" if can_broadcast else "merge", []).append(
            size
        )
        row_budget -= n_rows if can_broadcast else 0
    return strategies or {"broadcast": []}


def _lengths(pieces: DataFrame, key: str) -> DataFrame:
    length = F.expr(f"sum(fraction * {segments.SEGMENT_LENGTH_EXPR}) AS length_m")
    return pieces.groupBy("road_id", key).agg(length)


def _compute_length_ratios(lengths: DataFrame, key: str) -> DataFrame:
    without_slivers = lengths.filter(f"length_m >= {double(geometry.TOLERANCE_M)}")
    return without_slivers.selectExpr(
        "road_id", key, "length_m", "length_m / road_m AS ratio"
    )


def _prepare_polygons(
    regions: DataFrame, key: str, projection: Projection
) -> DataFrame:
    """Return one row per polygon with its rings in metres, bounds, band height and block size.

    The band height is twice the polygon's mean edge height, which keeps both edges per band and
    bands per edge low.
    """
    polygons = regions.selectExpr(key, "posexplode(geometry) AS (polygon_no, geometry)")
    projected = F.expr(geometry.map_vertices("geometry", 2, *projection.forward()))
    ring_dy = geometry.sum_over_edges("ring", lambda a, b: f"abs({b}.y - {a}.y)")
    total_dy = array_sum(f"transform(geometry, ring -> {ring_dy})")
    with_bounds = with_column_evaluated_once(
        polygons, "geometry", projected
    ).selectExpr(
        "*",
        "array_min(geometry[0].x) AS xmin",
        "array_min(geometry[0].y) AS ymin",
        "array_max(geometry[0].x) AS xmax",
        "array_max(geometry[0].y) AS ymax",
        f"greatest(2 * {total_dy} / size(flatten(geometry)), 0.001D) AS band_m",
    )
    extent = "greatest(xmax - xmin, ymax - ymin)"
    candidate_sizes = f"filter({_BLOCK_SIZES_M}, (m, i) -> i = 0 OR m <= {extent})"
    return with_bounds.selectExpr("*", f"array_max({candidate_sizes}) AS block_m")


def _explode_polygon_blocks(polygons: DataFrame) -> DataFrame:
    """Explode each polygon's bounding box into one row per overlapping block of its block size."""
    return (
        polygons.drop("geometry")
        .selectExpr(
            "*", "explode(sequence(floor(xmin / block_m), floor(xmax / block_m))) AS ix"
        )
        .selectExpr(
            "*", "explode(sequence(floor(ymin / block_m), floor(ymax / block_m))) AS iy"
        )
    )


def _find_candidate_segments(
    road_segments: DataFrame, blocks: DataFrame, block_sizes: list[int]
) -> DataFrame:
    """Match road pieces to polygons by bounding box, returning one row per overlapping band."""
    sizes = F.lit(block_sizes).cast("array<int>")
    replicated_df = road_segments.withColumn("block_m", F.explode(sizes))
    pieces = segments.split_by_cells(replicated_df, "block_m", "block_m")
    endpoint_ys = f"{segments.position('y', 't0')}, {segments.position('y', 't1')}"
    eps = double(geometry.TOLERANCE_M)
    return (
        pieces.join(blocks, ["block_m", "ix", "iy"])
        .filter("""greatest(x0, x1) >= xmin AND least(x0, x1) <= xmax
               AND greatest(y0, y1) >= ymin AND least(y0, y1) <= ymax""")
        .selectExpr(
            "*",
            f"floor(greatest(least({endpoint_ys}) - {eps}, ymin) / band_m) AS first_piece_band",
            f"floor(least(greatest({endpoint_ys}) + {eps}, ymax) / band_m) AS last_piece_band",
        )
        .filter("first_piece_band <= last_piece_band")
        .selectExpr("*", "explode(sequence(first_piece_band, last_piece_band)) AS band")
    )


def _explode_edges_by_band(polygons: DataFrame, key: str) -> DataFrame:
    """Return one row per edge and band, oriented northwards from ``(ax, ay)`` to ``(bx, by)``.

    ``leads_out`` is 1 if the polygon's interior is west of the edge and -1 if it is east.
    """
    rings = segments.split_lines(
        polygons.select(key, "polygon_no", "band_m", "geometry")
    )
    winding = f"signum({geometry.signed_area('line')}) * IF(line_no = 1, 1, -1)"
    return (
        segments.split_segments(rings.selectExpr("*", f"{winding} AS winding"))
        .filter("y0 != y1")
        .selectExpr(
            key,
            "polygon_no",
            "winding * signum(y1 - y0) AS leads_out",
            "IF(y0 < y1, x0, x1) AS ax",
            "least(y0, y1) AS ay",
            "IF(y0 < y1, x1, x0) AS bx",
            "greatest(y0, y1) AS by",
            "floor(least(y0, y1) / band_m) AS first_edge_band",
            "floor(greatest(y0, y1) / band_m) AS last_edge_band",
        )
        .selectExpr("*", "explode(sequence(first_edge_band, last_edge_band)) AS band")
    )


def _add_signed_fraction_west_of_edge(pairs: DataFrame) -> DataFrame:
    """Add the signed ``fraction`` of the segment that is west of the edge and within its y range.

    A segment on the edge does not count as west of it, and the y range excludes its upper bound.
    This assigns boundary segments to the zone to their east or north.
    """
    t_bounds = "try_divide(ay - y0, y1 - y0), try_divide(by - y0, y1 - y0)"
    t_crossing = "west0 / (west0 - west1)"
    t_start = f"greatest(t0, least({t_bounds}), IF(west0 > 0, NULL, {t_crossing}))"
    t_end = f"least(t1, greatest({t_bounds}), IF(west1 > 0, NULL, {t_crossing}))"
    return (
        pairs.selectExpr(
            "*",
            "(bx - ax) * (y0 - ay) - (by - ay) * (x0 - ax) AS west0",
            "(bx - ax) * (y1 - ay) - (by - ay) * (x1 - ax) AS west1",
        )
        .filter("(west0 > 0 OR west1 > 0) AND (y0 != y1 OR (ay <= y0 AND y0 < by))")
        .selectExpr("*", f"leads_out * greatest({t_end} - {t_start}, 0D) AS fraction")
    )
