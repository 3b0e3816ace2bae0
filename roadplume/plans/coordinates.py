"""Jobs that convert entire layers between coordinate systems."""

from pyspark.sql import DataFrame, SparkSession

from roadplume.functions import datums
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import geocoding, layers
from roadplume.operators.layers import BD09, GCJ02, WGS84
from roadplume.parallel import repartition_if_small
from roadplume.sources.tables import read_table

_VERTEX_KEY = ("road_id", "line_no", "vertex_no")


def wgs_to_gcj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert camera positions to GCJ-02; points outside China are flagged and left unchanged."""
    cameras = read_table(spark, data_dir, "cameras")
    flagged = cameras.selectExpr(
        "*", f"{datums.outside_china('geometry')} AS outside_china"
    )
    return _select_lng_lat(
        layers.convert_datum(flagged, WGS84, GCJ02), "gcj", "point_id", "outside_china"
    )


def gcj_to_wgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a camera layer from GCJ-02 to WGS-84 using a single-step approximation."""
    cameras = read_table(spark, data_dir, "cameras")
    return _select_lng_lat(
        layers.convert_datum(cameras, GCJ02, WGS84), "wgs", "point_id"
    )


def gcj_to_bd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a camera layer from GCJ-02 to BD-09."""
    cameras = read_table(spark, data_dir, "cameras")
    return _select_lng_lat(layers.convert_datum(cameras, GCJ02, BD09), "bd", "point_id")


def gcj_to_wgs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert GCJ-02 road vertices to WGS-84 by bisection, reporting iterations and convergence."""
    vertices = layers.explode_line_vertices(
        repartition_if_small(read_table(spark, data_dir, "roads"), "road_id"), "road_id"
    )
    bisection_results = vertices.selectExpr(
        "*", f"{datums.gcj_to_wgs_bisection('geometry')} AS search"
    )
    return bisection_results.selectExpr(
        *_VERTEX_KEY,
        "search.found.x AS lng_wgs",
        "search.found.y AS lat_wgs",
        "search.steps AS rounds",
        "search.converged",
    )


def wgs_to_bd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert road vertices to BD-09 for display on maps that use that datum."""
    vertices = layers.explode_line_vertices(
        read_table(spark, data_dir, "roads"), "road_id"
    )
    return _select_lng_lat(
        layers.convert_datum(vertices, WGS84, BD09), "bd", *_VERTEX_KEY
    )


def bd_to_gcj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BD-09 and GCJ-02 coordinates of each successful geocoder response."""
    geocoded = geocoding.parse_located_responses(
        read_table(spark, data_dir, "geocoder_responses")
    )
    return _select_lng_lat(
        layers.convert_datum(geocoded, BD09, GCJ02),
        "gcj",
        "response_id",
        "lng_bd",
        "lat_bd",
    )


def bd_to_wgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BD-09 and WGS-84 coordinates of each successful geocoder response."""
    geocoded = geocoding.parse_located_responses(
        read_table(spark, data_dir, "geocoder_responses")
    )
    return _select_lng_lat(
        layers.convert_datum(geocoded, BD09, WGS84),
        "wgs",
        "response_id",
        "lng_bd",
        "lat_bd",
    )


def great_circle_distance(
    spark: SparkSession,
    data_dir: str,
    *,
    province: str | None = geocoding.PROVINCE,
    city: str | None = geocoding.CITY,
) -> DataFrame:
    """Compute distances in metres from each geocoded point to its site's hand-placed cameras."""
    geocoded = geocoding.parse_located_responses(
        read_table(spark, data_dir, "geocoder_responses")
    )
    geocoded_wgs = layers.convert_datum(geocoded, BD09, WGS84).withColumnRenamed(
        "geometry", "answer"
    )
    cameras = read_table(spark, data_dir, "cameras")
    distance_sql = datums.great_circle_distance("geometry", "answer")
    return (
        cameras.withColumn("full_address", geocoding.full_address(province, city))
        .join(geocoded_wgs, "full_address")
        .selectExpr("point_id", "response_id", f"{distance_sql} AS distance_m")
    )


def reproject_roads(
    spark: SparkSession, data_dir: str, *, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Project road vertices to metres and back to degrees, returning both coordinate pairs."""
    vertices = layers.explode_line_vertices(
        read_table(spark, data_dir, "roads"), "road_id"
    )
    projected = layers.to_metres(vertices, projection)
    projected_with_xy = projected.selectExpr(
        "*", "geometry.x AS x_m", "geometry.y AS y_m"
    )
    return layers.to_degrees(projected_with_xy, projection).selectExpr(
        *_VERTEX_KEY, "x_m", "y_m", "geometry.x AS lng", "geometry.y AS lat"
    )


def _select_lng_lat(points: DataFrame, suffix: str, *keep_cols: str) -> DataFrame:
    return points.selectExpr(
        *keep_cols, f"geometry.x AS lng_{suffix}", f"geometry.y AS lat_{suffix}"
    )
