"""Jobs that measure, overlay and dissolve the road and district layers."""

from pyspark.sql import DataFrame, SparkSession

from roadplume import storage
from roadplume.functions import geometry
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import dissolve, layers, line_union, overlay
from roadplume.operators.grid import CELL_SIZE_M, Grid
from roadplume.sources import geojson
from roadplume.sources.tables import read_table


def layer_bounds(
    spark: SparkSession, data_dir: str, *, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Return feature and vertex counts and the extent in metres of the road and district layers."""

    def compute_bounds(layer_name: str) -> DataFrame:
        extent_df = layers.compute_extent(
            read_table(spark, data_dir, layer_name), projection
        )
        return extent_df.selectExpr(f"'{layer_name}' AS layer", "*")

    return compute_bounds("roads").union(compute_bounds("districts"))


def make_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    width: float = CELL_SIZE_M,
    height: float = CELL_SIZE_M,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Build a grid over the roads, with cell bounds in metres and south-west corners in degrees."""
    grid = Grid.covering(
        read_table(spark, data_dir, "roads"), width, height, projection
    )
    corners_df = grid.cells(spark).selectExpr(
        "* EXCEPT (geometry)", f"{geometry.point('xmin', 'ymin')} AS geometry"
    )
    return layers.to_degrees(corners_df, projection).selectExpr(
        "* EXCEPT (geometry)", "geometry.x AS lng", "geometry.y AS lat"
    )


def line_length(
    spark: SparkSession, data_dir: str, *, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Return each road's line count, vertex count and length in metres."""
    measured_df = layers.measure_lines(read_table(spark, data_dir, "roads"), projection)
    return measured_df.select("road_id", "n_lines", "n_vertices", "length_m")


def polygon_area(
    spark: SparkSession, data_dir: str, *, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Return each district's polygon count, hole count and area in square kilometres."""
    measured_df = layers.measure_polygons(
        read_table(spark, data_dir, "districts"), projection
    )
    return measured_df.select("region_id", "n_polygons", "n_holes", "area_km2")


def overlay_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    width: float = CELL_SIZE_M,
    height: float = CELL_SIZE_M,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Compute each road's length per grid cell and its share of the road's total length."""
    roads_df = read_table(spark, data_dir, "roads")
    return overlay.overlay_grid(
        roads_df, Grid.covering(roads_df, width, height, projection)
    )


def overlay_regions(
    spark: SparkSession, data_dir: str, *, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Compute each road's length per district and its share of the road's total length."""
    roads_df = read_table(spark, data_dir, "roads")
    districts_df = read_table(spark, data_dir, "districts")
    return overlay.overlay_regions(roads_df, districts_df, projection=projection)


def dissolve_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Dissolve road sections into one feature per name and return each feature's size metrics.

    Writes the layer as GeoJSON to ``named_roads``.
    """
    roads_df = read_table(spark, data_dir, "roads")
    output_root = storage.resolve_output_dir(spark, output_dir)
    dissolved_df = dissolve.dissolve(roads_df, line=geojson.LINE_JSON_EXPR)
    geojson.write_layer(dissolved_df, f"{output_root}/named_roads", mode="overwrite")
    return dissolve.summarise_by_name(roads_df, projection)


def union_roads_by_name(
    spark: SparkSession, data_dir: str, *, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Union the lines of each road name, deduplicating overlaps and splitting at intersections.

    Returns one row per line, with its length and its WGS-84 geometry as GeoJSON. Summed per name,
    the lengths give a street's true length without double-counting overlapping sections.
    """
    union_df = line_union.union_by_name(read_table(spark, data_dir, "roads"))
    return geojson.encode_geometry(layers.measure_lines(union_df, projection)).select(
        "road_name",
        "road_id",
        "line_no",
        "piece_no",
        "n_vertices",
        "length_m",
        "geometry",
    )
