"""Jobs that import raw supplier files with source-specific column names and coordinate systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.functions.calendar import DATE_COLS, ROAD_DAY_COLS
from roadplume.functions.values import sum_ignoring_missing
from roadplume.operators import emissions, layers
from roadplume.operators.emissions import MEASURES
from roadplume.plans.ingest import load, load_shapes
from roadplume.sources import delimited, geojson, shapefiles
from roadplume.sources.deliveries import read_raw_csv_files, read_raw_files
from roadplume.sources.headings import SourceColumnMapping
from roadplume.sources.tables import read_table


def import_road_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    column_mapping: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Merge the shapefiles under ``roads`` into one WGS-84 layer, written to ``imported_roads``."""
    return import_roads(
        read_raw_files(spark, data_dir, "roads"), output_dir, column_mapping
    )


def import_district_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    column_mapping: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Merge the shapefiles under ``zones`` into one WGS-84 layer and return each district's area.

    The layer is written to ``imported_districts``. Invalid shapefiles are listed in ``quarantine``.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    records = shapefiles.read_zones(
        read_raw_files(spark, data_dir, "zones"), column_mapping
    )
    districts = load_shapes(records, output_root, "district_files")
    districts = districts.select("path", "record_no", "region_id", "geometry")
    districts = storage.write_table(districts, f"{output_root}/imported_districts")
    return layers.measure_polygons(districts).drop("geometry")


def map_sections_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    column_mapping: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Compute annual NOx in tonnes per road section from the raw CSV files under ``nox``."""
    files = read_raw_csv_files(spark, data_dir, "nox")
    return map_sections(
        files, read_table(spark, data_dir, "roads"), output_dir, column_mapping
    )


def import_roads(
    files: DataFrame,
    output_dir: str | None = None,
    column_mapping: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Reproject the road shapefiles in ``files`` to WGS-84 and write them to ``imported_roads``.

    Returns each road's measurements and its first vertex before and after reprojection, to help
    detect an incorrect ``.prj``. Shapefiles that cannot be read or reprojected are listed in
    ``quarantine``.
    """
    output_root = storage.resolve_output_dir(files.sparkSession, output_dir)
    first_vertex = F.expr("get(flatten(geometry), 0)")
    records = shapefiles.read_roads(files, column_mapping).withColumn(
        "stored", first_vertex
    )
    roads = load_shapes(records, output_root, "road_files").selectExpr(
        "road_id",
        "road_name",
        "road_class",
        "stored.x AS file_x",
        "stored.y AS file_y",
        "geometry",
    )
    roads = storage.write_table(roads, f"{output_root}/imported_roads")
    roads_with_coords = roads.withColumns(
        {"lng": first_vertex["x"], "lat": first_vertex["y"]}
    )
    return layers.measure_lines(roads_with_coords).drop("geometry")


def map_sections(
    files: DataFrame,
    roads: DataFrame,
    output_dir: str | None = None,
    column_mapping: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Convert each known road's mean daily emissions in ``files`` to tonnes per year.

    Writes the totals and road geometry as GeoJSON to ``section_year_total``. Invalid records and
    files missing a required column are listed in ``quarantine``.
    """
    output_root = storage.resolve_output_dir(files.sparkSession, output_dir)
    records = delimited.read_emissions(files, column_mapping, require_headings=True)
    valid_records = load(records, output_root, "section_emissions").dropna(
        subset=DATE_COLS
    )
    sum_exprs = [sum_ignoring_missing(name).alias(name) for name in MEASURES]
    daily_totals = valid_records.groupBy(*ROAD_DAY_COLS).agg(*sum_exprs)
    road_totals = daily_totals.groupBy("road_id").agg(
        F.expr("int(count(*)) AS n_days"), *sum_exprs
    )
    annual_tonnes = emissions.convert_grams(
        emissions.mean_per_day(road_totals), "t", emissions.DAILY_GRAMS_TO_ANNUAL_TONNES
    )
    sections = roads.select("road_id", "road_name", "geometry").join(
        annual_tonnes, "road_id"
    )
    sections = storage.materialize(sections, "sections")
    geojson.write_layer(sections, f"{output_root}/section_year_total", mode="overwrite")
    return sections.drop("geometry")
