"""Jobs that ingest raw files into tables.

Each job writes all parsed records to the output directory. Valid rows have a null ``reason``.
Rejected rows are also written to ``quarantine``, with their source path and raw text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadplume import storage
from roadplume.functions.projection import GAUSS_KRUGER_20, AlreadyMetric, Projection
from roadplume.operators import merging
from roadplume.operators.layers import explode_feature_vertices
from roadplume.sources import delimited, geojson, shapefiles, workbooks
from roadplume.sources.deliveries import (
    FILE_RECENCY_COLUMNS,
    read_raw_csv_files,
    read_raw_files,
    flag_rejects,
    split_rejects,
)
from roadplume.sources.headings import SourceColumnMapping


def scan_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest vehicle counts from every sheet of every source workbook."""
    records = workbooks.read_counts(read_raw_files(spark, data_dir))
    return load(records, output_dir, "workbook_counts").drop("modified_at")


def scan_emission_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    column_mapping: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Ingest hourly emissions from the GB18030-encoded CSV files under ``nox``."""
    records = delimited.read_emissions(
        read_raw_csv_files(spark, data_dir, "nox"), column_mapping
    )
    return load(records, output_dir, "delivered_emissions").drop("modified_at")


def scan_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[str] | None = ("2020-09",),
    column_mapping: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Ingest the monthly files under ``congestion`` and union them by column name."""
    files = read_raw_csv_files(spark, data_dir, "congestion")
    records = delimited.read_congestion(files, months, column_mapping)
    return load(records, output_dir, "delivered_congestion").drop("modified_at")


def scan_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest GeoJSON files, storing one row per feature and returning one row per vertex."""
    records = geojson.read_collections(read_raw_files(spark, data_dir))
    features = load(
        records.withColumns(geojson.extract_camera_properties()), output_dir, "features"
    )
    attribute_cols = ["geometry_type", "point_id", "site", "direction"]
    return explode_feature_vertices(
        features, "path", "feature_no", *attribute_cols
    ).select(
        "path",
        "feature_no",
        "polygon_no",
        "line_no",
        "vertex_no",
        *attribute_cols,
        "x",
        "y",
    )


def scan_road_shapefiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    column_mapping: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Ingest the shapefiles under ``roads``, storing whole roads and returning their vertices."""
    records = shapefiles.read_roads(
        read_raw_files(spark, data_dir, "roads"), column_mapping
    )
    roads = load(records, output_dir, "delivered_roads")
    nested = roads.selectExpr("* EXCEPT (geometry)", "array(geometry) AS geometry")
    attribute_cols = ["road_id", "road_name", "road_class"]
    return explode_feature_vertices(
        nested, "path", "record_no", *attribute_cols
    ).select("path", "record_no", "line_no", "vertex_no", *attribute_cols, "x", "y")


def scan_zone_shapefiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    column_mapping: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Ingest the shapefiles under ``zones`` and return vertices indexed by polygon and ring."""
    records = shapefiles.read_zones(
        read_raw_files(spark, data_dir, "zones"), column_mapping
    )
    zones = load(records, output_dir, "delivered_zones")
    return explode_feature_vertices(zones, "path", "record_no", "region_id").selectExpr(
        "path",
        "record_no",
        "polygon_no",
        "line_no AS ring_no",
        "vertex_no",
        "region_id",
        "x",
        "y",
    )


def load(records: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``records``, quarantine rows with a rejection ``reason`` and return the valid rows.

    Writing before the split ensures that the source files are parsed only once.
    """
    output_root = storage.resolve_output_dir(records.sparkSession, output_dir)
    scan_result = split_rejects(storage.write_table(records, f"{output_root}/{name}"))
    storage.write_table(scan_result.rejects, f"{output_root}/quarantine/{name}")
    return scan_result.rows


def load_shapes(
    records: DataFrame,
    output_dir: str | None,
    name: str,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Load shapefile records, reprojecting to WGS-84 unless ``projection`` is ``AlreadyMetric``."""
    if isinstance(projection, AlreadyMetric):
        return load(records, output_dir, name)
    return shapefiles.to_wgs84(
        load(shapefiles.reject_unknown_crs(records), output_dir, name)
    )


def load_latest_districts(
    files: DataFrame,
    output_dir: str | None,
    column_mapping: SourceColumnMapping,
    projection: Projection,
) -> DataFrame:
    """Quarantine records with no name or geometry, then return each district's latest geometry."""
    is_incomplete = "region_id IS NULL OR geometry IS NULL"
    records = flag_rejects(
        shapefiles.read_zones(files, column_mapping), is_incomplete, "no_name_or_shape"
    )
    zones = load_shapes(records, output_dir, "decoded_districts", projection)
    return merging.get_latest_per_key(
        zones, ["region_id"], [*FILE_RECENCY_COLUMNS, "record_no"], ["geometry"]
    )
