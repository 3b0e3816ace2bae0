"""Jobs that upsert incoming records into the existing tables.

The jobs are idempotent: they never modify their inputs, and their output depends only on those
inputs. An interrupted merge can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession

from roadplume import storage
from roadplume.functions.calendar import MONTH_COLS, ROAD_HOUR_COLS
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.functions.values import nan_to_null
from roadplume.operators import layers, matching, merging, periods
from roadplume.plans.ingest import load, load_shapes
from roadplume.sources import delimited, geojson, shapefiles
from roadplume.sources.deliveries import (
    FILE_RECENCY_COLUMNS,
    read_raw_csv_files,
    read_raw_files,
    flag_rejects,
)
from roadplume.sources.headings import SourceColumnMapping
from roadplume.sources.partitioned import PartitionedTable
from roadplume.sources.tables import read_table, read_with_attributes


def upsert_congestion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    headings: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Upsert the raw files under ``congestion`` into the congestion table.

    The latest record for a road-hour replaces all its existing rows. The result is partitioned by
    month in ``merged_congestion``; a rerun rewrites only partitions whose rows or updates changed.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    raw_files = read_raw_csv_files(spark, data_dir, "congestion")
    records_df = delimited.reject_incomplete_keys(
        delimited.read_congestion(raw_files, headings=headings)
    )
    valid_df = load(records_df, output_root, "congestion_updates")
    updates_df = merging.get_latest_per_key(
        valid_df, ROAD_HOUR_COLS, [*FILE_RECENCY_COLUMNS, "cong"], ["cong"]
    )
    updates_df = storage.materialize(updates_df, "changes")

    existing_df = read_table(spark, data_dir, "congestion").withColumn(
        "cong", nan_to_null("cong")
    )
    merged_df = merging.replace_rows(existing_df, updates_df, ROAD_HOUR_COLS)
    table = PartitionedTable(
        spark, f"{output_root}/merged_congestion", merged_df.schema, MONTH_COLS
    )
    table.refresh(
        merged_df, periods.compute_month_fingerprints(existing_df, updates_df)
    )
    return table.read()


def upsert_road_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    projection: Projection = GAUSS_KRUGER_20,
    headings: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Upsert the raw shapefiles under ``roads`` into the road layer.

    The latest record for a road replaces its name, class and geometry; its other attributes are
    preserved. The full layer is written to ``merged_roads``.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    records_df = shapefiles.read_roads(
        read_raw_files(spark, data_dir, "roads"), headings
    )
    records_df = flag_rejects(records_df, "road_id IS NULL", "no_road_id")
    valid_df = load_shapes(records_df, output_root, "road_updates", projection)
    updates_df = merging.get_latest_per_key(
        valid_df,
        ["road_id"],
        [*FILE_RECENCY_COLUMNS, "record_no"],
        ["road_name", "road_class", "geometry"],
    )
    existing_df = read_with_attributes(spark, data_dir, "roads")
    merged_df = merging.upsert_columns(existing_df, updates_df, "road_id")
    return (
        layers.measure_lines(
            storage.write_table(merged_df, f"{output_root}/merged_roads"), projection
        )
        .withColumn("width_m", nan_to_null("width_m"))
        .select(
            "road_id",
            "road_name",
            "road_class",
            "width_m",
            "n_vertices",
            "length_m",
            "origin",
        )
    )


def apply_camera_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Upsert the manual corrections under ``points`` into the cameras and rematch them to roads.

    A correction always overwrites the position, but the site and direction only when non-null. The
    layer is written to ``merged_cameras``.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    features_df = geojson.read_cameras(read_raw_files(spark, data_dir, "points"))
    updates_df = merging.get_latest_per_key(
        load(features_df, output_root, "camera_corrections"),
        ["point_id"],
        [*FILE_RECENCY_COLUMNS, "feature_no"],
        ["site", "direction", "geometry"],
    )
    existing_df = read_table(spark, data_dir, "cameras")
    merged_df = merging.upsert_columns(
        existing_df, updates_df, "point_id", keep_if_null={"site", "direction"}
    )
    cameras_df = storage.write_table(merged_df, f"{output_root}/merged_cameras")

    roads_df = read_table(spark, data_dir, "roads")
    matches_df = matching.camera_roads(cameras_df, roads_df, projection=projection)
    position_exprs = ["geometry.x AS lng", "geometry.y AS lat"]
    return cameras_df.join(matches_df, "point_id", "left").selectExpr(
        "point_id", "site", "direction", *position_exprs, "road_id", "origin"
    )
