"""Initial load: build the input tables from raw workbooks, CSV, GeoJSON and shapefiles."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from roadplume import storage
from roadplume.functions.calendar import ROAD_HOUR_COLS
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import merging
from roadplume.parallel import run_concurrently
from roadplume.plans.ingest import load, load_latest_districts, load_shapes
from roadplume.sources import delimited, geojson, shapefiles, tables, workbooks
from roadplume.sources.deliveries import (
    FILE_RECENCY_COLUMNS,
    read_raw_csv_files,
    read_raw_files,
    flag_rejects,
)
from roadplume.sources.headings import SourceColumnMapping


def build_tables_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    headings: SourceColumnMapping = SourceColumnMapping(),
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Load raw files into the ``tables`` data directory and return each table's row count.

    Files are read from ``roads``, ``zones``, ``points``, ``workbooks``, ``volumes``,
    ``congestion`` and ``nox``. Roads, districts, cameras and congestion indices are deduplicated
    to the latest record per key, and numeric road attributes become features. Records with a
    missing key or an invalid date go to ``quarantine``. If there are no ``volumes`` files, that
    table is left for ``hourly_road_volume`` to write.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    loader = _RawTableLoader(spark, data_dir, output_root, headings, projection)
    table_names = [
        "roads",
        "districts",
        "cameras",
        "camera_counts",
        "congestion",
        "emissions",
    ]
    volumes_table_exists = storage.exists(
        spark, tables.table_path(f"{output_root}/tables", "road_volumes")
    )
    if volumes_table_exists or not loader.files("volumes").isEmpty():
        table_names.append("road_volumes")

    def build_table(name: str) -> DataFrame:
        df = getattr(loader, name)()
        table = storage.write_table(
            df, tables.table_path(f"{output_root}/tables", name)
        )
        return table.selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(build_table, name) for name in table_names]),
    )


@dataclass(frozen=True)
class _RawTableLoader:
    """Loader for the raw files in a data directory, with one method per output table."""

    spark: SparkSession
    data_dir: str
    folder: str
    headings: SourceColumnMapping
    projection: Projection

    def files(self, subdir: str) -> DataFrame:
        return read_raw_files(self.spark, self.data_dir, subdir)

    def roads(self) -> DataFrame:
        records = shapefiles.read_roads(self.files("roads"), self.headings)
        records = flag_rejects(records, "road_id IS NULL", "no_road_id")
        records = load_shapes(records, self.folder, "decoded_roads", self.projection)
        value_cols = ["road_name", "road_class", "geometry", "attributes"]
        latest = merging.get_latest_per_key(
            records, ["road_id"], [*FILE_RECENCY_COLUMNS, "record_no"], value_cols
        )
        features = shapefiles.extract_numeric_attributes(records, self.headings)
        return latest.withColumns(features).drop("attributes")

    def districts(self) -> DataFrame:
        files = self.files("zones")
        return load_latest_districts(files, self.folder, self.headings, self.projection)

    def cameras(self) -> DataFrame:
        records = load(
            geojson.read_cameras(self.files("points")), self.folder, "decoded_cameras"
        )
        value_cols = ["site", "direction", "geometry"]
        return merging.get_latest_per_key(
            records, ["point_id"], [*FILE_RECENCY_COLUMNS, "feature_no"], value_cols
        )

    def camera_counts(self) -> DataFrame:
        records = workbooks.read_counts(self.files("workbooks"))
        counts = load(records, self.folder, "decoded_camera_counts")
        counts = counts.withColumnRenamed("modified_at", "loaded_at")
        return counts.select(*tables.column_names("camera_counts"))

    def road_volumes(self) -> DataFrame:
        records = delimited.read_volumes(self._csv_files("volumes"), self.headings)
        return self._hourly(records, "road_volumes").drop(*FILE_RECENCY_COLUMNS)

    def congestion(self) -> DataFrame:
        records = delimited.read_congestion(
            self._csv_files("congestion"), headings=self.headings
        )
        valid_records = self._hourly(records, "congestion")
        value_cols = ["cong", "norm_cong"]
        return merging.get_latest_per_key(
            valid_records,
            ROAD_HOUR_COLS,
            [*FILE_RECENCY_COLUMNS, *value_cols],
            value_cols,
        )

    def emissions(self) -> DataFrame:
        records = delimited.read_emissions(self._csv_files("nox"), self.headings)
        return self._hourly(records, "emissions").drop(*FILE_RECENCY_COLUMNS)

    def _csv_files(self, subdir: str) -> DataFrame:
        return read_raw_csv_files(self.spark, self.data_dir, subdir)

    def _hourly(self, records: DataFrame, table_name: str) -> DataFrame:
        is_invalid_date = "try_make_timestamp_ntz(year, month, day, 0, 0, 0) IS NULL"
        records = flag_rejects(
            delimited.reject_incomplete_keys(records),
            is_invalid_date,
            "impossible_date",
        )
        return load(records, self.folder, f"decoded_{table_name}")
