"""Input tables, each stored as a Parquet file or directory ``<name>.parquet`` in a data directory.

An hourly table may instead be a monthly CSV directory ``<name>`` written by another job, so jobs
can be chained by using the data directory as their output directory.
"""

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructField, StructType

from roadplume import storage
from roadplume.functions import calendar
from roadplume.functions.formulas import quoted
from roadplume.functions.geometry import LINES_TYPE, POINT_TYPE, POLYGONS_TYPE
from roadplume.sources import monthly_csv

ROAD_HOUR_SCHEMA = "road_id bigint, year int, month int, day int, weekday int, hour int"

SCHEMAS = {
    "roads": f"road_id bigint, road_name string, road_class string, geometry {LINES_TYPE}",
    "districts": f"region_id string, geometry {POLYGONS_TYPE}",
    "cameras": f"point_id bigint, site string, direction string, geometry {POINT_TYPE}",
    "geocoder_responses": (
        "response_id bigint, full_address string, fetched_at timestamp_ntz, http_status int,"
        " body string"
    ),
    "camera_counts": (
        "site string, site_direction string, ts timestamp_ntz, total bigint, small bigint,"
        " large bigint, other bigint, loaded_at timestamp_ntz"
    ),
    "road_volumes": f"{ROAD_HOUR_SCHEMA}, small bigint, large bigint",
    "congestion": f"{ROAD_HOUR_SCHEMA}, cong double",
    "congestion_backfill": f"{ROAD_HOUR_SCHEMA}, cong double",
    "emission_factors": (
        "factor_id bigint, vehicle_size string, road_class_code int, cong_from double,"
        " g_per_km double"
    ),
    "emissions": (
        f"{ROAD_HOUR_SCHEMA}, road_name string, small_g double, large_g double, total_g double"
    ),
    "volume_predictions": f"{ROAD_HOUR_SCHEMA}, road_class_code int, pred_pcu double",
    "share_predictions": f"{ROAD_HOUR_SCHEMA}, road_class_code int, pred_share double",
    "raw_files": "path string, modified_at timestamp_ntz, content binary",
}

FLOW_SCHEMA = (
    f"{ROAD_HOUR_SCHEMA}, road_class_label string, road_name string, pcu double,"
    " small_share double, large_share double, small_flow double, large_flow double"
)

HOURLY_MEASURES = {
    "road_volumes": ["small", "large"],
    "congestion": ["cong"],
    "emissions": ["small_g", "large_g", "total_g"],
    "volume_predictions": ["pred_pcu"],
    "share_predictions": ["pred_share"],
}

# SQL expression for a hash that identifies a row's source file and the version of that file.
FILE_FINGERPRINT = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    months: Sequence[str] | None = None,
    *,
    extra_numbers: bool = False,
) -> DataFrame:
    """Read a table's declared columns, optionally filtered to the given ``YYYY-MM`` months.

    ``extra_numbers`` includes undeclared numeric columns. A missing column raises ``SchemaError``.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    if _is_monthly_csv(spark, data_dir, name):
        return monthly_csv.read_months(spark, f"{data_dir}/{name}", schema, months)
    extra_fields = _check_declared_columns(spark, data_dir, name)
    if extra_numbers:
        schema = StructType(
            [*schema, *(f for f in extra_fields if isinstance(f.dataType, NumericType))]
        )
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    # Spark appends the partition columns of a partitioned table, whether declared or not.
    df = df.selectExpr(*map(quoted, schema.fieldNames()))
    if months is None:
        return df
    if "ts" in df.columns:
        return df.filter(calendar.timestamp_in_months("ts", months))
    return df.filter(calendar.in_months(months))


def read_with_attributes(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and validate a layer, keeping undeclared columns such as road features."""
    df = spark.read.parquet(table_path(data_dir, name))
    check_columns(df, SCHEMAS[name], name)
    return df


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of the files arriving in its directory."""
    _check_declared_columns(spark, data_dir, name)
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The file source rejects a path to a single file but accepts a glob that matches one.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).selectExpr(*column_names(name))


def column_names(name: str) -> list[str]:
    """Return the declared column names of the table ``name``, in schema order."""
    return StructType.fromDDL(SCHEMAS[name]).fieldNames()


def check_columns(df: DataFrame, schema: str, name: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has every column in ``schema`` with the expected type."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in StructType.fromDDL(schema):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {name}: {'; '.join(errors)}.")


def check_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Validate the stored table schemas up front so that a long job fails fast."""
    for name in names:
        if _is_monthly_csv(spark, data_dir, name):
            read_table(spark, data_dir, name).head()
        else:
            read_with_attributes(spark, data_dir, name)


def location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the fully qualified path of the file or directory that ``read_table`` reads."""
    is_csv = _is_monthly_csv(spark, data_dir, name)
    return storage.qualify_path(
        spark, f"{data_dir}/{name}" if is_csv else table_path(data_dir, name)
    )


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per file. Selecting ``FILE_FINGERPRINT`` does not open the files."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def fingerprint(spark: SparkSession, data_dir: str, names: Iterable[str]) -> int:
    """Return a hash that changes when any file in these tables changes."""
    files = list_files(spark, [location(spark, data_dir, name) for name in names])
    return files.selectExpr(f"bit_xor({FILE_FINGERPRINT})").first()[0]


def _check_declared_columns(
    spark: SparkSession, data_dir: str, name: str
) -> list[StructField]:
    """Raise on missing columns, which Spark would fill with nulls, and return any extra fields."""
    try:
        stored_schema = spark.read.parquet(table_path(data_dir, name)).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []
        raise
    declared = column_names(name)
    stored_fields = {field.name.lower(): field for field in stored_schema}
    if missing := [column for column in declared if column not in stored_fields]:
        raise SchemaError(f"Table {name} lacks the columns {', '.join(missing)}.")
    return [field for column, field in stored_fields.items() if column not in declared]


def _is_monthly_csv(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        name in HOURLY_MEASURES
        and storage.exists(spark, f"{data_dir}/{name}")
        and not storage.exists(spark, table_path(data_dir, name))
    )
