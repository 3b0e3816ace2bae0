"""Hourly tables as UTF-8 CSV with a header, in one folder per month such as ``period=2020-09``.

Every file holds all the columns, ``year`` and ``month`` too, so it can be handed on by itself.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadplume import storage
from roadplume.functions import calendar
from roadplume.functions.formulas import quoted
from roadplume.functions.values import nan_to_null

# RFC 4180, with string values preserved exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Cap the file size, because CSV files read in multiline mode are not splittable.
_ROWS_PER_FILE = 2_000_000
_SCHEMA_FILE = "_schema.json"


def write_months(
    df: DataFrame,
    path: str,
    months: Sequence[str] | None = None,
    inputs: Sequence[DataFrame] = (),
) -> None:
    """Overwrite only the monthly partitions covered by this run. NaN is written as null.

    A run covers the months in ``df`` plus ``months``, which defaults to the months in ``inputs``.
    An existing partition that is covered but no longer has any rows is truncated.
    """
    spark = df.sparkSession
    output_df = _replace_nan_with_null(df).withColumn(
        "period", _month_partition_column()
    )
    stale_months = set(list_stored_months(spark, path))
    if stale_months:
        stale_months &= set(collect_month_labels(*inputs) if months is None else months)
    # Overwriting a partition deletes its marker, so remaining markers identify those to truncate.
    markers = {
        f"{path}/period={month}": f"{path}/period={month}/_outdated"
        for month in stale_months
    }
    for marker in markers.values():
        storage.write_json(spark, marker, True)

    options = {
        **_CSV_OPTIONS,
        "maxRecordsPerFile": _ROWS_PER_FILE,
        "partitionOverwriteMode": "dynamic",
    }
    with storage.unsorted_writes(spark):
        output_df.write.options(**options).partitionBy("period").csv(
            path, mode="overwrite"
        )
    for folder, marker in markers.items():
        if storage.exists(spark, marker):
            df.limit(0).write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite")
    storage.write_json(spark, f"{path}/{_SCHEMA_FILE}", df.schema.jsonValue())


def read_months(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``months`` (default: all) using ``schema`` (default: the schema saved with the table)."""
    if schema is None:
        stored_schema = storage.read_json(spark, f"{path}/{_SCHEMA_FILE}")
        if stored_schema is None:
            raise FileNotFoundError(f"No monthly table at {path}.")
        schema = StructType.fromJson(stored_schema)
    has_string_cols = any(field.dataType == StringType() for field in schema)
    # Use a null sentinel that no value can match, so unquoted empty fields are null and "" stays empty.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=has_string_cols,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    df = reader.schema(StructType([*schema, StructField("period", StringType())])).csv(
        path
    )
    if months is not None:
        df = df.filter(F.col("period").isin(list(months)))
    return df.drop("period")


def publish(
    df: DataFrame,
    path: str,
    months: Sequence[str] | None = None,
    inputs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write ``df`` with ``write_months`` and return a Parquet-backed copy to avoid parsing the CSV."""
    materialized_df = storage.materialize(_replace_nan_with_null(df), "monthly")
    write_months(materialized_df, path, months, inputs)
    return materialized_df


def list_stored_months(spark: SparkSession, path: str) -> list[str]:
    """List the months that have a partition folder under ``path``."""
    names = storage.list_names(spark, path)
    return [
        name.removeprefix("period=") for name in names if name.startswith("period=")
    ]


def collect_month_labels(*tables: DataFrame) -> list[str]:
    """Return the sorted, distinct month partition values across ``tables``."""
    if not tables:
        return []
    periods = reduce(
        DataFrame.union, [table.select(_month_partition_column()) for table in tables]
    )
    return sorted(period for (period,) in periods.distinct().collect())


def _month_partition_column() -> Column:
    return F.coalesce(calendar.month_label(), F.lit("undated"))


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(quoted(name)) for name in double_cols})
