"""Load raw files as a DataFrame of ``path``, ``modified_at`` and ``content``.

All file readers take this DataFrame, so thousands of files can be decoded in parallel on the
executors, and a corrupt file is reported instead of failing the job.
"""

import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadplume import storage
from roadplume.sources import tables

# Deduplication order: when two files supply the same data, keep the one that sorts last.
FILE_RECENCY_COLUMNS = ("modified_at", "path")

_ROWS_PER_BATCH = 10_000
_MAX_WHOLE_CSV_BYTES = 64 * 2**20
# Exceptions the standard library raises for corrupt archives, XML, text and binary records.
_CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    SyntaxError,
    EOFError,
    RuntimeError,
    OSError,
    OverflowError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
    zipfile.BadZipFile,
)


class ScanResult(NamedTuple):
    """A reader's output: valid ``rows``, and ``rejects`` with their path and reason."""

    rows: DataFrame
    rejects: DataFrame


def read_raw_files(
    spark: SparkSession, data_dir: str, under: str | None = None
) -> DataFrame:
    """Read the ``raw_files`` table, falling back to the files in the folder of the same name.

    ``under`` restricts the result to one top-level folder, such as ``roads``.
    """
    if storage.exists(spark, tables.table_path(data_dir, "raw_files")):
        files = tables.read_table(spark, data_dir, "raw_files")
    else:
        files = read_folder(spark, f"{data_dir}/raw_files")
    return files.where(files.path.startswith(f"{under}/")) if under else files


def read_raw_csv_files(spark: SparkSession, data_dir: str, under: str) -> DataFrame:
    """Like ``read_raw_files``, but for the CSV reader, which accepts multiple rows per file.

    Large standalone files are read line by line, so they have no size limit. The ``split`` column
    holds the offset of each line's input split and is null for whole files. Callers may filter
    by file but must preserve row order.
    """
    if storage.exists(spark, tables.table_path(data_dir, "raw_files")):
        return read_raw_files(spark, data_dir, under)
    folder = f"{data_dir}/raw_files"
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    is_large = F.col("_metadata.file_size") > _MAX_WHOLE_CSV_BYTES
    whole_files = spark.read.load(folder, "binaryFile", **options).where(~is_large)
    lines = spark.read.load(folder, "text", lineSep="\n", **options).where(is_large)
    metadata_exprs = _file_metadata_exprs(spark, folder)
    in_folder = F.expr(_relative_path_sql(spark, folder)).startswith(f"{under}/")
    whole_files = whole_files.where(in_folder).selectExpr(
        *metadata_exprs, "bigint(NULL) AS split", "content"
    )
    line_sql = "concat(binary(value), X'0A')"
    lines = lines.where(in_folder).selectExpr(
        *metadata_exprs, "_metadata.file_block_start", line_sql
    )
    return whole_files.union(lines)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under ``folder``, with paths relative to it."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.selectExpr(*_file_metadata_exprs(spark, folder), "content")


def flag_rejects(records: DataFrame, condition: str, reason: str) -> DataFrame:
    """Set ``reason`` on records matching the SQL ``condition``, keeping any existing reason."""
    return records.withColumn(
        "reason", F.expr(f"nvl(reason, IF({condition}, '{reason}', NULL))")
    )


def split_rejects(records: DataFrame) -> ScanResult:
    """Split a reader's output into valid rows (null ``reason``) and rejects.

    Materialize ``records`` first if both outputs are needed, to avoid decoding the files twice.
    """
    text_sql = "text" if "text" in records.columns else "string(NULL) AS text"
    return ScanResult(
        records.where("reason IS NULL").drop("reason", "text"),
        records.where("reason IS NOT NULL").selectExpr("path", "reason", text_sql),
    )


def decode_files(
    files: DataFrame,
    content_cols: Sequence[str],
    decoder: Callable[..., Iterable[dict[str, Any]]],
    schema: str,
) -> DataFrame:
    """Decode each file's ``content_cols`` into rows of ``schema`` using ``decoder``.

    Decoding is all-or-nothing per file: a corrupt file yields one row with a ``reason`` and no data.
    """
    # Pickle the decoder by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[decoder.__module__])
    output_schema = StructType.fromDDL(
        f"path string, modified_at timestamp_ntz, {schema}, reason string"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def decode_file(file: dict[str, Any]) -> list[pa.RecordBatch]:
        def to_batch(rows: Iterable[dict[str, Any]]) -> pa.RecordBatch:
            metadata = {"path": file["path"], "modified_at": file["modified_at"]}
            return pa.RecordBatch.from_pylist(
                [metadata | row for row in rows], arrow_schema
            )

        try:
            rows = decoder(*[file[name] for name in content_cols])
            return [to_batch(chunk) for chunk in batched(rows, _ROWS_PER_BATCH)]
        except _CORRUPT_FILE_ERRORS as error:
            return [to_batch([{"reason": f"unreadable: {error}"}])]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from decode_file(batch.slice(index, 1).to_pylist()[0])

    return files.select("path", "modified_at", *content_cols).mapInArrow(
        decode_partition, output_schema
    )


def _file_metadata_exprs(spark: SparkSession, folder: str) -> list[str]:
    modified_at = (
        "cast(_metadata.file_modification_time AS timestamp_ntz) AS modified_at"
    )
    return [f"{_relative_path_sql(spark, folder)} AS path", modified_at]


def _relative_path_sql(spark: SparkSession, folder: str) -> str:
    """Build SQL for a file's path relative to ``folder``, undoing Spark's percent-encoding."""
    prefix_length = len(storage.qualify_path(spark, folder).rstrip("/") + "/")
    return f"substring(url_decode(replace(_metadata.file_path, '+', '%2B')), {prefix_length + 1})"
