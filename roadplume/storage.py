"""Helpers for directories, intermediate tables and marker files on the shared file system."""

import json
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES_PER_TASK = 48
_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadplume-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared root."""
    return str(output_dir).rstrip("/") if output_dir else new_temp_path(spark, "output")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a temporary table so it can be reused without recomputation.

    Unlike a cache, the table survives executor loss, and Spark knows its actual size when
    deciding whether to broadcast it.
    """
    return write_table(rows, new_temp_path(rows.sparkSession, label))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one file open per partition instead of buffering rows.

    By default, a task first sorts its output by partition. The config is session-wide, so it is
    restored when the last thread exits and is left unchanged if the user has set it.
    """
    with _unsorted_writes_lock:
        owns_config = (
            spark in _unsorted_writes
            or spark.conf.get(_MAX_OPEN_FILES_KEY, None) is None
        )
        if owns_config:
            spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES_PER_TASK)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if owns_config:
            with _unsorted_writes_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_MAX_OPEN_FILES_KEY)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory in ``parent`` and delete it on exit, unless the block raises."""
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, as Spark reports it for input files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def change_extension(
    spark: SparkSession, directory: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the part files just written to ``directory``.

    Local checksum files keep their old names, so a renamed file can be edited and still be read.
    """
    fs, _ = _get_fs_and_path(spark, directory)
    if fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()
    for name in list_names(spark, directory):
        if name.startswith("part-") and name.endswith(old_ext):
            stem = f"{directory}/{name.removesuffix(old_ext)}"
            if not fs.rename(
                _get_fs_and_path(spark, stem + old_ext)[1],
                _get_fs_and_path(spark, stem + new_ext)[1],
            ):
                raise OSError(f"Could not rename {stem}{old_ext}.")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, ensure_ascii=False, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document, or return ``None`` if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
