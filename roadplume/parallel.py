"""Helpers for concurrent Spark actions and partition sizing."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_BYTES_PER_TASK = 32 * 2**20
# Grouping or sorting this many narrow rows takes a few hundred megabytes.
_ROWS_PER_TASK = 1_000_000


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def estimate_num_partitions(*tables: DataFrame, weight: int = 1) -> int:
    """Estimate how many partitions are needed to group or sort these stored tables in memory.

    Spark sizes input partitions by bytes, but hourly tables compress to about one byte per row.
    Map-side aggregation on a nearly unique key would hold millions of rows in memory with almost
    no reduction. A wide row counts as ``weight`` narrow rows.
    """
    n_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    n_rows = sum(table.count() for table in tables)
    return max(n_cores, math.ceil(weight * n_rows / _ROWS_PER_TASK))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before expensive per-row work if the input is a few small files.

    A table with many or large files already has a partition per core and is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if (
        int(estimated_bytes) >= n_cores * _BYTES_PER_TASK
        or len(df.inputFiles()) >= n_cores
    ):
        return df
    return df.repartition(n_cores, *keys)
