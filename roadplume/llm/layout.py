"""Helpers for range partitioning without a global sort and for joins on skewed keys."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_FILE_BYTES = 8 * 2**20

_RANGES_PER_PARTITION = 8
_MIN_ROWS_PER_SALT = 64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame) -> Column:
    """Hash the numeric and string columns to distinguish rows that share a hot key."""
    hash_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
        and field.name.isidentifier()
    ]
    return F.xxhash64(F.lit(0), *hash_columns)


def constant_array(values: Iterable[float], element_type: str = "bigint") -> Column:
    """Build an array literal from a single string, since one JVM call per element is slow."""
    joined = ",".join(map(str, values))
    return (F.split(F.lit(joined), ",") if joined else F.array()).cast(
        f"array<{element_type}>"
    )


def compute_range_bounds(df: DataFrame, key: Column) -> list[int]:
    """Return bounds that split an integer ``key`` into ranges with roughly equal row counts.

    There are a few ranges per shuffle partition. The bounds are collected to the driver, so they
    are stable across task retries, unlike the sampled bounds of two separate sorts.
    """
    num_ranges = get_shuffle_partitions(df) * _RANGES_PER_PARTITION
    fractions = constant_array((i / num_ranges for i in range(1, num_ranges)), "double")
    bounds = df.agg(
        F.percentile_approx(key, fractions, max(10_000, 4 * num_ranges))
    ).first()[0]
    return sorted(set(bounds or ()))


def range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Count the sorted ``bounds`` below ``key`` using binary search; return 0 for a null key."""
    bounds_array = constant_array(bounds)
    steps = constant_array(
        (2**bit for bit in reversed(range(len(bounds).bit_length()))), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) < key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is within the broadcast file size and row limits."""
    file_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return file_bytes <= MAX_BROADCAST_FILE_BYTES and df.count() <= MAX_BROADCAST_ROWS


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
    *,
    key_counts: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Join ``df`` to a materialized table, using a broadcast if it fits, else ``salted_join``."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(
        df, lookup_df, keys, spread_by, how, key_counts=key_counts, strategy=strategy
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
    *,
    key_counts: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Left or inner join a possibly skewed ``df`` to a lookup table with few rows per key.

    Null keys and hot keys (those with more than one partition's share of ``df``) are salted with a
    hash of ``spread_by``. There are fewer hot keys than partitions, which bounds their broadcast
    size. Pass ``key_counts``, with the join keys and their ``count``, to avoid recounting them.
    """
    keys = list(keys)
    num_partitions = get_shuffle_partitions(df)
    if key_counts is None:
        total_rows = df.count()
        key_counts = df.groupBy(keys).count()
    else:
        total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    skew_threshold = max(total_rows // num_partitions, _MIN_ROWS_PER_SALT)
    salt_col = unique_column_name(df, "lane")
    hot_keys_df = key_counts.filter(F.col("count") > skew_threshold)
    hot_keys_df = F.broadcast(
        hot_keys_df.select(
            *keys, F.ceil(2 * F.col("count") / skew_threshold).alias(salt_col)
        )
    )

    has_null_key = reduce(operator.or_, map(F.isnull, keys))
    num_salts = F.when(has_null_key, num_partitions).otherwise(
        F.coalesce(salt_col, F.lit(1))
    )
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup_df.filter(~has_null_key).join(hot_keys_df, keys, "left")
    replicated_df = replicated_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint(strategy), [*keys, salt_col], how).drop(
        salt_col
    )
