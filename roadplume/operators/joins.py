"""Join strategies for cases where Spark's size estimates are unreliable.

Spark estimates table size from file size. Hourly tables compress to about one byte per row and
geometry explodes into many rows, so Spark would broadcast tables 100x larger than estimated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume.functions.calendar import ROAD_HOUR_COLS
from roadplume.parallel import estimate_num_partitions

# Roughly 100 MB in memory for a dozen numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

_NUM_SALTS = 64


def join_hourly(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str] = ROAD_HOUR_COLS,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join two hourly tables, so Spark can spill safely and split skewed keys."""
    return left.join(right.hint("merge"), list(key), how)


def copartition(key: Sequence[str], *tables: DataFrame) -> list[DataFrame]:
    """Repartition stored tables on a nearly unique join ``key``, with bounded partition sizes."""
    num_partitions = estimate_num_partitions(*tables)
    return [table.repartition(num_partitions, *key) for table in tables]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, otherwise a sort-merge hint.

    ``max_rows`` is an upper bound on the row count of ``df``.
    """
    return df.hint("broadcast" if max_rows <= MAX_BROADCAST_ROWS else "merge")


def prefilter_by_join_key(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` has no match in ``other`` to reduce an inner join's shuffle.

    If ``other`` has too many distinct keys to broadcast, ``df`` is returned unfiltered.
    """
    keys = other.select(key).distinct()
    if keys.count() > MAX_BROADCAST_ROWS:
        return df
    return df.join(F.broadcast(keys), key, "left_semi")


def join_on_skewed_key(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join a large ``df`` to a much smaller materialized table on a potentially skewed key.

    If ``lookup_df`` is too large to broadcast, fall back to a salted join, deriving the salt
    from ``spread_by``.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key)
    return salted_inner_join(
        df, lookup_df.hint("merge"), [key], str(_NUM_SALTS), spread_by
    )


def salted_inner_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    num_salts_sql: str,
    spread_by: str,
) -> DataFrame:
    """Inner join on a salted key. ``num_salts_sql`` must be valid SQL on both sides.

    Each ``left`` row is salted by hashing ``spread_by``; ``right`` is replicated for every salt.
    """
    left = left.withColumn(
        "lane", F.expr(f"pmod(hash({spread_by}), int({num_salts_sql}))")
    )
    right = right.withColumn(
        "lane", F.expr(f"explode(sequence(0, int({num_salts_sql}) - 1))")
    )
    return left.join(right, [*key, "lane"]).drop("lane")
