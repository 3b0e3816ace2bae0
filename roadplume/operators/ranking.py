"""Top-N selection per group that avoids sorting an entire group in a single task."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadplume.functions.calendar import MONTH_COLS, Month

_MAX_TASKS_PER_MONTH = 2_000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. Intended for small limits.

    For limits up to 1,000, Spark applies the group limit in each partition before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(f"rank <= {limit:d}")


def limit_rows_per_month(
    df: DataFrame, months: Iterable[Month], order_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each of ``months`` with their ``row_no``.

    Intended for large limits. Rows are sorted by ``order_cols`` ascending, nulls last. Each
    partition applies the limit locally and the partition count is capped, so the size of the
    final merge is bounded regardless of table size.
    """
    sort_keys = [F.asc_nulls_last(name) for name in order_cols]
    result_df = df.limit(0)
    for year, month in months:
        month_df = df.filter(f"year = {year} AND month = {month}").coalesce(
            _MAX_TASKS_PER_MONTH
        )
        result_df = result_df.union(month_df.orderBy(*sort_keys).limit(limit))
    window = Window.partitionBy(*MONTH_COLS).orderBy(*sort_keys)
    return result_df.withColumn("row_no", F.row_number().over(window))
