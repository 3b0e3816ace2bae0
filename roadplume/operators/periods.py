"""Collect a table's months and dates. Result size depends on the date range, not the row count."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume.functions.calendar import DATE_COLS, MONTH_COLS, Date, Month


def collect_distinct_months(df: DataFrame) -> list[Month]:
    """Return the distinct (year, month) tuples in ascending order."""
    return sorted(map(tuple, df.select(*MONTH_COLS).distinct().collect()))


def collect_distinct_dates(df: DataFrame) -> list[Date]:
    """Return the distinct (year, month, day) tuples in ascending order."""
    return sorted(map(tuple, df.select(*DATE_COLS).distinct().collect()))


def compute_month_fingerprints(*tables: DataFrame) -> dict[Month, str]:
    """Return an order-independent checksum of each month's rows across all ``tables``."""

    def hash_rows(table_index: int, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null flag for each column.
        row_hash = F.xxhash64(
            F.lit(table_index), *df.columns, *map(F.isnull, df.columns)
        )
        return df.select(*MONTH_COLS, row_hash.cast("decimal(38)").alias("hash"))

    hashes = reduce(DataFrame.union, [hash_rows(*table) for table in enumerate(tables)])
    checksums = hashes.groupBy(*MONTH_COLS).sum("hash").collect()
    return {(year, month): str(checksum) for year, month, checksum in checksums}
