"""Jobs that run data quality checks on the hourly feeds before they are used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadplume.operators import quality
from roadplume.sources.tables import HOURLY_MEASURES, check_tables, read_table


def validate_hourly_inputs(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] | None = None
) -> DataFrame:
    """Count unknown roads, invalid times, missing values and duplicate keys per feed and month.

    Raises ``SchemaError`` if a required column is missing or has the wrong type.
    """
    check_tables(spark, data_dir, ["roads", *HOURLY_MEASURES])
    feeds = {
        name: read_table(spark, data_dir, name, months) for name in HOURLY_MEASURES
    }
    return quality.check_feeds(
        feeds, HOURLY_MEASURES, read_table(spark, data_dir, "roads")
    )


def approx_congestion_quantiles(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] | None = None
) -> DataFrame:
    """Estimate congestion percentiles per road class and hour to show what the threshold excludes."""
    congestion = read_table(spark, data_dir, "congestion", months)
    return quality.estimate_congestion_quantiles(
        congestion, read_table(spark, data_dir, "roads")
    )


def approx_road_coverage(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] | None = None
) -> DataFrame:
    """Estimate the distinct road count of each measured feed per day, per month and overall."""
    table_names = ("road_volumes", "congestion", "emissions")
    feeds = {name: read_table(spark, data_dir, name, months) for name in table_names}
    return quality.estimate_road_coverage(feeds)
