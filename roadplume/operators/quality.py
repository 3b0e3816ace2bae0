"""Data quality checks for the hourly feeds."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume.functions import calendar, traffic
from roadplume.functions.calendar import DATE_COLS, MONTH_COLS, ROAD_HOUR_COLS
from roadplume.parallel import estimate_num_partitions

# A sketch keeps 2^14 hashes: exact up to that many roads, then within 0.8% (one standard error).
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def check_feeds(
    feeds: Mapping[str, DataFrame],
    measures: Mapping[str, Sequence[str]],
    roads: DataFrame,
) -> DataFrame:
    """Count rows with unknown roads, invalid times, missing values or duplicate keys.

    Returns one row per feed and month.
    """

    def flag_missing_values(name: str) -> DataFrame:
        has_missing = " OR ".join(
            f"nanvl(double({column}), NULL) IS NULL" for column in measures[name]
        )
        # Rows are partitioned by road and month; salt null road IDs by day and hour to avoid skew.
        salt_sql = "IF(road_id IS NULL, hash(day, hour), 0) AS lane"
        return feeds[name].selectExpr(
            *ROAD_HOUR_COLS, salt_sql, f"{has_missing} AS has_gap"
        )

    key_counts = (
        _union_feeds({name: flag_missing_values(name) for name in feeds})
        .repartition(
            estimate_num_partitions(*feeds.values()),
            "table_name",
            *MONTH_COLS,
            "road_id",
            "lane",
        )
        .groupBy("table_name", *ROAD_HOUR_COLS, "lane")
        .agg(F.count("*").alias("n_rows"), F.count_if("has_gap").alias("n_missing"))
        .withColumn("real_time", calendar.has_valid_time())
    )
    road_counts = key_counts.groupBy("table_name", *MONTH_COLS, "road_id").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(IF(real_time, 0, n_rows)) AS n_bad_time"),
        F.expr("sum(n_missing) AS n_missing"),
        F.expr("sum(n_rows - 1) AS n_repeated"),
    )
    return (
        road_counts.join(
            roads.selectExpr("road_id", "true AS known"), "road_id", "left"
        )
        .groupBy("table_name", *MONTH_COLS)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(IF(known, 0, n_rows)) AS n_unknown_road"),
            *[
                F.sum(name).alias(name)
                for name in ("n_bad_time", "n_missing", "n_repeated")
            ],
        )
    )


def estimate_road_coverage(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's rows and approximate distinct roads by date, by month and overall.

    The feeds are scanned once to build daily theta sketches, which are merged for longer periods.
    A theta sketch depends only on the set of roads, not on row order or duplicates.
    """
    daily_sketches = (
        _union_feeds(
            {name: feed.select("road_id", *DATE_COLS) for name, feed in feeds.items()}
        )
        .groupBy("table_name", *DATE_COLS)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"theta_sketch_agg(road_id, {_SKETCH_BITS}) AS roads"),
        )
    )
    date = F.expr(f"string({calendar.DATE_SQL})")
    return (
        daily_sketches.withColumn(
            "period", F.explode(F.array(date, calendar.month_label(), F.lit("all")))
        )
        .groupBy("table_name", "period")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(roads, {_SKETCH_BITS}))"
            ).alias("approx_roads"),
        )
    )


def estimate_congestion_quantiles(congestion: DataFrame, roads: DataFrame) -> DataFrame:
    """Return exact counts and approximate p50, p85 and p95 congestion per road class and hour."""
    road_classes = roads.select(
        "road_id", traffic.road_class_code().alias("road_class_code")
    )
    quantiles_sql = (
        f"percentile_approx(cong, array(0.5D, 0.85D, 0.95D), {_QUANTILE_ACCURACY})"
    )
    return (
        congestion.filter("cong IS NOT NULL AND NOT isnan(cong)")
        .join(road_classes, "road_id")
        .groupBy("road_class_code", "hour")
        .agg(
            F.count("*").alias("n"),
            F.count_if(traffic.is_congested()).alias("n_congested"),
            F.expr(f"{quantiles_sql} AS q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p85", "q[2] AS p95")
    )


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    tagged_feeds = [
        feed.withColumn("table_name", F.lit(name)) for name, feed in feeds.items()
    ]
    return reduce(DataFrame.unionByName, tagged_feeds)
