"""Training and scoring tables for the traffic models.

A counter that reports zero vehicles while its road is congested is treated as faulty, and all of
its records for that day are excluded.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadplume.functions import calendar, traffic
from roadplume.functions.calendar import DATE_COLS, ROAD_DAY_COLS, ROAD_HOUR_COLS, Date
from roadplume.functions.formulas import quoted
from roadplume.functions.values import nan_to_null
from roadplume.operators import periods
from roadplume.operators.joins import (
    broadcast_if_small,
    copartition,
    join_hourly,
    prefilter_by_join_key,
)
from roadplume.operators.road_features import PCA_COLUMNS, get_feature_names
from roadplume.parallel import estimate_num_partitions

TIME_FEATURES = ("weekday", "hour", "cong", "season", "week")
TARGETS = ("pcu", "small_share")
# Observed columns of a training row; its features and targets are derived from these.
OBSERVED_COLUMNS = (*ROAD_HOUR_COLS, "cong", "small", "large")
# Auxiliary columns of the congestion feed that are not features (case-insensitive).
NON_FEATURE_HOURLY_COLUMNS = ("norm_cong", "index", "Unnamed: 0")


def get_extra_columns(congestion: DataFrame) -> list[str]:
    """Return the hourly columns other than the key and observed values, such as weather."""
    return [name for name in congestion.columns if name not in OBSERVED_COLUMNS]


def sound_pairs(congestion: DataFrame, volumes: DataFrame) -> DataFrame:
    """Join congestion to vehicle counts by road-hour, excluding faulty road-days."""
    extra_cols = map(quoted, get_extra_columns(congestion))
    joined = join_hourly(congestion, volumes).select(
        *ROAD_HOUR_COLS,
        nan_to_null("cong").alias("cong"),
        *extra_cols,
        "small",
        "large",
    )
    # Use a window instead of joining daily totals back, so the hourly join is computed only once.
    is_faulty = traffic.is_congested() & (traffic.pcu() == 0)
    n_faulty = F.count_if(is_faulty).over(Window.partitionBy(*ROAD_DAY_COLS))
    return (
        joined.withColumn("_n_faulty", n_faulty)
        .filter("_n_faulty = 0")
        .drop("_n_faulty")
    )


def faulty_hours(congestion: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return congested road-hours with zero traffic, given one ``volumes`` row per road-hour."""
    congested = congestion.filter(traffic.is_congested())
    return join_hourly(volumes.filter(traffic.pcu() == 0), congested, how="left_semi")


def summarize_road_days(
    roads: DataFrame, congestion: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Aggregate ``n_pairs``, ``n_faulty``, ``first_faulty_hour`` and vehicle totals per road-day.

    Only roads in ``roads`` are included. Pairs are counted by multiplying each side's hourly row
    counts, which avoids a join. A single shuffle by road-day serves both aggregations.
    """
    congestion_flags = congestion.select(
        *ROAD_HOUR_COLS, traffic.is_congested().eqNullSafe(True).alias("jam")
    )
    counts = volumes.select(*ROAD_HOUR_COLS, "small", "large")
    return (
        congestion_flags.unionByName(counts, allowMissingColumns=True)
        .dropna(subset=list(ROAD_HOUR_COLS))
        .repartition(estimate_num_partitions(congestion, volumes), *ROAD_DAY_COLS)
        .groupBy(*ROAD_HOUR_COLS)
        .agg(
            F.expr("count(jam) AS n_indices"),
            F.expr("count_if(jam) AS n_congested"),
            F.expr("count_if(jam IS NULL) AS n_counts"),
            F.count_if(traffic.pcu() == 0).alias("n_silent"),
            F.sum("small").alias("small"),
            F.sum("large").alias("large"),
        )
        .filter("n_indices > 0 AND n_counts > 0")
        .groupBy(*ROAD_DAY_COLS)
        .agg(
            F.expr("sum(n_indices * n_counts) AS n_pairs"),
            F.expr("sum(n_congested * n_silent) AS n_faulty"),
            F.expr(
                "min(IF(n_congested * n_silent > 0, hour, NULL)) AS first_faulty_hour"
            ),
            F.expr("sum(n_indices * small) AS small"),
            F.expr("sum(n_indices * large) AS large"),
        )
        .join(roads.select("road_id"), "road_id")
    )


def collect_training_dates(
    roads: DataFrame,
    congestion: DataFrame,
    volumes: DataFrame,
    known_dates: Collection[Date] = (),
) -> list[Date]:
    """Collect the distinct dates of the training table without building it.

    If ``known_dates`` are given, such as those of the labeled rows, only the remaining dates
    present in both tables are checked.
    """
    if known_dates:
        remaining_dates = set(
            periods.collect_distinct_dates(volumes.dropna(subset=DATE_COLS))
        ) - set(known_dates)
        date_filter = calendar.on_dates(
            periods.collect_distinct_dates(
                congestion.filter(calendar.on_dates(remaining_dates))
            )
        )
        congestion = congestion.filter(date_filter)
        volumes = volumes.filter(date_filter)
    road_days = summarize_road_days(
        roads, prefilter_by_join_key(congestion, volumes, "road_id"), volumes
    )
    return sorted(
        {
            *known_dates,
            *periods.collect_distinct_dates(road_days.filter("n_faulty = 0")),
        }
    )


def training_rows(
    features: DataFrame, congestion: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Return valid congestion-count pairs with road, extra hourly and calendar features."""
    congestion = prefilter_by_join_key(
        congestion.drop(*NON_FEATURE_HOURLY_COLUMNS), volumes, "road_id"
    )
    valid_pairs = sound_pairs(*copartition(ROAD_HOUR_COLS, congestion, volumes))
    return _join_features(
        valid_pairs, features, "cong", *get_extra_columns(congestion), "small", "large"
    )


def scoring_rows(
    features: DataFrame, congestion: DataFrame, dates: Iterable[Date] | None = None
) -> DataFrame:
    """Return congestion rows that have a known road and a valid time, with all features added.

    Rows are limited to ``dates`` if given. Filtering congestion is equivalent to joining it to the
    full panel from ``build_scaffold``, but avoids building that panel.
    """
    df = congestion.filter(calendar.has_valid_time()).withColumn(
        "cong", nan_to_null("cong")
    )
    if dates is not None:
        df = df.filter(calendar.on_dates(dates))
    return _join_features(df, features, "cong", *get_extra_columns(congestion))


def learning_rows(training_df: DataFrame) -> DataFrame:
    """Filter a training table to congested rows with both counts, and add the target columns."""
    congested = training_df.filter(traffic.is_congested())
    return congested.dropna(subset=["small", "large"]).withColumns(
        traffic.target_columns()
    )


def build_labeled_rows(
    features: DataFrame, congestion: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Build the labeled rows without computing the full training table.

    Only congested hours with both counts can make a day faulty, so the other rows can be filtered
    out before the join.
    """
    congested = congestion.filter(traffic.is_congested())
    complete_volumes = volumes.dropna(subset=["small", "large"])
    return training_rows(features, congested, complete_volumes).withColumns(
        traffic.target_columns()
    )


def get_model_features(training_df: DataFrame) -> list[str]:
    """Return the ordered feature column names of a training table.

    The road class code is excluded when the principal components already encode it.
    """
    excluded_cols = {*OBSERVED_COLUMNS, *TIME_FEATURES, *TARGETS}
    if set(PCA_COLUMNS) <= set(training_df.columns):
        excluded_cols.add("road_class_code")
    return [name for name in training_df.columns if name not in excluded_cols] + list(
        TIME_FEATURES
    )


def build_scaffold(roads: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Build the full panel: one row per road, distinct date in ``dates_df`` and hour of the day.

    The dates are aggregated into a single array, bounded by the number of calendar days, which is
    exploded independently for each road.
    """
    dates = dates_df.selectExpr(f"collect_set({calendar.DATE_SQL})").scalar()
    return (
        roads.select("road_id", dates.alias("dates"))
        .selectExpr("road_id", "explode(dates) AS date")
        .withColumns({**calendar.date_parts("date"), "weekday": F.weekday("date")})
        .withColumns({"season": calendar.season(), "week": calendar.week_of_month()})
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .select(*ROAD_HOUR_COLS, "season", "week")
    )


def _join_features(df: DataFrame, features: DataFrame, *measure_cols: str) -> DataFrame:
    return df.join(broadcast_if_small(features, features.count()), "road_id").select(
        *ROAD_HOUR_COLS,
        *map(quoted, [*get_feature_names(features), *measure_cols]),
        calendar.season().alias("season"),
        calendar.week_of_month().alias("week"),
    )
