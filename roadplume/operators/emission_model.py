"""Estimate NOx emissions in grams from vehicle flows and compare emission inventories."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadplume.functions import calendar, traffic
from roadplume.functions.calendar import MONTH_COLS, ROAD_HOUR_COLS, Date
from roadplume.functions.formulas import double
from roadplume.operators.joins import broadcast_if_small, join_hourly


@dataclass(frozen=True)
class FleetChange:
    """Emission factor multipliers for modelling a cleaner-fleet scenario."""

    small_factor: float = 1.0
    large_factor: float = 1.0


def estimate_emissions(
    flows: DataFrame,
    congestion: DataFrame,
    factors: DataFrame,
    dates: Iterable[Date],
    fleet: FleetChange = FleetChange(),
) -> DataFrame:
    """Estimate hourly emissions as vehicle-kilometres times the congestion band's emission factor.

    ``flows`` must include ``road_class_code`` and ``length_m``. ``cong_source`` records the source
    of the congestion index: ``observed`` in the same hour, ``typical`` for the road, day type and
    hour, or the ``free_flow`` fallback. Observations are looked up only on ``dates``, which must
    cover every date in ``flows``. Emissions are null where ``factors`` has no matching band.
    """
    enriched = _with_congestion(flows, congestion, dates)
    bands = _get_latest_factor_bands(factors)
    n_bands = factors.count()
    grams_exprs = {}
    for size, scale in (("small", fleet.small_factor), ("large", fleet.large_factor)):
        size_bands = broadcast_if_small(
            bands.filter(f"vehicle_size = '{size}'"), n_bands
        ).alias(size)
        join_condition = f"""road_class_code = {size}.class_code
                   AND cong >= {size}.cong_from AND nvl(cong < {size}.cong_until, true)"""
        enriched = enriched.join(size_bands, F.expr(join_condition), "left")
        grams_exprs[size] = (
            f"{size}_flow * length_m / 1000 * {size}.g_per_km * {double(scale)}"
        )
    return enriched.selectExpr(
        *ROAD_HOUR_COLS,
        "road_name",
        f"{grams_exprs['small']} AS small_g",
        f"{grams_exprs['large']} AS large_g",
        f"{grams_exprs['small']} + {grams_exprs['large']} AS total_g",
        "length_m",
        "cong",
        "cong_source",
    )


def compare_inventories(
    modelled: DataFrame, delivered: DataFrame, roads: DataFrame
) -> DataFrame:
    """Compare two inventories' coverage and shared road-hour emissions by month and road class.

    A road-hour's value is the mean of its non-missing ``total_g``. A union of the two tables pairs
    them in a single aggregation, avoiding a join of hourly rows.
    """
    combined = modelled.selectExpr(
        *ROAD_HOUR_COLS, "total_g", "true AS is_modelled"
    ).union(delivered.selectExpr(*ROAD_HOUR_COLS, "total_g", "false"))
    hourly = (
        combined.dropna(subset="total_g")
        .groupBy(*ROAD_HOUR_COLS)
        .agg(
            F.expr("avg(IF(is_modelled, total_g, NULL)) AS modelled"),
            F.expr("avg(IF(is_modelled, NULL, total_g)) AS delivered"),
        )
    )
    measures = {
        "n_both": "count(modelled + delivered)",
        "n_modelled_only": "count_if(delivered IS NULL)",
        "n_delivered_only": "count_if(modelled IS NULL)",
        "modelled_g": "nvl(sum(nvl2(delivered, modelled, NULL)), 0D)",
        "delivered_g": "nvl(sum(nvl2(modelled, delivered, NULL)), 0D)",
        "squares": "sum(pow(modelled - delivered, 2))",
    }
    road_classes = roads.select(
        "road_id", traffic.road_class_code().alias("road_class_code")
    )
    return (
        hourly.groupBy("road_id", *MONTH_COLS)
        .agg(*[F.expr(expr).alias(name) for name, expr in measures.items()])
        .join(road_classes, "road_id", "left")
        .fillna(0, "road_class_code")
        .groupBy(*MONTH_COLS, "road_class_code")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .selectExpr(
            "* EXCEPT (squares)",
            "try_divide(modelled_g, delivered_g) AS ratio",
            "sqrt(try_divide(squares, n_both)) AS rmse_g",
        )
    )


def _with_congestion(
    flows: DataFrame, congestion: DataFrame, dates: Iterable[Date]
) -> DataFrame:
    typical_key = ["road_id", "day_type", "hour"]
    readings = congestion.filter("cong > 0 AND NOT isnan(cong)")
    readings = readings.withColumn("day_type", calendar.day_type())
    # Round so that floating-point summation order cannot move a mean across a band boundary.
    mean = F.round(F.avg("cong"), 9)
    readings_on_dates = readings.filter(calendar.on_dates(dates))
    observed = readings_on_dates.groupBy(*ROAD_HOUR_COLS).agg(mean.alias("observed"))
    typical = readings.groupBy(*typical_key).agg(mean.alias("typical"))

    joined = join_hourly(
        flows.withColumn("day_type", calendar.day_type()), observed, how="left"
    )
    return join_hourly(joined, typical, typical_key, "left").selectExpr(
        "*",
        "coalesce(observed, typical, 1D) AS cong",
        """CASE WHEN observed IS NOT NULL THEN 'observed'
                WHEN typical IS NOT NULL THEN 'typical' ELSE 'free_flow' END AS cong_source""",
    )


def _get_latest_factor_bands(factors: DataFrame) -> DataFrame:
    """Return the latest revision of each band, with its exclusive upper bound as ``cong_until``."""
    keys = ["vehicle_size", "class_code"]
    return (
        factors.withColumnRenamed("road_class_code", "class_code")
        .groupBy(*keys, "cong_from")
        .agg(F.max_by("g_per_km", "factor_id").alias("g_per_km"))
        .withColumn(
            "cong_until",
            F.lead("cong_from").over(Window.partitionBy(*keys).orderBy("cong_from")),
        )
    )
