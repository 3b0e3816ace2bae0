"""Yearly, daily, peak-hour and hourly emission reports for grid cells, districts or road names.

Reports are linear in the per-road values, so each road is pre-aggregated before allocation to
zones, which avoids joining the hourly table. Means cover only the days or hours for which a road
has rows; missing days are not treated as zero traffic.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplume.functions import calendar
from roadplume.functions.formulas import double
from roadplume.functions.values import sum_ignoring_missing

VEHICLES = ("small", "large", "total")
MEASURES = tuple(f"{vehicle_type}_g" for vehicle_type in VEHICLES)
DAYS_PER_YEAR = 365
DAILY_GRAMS_TO_ANNUAL_TONNES = DAYS_PER_YEAR / 1e6
# Placeholder date for hourly profiles, so that map tools can animate them.
PROFILE_DATE = datetime.date(2021, 7, 1)

ROAD_UNIT = ("road_id",)
NAMED_ROAD_UNIT = ("road_name", "road_id")


@dataclass(frozen=True)
class EmissionSums:
    """Two small aggregates of hourly emissions from which every report is derived.

    ``monthly`` has a row per unit, day type and month, with ``days`` as a bitmask of days present.
    ``hourly`` has a row per unit, day type and hour, with each measure's non-missing value count.
    """

    unit: tuple[str, ...]
    monthly: DataFrame
    hourly: DataFrame

    @classmethod
    def of(
        cls, emissions: DataFrame, unit: tuple[str, ...] = ROAD_UNIT
    ) -> "EmissionSums":
        """Aggregate an hourly table by ``unit``, the key columns of an emission source."""
        labelled = emissions.withColumn("day_type", calendar.day_type())
        sums = [sum_ignoring_missing(name).alias(name) for name in MEASURES]
        day_mask = F.expr("bit_or(shiftleft(1L, day)) AS days")
        counts = [
            F.expr(f"count(nanvl({name}, NULL)) AS n_{name}") for name in MEASURES
        ]
        with_day_type = labelled.filter("day_type IS NOT NULL")
        return cls(
            unit,
            labelled.groupBy(*unit, "day_type", *calendar.MONTH_COLS).agg(
                day_mask, *sums
            ),
            with_day_type.groupBy(*unit, "day_type", "hour").agg(*counts, *sums),
        )

    def per(self, unit: tuple[str, ...]) -> "EmissionSums":
        """Roll up both aggregates to a coarser unit."""
        if unit == self.unit:
            return self
        day_mask = _merge_day_bitmasks()
        counts = _sum_columns([f"n_{name}" for name in MEASURES])
        return EmissionSums(
            unit,
            self.monthly.groupBy(*unit, "day_type", *calendar.MONTH_COLS).agg(
                day_mask, *_sum_columns(MEASURES)
            ),
            self.hourly.groupBy(*unit, "day_type", "hour").agg(
                *counts, *_sum_columns(MEASURES)
            ),
        )

    def daily_means(self) -> DataFrame:
        """Return mean daily emissions in grams per unit."""
        return mean_per_day(totals(self.monthly, self.unit))

    def daily_means_by_type(self) -> DataFrame:
        """Return mean daily emissions in grams per unit and day type (weekday or weekend)."""
        with_day_type = self.monthly.filter("day_type IS NOT NULL")
        return mean_per_day(_aggregate_months(with_day_type, [*self.unit, "day_type"]))

    def hourly_means(self) -> DataFrame:
        """Return mean grams per unit, day type and hour, or null if all values are missing."""
        means = [f"try_divide({name}, n_{name}) AS {name}" for name in MEASURES]
        return self.hourly.selectExpr(*self.unit, "day_type", "hour", *means)


class Zones(Protocol):
    """Map zones: ``key`` identifies a zone and ``unit`` is the grain at which means are computed."""

    key: str
    unit: tuple[str, ...]

    def add_up(self, per_unit: DataFrame, *group_cols: str) -> DataFrame:
        """Sum per-unit measures by zone and ``group_cols``, treating nulls as 0."""


@dataclass(frozen=True)
class OverlayZones:
    """Grid cells or districts, with road emissions allocated by the overlay's ``ratio``."""

    overlay: DataFrame
    key: str
    unit = ROAD_UNIT

    def add_up(self, per_unit: DataFrame, *group_cols: str) -> DataFrame:
        """Sum length-weighted road measures by zone and ``group_cols``."""
        sums = [
            F.expr(f"coalesce(sum({name} * ratio), 0D) AS {name}") for name in MEASURES
        ]
        return (
            per_unit.join(self.overlay, "road_id")
            .groupBy(self.key, *group_cols)
            .agg(*sums)
        )


@dataclass(frozen=True)
class RoadNameZones:
    """One zone per name in a road layer. Emission rows are grouped by their own ``road_name``."""

    roads: DataFrame
    key = "road_name"
    unit = NAMED_ROAD_UNIT

    def add_up(self, per_unit: DataFrame, *group_cols: str) -> DataFrame:
        """Sum per-unit measures by road name and ``group_cols``, for the names in the layer."""
        sums = [sum_ignoring_missing(name).alias(name) for name in MEASURES]
        road_names = self.roads.select(self.key).distinct()
        return (
            per_unit.groupBy(self.key, *group_cols)
            .agg(*sums)
            .join(road_names, self.key)
        )


def annual_total(sums: EmissionSums, zones: Zones) -> DataFrame:
    """Return annual tonnes per zone, computed as the daily mean times 365."""
    daily = zones.add_up(sums.per(zones.unit).daily_means())
    return convert_grams(daily, "t", DAILY_GRAMS_TO_ANNUAL_TONNES)


def day_average(
    sums: EmissionSums, zones: Zones, days: float = DAYS_PER_YEAR
) -> DataFrame:
    """Return mean daily kilograms per zone and day type, multiplied by ``days``."""
    daily = zones.add_up(sums.per(zones.unit).daily_means_by_type(), "day_type")
    return convert_grams(daily, "kg", days / 1000)


def peak_hour_average(sums: EmissionSums, zones: Zones) -> DataFrame:
    """Return mean hourly grams per zone, day type and peak, weighting its three hours equally."""
    per_unit = (
        sums.per(zones.unit)
        .hourly_means()
        .withColumn("peak", calendar.peak())
        .filter("peak IS NOT NULL")
        .groupBy(*zones.unit, "day_type", "peak")
        .agg(*[F.expr(f"avg({name}) AS {name}") for name in MEASURES])
    )
    return zones.add_up(per_unit, "day_type", "peak")


def hourly_profile(
    sums: EmissionSums, zones: Zones, date: datetime.date = PROFILE_DATE
) -> DataFrame:
    """Return mean emissions in grams per zone, day type and hour.

    ``date`` only labels the rows. ``small_contribution`` is the fraction from small vehicles.
    """
    hourly = zones.add_up(sums.per(zones.unit).hourly_means(), "day_type", "hour")
    return hourly.selectExpr(
        zones.key,
        "day_type",
        "hour",
        f"timestampadd(HOUR, hour, TIMESTAMP_NTZ '{date:%Y-%m-%d}') AS datetime",
        *MEASURES,
        "try_divide(small_g, small_g + large_g) AS small_contribution",
    )


def totals(monthly: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Roll up a monthly summary to total grams and ``n_days`` (days with rows) per unit."""
    # Merge bitmasks first so that a date with conflicting day types counts once. A unit has at
    # most three rows per month here, so both aggregations can share one shuffle.
    by_month = monthly.repartition(*unit).groupBy(*unit, *calendar.MONTH_COLS)
    return _aggregate_months(
        by_month.agg(_merge_day_bitmasks(), *_sum_columns(MEASURES)), unit
    )


def mean_per_day(df: DataFrame) -> DataFrame:
    """Divide total grams by ``n_days``."""
    return df.withColumns({name: F.expr(f"{name} / n_days") for name in MEASURES})


def convert_grams(df: DataFrame, unit: str, factor: float) -> DataFrame:
    """Scale each measure by ``factor`` and rename it from ``<prefix>_g`` to ``<prefix>_<unit>``."""
    scaled = [
        f"{prefix}_g * {double(factor)} AS {prefix}_{unit}" for prefix in VEHICLES
    ]
    return df.selectExpr(f"* EXCEPT ({', '.join(MEASURES)})", *scaled)


def per_square_km(
    report: DataFrame, areas: DataFrame, key: str = "region_id"
) -> DataFrame:
    """Divide a report's mass columns by each zone's ``area_km2`` and add a ``_per_km2`` suffix."""
    mass_cols = {f"{prefix}_{unit}" for prefix in VEHICLES for unit in ("g", "kg", "t")}
    columns = [
        f"try_divide({name}, area_km2) AS {name}_per_km2" if name in mass_cols else name
        for name in report.columns
    ]
    return report.join(areas.select(key, "area_km2"), key).selectExpr(*columns)


def apportion(emissions: DataFrame, zones: OverlayZones) -> DataFrame:
    """Allocate each hourly row to the zones its road crosses, in proportion to length."""
    weighted = [f"nanvl({name}, NULL) * ratio AS {name}" for name in MEASURES]
    joined = emissions.join(zones.overlay, "road_id")
    return joined.selectExpr(*calendar.ROAD_HOUR_COLS, zones.key, "ratio", *weighted)


def daily_zone_totals(emissions: DataFrame, overlay: DataFrame, key: str) -> DataFrame:
    """Return total grams per zone and date, with ``n_rows`` counting contributing hourly rows."""
    per_road = emissions.groupBy(*calendar.ROAD_DAY_COLS).agg(
        F.count("*").alias("n_rows"),
        *[sum_ignoring_missing(name).alias(name) for name in MEASURES],
    )
    weighted = [F.expr(f"sum({name} * ratio) AS {name}") for name in MEASURES]
    per_zone = per_road.join(overlay, "road_id").groupBy(key, *calendar.DATE_COLS)
    return per_zone.agg(*_sum_columns(["n_rows"]), *weighted)


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def _merge_day_bitmasks() -> Column:
    return F.expr("bit_or(days) AS days")


def _aggregate_months(monthly: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    n_days = F.expr("int(sum(bit_count(days))) AS n_days")
    return monthly.groupBy(*group_cols).agg(n_days, *_sum_columns(MEASURES))
