"""Jobs that report NOx emissions per grid cell, district and road name."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import dissolve, emissions, overlay, ranking
from roadplume.operators.emissions import (
    OverlayZones,
    EmissionSums,
    RoadNameZones,
    Zones,
)
from roadplume.operators.grid import CELL_SIZE_M, Grid
from roadplume.parallel import run_concurrently
from roadplume.plans import spatial
from roadplume.sources import geojson
from roadplume.sources.tables import read_table


@dataclass(frozen=True)
class MapSettings:
    """Map configuration: months, grid, projection, and report scaling and labeling.

    Daily reports are scaled to ``days`` average days of each day type; 1 gives kilograms per day.
    ``profile_date`` sets the date of the hourly profile timestamps and does not filter the data.
    """

    months: Sequence[str] | None = None
    cell_width: float = CELL_SIZE_M
    cell_height: float = CELL_SIZE_M
    days: float = emissions.DAYS_PER_YEAR
    profile_date: datetime.date = emissions.PROFILE_DATE
    projection: Projection = GAUSS_KRUGER_20

    def grid_over(self, roads: DataFrame) -> Grid:
        """Build a grid covering ``roads`` with the configured cell size and projection."""
        return Grid.covering(roads, self.cell_width, self.cell_height, self.projection)

    def cells_over(self, roads: DataFrame) -> OverlayZones:
        """Overlay ``roads`` on the grid and return its cells as report zones."""
        return OverlayZones(
            overlay.overlay_grid(roads, self.grid_over(roads)), "grid_id"
        )


def apportion_by_length(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Apportion each road-hour's emissions among the grid cells that the road intersects."""
    emissions_df = read_table(spark, data_dir, "emissions", settings.months)
    return emissions.apportion(
        emissions_df, settings.cells_over(read_table(spark, data_dir, "roads"))
    )


def apportion_by_district(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Apportion each road-hour's emissions among the districts that the road intersects."""
    emissions_df = read_table(spark, data_dir, "emissions", settings.months)
    return emissions.apportion(
        emissions_df, _build_district_zones(spark, data_dir, settings)
    )


def grid_year_total(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute annual NOx in tonnes per grid cell."""
    return emissions.annual_total(*_load_grid_inputs(spark, data_dir, settings))


def grid_day_average(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute NOx in kilograms per grid cell for average weekdays and weekend days."""
    return emissions.day_average(
        *_load_grid_inputs(spark, data_dir, settings), settings.days
    )


def grid_peak_hour_average(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute average morning and evening peak-hour NOx in grams per grid cell."""
    return emissions.peak_hour_average(*_load_grid_inputs(spark, data_dir, settings))


def grid_hourly_profile(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute average NOx in grams per grid cell and hour, for weekdays and weekends."""
    return emissions.hourly_profile(
        *_load_grid_inputs(spark, data_dir, settings), settings.profile_date
    )


def region_year_density(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute annual NOx density in t/km² per district."""
    report = emissions.annual_total(*_load_district_inputs(spark, data_dir, settings))
    return _compute_density(report, data_dir, settings)


def region_day_density(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute NOx density in kg/km² per district for average weekdays and weekend days."""
    report = emissions.day_average(
        *_load_district_inputs(spark, data_dir, settings), settings.days
    )
    return _compute_density(report, data_dir, settings)


def region_peak_density(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute average peak-hour NOx density in g/km² per district."""
    report = emissions.peak_hour_average(
        *_load_district_inputs(spark, data_dir, settings)
    )
    return _compute_density(report, data_dir, settings)


def region_hourly_density(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute average NOx density in g/km² per district and hour, for weekdays and weekends."""
    sums, districts = _load_district_inputs(spark, data_dir, settings)
    report = emissions.hourly_profile(sums, districts, settings.profile_date)
    return _compute_density(report, data_dir, settings)


def road_year_total(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: MapSettings = MapSettings(),
) -> DataFrame:
    """Compute annual NOx in tonnes per road name.

    Writes the totals and dissolved road geometry as WGS-84 GeoJSON to ``road_year_total``. Also
    writes the grid covering the roads to ``grid``, with coordinates in metres.
    """
    sums, road_zones = _load_road_name_inputs(spark, data_dir, settings)
    output_root = storage.resolve_output_dir(spark, output_dir)

    def write_totals() -> DataFrame:
        totals = storage.materialize(emissions.annual_total(sums, road_zones), "totals")
        layer = dissolve.dissolve(road_zones.roads, totals, geojson.LINE_JSON_EXPR)
        geojson.write_layer(layer, f"{output_root}/road_year_total", mode="overwrite")
        return totals

    def write_grid() -> None:
        cells = (
            settings.grid_over(road_zones.roads)
            .cells(spark)
            .select("grid_id", "geometry")
        )
        geojson.write_layer(
            cells, f"{output_root}/grid", settings.projection.crs, mode="overwrite"
        )

    return run_concurrently(spark, [write_totals, write_grid])[0]


def road_day_average(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute NOx in kilograms per road name for average weekdays and weekend days."""
    return emissions.day_average(
        *_load_road_name_inputs(spark, data_dir, settings), settings.days
    )


def road_peak_hour_average(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute average morning and evening peak-hour NOx in grams per road name."""
    return emissions.peak_hour_average(
        *_load_road_name_inputs(spark, data_dir, settings)
    )


def road_hourly_profile(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Compute average NOx in grams per road name and hour, for weekdays and weekends."""
    return emissions.hourly_profile(
        *_load_road_name_inputs(spark, data_dir, settings), settings.profile_date
    )


def emission_mass_balance(
    spark: SparkSession, data_dir: str, *, settings: MapSettings = MapSettings()
) -> DataFrame:
    """Reconcile the grid, district and road name maps against total annual NOx.

    Emissions from unknown roads and from road length outside all districts are left unmapped.
    A road reported under two names is counted twice.
    """
    sums, road_zones = _load_road_name_inputs(spark, data_dir, settings)
    sums = EmissionSums(
        sums.unit, storage.materialize(sums.monthly, "monthly"), sums.hourly
    )
    cells = settings.cells_over(road_zones.roads)
    districts = _build_district_zones(spark, data_dir, settings)

    def summarize_layer(layer: str, zones: Zones) -> DataFrame:
        return emissions.annual_total(sums, zones).selectExpr(
            f"'{layer}' AS layer",
            "count(*) AS n_zones",
            "coalesce(sum(total_t), 0D) AS mapped_t",
        )

    grand_total = (
        _compute_annual_road_totals(sums)
        .selectExpr("coalesce(sum(total_t), 0D)")
        .scalar()
    )
    return (
        summarize_layer("grid", cells)
        .union(summarize_layer("region", districts))
        .union(summarize_layer("road", road_zones))
        .select("layer", "n_zones", grand_total.alias("all_t"), "mapped_t")
        .selectExpr("*", "try_divide(mapped_t, all_t) AS mapped_share")
    )


def emission_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 10,
    settings: MapSettings = MapSettings(),
) -> DataFrame:
    """Return the top ``size`` road sections by annual NOx emitted within each district.

    Totals are rounded to the nearest gram for ranking, so floating-point error cannot reorder ties.
    """
    sums, districts = _load_district_inputs(spark, data_dir, settings)
    sections = _compute_annual_road_totals(sums).join(districts.overlay, "road_id")
    sections = sections.selectExpr("region_id", "road_id", "total_t * ratio AS total_t")
    sections = storage.materialize(sections, "sections")
    district_totals = sections.groupBy("region_id").agg(
        F.sum("total_t").alias("region_t")
    )
    order_by = [F.round("total_t", 6).desc(), "road_id"]
    return (
        ranking.top_n_per_group(sections, ["region_id"], order_by, size)
        .join(district_totals, "region_id")
        .join(read_table(spark, data_dir, "roads"), "road_id")
        .withColumn("region_share", F.try_divide("total_t", "region_t"))
        .select("region_id", "rank", "road_id", "road_name", "total_t", "region_share")
    )


def _build_district_zones(
    spark: SparkSession, data_dir: str, settings: MapSettings
) -> OverlayZones:
    lengths = spatial.overlay_regions(spark, data_dir, projection=settings.projection)
    return OverlayZones(storage.materialize(lengths, "overlay"), "region_id")


def _load_grid_inputs(
    spark: SparkSession, data_dir: str, settings: MapSettings
) -> tuple[EmissionSums, OverlayZones]:
    emissions_df = read_table(spark, data_dir, "emissions", settings.months)
    return EmissionSums.of(emissions_df), settings.cells_over(
        read_table(spark, data_dir, "roads")
    )


def _load_district_inputs(
    spark: SparkSession, data_dir: str, settings: MapSettings
) -> tuple[EmissionSums, OverlayZones]:
    emissions_df = read_table(spark, data_dir, "emissions", settings.months)
    return EmissionSums.of(emissions_df), _build_district_zones(
        spark, data_dir, settings
    )


def _load_road_name_inputs(
    spark: SparkSession, data_dir: str, settings: MapSettings
) -> tuple[EmissionSums, RoadNameZones]:
    emissions_df = read_table(spark, data_dir, "emissions", settings.months)
    road_zones = RoadNameZones(read_table(spark, data_dir, "roads"))
    return EmissionSums.of(emissions_df, road_zones.unit), road_zones


def _compute_density(
    report: DataFrame, data_dir: str, settings: MapSettings
) -> DataFrame:
    areas = spatial.polygon_area(
        report.sparkSession, data_dir, projection=settings.projection
    )
    return emissions.per_square_km(report, areas)


def _compute_annual_road_totals(sums: EmissionSums) -> DataFrame:
    daily_means = sums.per(emissions.ROAD_UNIT).daily_means()
    return emissions.convert_grams(
        daily_means, "t", emissions.DAILY_GRAMS_TO_ANNUAL_TONNES
    )
