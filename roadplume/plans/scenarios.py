"""Emission reports for scenario inputs: modelled traffic and planned districts."""

from pyspark.sql import DataFrame, SparkSession

from roadplume import storage
from roadplume.operators import emissions, layers, overlay
from roadplume.operators.emission_model import FleetChange
from roadplume.operators.emissions import OverlayZones, EmissionSums
from roadplume.plans import traffic
from roadplume.plans.ingest import load_latest_districts
from roadplume.plans.reports import MapSettings
from roadplume.sources.deliveries import read_raw_files
from roadplume.sources.headings import SourceColumnMapping
from roadplume.sources.tables import read_table


def modelled_grid_year_total(
    spark: SparkSession,
    data_dir: str,
    *,
    fleet: FleetChange = FleetChange(),
    settings: MapSettings = MapSettings(),
) -> DataFrame:
    """Compute annual tonnes of NOx per grid cell from the estimated flows.

    Pass a ``fleet`` with factors below 1 to see where a cleaner fleet would reduce emissions most.
    """
    hourly_df = traffic.flows_to_emissions(
        spark,
        data_dir,
        months=settings.months,
        fleet=fleet,
        projection=settings.projection,
    )
    grid_cells = settings.cells_over(read_table(spark, data_dir, "roads"))
    return emissions.annual_total(EmissionSums.of(hourly_df), grid_cells)


def planned_zone_density(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: MapSettings = MapSettings(),
    headings: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Compute annual tonnes of NOx per square kilometre for each planned district in ``zones``.

    Uses the latest geometry for each name. Zones may overlap, and each is allocated all the
    traffic within it. Invalid files and records are listed in ``quarantine``.
    """
    raw_files = read_raw_files(spark, data_dir, "zones")
    latest_df = load_latest_districts(
        raw_files, output_dir, headings, settings.projection
    )
    zones_df = storage.materialize(latest_df, "plans")
    roads_df = read_table(spark, data_dir, "roads")
    lengths_df = overlay.overlay_regions(
        roads_df, zones_df, projection=settings.projection
    )
    emission_sums = EmissionSums.of(
        read_table(spark, data_dir, "emissions", settings.months)
    )
    annual_df = emissions.annual_total(
        emission_sums, OverlayZones(lengths_df, "region_id")
    )
    return emissions.per_square_km(
        annual_df, layers.measure_polygons(zones_df, settings.projection)
    )
