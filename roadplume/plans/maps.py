"""Job that publishes all emission maps in a single run."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.operators import dissolve, emissions, layers, overlay
from roadplume.operators.emissions import (
    OverlayZones,
    EmissionSums,
    RoadNameZones,
    Zones,
)
from roadplume.parallel import run_concurrently, estimate_num_partitions
from roadplume.plans.reports import MapSettings
from roadplume.sources import geojson
from roadplume.sources.tables import read_table, read_with_attributes

LAYERS = ("grid", "region", "road")
REPORTS = ("year", "day", "peak", "hourly_weekday", "hourly_weekend")

_ZONE_KEYS = ("grid_id", "region_id", "road_name")
_TOTALS = [
    f"total_{unit}{suffix}" for unit in ("t", "kg", "g") for suffix in ("", "_per_km2")
]


@dataclass(frozen=True)
class _BaseLayer:
    """A layer's zones and a function adding zone attributes and encoded WGS-84 geometry to a report."""

    name: str
    zones: Zones
    to_map: Callable[[DataFrame], DataFrame]


def publish_emission_maps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: MapSettings = MapSettings(),
) -> DataFrame:
    """Write five reports each for grid cells, districts and road names, and return their index.

    The maps are written as WGS-84 GeoJSON under ``maps`` and overwritten on each run. The index is
    built by reading the output back, so it reflects what a GIS tool will load.
    """
    roads = read_table(spark, data_dir, "roads")
    districts = read_with_attributes(spark, data_dir, "districts")
    emissions_df = read_table(spark, data_dir, "emissions", settings.months)
    sums = EmissionSums.of(emissions_df, emissions.NAMED_ROAD_UNIT)
    monthly, hourly, *base_layers = run_concurrently(
        spark,
        [
            partial(storage.materialize, sums.monthly, "monthly"),
            partial(storage.materialize, sums.hourly, "hourly"),
            partial(_build_grid_layer, roads, settings),
            partial(_build_region_layer, roads, districts, settings),
            partial(_build_road_layer, roads),
        ],
    )
    # Repartition by road_id so each report's aggregation and zone join share one shuffle.
    num_partitions = estimate_num_partitions(emissions_df)
    sums = EmissionSums(
        sums.unit,
        *(df.repartition(num_partitions, "road_id") for df in (monthly, hourly)),
    )
    features = reduce(
        DataFrame.union,
        [_build_map_features(sums, layer, settings) for layer in base_layers],
    )
    path = f"{storage.resolve_output_dir(spark, output_dir)}/maps"
    with storage.unsorted_writes(spark):
        features.write.partitionBy("layer", "report").mode("overwrite").text(path)
    return _count_written_features(spark, path)


def _build_grid_layer(roads: DataFrame, settings: MapSettings) -> _BaseLayer:
    grid = settings.grid_over(roads)
    lengths = storage.materialize(overlay.overlay_grid(roads, grid), "overlay")
    intersected_cells = grid.outline(lengths.select("grid_id").distinct()).select(
        "grid_id", "geometry"
    )
    geometries = _materialize_encoded_geometry(
        layers.to_degrees(intersected_cells, settings.projection)
    )
    zones = OverlayZones(lengths, "grid_id")
    return _BaseLayer("grid", zones, lambda report: report.join(geometries, zones.key))


def _build_region_layer(
    roads: DataFrame, districts: DataFrame, settings: MapSettings
) -> _BaseLayer:
    lengths = overlay.overlay_regions(roads, districts, projection=settings.projection)
    zones = OverlayZones(storage.materialize(lengths, "overlay"), "region_id")
    geometries = _materialize_encoded_geometry(
        layers.measure_polygons(districts, settings.projection)
    )

    def to_map(report: DataFrame) -> DataFrame:
        return emissions.per_square_km(report, geometries).join(geometries, zones.key)

    return _BaseLayer("region", zones, to_map)


def _build_road_layer(roads: DataFrame) -> _BaseLayer:
    geometries = _materialize_encoded_geometry(
        dissolve.dissolve(roads, line=geojson.LINE_JSON_EXPR)
    )
    return _BaseLayer(
        "road",
        RoadNameZones(roads),
        lambda report: report.join(geometries, "road_name"),
    )


def _materialize_encoded_geometry(layer: DataFrame) -> DataFrame:
    return storage.materialize(geojson.encode_geometry(layer), "outlines")


def _build_map_features(
    sums: EmissionSums, layer: _BaseLayer, settings: MapSettings
) -> DataFrame:
    """Build the GeoJSON features for a layer's five maps, tagged with ``layer`` and ``report``."""
    zones = layer.zones
    reports = {
        "'year'": emissions.annual_total(sums, zones),
        "'day'": emissions.day_average(sums, zones, settings.days),
        "'peak'": emissions.peak_hour_average(sums, zones),
        "'hourly_' || day_type": emissions.hourly_profile(
            sums, zones, settings.profile_date
        ),
    }

    def encode_report(report_name_expr: str, report: DataFrame) -> DataFrame:
        map_df = layer.to_map(report)
        property_cols = [name for name in map_df.columns if name != "geometry"]
        return map_df.select(
            F.lit(layer.name).alias("layer"),
            F.expr(report_name_expr).alias("report"),
            geojson.encode_feature(property_cols),
        )

    return reduce(DataFrame.union, [encode_report(*entry) for entry in reports.items()])


def _count_written_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the written maps and return each one's feature count, zone count and sum of totals."""
    fields = [f"{key} string" for key in _ZONE_KEYS] + [
        f"{name} double" for name in _TOTALS
    ]
    feature_schema = f"properties struct<{', '.join(fields)}>"
    map_stats = (
        spark.read.text(path, recursiveFileLookup=True)
        .select(
            F.regexp_extract(
                "_metadata.file_path", "(maps/[^/]+/[^/]+)/[^/]+$", 1
            ).alias("path"),
            F.from_json("value", feature_schema).alias("feature"),
        )
        .select("path", "feature.properties.*")
        .groupBy("path")
        .agg(
            F.expr("count(*) AS n_features"),
            F.expr(f"count(DISTINCT coalesce({', '.join(_ZONE_KEYS)})) AS n_zones"),
            F.expr(f"sum(coalesce({', '.join(_TOTALS)})) AS total_sum"),
        )
    )
    return (
        spark.range(1)
        .select(F.explode(F.lit(list(LAYERS))).alias("layer"))
        .withColumn("report", F.explode(F.lit(list(REPORTS))))
        .selectExpr("*", "concat('maps/layer=', layer, '/report=', report) AS path")
        .join(map_stats, "path", "left")
        .fillna(0)
        .selectExpr("* EXCEPT (path)", "path")
    )
