"""Jobs that geocode cameras, match them to roads and aggregate their counts into road volumes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.functions import calendar
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import counts, geocoding, matching, overlay
from roadplume.operators.matching import SearchWindow
from roadplume.parallel import run_concurrently
from roadplume.plans import ingest
from roadplume.sources import geojson, monthly_csv
from roadplume.sources.deliveries import read_folder
from roadplume.sources.tables import read_table


def geocode_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    province: str | None = geocoding.PROVINCE,
    city: str | None = geocoding.CITY,
) -> DataFrame:
    """Geocode every site in the camera counts or the source workbooks.

    Writes a WGS-84 camera layer to ``sites`` for manual correction; sites that could not be
    geocoded have null geometry. Unreadable workbooks are listed in ``quarantine``.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    raw_counts = read_table(spark, data_dir, "camera_counts")
    sites = geocoding.get_distinct_sites(
        raw_counts, ingest.scan_workbooks(spark, data_dir, output_root)
    )
    responses = read_table(spark, data_dir, "geocoder_responses")
    geocoded = storage.materialize(
        geocoding.geocode(sites, responses, province, city), "sites"
    )
    geojson.write_cameras(geocoded, f"{output_root}/sites")
    return geocoded.drop("geometry", "point_id", "direction")


def locate_sites_on_roads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sites_dir: str | None = None,
    province: str | None = geocoding.PROVINCE,
    city: str | None = geocoding.CITY,
    window: SearchWindow = SearchWindow(),
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Geocode the sites in the count files and match them to roads; no camera layer is required.

    Cameras are loaded from the files written by ``geocode_sites``. After correcting these files
    manually, pass their directory as ``sites_dir`` to match them without geocoding again.
    Writes all cameras, matched or not, as WGS-84 GeoJSON to ``matched_sites``.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    if sites_dir is None:
        geocode_sites(spark, data_dir, output_root, province=province, city=city)
    files = read_folder(spark, str(sites_dir or f"{output_root}/sites"))
    features = ingest.load(
        geojson.read_cameras(files, keep_unplaced=True), output_root, "site_cameras"
    )
    cameras = features.selectExpr(
        "site", "point_id", "properties.status", "direction", "geometry"
    )
    roads = read_table(spark, data_dir, "roads")
    matched = _match_and_write_cameras(
        cameras, roads, window, projection, f"{output_root}/matched_sites"
    )
    return matched.selectExpr("site", "* EXCEPT (site)")


def roads_within_radius(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: float = 100.0,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Return every road within ``radius`` metres of each camera, with its distance."""
    cameras, roads = _read_cameras_and_roads(spark, data_dir)
    return matching.roads_within_radius(cameras, roads, radius, projection)


def clip_to_window(
    spark: SparkSession,
    data_dir: str,
    *,
    window: SearchWindow = SearchWindow(),
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Return each camera's candidate roads and their clipped lengths, for reviewing matches."""
    cameras, roads = _read_cameras_and_roads(spark, data_dir)
    candidates = matching.window_candidates(cameras, roads, window, projection).drop(
        "pieces"
    )
    candidates = storage.materialize(candidates, "candidates")
    best_matches = matching.longest_candidates(candidates).withColumnRenamed(
        "road_id", "winner"
    )
    return candidates.join(best_matches, "point_id").selectExpr(
        "* EXCEPT (winner)", "road_id = winner AS is_longest"
    )


def match_points_to_roads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: SearchWindow = SearchWindow(),
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Match and snap each camera to the road with the greatest length inside its search window.

    Writes all cameras, matched or not, as WGS-84 GeoJSON to ``matched_cameras``.
    """
    cameras, roads = _read_cameras_and_roads(spark, data_dir)
    path = f"{storage.resolve_output_dir(spark, output_dir)}/matched_cameras"
    return _match_and_write_cameras(cameras, roads, window, projection, path)


def hourly_road_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[str] | None = None,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Aggregate cleaned camera counts into small and large vehicle volumes per road and hour.

    Writes the volumes by month to ``road_volumes``, and rejected records with their reasons to
    ``set_aside_counts``.
    """
    site_road_lookup = _build_site_road_lookup(spark, data_dir, projection)
    raw_counts = read_table(spark, data_dir, "camera_counts", months)
    volumes = counts.road_hours(counts.sound_records(raw_counts), site_road_lookup)
    inputs = [raw_counts.withColumns(calendar.date_parts("ts"))]
    output_root = storage.resolve_output_dir(spark, output_dir)

    def write_volumes() -> DataFrame:
        return monthly_csv.publish(
            volumes, f"{output_root}/road_volumes", months, inputs
        )

    def write_rejects() -> None:
        rejects = counts.set_aside(raw_counts, site_road_lookup).withColumns(
            calendar.date_parts("ts")
        )
        monthly_csv.write_months(
            rejects, f"{output_root}/set_aside_counts", months, inputs
        )

    return run_concurrently(spark, [write_volumes, write_rejects])[0]


def workbook_road_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Aggregate workbook counts per road and hour, cleaned the same way as ``camera_counts``.

    Unreadable workbooks are listed in ``quarantine``.
    """
    raw_counts = ingest.scan_workbooks(spark, data_dir, output_dir)
    return counts.road_hours(
        counts.sound_records(raw_counts),
        _build_site_road_lookup(spark, data_dir, projection),
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, *, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Summarize each month's count records by outcome: counted, duplicate or rejection reason."""
    raw_counts = read_table(spark, data_dir, "camera_counts")
    return counts.reconcile(
        raw_counts, _build_site_road_lookup(spark, data_dir, projection)
    )


def region_camera_coverage(
    spark: SparkSession, data_dir: str, *, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Compute the share of each district's road length that is covered by cameras.

    Traffic on the remaining roads is modelled rather than measured.
    """
    cameras, roads = _read_cameras_and_roads(spark, data_dir)
    districts = read_table(spark, data_dir, "districts")
    matches = matching.camera_roads(cameras, roads, projection=projection)
    covered_roads = matches.selectExpr("road_id", "true AS covered").distinct()
    totals = (
        overlay.overlay_regions(roads, districts, projection=projection)
        .join(covered_roads, "road_id", "left")
        .groupBy("region_id")
        .agg(
            F.expr("count(*) AS n_roads"),
            F.expr("count(covered) AS n_covered"),
            F.expr("sum(length_m) / 1000 AS road_km"),
            F.expr("sum(IF(covered, length_m, 0)) / 1000 AS covered_km"),
        )
    )
    return (
        districts.select("region_id")
        .join(totals, "region_id", "left")
        .fillna(0)
        .selectExpr("*", "try_divide(covered_km, road_km) AS coverage")
    )


def _match_and_write_cameras(
    cameras: DataFrame,
    roads: DataFrame,
    window: SearchWindow,
    projection: Projection,
    path: str,
) -> DataFrame:
    matched = matching.match_points(cameras, roads, window, projection)
    matched = storage.materialize(matched, "matched")
    geojson.write_layer(matched, path, mode="overwrite")
    return matched.selectExpr(
        "* EXCEPT (geometry)", "geometry.x AS lng", "geometry.y AS lat"
    )


def _read_cameras_and_roads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cameras"), read_table(spark, data_dir, "roads")


def _build_site_road_lookup(
    spark: SparkSession, data_dir: str, projection: Projection
) -> DataFrame:
    cameras, roads = _read_cameras_and_roads(spark, data_dir)
    matches = matching.camera_roads(cameras, roads, projection=projection)
    return storage.materialize(counts.site_roads(cameras, matches), "sites")
