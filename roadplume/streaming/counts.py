"""Streaming jobs for camera uploads.

Like all streaming jobs in this package, they process the available files and return the output
table. Restarting with the same ``output_dir`` resumes from the checkpoint. Given a trigger
``interval`` such as ``"1 minute"``, they keep running. ``buckets`` is the number of hash
partitions per day; choose it so that each partition holds a few hundred megabytes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.functions import calendar
from roadplume.functions.calendar import DATE_COLS, ROAD_DAY_COLS, ROAD_HOUR_COLS, Date
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import counts, geocoding, matching, training
from roadplume.operators.joins import copartition, join_on_skewed_key
from roadplume.sources.stages import Stages
from roadplume.sources.tables import read_stream, read_table
from roadplume.streaming.incremental import DEFAULT_NUM_BUCKETS, IncrementalTable, run

_TASKS_PER_SITE = 32


def stream_new_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
    province: str | None = geocoding.PROVINCE,
    city: str | None = geocoding.CITY,
) -> DataFrame:
    """Append each site to ``new_sites`` when first seen, flagging whether it needs geocoding."""
    output_root = storage.resolve_output_dir(spark, output_dir)
    responses = geocoding.parse_usable_responses(
        read_table(spark, data_dir, "geocoder_responses")
    )
    geocoded_addresses = responses.selectExpr(
        "full_address", "true AS answered"
    ).distinct()
    # Deduplicate on a salted key first, so a skewed site sends only a few rows to its final task.
    sites = (
        read_stream(spark, data_dir, "camera_counts")
        .filter("site IS NOT NULL")
        .selectExpr("site", f"pmod(hash(ts, loaded_at), {_TASKS_PER_SITE}) AS lane")
        .dropDuplicates()
        .select("site")
        .dropDuplicates()
        .withColumn("full_address", geocoding.full_address(province, city))
        .join(geocoded_addresses, "full_address", "left")
        .selectExpr("site", "full_address", "answered IS NULL AS needs_lookup")
    )
    path = f"{output_root}/new_sites"
    run(
        sites.writeStream.format("parquet").option("path", path),
        f"{path}_checkpoint",
        interval,
    )
    return spark.read.schema(sites.schema).parquet(path)


def stream_hourly_site_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Incrementally update ``site_hours``, handling late and duplicate uploads.

    Invalid records are quarantined in ``site_hours_set_aside`` with their reject reasons.
    """
    path = f"{storage.resolve_output_dir(spark, output_dir)}/site_hours"
    uploads = read_stream(spark, data_dir, "camera_counts")

    def prepare_records(batch: DataFrame) -> DataFrame:
        time_cols = {
            "hour_start": calendar.hour_start("ts"),
            **calendar.date_parts("ts"),
        }
        return counts.sound_uploads(batch).select(*counts.RECORD).withColumns(time_cols)

    def aggregate_hourly(history: DataFrame, _dates: list[Date]) -> DataFrame:
        hourly_counts = counts.site_hours(counts.sound_records(history))
        return hourly_counts.withColumns(calendar.date_parts("hour_start"))

    key_cols = ["site", "hour_start", *DATE_COLS]
    table = IncrementalTable(
        spark, path, prepare_records(uploads), key_cols, aggregate_hourly, buckets
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        storage.write_table(
            counts.set_aside(batch), f"{path}_set_aside/batch_id={batch_id}"
        )
        table.add(prepare_records(batch), batch_id)

    run(uploads.writeStream.foreachBatch(process_batch), f"{path}_checkpoint", interval)
    return table.read().drop(*DATE_COLS)


def stream_faulty_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Maintain an alert in ``faulty_days`` for each road-day with zero counts in a congested hour.

    An alert is retracted when late-arriving counts show that there was traffic.
    """
    path = f"{storage.resolve_output_dir(spark, output_dir)}/faulty_days"
    cameras = read_table(spark, data_dir, "cameras")
    roads = read_table(spark, data_dir, "roads")
    matches = matching.camera_roads(cameras, roads, projection=projection)
    sites = Stages(spark, f"{path}_inputs").table(
        "sites", lambda: counts.site_roads(cameras, matches).dropna().drop("point_id")
    )
    congestion = read_table(spark, data_dir, "congestion")
    uploads = read_stream(spark, data_dir, "camera_counts")

    def join_to_roads(batch: DataFrame) -> DataFrame:
        records = counts.sound_uploads(batch).select(*counts.RECORD)
        joined = join_on_skewed_key(records, sites, "site", spread_by="ts")
        return joined.withColumns(calendar.hour_parts("ts"))

    def compute_alerts(history: DataFrame, dates: list[Date]) -> DataFrame:
        records, congestion_rows = copartition(
            ROAD_HOUR_COLS, history, congestion.filter(calendar.on_dates(dates))
        )
        volumes = counts.sum_per_road_hour(records.distinct())
        return (
            training.faulty_hours(congestion_rows, volumes)
            .groupBy(*ROAD_DAY_COLS)
            .agg(
                F.expr("int(count(*)) AS n_faulty_hours"),
                F.expr("min(hour) AS first_faulty_hour"),
            )
        )

    table = IncrementalTable(
        spark, path, join_to_roads(uploads), ROAD_DAY_COLS, compute_alerts, buckets
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(join_to_roads(batch), batch_id)

    run(uploads.writeStream.foreachBatch(process_batch), f"{path}_checkpoint", interval)
    return table.read()
