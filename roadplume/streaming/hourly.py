"""Streaming jobs for the hourly volume, congestion and emission feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.functions import traffic
from roadplume.functions.calendar import (
    DATE_COLS,
    MONTH_COLS,
    ROAD_DAY_COLS,
    ROAD_HOUR_COLS,
    Date,
)
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import emissions, overlay, road_features, training
from roadplume.operators.forest import ForestSettings
from roadplume.operators.grid import CELL_SIZE_M, Grid
from roadplume.plans.network import stored_models
from roadplume.plans.preparation import ModelInputs
from roadplume.sources.stages import Stages
from roadplume.sources.tables import read_stream, read_table
from roadplume.streaming.incremental import DEFAULT_NUM_BUCKETS, IncrementalTable, run


def stream_training_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Join the volume and congestion feeds into ``training_rows``, regardless of arrival order.

    A road-day is retracted as soon as its traffic counter is found to be faulty.
    """
    path = f"{storage.resolve_output_dir(spark, output_dir)}/training_rows"
    roads = read_table(spark, data_dir, "roads").select("road_id")
    volumes = read_stream(spark, data_dir, "road_volumes").selectExpr(
        "*", "true AS is_volume"
    )
    congestion = read_stream(spark, data_dir, "congestion").selectExpr(
        "*", "false AS is_volume"
    )
    feeds = volumes.unionByName(congestion, allowMissingColumns=True).filter(
        "road_id IS NOT NULL"
    )

    def join_feeds(history: DataFrame, _dates: list[Date]) -> DataFrame:
        congestion_rows = history.filter("NOT is_volume").select(
            *ROAD_HOUR_COLS, "cong"
        )
        volume_rows = history.filter("is_volume").select(
            *ROAD_HOUR_COLS, "small", "large"
        )
        return training.sound_pairs(congestion_rows, volume_rows).join(roads, "road_id")

    table = IncrementalTable(spark, path, feeds, ROAD_DAY_COLS, join_feeds, buckets)
    run(feeds.writeStream.foreachBatch(table.add), f"{path}_checkpoint", interval)
    return table.read()


def stream_grid_daily_emissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
    width: float = CELL_SIZE_M,
    height: float = CELL_SIZE_M,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Incrementally update the daily NOx totals per grid cell in ``cell_days``.

    The grid is fixed on the first run, so cell IDs stay stable when the road layer grows.
    """
    path = f"{storage.resolve_output_dir(spark, output_dir)}/cell_days"
    roads = read_table(spark, data_dir, "roads")
    overlay_lengths = Stages(spark, f"{path}_inputs").table(
        "overlay",
        lambda: overlay.overlay_grid(
            roads, Grid.covering(roads, width, height, projection)
        ),
    )
    hourly_emissions = read_stream(spark, data_dir, "emissions")
    key_cols = ["grid_id", *DATE_COLS]

    def compute_subtotals(batch: DataFrame) -> DataFrame:
        return emissions.daily_zone_totals(batch, overlay_lengths, "grid_id")

    def sum_subtotals(history: DataFrame, _dates: list[Date]) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n_rows", *emissions.MEASURES)]
        return history.groupBy(*key_cols).agg(*sums)

    table = IncrementalTable(
        spark,
        path,
        compute_subtotals(hourly_emissions),
        key_cols,
        sum_subtotals,
        buckets,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(compute_subtotals(batch), batch_id)

    run(
        hourly_emissions.writeStream.foreachBatch(process_batch),
        f"{path}_checkpoint",
        interval,
    )
    return table.read()


def stream_score_congestion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Estimate vehicle flows from the congestion feed and append them to ``live_flows``.

    The first run trains both models and saves them with the road principal components they were
    fitted on. Later runs load these, so all rows are scored consistently.
    """
    path = f"{storage.resolve_output_dir(spark, output_dir)}/live_flows"
    stages = Stages(spark, f"{path}_inputs")
    inputs = ModelInputs.read(spark, data_dir, pca=False)
    features = stages.table(
        "roads", lambda: road_features.reduce_to_components(inputs.features)
    )
    training_rows = ModelInputs(
        features, inputs.congestion, inputs.volumes
    ).learning_rows()

    congestion = read_stream(spark, data_dir, "congestion").dropna(subset="cong")
    # Repartition because scoring costs far more than a shuffle and a micro-batch may be one file.
    num_partitions = spark.sparkContext.defaultParallelism
    rows = training.scoring_rows(features, congestion).repartition(
        num_partitions, *ROAD_DAY_COLS
    )
    for model in stored_models(stages, training_rows, settings):
        rows = model.score(rows, model.target)
    flows = rows.withColumns(traffic.flows_by_vehicle()).select(
        *ROAD_HOUR_COLS, "cong", *training.TARGETS, "small_flow", "large_flow"
    )
    writer = (
        flows.writeStream.format("parquet")
        .partitionBy(*MONTH_COLS)
        .option("path", path)
    )
    run(writer, f"{path}_checkpoint", interval)
    return spark.read.schema(flows.schema).parquet(path).select(*flows.columns)
