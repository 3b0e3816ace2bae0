"""Jobs that derive flows, profiles and accuracy metrics from input volume and share predictions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadplume import storage
from roadplume.functions import traffic
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import (
    emission_model,
    evaluation,
    flows,
    layers,
    periods,
    training,
)
from roadplume.operators.emission_model import FleetChange
from roadplume.operators.joins import join_hourly
from roadplume.plans import spatial
from roadplume.plans.run_reports import report
from roadplume.sources import monthly_csv
from roadplume.sources.tables import read_table, table_path


def final_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Compute hourly small and large vehicle flows per road from the two prediction tables.

    Writes them with road names to ``final_flows`` by month and reports each month's vehicle mix.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    prediction_dfs = _read_prediction_tables(spark, data_dir, months)
    roads_df = read_table(spark, data_dir, "roads")
    flows_df = flows.vehicle_flows(flows.pair_predictions(*prediction_dfs), roads_df)
    published_df = monthly_csv.publish(
        flows_df, f"{output_root}/final_flows", months, prediction_dfs
    )
    report(
        flows.vehicle_mix(published_df, "small_flow", "large_flow"),
        output_root,
        "final_vehicle_mix",
    )
    return published_df


def vehicle_mix(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] | None = None
) -> DataFrame:
    """Return the counted and estimated share of large vehicles per month; they should be close."""
    road_days_df = training.summarize_road_days(
        read_table(spark, data_dir, "roads"),
        read_table(spark, data_dir, "congestion", months),
        read_table(spark, data_dir, "road_volumes", months),
    )
    counted_df = flows.vehicle_mix(
        road_days_df.filter("n_faulty = 0"), "small", "large", "n_pairs"
    )
    estimated_df = flows.vehicle_mix(
        _compute_flows(spark, data_dir, months), "small_flow", "large_flow"
    )
    return counted_df.selectExpr("'counted' AS source", "*").union(
        estimated_df.selectExpr("'estimated' AS source", "*")
    )


def traffic_profile(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] | None = None
) -> DataFrame:
    """Compute monthly mean flows by hour, and mean vehicle shares by road class and by weekday."""
    return flows.traffic_profile(_compute_flows(spark, data_dir, months))


def sample_road_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] | None = None,
    size: int = 10,
    seed: int = 26,
) -> DataFrame:
    """Compute mean flows by hour for ``size`` randomly sampled roads per month, as a spot check."""
    roads_df = read_table(spark, data_dir, "roads")
    return flows.sample_road_profiles(
        _load_predictions(spark, data_dir, months), roads_df, size, seed
    )


def region_vehicle_km(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] | None = None,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Compute the kilometres travelled by small and large vehicles per district and day."""
    lengths_df = spatial.overlay_regions(spark, data_dir, projection=projection)
    return flows.vehicle_km(
        _load_predictions(spark, data_dir, months), lengths_df, "region_id"
    )


def flows_to_emissions(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] | None = None,
    fleet: FleetChange = FleetChange(),
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Convert estimated flows to grams of NOx per road and hour, in the schema the map jobs read.

    The ``emission_factors`` depend on congestion, which is read from the ``congestion`` table and,
    if it exists, from ``congestion_backfill``.
    """
    roads_df = layers.measure_lines(read_table(spark, data_dir, "roads"), projection)
    volumes_df, shares_df = _read_prediction_tables(spark, data_dir, months)
    predictions_df = flows.pair_predictions(volumes_df, shares_df)
    flows_df = flows.vehicle_flows(
        predictions_df, roads_df, "road_class_code", "length_m"
    )
    congestion_df = read_table(spark, data_dir, "congestion")
    if storage.exists(spark, table_path(data_dir, "congestion_backfill")):
        congestion_df = congestion_df.union(
            read_table(spark, data_dir, "congestion_backfill")
        )
    factors_df = read_table(spark, data_dir, "emission_factors")
    dates = periods.collect_distinct_dates(volumes_df)
    return emission_model.estimate_emissions(
        flows_df, congestion_df, factors_df, dates, fleet
    )


def compare_emission_inventories(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] | None = None,
    projection: Projection = GAUSS_KRUGER_20,
) -> DataFrame:
    """Compare emissions modelled from flows with the ``emissions`` table, by month and class."""
    modelled_df = flows_to_emissions(
        spark, data_dir, months=months, projection=projection
    )
    reference_df = read_table(spark, data_dir, "emissions", months)
    roads_df = read_table(spark, data_dir, "roads")
    return emission_model.compare_inventories(modelled_df, reference_df, roads_df)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE, MSLE, RMSE and R-squared of input predictions against counts, per target."""
    return _evaluate_predictions(spark, data_dir, evaluation.error_metrics)


def calibration_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress predictions on ground truth per target, to reveal over- or underprediction."""
    return _evaluate_predictions(spark, data_dir, evaluation.calibration_line)


def _read_prediction_tables(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None
) -> list[DataFrame]:
    table_names = ("volume_predictions", "share_predictions")
    return [read_table(spark, data_dir, name, months) for name in table_names]


def _load_predictions(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None
) -> DataFrame:
    return flows.pair_predictions(*_read_prediction_tables(spark, data_dir, months))


def _compute_flows(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None
) -> DataFrame:
    roads_df = read_table(spark, data_dir, "roads")
    return flows.vehicle_flows(_load_predictions(spark, data_dir, months), roads_df)


def _evaluate_predictions(
    spark: SparkSession,
    data_dir: str,
    compute_metrics: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute metrics on each target's (truth, prediction) pairs for hours with nonzero traffic."""
    volumes_df = read_table(spark, data_dir, "road_volumes")
    counted_df = volumes_df.withColumns(traffic.target_columns()).filter("pcu != 0")

    def evaluate_target(target: str, table_name: str, prediction_col: str) -> DataFrame:
        predictions_df = read_table(spark, data_dir, table_name).dropna(
            subset=prediction_col
        )
        pairs_df = join_hourly(counted_df, predictions_df).selectExpr(
            f"double({target}) AS truth", f"{prediction_col} AS prediction"
        )
        return compute_metrics(pairs_df).selectExpr(f"'{target}' AS target", "*")

    return evaluate_target("pcu", "volume_predictions", "pred_pcu").union(
        evaluate_target("small_share", "share_predictions", "pred_share")
    )
