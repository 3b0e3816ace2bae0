"""Jobs that prepare road features, counts and congestion for the traffic models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadplume import storage
from roadplume.functions import traffic
from roadplume.functions.calendar import ROAD_DAY_COLS, ROAD_HOUR_COLS, Date
from roadplume.operators import (
    flows,
    ranking,
    road_features,
    sampling,
    scaling,
    training,
)
from roadplume.operators.forest import ForestSettings
from roadplume.parallel import repartition_if_small
from roadplume.plans.run_reports import report
from roadplume.sources import monthly_csv
from roadplume.sources.tables import read_table, read_with_attributes


@dataclass(frozen=True)
class ModelInputs:
    """Road features, congestion and vehicle counts used to build the training and scoring data."""

    features: DataFrame
    congestion: DataFrame
    volumes: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        months: Sequence[str] | None = None,
        pca: bool = True,
        extra_columns: bool = False,
    ) -> "ModelInputs":
        """Read the given months; ``pca`` reduces the road features to two principal components.

        ``extra_columns`` includes any additional numeric columns from the congestion table.
        """
        features = _read_road_features(spark, data_dir)
        return cls(
            road_features.reduce_to_components(features) if pca else features,
            read_table(
                spark, data_dir, "congestion", months, extra_numbers=extra_columns
            ),
            read_table(spark, data_dir, "road_volumes", months),
        )

    def training_rows(self) -> DataFrame:
        """Return observed road-hours with features, excluding road-days with a faulty counter."""
        return training.training_rows(self.features, self.congestion, self.volumes)

    def learning_rows(self) -> DataFrame:
        """Return the congested training rows, labeled with both targets."""
        return training.build_labeled_rows(self.features, self.congestion, self.volumes)

    def scoring_rows(self, dates: Sequence[Date] | None = None) -> DataFrame:
        """Return all road-hours with congestion data on ``dates`` (default: the training dates)."""
        if dates is None:
            dates = training.collect_training_dates(
                self.features, self.congestion, self.volumes
            )
        return training.scoring_rows(
            self.features, repartition_if_small(self.congestion, *ROAD_DAY_COLS), dates
        )

    def publish(
        self, df: DataFrame, path: str, months: Sequence[str] | None = None
    ) -> DataFrame:
        """Write a derived table, overwriting ``months`` (default: every month in the inputs)."""
        return monthly_csv.publish(df, path, months, [self.congestion, self.volumes])


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each road's features and min-max scale them to [0, 1]."""
    features = _read_road_features(spark, data_dir)
    return scaling.minmax_scale(features, road_features.get_feature_names(features))


def road_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each road's features to two principal components."""
    components = road_features.reduce_to_components(
        _read_road_features(spark, data_dir)
    )
    return components.drop("road_class_code")


def training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Join hourly counts with congestion and all road features, excluding faulty road-days.

    Writes the result by month to ``training`` and reports each month's vehicle mix.
    """
    inputs = ModelInputs.read(spark, data_dir, months, pca=False, extra_columns=True)
    return _publish_training(
        inputs, storage.resolve_output_dir(spark, output_dir), "training", months
    )


def training_table_pca(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Build the training table with two principal components in place of the road features.

    Writes the result by month to ``training_pca`` and reports each month's vehicle mix.
    """
    inputs = ModelInputs.read(spark, data_dir, months, extra_columns=True)
    output_root = storage.resolve_output_dir(spark, output_dir)
    return _publish_training(inputs, output_root, "training_pca", months)


def prediction_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[str] | None = None,
    pca: bool = True,
) -> DataFrame:
    """Build the model features for the road-hours to score, with or without observed counts.

    Writes the result by month to ``scoring``.
    """
    inputs = ModelInputs.read(spark, data_dir, months, pca, extra_columns=True)
    output_root = storage.resolve_output_dir(spark, output_dir)
    return inputs.publish(inputs.scoring_rows(), f"{output_root}/scoring", months)


def faulty_road_days(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] | None = None
) -> DataFrame:
    """Return the road-days excluded from training because a counter read zero during congestion."""
    table_names = ("congestion", "road_volumes")
    congestion, volumes = (
        read_table(spark, data_dir, name, months) for name in table_names
    )
    road_days = training.summarize_road_days(
        read_table(spark, data_dir, "roads"), congestion, volumes
    )
    return road_days.filter("n_faulty > 0").drop("small", "large")


def model_targets(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] | None = None
) -> DataFrame:
    """Return the observed, congested road-hours used to train the models, with both targets."""
    labeled_df = ModelInputs.read(spark, data_dir, months, pca=False).learning_rows()
    return labeled_df.select(*training.OBSERVED_COLUMNS, *training.TARGETS)


def prediction_scaffold(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] | None = None
) -> DataFrame:
    """Cross join roads with every hour of each date that has counts, and add calendar features."""
    volumes = read_table(spark, data_dir, "road_volumes", months)
    return training.build_scaffold(
        repartition_if_small(read_table(spark, data_dir, "roads"), "road_id"), volumes
    )


def standardize(
    spark: SparkSession, data_dir: str, *, months: Sequence[str] | None = None
) -> DataFrame:
    """Convert scoring features to z-scores using the labeled rows' mean and standard deviation."""
    inputs = ModelInputs.read(spark, data_dir, months)
    labeled_df = inputs.learning_rows()
    feature_cols = training.get_model_features(labeled_df)
    standardized_df = scaling.standardize(
        inputs.scoring_rows(), labeled_df, feature_cols
    )
    return standardized_df.select(
        *ROAD_HOUR_COLS, *[f"z_{name}" for name in feature_cols]
    )


def sample_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 100_000,
    seed: int = ForestSettings.seed,
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` congested road-hours."""
    congested_df = read_table(spark, data_dir, "congestion").filter(
        traffic.is_congested()
    )
    return sampling.sample(congested_df, size, seed)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = ForestSettings.test_fraction,
    seed: int = ForestSettings.seed,
) -> DataFrame:
    """Assign labeled rows to ``train`` or ``test`` using the same random split as the models."""
    observed_df = model_targets(spark, data_dir).drop(*training.TARGETS)
    return sampling.split(observed_df, test_fraction, seed)


def limit_scoring_rows(
    spark: SparkSession, data_dir: str, *, size: int = 9_999
) -> DataFrame:
    """Return the first ``size`` scoring rows of each month, for smoke testing a model."""
    inputs = ModelInputs.read(spark, data_dir, pca=False)
    dates = training.collect_training_dates(
        inputs.features, inputs.congestion, inputs.volumes
    )
    road_ids = inputs.features.select("road_id")
    scoring_df = training.scoring_rows(road_ids, inputs.congestion, dates).select(
        *ROAD_HOUR_COLS, "cong"
    )
    months = sorted({date[:2] for date in dates})
    return ranking.limit_rows_per_month(
        scoring_df, months, ["road_id", "day", "hour", "cong"], size
    )


def _read_road_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return road_features.clean_features(read_with_attributes(spark, data_dir, "roads"))


def _publish_training(
    inputs: ModelInputs, output_root: str, table_name: str, months: Sequence[str] | None
) -> DataFrame:
    training_df = inputs.publish(
        inputs.training_rows(), f"{output_root}/{table_name}", months
    )
    report(
        flows.vehicle_mix(training_df, "small", "large"),
        output_root,
        f"{table_name}_vehicle_mix",
    )
    return training_df
