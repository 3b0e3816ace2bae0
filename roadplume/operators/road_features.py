"""Prepare road attributes as model features."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from roadplume.functions import traffic
from roadplume.functions.formulas import quoted
from roadplume.operators import scaling

# Road layer metadata columns excluded from the features even if numeric (case-insensitive).
NON_FEATURE_COLUMNS = (
    "index",
    "intersection",
    "LaneNum",
    "lane_num",
    "uniqueID",
    "tag",
    "CarNum2",
    "quxian",
    "Shape_Leng",
)

PCA_COLUMNS = ("road0", "road1")


def clean_features(
    roads: DataFrame, excluded: Collection[str] = NON_FEATURE_COLUMNS
) -> DataFrame:
    """Select ``road_id``, ``road_class_code`` and numeric features, filling null and NaN with 0."""
    excluded_names = {
        name.lower() for name in (*excluded, "road_id", "road_class_code")
    }
    numeric_cols = [
        quoted(field.name)
        for field in roads.schema
        if isinstance(field.dataType, NumericType)
        and field.name.lower() not in excluded_names
    ]
    return roads.withColumn("road_class_code", traffic.road_class_code()).selectExpr(
        "road_id",
        "road_class_code",
        *[
            f"coalesce(nanvl(double({name}), NULL), 0D) AS {name}"
            for name in numeric_cols
        ],
    )


def get_feature_names(features: DataFrame) -> list[str]:
    """Return the feature column names of a DataFrame produced by ``clean_features``."""
    return [name for name in features.columns if name != "road_id"]


def reduce_to_components(features: DataFrame) -> DataFrame:
    """Reduce features to ``road0`` and ``road1`` with PCA, keeping the class code for reports."""
    pca_df = scaling.add_principal_components(
        features, get_feature_names(features), PCA_COLUMNS
    )
    return pca_df.select("road_id", "road_class_code", *PCA_COLUMNS)
