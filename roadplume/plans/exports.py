"""Jobs that export tables for downstream tools and return the data read back from the export."""

from pyspark.sql import DataFrame, SparkSession

from roadplume import storage
from roadplume.functions import calendar
from roadplume.functions.geometry import size_or_zero
from roadplume.operators import periods
from roadplume.sources import geojson, monthly_csv
from roadplume.sources.tables import read_table


def sink_monthly_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export hourly emissions by month to ``emissions``, then overwrite the earliest month.

    The overwrite simulates a later correction, which leaves the other months' files untouched.
    """
    path = f"{storage.resolve_output_dir(spark, output_dir)}/emissions"
    emissions = read_table(spark, data_dir, "emissions")
    monthly_csv.write_months(emissions, path)
    months_to_overwrite = [
        calendar.format_month(*m)
        for m in periods.collect_distinct_months(emissions)[:1]
    ]
    monthly_csv.write_months(
        emissions.filter(calendar.in_months(months_to_overwrite)), path
    )
    return monthly_csv.read_months(spark, path, emissions.schema)


def sink_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the road layer as GeoJSON to ``roads``."""
    path = f"{storage.resolve_output_dir(spark, output_dir)}/roads"
    geojson.write_layer(read_table(spark, data_dir, "roads"), path, mode="overwrite")
    return geojson.parse_features(geojson.read_feature_lines(spark, path)).selectExpr(
        "bigint(properties['road_id']) AS road_id",
        "properties['road_name'] AS road_name",
        "properties['road_class'] AS road_class",
        "geometry_type",
        f"{size_or_zero('flatten(geometry)')} AS n_lines",
        f"{size_or_zero('flatten(flatten(geometry))')} AS n_vertices",
        "feature",
    )
