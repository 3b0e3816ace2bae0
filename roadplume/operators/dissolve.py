"""Dissolve the sections of each named road into one feature.

Lines are duplicates only if they have the same vertices in the same order; ``line_union`` also
merges overlaps. Unnamed roads are excluded.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roadplume.functions.formulas import quoted
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import layers, segments

# A feature is one value, which Spark limits to 2 GiB; a vertex takes up to 50 bytes as text.
MAX_FEATURE_VERTICES = 40_000_000


class FeatureTooLargeError(ValueError):
    """Raised when the roads sharing a name exceed the vertex limit for one feature."""


def summarise_by_name(
    roads: DataFrame, projection: Projection = GAUSS_KRUGER_20
) -> DataFrame:
    """Return each name's attributes with the count, vertex count and length of its distinct lines."""
    lines = _deduplicate_lines(roads).filter("line IS NOT NULL")
    line_features = lines.selectExpr("road_name", "array(line) AS geometry")
    measures = ["n_lines", "n_vertices", "length_m"]
    line_stats = (
        layers.measure_lines(line_features, projection)
        .groupBy("road_name")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    return (
        aggregate_name_attributes(roads)
        .join(line_stats, "road_name", "left")
        .fillna(0, measures)
    )


def aggregate_name_attributes(roads: DataFrame) -> DataFrame:
    """Return each name's lowest ``road_id``, first non-null attribute values and ``n_roads``."""
    attribute_cols = map(quoted, roads.drop("road_name", "road_id", "geometry").columns)
    aggs = [
        F.expr(f"min_by({c}, IF({c} IS NULL, NULL, road_id)) AS {c}")
        for c in attribute_cols
    ]
    by_name = roads.filter("road_name IS NOT NULL").groupBy("road_name")
    return by_name.agg(
        F.min("road_id").alias("road_id"), *aggs, F.count("*").alias("n_roads")
    )


def dissolve(
    roads: DataFrame, attributes: DataFrame | None = None, line: str = "line"
) -> DataFrame:
    """Join each name's distinct lines, in road order, to ``attributes`` as ``geometry``.

    ``attributes`` defaults to ``aggregate_name_attributes(roads)``. ``line`` is a SQL expression
    applied to each line before aggregation: encoding there runs across all tasks, so the task for a
    skewed name only concatenates the results. Raises ``FeatureTooLargeError`` if a name exceeds
    ``MAX_FEATURE_VERTICES``.
    """
    lines = _deduplicate_lines(roads)
    # Check the count with duplicates first: it avoids shuffling lines and nearly always suffices.
    if _find_oversized_feature(roads, "flatten(geometry)") and (
        oversized := _find_oversized_feature(lines, "line")
    ):
        raise FeatureTooLargeError(
            f"The roads named {oversized.road_name!r} have {oversized.n_vertices} vertices, too many for"
            " one feature. Give its stretches names of their own, or map it by road section."
        )
    geometries = (
        lines.selectExpr(
            "road_name", f"IF(line IS NULL, NULL, (place, {line} AS line)) AS placed"
        )
        .groupBy("road_name")
        .agg(F.expr("sort_array(collect_list(placed)).line AS geometry"))
    )
    attributes = aggregate_name_attributes(roads) if attributes is None else attributes
    return attributes.join(geometries, "road_name")


def _find_oversized_feature(df: DataFrame, vertices_expr: str) -> Row | None:
    sizes = df.groupBy("road_name").agg(
        F.expr(f"sum(array_size({vertices_expr})) AS n_vertices")
    )
    return sizes.filter(f"n_vertices > {MAX_FEATURE_VERTICES}").first()


def _deduplicate_lines(roads: DataFrame) -> DataFrame:
    """Return each name's distinct lines, with the position of their first occurrence as ``place``.

    Roads without lines produce one null line, so their name stays in the layer.
    """
    named_roads = roads.filter("road_name IS NOT NULL").select(
        "road_name", "road_id", "geometry"
    )
    return (
        segments.split_lines(named_roads)
        .groupBy("road_name", "line")
        .agg(F.expr("min(struct(road_id, line_no)) AS place"))
    )
