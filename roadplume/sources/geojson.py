"""Read and write GeoJSON as feature collections or newline-delimited features.

A feature collection is a single JSON value, so only one task can read or write it. Newline-delimited
features (GeoJSONSeq, supported by GDAL and QGIS) can be processed in parallel.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.functions import geometry
from roadplume.functions.formulas import let, quoted, with_column_evaluated_once
from roadplume.functions.values import parse_strict_json, parse_bigint
from roadplume.operators.layers import get_nesting_depth
from roadplume.sources.deliveries import flag_rejects

# SQL that serializes one ``line``'s coordinates. An array of these strings is valid line geometry.
LINE_JSON_EXPR = "to_json(transform(line, p -> array(p.x, p.y)))"

# Number of array levels enclosing a position in each geometry type's coordinates.
_NESTING_DEPTH = {
    "Point": 0,
    "LineString": 1,
    "MultiLineString": 2,
    "Polygon": 2,
    "MultiPolygon": 3,
}
_FEATURE_SCHEMA = (
    "properties map<string, string>, geometry struct<type: string, coordinates: string>"
)
# Chunk size used to distribute a large file's features across tasks.
_FEATURES_PER_CHUNK = 1_000
_FEATURES_PER_COLLECTION = 20_000


def read_collections(files: DataFrame) -> DataFrame:
    """Read ``.geojson`` files into one row per feature, parsed by ``parse_features``.

    Rows include ``path``, ``modified_at`` and ``feature_no``. A file that is not a valid UTF-8
    feature collection yields a single row with a reject ``reason``.
    """
    text_sql = r"regexp_replace(try_validate_utf8(string(content)), r'^\uFEFF', '')"
    collections = with_column_evaluated_once(
        files.filter(F.col("path").endswith(".geojson")),
        "collection",
        parse_strict_json(text_sql, "struct<type: string, features: array<string>>"),
    ).selectExpr(
        "path",
        "modified_at",
        "IF(collection.type = 'FeatureCollection', collection.features, NULL) AS features",
    )
    features = collections.selectExpr(
        "*", "IF(features IS NULL, 'not_a_feature_collection', NULL) AS reason"
    ).selectExpr(
        "* EXCEPT (features)",
        "posexplode(coalesce(features, array(NULL))) AS (position, feature)",
    )
    numbered = features.selectExpr("* EXCEPT (position)", "position + 1 AS feature_no")
    repartitioned = numbered.repartition(
        "path", F.expr(f"feature_no DIV {_FEATURES_PER_CHUNK}")
    )
    return parse_features(repartitioned).drop("feature")


def read_cameras(files: DataFrame, *, keep_unplaced: bool = False) -> DataFrame:
    """Read cameras with a point ``geometry``, setting a reject ``reason`` if the ID or point is missing.

    With ``keep_unplaced``, features with null geometry are kept as cameras without a position.
    """
    features = read_collections(files).withColumns(extract_camera_properties())
    features = flag_rejects(features, "point_id IS NULL", "no_point_id")
    is_not_point = f"nvl(geometry_type != 'Point', {not keep_unplaced})"
    features = flag_rejects(features, is_not_point, "not_a_point")
    return features.withColumn("geometry", F.expr("get(flatten(flatten(geometry)), 0)"))


def write_cameras(cameras: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``.geojson`` feature collections readable by ``read_cameras``.

    Each file is kept small enough to open and edit by hand.
    """
    layer = cameras.withColumnsRenamed({"point_id": "PntID", "site": "address"})
    feature = encode_feature([name for name in layer.columns if name != "geometry"])
    features = F.array_join(F.sort_array(F.collect_list(feature)), ",\n")
    collection_json = F.concat(
        F.lit('{"type":"FeatureCollection","features":[\n'), features, F.lit("\n]}")
    )
    file_no = F.pmod(
        F.hash("PntID"), F.lit(layer.count() // _FEATURES_PER_COLLECTION + 1)
    )
    collections = (
        encode_geometry(layer)
        .groupBy(file_no)
        .agg(collection_json.alias("text"))
        .select("text")
    )
    collections.write.option("maxRecordsPerFile", 1).mode("overwrite").text(path)
    storage.change_extension(layer.sparkSession, path, ".txt", ".geojson")


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_layer`` output as ``feature`` JSON strings, plus any partition columns."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "feature")


def parse_features(df: DataFrame) -> DataFrame:
    """Parse the JSON in ``feature``, adding ``properties``, ``geometry_type`` and ``geometry``.

    All geometry types are normalized to MultiPolygon nesting, and Z coordinates are dropped. Both
    geometry columns are null for a null, empty, malformed or unsupported geometry.
    """
    cases = " ".join(
        f"WHEN '{geometry_type}' THEN '{'[' * (3 - depth)}' || parsed.geometry.coordinates"
        f" || '{']' * (3 - depth)}'"
        for geometry_type, depth in _NESTING_DEPTH.items()
    )
    nested_json = f"CASE parsed.geometry.type {cases} END"
    coordinates = f"from_json({nested_json}, 'array<array<array<array<double>>>>')"
    positions = "flatten(flatten(numbers))"
    vertices = geometry.map_vertices(
        "numbers", 3, lambda p: geometry.point(f"{p}[0]", f"{p}[1]")
    )
    is_valid = f"""array_size({positions}) > 0
        AND forall({positions}, p -> get(p, 0) IS NOT NULL AND get(p, 1) IS NOT NULL)"""
    parsed = with_column_evaluated_once(
        df, "parsed", F.from_json("feature", _FEATURE_SCHEMA)
    )
    geometry_expr = F.expr(
        let("numbers", coordinates, f"IF({is_valid}, {vertices}, NULL)")
    )
    return with_column_evaluated_once(parsed, "geometry", geometry_expr).selectExpr(
        "* EXCEPT (parsed, geometry)",
        "parsed.properties",
        "IF(geometry IS NULL, NULL, parsed.geometry.type) AS geometry_type",
        "geometry",
    )


def extract_camera_properties() -> dict[str, Column]:
    """Return expressions that extract the camera columns from a feature's ``properties``."""
    return {
        "point_id": parse_bigint("properties['PntID']"),
        "site": F.expr("properties['address']"),
        "direction": F.expr("properties['direction']"),
    }


def write_layer(
    layer: DataFrame, path: str, crs: str | None = None, mode: str = "errorifexists"
) -> None:
    """Write a layer as UTF-8 GeoJSONSeq, with all columns except ``geometry`` as properties.

    ``crs`` names the coordinate reference system if the layer is not in WGS-84.
    """
    properties = [name for name in layer.columns if name != "geometry"]
    encode_geometry(layer).select(encode_feature(properties, crs)).write.mode(
        mode
    ).text(path)


def encode_geometry(layer: DataFrame) -> DataFrame:
    """Serialize ``geometry`` to GeoJSON, or null if it is empty or missing a coordinate.

    A single line or polygon uses the single-part type. Ring winding order follows RFC 7946.
    """

    def to_geojson_sql(geometry_type: str, coordinates: str) -> str:
        return f"to_json(named_struct('type', '{geometry_type}', 'coordinates', {coordinates}))"

    if dict(layer.dtypes)["geometry"] == "array<string>":
        lines = F.array_join("geometry", ",")
        count = F.array_size("geometry")
        single_part = F.concat(
            F.lit('{"type":"LineString","coordinates":'), lines, F.lit("}")
        )
        multi_part = F.concat(
            F.lit('{"type":"MultiLineString","coordinates":['), lines, F.lit("]}")
        )
        return layer.withColumn(
            "geometry", F.when(count == 1, single_part).when(count > 1, multi_part)
        )

    depth = get_nesting_depth(layer)
    if depth == 0:
        is_finite = "abs(geometry.x + geometry.y) < double('Infinity')"
        point = to_geojson_sql("Point", "array(geometry.x, geometry.y)")
        return layer.withColumn("geometry", F.expr(f"IF({is_finite}, {point}, NULL)"))

    geometry_type, geometry_sql = "LineString", "geometry"
    if depth == 3:
        oriented_ring = (
            f"IF(({geometry.signed_area('ring')} < 0) = (r = 0), reverse(ring), ring)"
        )
        geometry_type = "Polygon"
        geometry_sql = f"transform(geometry, rings -> transform(rings, (ring, r) -> {oriented_ring}))"
    encoded = let(
        "parts",
        geometry.map_vertices(geometry_sql, depth, lambda p: f"array({p}.x, {p}.y)"),
        f"""CASE WHEN array_size(parts) = 1 THEN {to_geojson_sql(geometry_type, "parts[0]")}
                 WHEN array_size(parts) > 1 THEN {to_geojson_sql(f"Multi{geometry_type}", "parts")} END""",
    )
    return layer.withColumn("geometry", F.expr(encoded))


def encode_feature(properties: Sequence[str], crs: str | None = None) -> Column:
    """Build a GeoJSON Feature from the ``properties`` columns and the output of ``encode_geometry``.

    Geometry encoding is a separate step so a geometry shared by many features is encoded only once.
    """
    prefix = '{"type":"Feature",'
    if crs:
        prefix += f'"crs":{json.dumps({"type": "name", "properties": {"name": crs}})},'
    properties_json = F.to_json(
        F.struct(*map(quoted, properties)), {"ignoreNullFields": "false"}
    )
    geometry_suffix = F.expr(
        """concat(',"geometry":', coalesce(geometry, 'null'), '}')"""
    )
    return F.concat(
        F.lit(f'{prefix}"properties":'), properties_json, geometry_suffix
    ).alias("feature")
