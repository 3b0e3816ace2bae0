"""Geocode traffic count sites from stored geocoding API responses. No API calls are made."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadplume.functions import geometry
from roadplume.functions.formulas import with_column_evaluated_once
from roadplume.functions.values import parse_strict_json
from roadplume.operators import layers

PROVINCE = "云岫省"
CITY = "澜汀市"
# Heading values used in the count tables for north-south and east-west traffic.
NORTH_SOUTH = ("由南向北", "由北向南")
EAST_WEST = ("由东向西", "由西向东")

_SCORE_FIELDS = ("precise", "confidence", "comprehension")
_DETAIL_FIELDS = (*_SCORE_FIELDS, "level")
# Parse values as variants to distinguish numeric strings from JSON numbers.
_RESPONSE_SCHEMA = """struct<result: struct<location: struct<lng: variant, lat: variant>,
    precise: variant, confidence: variant, comprehension: variant, level: variant>>"""


def full_address(province: str | None = PROVINCE, city: str | None = CITY) -> Column:
    """Build the lookup address for ``site``; the province and city prefixes are optional."""
    return F.concat(F.lit((province or "") + (city or "")), "site")


def get_distinct_sites(*tables: DataFrame) -> DataFrame:
    """Return one camera row, without coordinates, per non-null ``site`` in the count tables.

    ``direction`` is ``NS`` or ``EW`` by majority vote of the site's headings, and null on a tie.
    ``point_id`` is unique, derived from the site name, and small enough for any JSON tool.
    """
    heading = F.col("site_direction")
    vote = (
        F.when(heading.isin(*NORTH_SOUTH), 1)
        .when(heading.isin(*EAST_WEST), -1)
        .alias("vote")
    )
    votes = reduce(DataFrame.union, [table.select("site", vote) for table in tables])
    direction = F.expr(
        "CASE sign(sum(vote)) WHEN 1 THEN 'NS' WHEN -1 THEN 'EW' END AS direction"
    )
    sites = votes.filter("site IS NOT NULL").groupBy("site").agg(direction)
    site_hash = F.shiftrightunsigned(F.xxhash64("site"), 24)
    collision_rank = F.row_number().over(Window.partitionBy(site_hash).orderBy("site"))
    return sites.withColumn("point_id", site_hash * 100 + collision_rank)


def parse_located_responses(responses: DataFrame) -> DataFrame:
    """Parse successful responses with a location into ``lng_bd``, ``lat_bd`` and BD-09 ``geometry``.

    The scores and ``level`` are null if they are missing from the response or have the wrong type.
    """

    def cast_field(field: str, type_pattern: str, sql_type: str) -> str:
        field_path = f"answer.result.{field}"
        type_matches = f"schema_of_variant({field_path}) RLIKE '^({type_pattern})'"
        return f"IF({type_matches}, try_cast({field_path} AS {sql_type}), NULL)"

    successful = responses.filter("http_status = 200")
    return (
        with_column_evaluated_once(
            successful, "answer", parse_strict_json("body", _RESPONSE_SCHEMA)
        )
        .selectExpr(
            "response_id",
            "full_address",
            "fetched_at",
            f"{cast_field('location.lng', 'BIGINT|DECIMAL|DOUBLE', 'double')} AS lng_bd",
            f"{cast_field('location.lat', 'BIGINT|DECIMAL|DOUBLE', 'double')} AS lat_bd",
            *[
                f"{cast_field(name, 'BIGINT', 'int')} AS {name}"
                for name in _SCORE_FIELDS
            ],
            f"{cast_field('level', 'STRING', 'string')} AS level",
        )
        .filter("lng_bd IS NOT NULL AND lat_bd IS NOT NULL")
        .selectExpr("*", f"{geometry.point('lng_bd', 'lat_bd')} AS geometry")
    )


def parse_usable_responses(responses: DataFrame) -> DataFrame:
    """Parse successful responses that have a location, all three scores and a level."""
    return parse_located_responses(responses).dropna(subset=list(_DETAIL_FIELDS))


def geocode(
    sites: DataFrame,
    responses: DataFrame,
    province: str | None = PROVINCE,
    city: str | None = CITY,
) -> DataFrame:
    """Geocode ``sites`` into a WGS-84 point layer using each site's latest usable response.

    Unmatched sites are kept, with status ``no_result`` and null coordinates.
    """
    fields = ", ".join(["lng_bd", "lat_bd", "geometry", *_DETAIL_FIELDS])
    latest_responses = (
        parse_usable_responses(responses)
        .groupBy("full_address")
        .agg(
            F.expr(
                f"max_by(struct({fields}), struct(fetched_at, response_id)) AS answer"
            )
        )
        .select("full_address", "answer.*")
    )
    geocoded = sites.withColumn("full_address", full_address(province, city)).join(
        latest_responses, "full_address", "left"
    )
    return layers.convert_datum(geocoded, layers.BD09, layers.WGS84).selectExpr(
        *sites.columns,
        "full_address",
        "IF(lng_bd IS NULL, 'no_result', 'ok') AS status",
        "lng_bd",
        "lat_bd",
        "geometry.x AS lng_wgs",
        "geometry.y AS lat_wgs",
        *_DETAIL_FIELDS,
        "geometry",
    )
