"""DuckDB reference queries for the coordinate jobs.

Each helper wraps a query with ``lng`` and ``lat`` (or ``x`` and ``y``) columns in a coordinate
transformation.
"""

_IN_CHINA = "(lng BETWEEN 72.004 AND 137.8347 AND lat BETWEEN 0.8293 AND 55.8271)"
_ELLIPSOID = """1 / (2 * 298.257::DOUBLE - 1) AS n, 2 * sqrt(n) / (1 + n) AS e,
    6378140 / (1 + n) * (1 + n^2 / 4 + n^4 / 64) AS radius"""


def project_sql(points_sql: str) -> str:
    """Add ``x`` and ``y`` in EPSG:2334 metres using the fifth-order Krüger series."""
    return f"""
    SELECT * EXCLUDE (n, e, radius, sigma, tau, xi, eta, alpha) FROM (
        SELECT *, {_ELLIPSOID},
            sinh(e * atanh(e * sin(radians(lat)))) AS sigma,
            tan(radians(lat)) * sqrt(1 + sigma^2) - sigma / cos(radians(lat)) AS tau,
            atan2(tau, cos(radians(lng - 117))) AS xi,
            asinh(sin(radians(lng - 117)) / sqrt(tau^2 + cos(radians(lng - 117))^2)) AS eta,
            [n / 2 - 2 * n^2 / 3 + 5 * n^3 / 16 + 41 * n^4 / 180 - 127 * n^5 / 288,
             13 * n^2 / 48 - 3 * n^3 / 5 + 557 * n^4 / 1440 + 281 * n^5 / 630,
             61 * n^3 / 240 - 103 * n^4 / 140 + 15061 * n^5 / 26880,
             49561 * n^4 / 161280 - 179 * n^5 / 168,
             34729 * n^5 / 80640] AS alpha
        FROM ({points_sql})
    ), LATERAL (SELECT
        20500000 + radius * (eta + list_sum(list_transform(
            alpha, lambda a, j: a * cos(2 * j * xi) * sinh(2 * j * eta)))) AS x,
        radius * (xi + list_sum(list_transform(
            alpha, lambda a, j: a * sin(2 * j * xi) * cosh(2 * j * eta)))) AS y)"""


def unproject_sql(points_sql: str) -> str:
    """Add ``lng`` and ``lat`` to points in EPSG:2334 metres, solving for latitude iteratively."""
    latitude_sql = "atan(sinh(psi))"
    for _ in range(7):
        latitude_sql = f"atan(sinh(psi + e * atanh(e * sin({latitude_sql}))))"
    return f"""
    SELECT * EXCLUDE (n, e, radius, u, v, beta, xi, eta, psi),
        117 + degrees(atan2(sinh(eta), cos(xi))) AS lng, degrees({latitude_sql}) AS lat
    FROM (
        SELECT *, atanh(sin(xi) / cosh(eta)) AS psi FROM (
            SELECT *,
                v - list_sum(list_transform(
                    beta, lambda b, j: b * sin(2 * j * v) * cosh(2 * j * u))) AS xi,
                u - list_sum(list_transform(
                    beta, lambda b, j: b * cos(2 * j * v) * sinh(2 * j * u))) AS eta
            FROM (
                SELECT *, {_ELLIPSOID}, (x - 20500000) / radius AS u, y / radius AS v,
                    [n / 2 - 2 * n^2 / 3 + 37 * n^3 / 96 - n^4 / 360 - 81 * n^5 / 512,
                     n^2 / 48 + n^3 / 15 - 437 * n^4 / 1440 + 46 * n^5 / 105,
                     17 * n^3 / 480 - 37 * n^4 / 840 - 209 * n^5 / 4480,
                     4397 * n^4 / 161280 - 11 * n^5 / 504,
                     4583 * n^5 / 161280] AS beta
                FROM ({points_sql}))))"""


def _gcj_offset_sql(points_sql: str, sign: str) -> str:
    return f"""
    SELECT * EXCLUDE (u, v, common, north, east, m) REPLACE (
        CASE WHEN {_IN_CHINA}
             THEN lng {sign} 180 * east * sqrt(m) / (pi() * 6378245 * cos(radians(lat)))
             ELSE lng END AS lng,
        CASE WHEN {_IN_CHINA}
             THEN lat {sign} 180 * north * m^1.5 / (pi() * 6378245 * (1 - 6.69342162296594323e-3))
             ELSE lat END AS lat)
    FROM (
        SELECT *, lng - 105 AS u, lat - 35 AS v,
            20 * sin(6 * pi() * u) + 20 * sin(2 * pi() * u) AS common,
            -100 + 2 * u + 3 * v + 0.2 * v^2 + 0.1 * u * v + 0.2 * sqrt(abs(u))
                + 2 / 3 * (common + 20 * sin(pi() * v) + 40 * sin(pi() * v / 3)
                           + 160 * sin(pi() * v / 12) + 320 * sin(pi() * v / 30)) AS north,
            300 + u + 2 * v + 0.1 * u^2 + 0.1 * u * v + 0.1 * sqrt(abs(u))
                + 2 / 3 * (common + 20 * sin(pi() * u) + 40 * sin(pi() * u / 3)
                           + 150 * sin(pi() * u / 12) + 300 * sin(pi() * u / 30)) AS east,
            1 - 6.69342162296594323e-3 * sin(radians(lat))^2 AS m
        FROM ({points_sql}))"""


def _gcj_to_bd_sql(points_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (z, t) REPLACE (
        CASE WHEN {_IN_CHINA} THEN z * cos(t) + 0.0065 ELSE lng END AS lng,
        CASE WHEN {_IN_CHINA} THEN z * sin(t) + 0.006 ELSE lat END AS lat)
    FROM (
        SELECT *, sqrt(lng^2 + lat^2) + 0.00002 * sin(pi() * lat) AS z,
            atan2(lat, lng) + 0.000003 * cos(pi() * lng) AS t
        FROM ({points_sql}))"""


def _bd_to_gcj_sql(points_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (u, v, z, t) REPLACE (
        CASE WHEN {_IN_CHINA} THEN z * cos(t) ELSE lng END AS lng,
        CASE WHEN {_IN_CHINA} THEN z * sin(t) ELSE lat END AS lat)
    FROM (
        SELECT *, lng - 0.0065 AS u, lat - 0.006 AS v,
            sqrt(u^2 + v^2) - 0.00002 * sin(pi() * v) AS z,
            atan2(v, u) - 0.000003 * cos(pi() * u) AS t
        FROM ({points_sql}))"""


CAMERA_POINTS = """
    SELECT point_id, site, direction,
        CASE WHEN NOT isnan(geometry.x + geometry.y) THEN geometry.x END AS lng,
        CASE WHEN NOT isnan(geometry.x + geometry.y) THEN geometry.y END AS lat
    FROM cameras"""

ROAD_VERTICES = """
    SELECT road_id, line_no::INT AS line_no, vertex_no::INT AS vertex_no, p.x AS lng, p.y AS lat
    FROM (
        SELECT road_id, line_no, unnest(line) AS p, generate_subscripts(line, 1) AS vertex_no
        FROM (
            SELECT road_id, unnest(geometry) AS line, generate_subscripts(geometry, 1) AS line_no
            FROM roads))"""

_GEOCODED_RESPONSES = """
    SELECT response_id, full_address, fetched_at, answer,
        (answer ->> '$.result.location.lng')::DOUBLE AS lng_bd,
        (answer ->> '$.result.location.lat')::DOUBLE AS lat_bd,
        lng_bd AS lng, lat_bd AS lat
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS answer FROM geocoder_responses)
    WHERE http_status = 200
        AND json_type(answer, '$.result.location.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(answer, '$.result.location.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"""

RESPONSES_IN_WGS = _gcj_offset_sql(_bd_to_gcj_sql(_GEOCODED_RESPONSES), "-")

WGS_TO_GCJ = f"""
    SELECT point_id, outside_china, lng AS lng_gcj, lat AS lat_gcj
    FROM ({_gcj_offset_sql(f"SELECT *, NOT {_IN_CHINA} AS outside_china FROM ({CAMERA_POINTS})", "+")})
"""

GCJ_TO_WGS = f"""
    SELECT point_id, lng AS lng_wgs, lat AS lat_wgs FROM ({_gcj_offset_sql(CAMERA_POINTS, "-")})"""

GCJ_TO_BD = f"SELECT point_id, lng AS lng_bd, lat AS lat_bd FROM ({_gcj_to_bd_sql(CAMERA_POINTS)})"

WGS_TO_BD = f"""
    SELECT road_id, line_no, vertex_no, lng AS lng_bd, lat AS lat_bd
    FROM ({_gcj_to_bd_sql(_gcj_offset_sql(ROAD_VERTICES, "+"))})"""

BD_TO_GCJ = f"""
    SELECT response_id, lng_bd, lat_bd, lng AS lng_gcj, lat AS lat_gcj
    FROM ({_bd_to_gcj_sql(_GEOCODED_RESPONSES)})"""

BD_TO_WGS = f"""
    SELECT response_id, lng_bd, lat_bd, lng AS lng_wgs, lat AS lat_wgs FROM ({RESPONSES_IN_WGS})"""

_MIDPOINTS = """
    SELECT *, (x_low + x_high) / 2 AS mid_x, (y_low + y_high) / 2 AS mid_y,
        mid_x AS lng, mid_y AS lat
    FROM search WHERE NOT converged AND rounds < 30"""

GCJ_TO_WGS_EXACT = f"""
    WITH RECURSIVE search AS (
        SELECT road_id, line_no, vertex_no, lng AS goal_x, lat AS goal_y,
            lng - 0.01 AS x_low, lng + 0.01 AS x_high, lat - 0.01 AS y_low, lat + 0.01 AS y_high,
            lng AS lng_wgs, lat AS lat_wgs, 0 AS rounds, false AS converged
        FROM ({ROAD_VERTICES})
        UNION ALL
        SELECT road_id, line_no, vertex_no, goal_x, goal_y,
            if(lng - goal_x > 0, x_low, mid_x), if(lng - goal_x > 0, mid_x, x_high),
            if(lat - goal_y > 0, y_low, mid_y), if(lat - goal_y > 0, mid_y, y_high),
            mid_x, mid_y, rounds + 1, abs(lng - goal_x) < 1e-6 AND abs(lat - goal_y) < 1e-6
        FROM ({_gcj_offset_sql(_MIDPOINTS, "+")}))
    SELECT road_id, line_no, vertex_no, lng_wgs, lat_wgs, rounds, converged
    FROM search WHERE converged OR rounds = 30"""

GREAT_CIRCLE_DISTANCE = f"""
    SELECT point_id, response_id,
        2 * 6371000 * asin(sqrt(abs(sin(radians(a.lat - b.lat) / 2)^2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2)^2)))
            AS distance_m
    FROM ({CAMERA_POINTS}) a JOIN ({RESPONSES_IN_WGS}) b ON b.full_address = '云岫省澜汀市' || a.site"""

ROAD_VERTICES_IN_METRES = (
    f"SELECT * EXCLUDE (lng, lat) FROM ({project_sql(ROAD_VERTICES)})"
)

REPROJECT_ROADS = f"""
    SELECT road_id, line_no, vertex_no, x AS x_m, y AS y_m, lng, lat
    FROM ({unproject_sql(ROAD_VERTICES_IN_METRES)})"""
