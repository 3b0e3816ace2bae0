"""DuckDB reference queries for the camera jobs, using brute-force camera-to-segment comparison."""

from roadplume.plans.coordinates_sql import CAMERA_POINTS, project_sql, unproject_sql
from roadplume.plans.spatial_sql import (
    BOX_CLIP_INTERVAL,
    INTERSECTS_BOX,
    OVERLAY_REGIONS,
    ROAD_SEGMENTS,
)

_CAMERAS = project_sql(
    f"SELECT * FROM ({CAMERA_POINTS}) WHERE abs(lng) <= 180 AND abs(lat) <= 90"
)

ROADS_WITHIN_RADIUS = f"""
    WITH points AS MATERIALIZED (
        SELECT *, x - 101 AS xmin, y - 101 AS ymin, x + 101 AS xmax, y + 101 AS ymax
        FROM ({_CAMERAS}))
    SELECT point_id, road_id, min(CASE
        WHEN (x - x0) * dx + (y - y0) * dy <= 0 THEN sqrt((x - x0)^2 + (y - y0)^2)
        WHEN (x - x1) * dx + (y - y1) * dy >= 0 THEN sqrt((x - x1)^2 + (y - y1)^2)
        ELSE abs((x - x0) * dy - (y - y0) * dx) / segment_m END) AS distance_m
    FROM points JOIN ({ROAD_SEGMENTS}) ON {INTERSECTS_BOX}
    GROUP BY ALL HAVING distance_m <= 100"""

_CLIPPED_PIECES = f"""
    WITH windows AS MATERIALIZED (
        SELECT point_id, if(direction IN ('NS', '南北'), 'NS', 'EW') AS orientation,
            if(orientation = 'NS', 10, 50) AS half_width, 60 - half_width AS half_height,
            x - half_width AS xmin, y - half_height AS ymin,
            x + half_width AS xmax, y + half_height AS ymax
        FROM ({_CAMERAS}))
    SELECT *, (t1 - t0) * segment_m AS piece_m
    FROM (SELECT *, {BOX_CLIP_INTERVAL} FROM windows JOIN ({ROAD_SEGMENTS}) ON {INTERSECTS_BOX})
    WHERE t0 <= t1"""

CLIP_TO_WINDOW = f"""
    SELECT point_id, road_id, orientation, clipped_m,
        road_id = min(road_id) FILTER (clipped_m >= longest_m - 1e-6) OVER (PARTITION BY point_id)
            AS is_longest
    FROM (
        SELECT point_id, road_id, orientation, sum(piece_m) AS clipped_m,
            max(sum(piece_m)) OVER (PARTITION BY point_id) AS longest_m
        FROM ({_CLIPPED_PIECES}) GROUP BY point_id, road_id, orientation)"""

_MATCHES = f"SELECT point_id, road_id FROM ({CLIP_TO_WINDOW}) WHERE is_longest"

_SNAPPED_IN_METRES = f"""
    WITH pieces AS MATERIALIZED (
        SELECT * FROM ({_CLIPPED_PIECES}) SEMI JOIN ({_MATCHES}) USING (point_id, road_id)),
    centroids AS (
        SELECT point_id,
            sum(piece_m * (x0 + dx * (t0 + t1) / 2)) / nullif(sum(piece_m), 0) AS centre_x,
            sum(piece_m * (y0 + dy * (t0 + t1) / 2)) / nullif(sum(piece_m), 0) AS centre_y
        FROM pieces GROUP BY ALL),
    choices AS (
        SELECT point_id, road_id, line_no, vertex_no + t AS place,
            x0 + t * dx AS x, y0 + t * dy AS y, false AS is_inner
        FROM pieces, unnest([t0, t1]) AS ends(t)
        UNION ALL
        SELECT point_id, road_id, line_no, vertex_no, x0, y0, true
        FROM pieces WHERE segment_m > 0
        QUALIFY t0 = 0 AND piece_m > 0
            AND lag(piece_m) OVER (PARTITION BY point_id, line_no ORDER BY vertex_no) > 0),
    measured AS (
        SELECT *, coalesce(sqrt((x - centre_x)^2 + (y - centre_y)^2), 0) AS gap
        FROM choices JOIN centroids USING (point_id)
        QUALIFY is_inner = bool_or(is_inner) OVER (PARTITION BY point_id))
    SELECT DISTINCT ON (point_id) point_id, road_id, x, y
    FROM (SELECT * FROM measured QUALIFY gap <= min(gap) OVER (PARTITION BY point_id) + 1e-6)
    ORDER BY point_id, line_no, place"""

MATCH_POINTS_TO_ROADS = f"""
    SELECT point_id, site,
        CASE direction WHEN '南北' THEN 'NS' WHEN '东西' THEN 'EW' ELSE direction END AS direction,
        road_id, coalesce(lng, geometry.x) AS lng, coalesce(lat, geometry.y) AS lat
    FROM cameras LEFT JOIN ({unproject_sql(_SNAPPED_IN_METRES)}) USING (point_id)"""

VALID_RECORDS = """
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM camera_counts
    WHERE site IS NOT NULL AND ts IS NOT NULL AND small >= 0 AND large >= 0"""

HOURLY_ROAD_VOLUME = f"""
    SELECT road_id, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
        (isodow(ts) - 1)::INT AS weekday, hour(ts)::INT AS hour,
        sum(small)::BIGINT AS small, sum(large)::BIGINT AS large
    FROM ({VALID_RECORDS})
    JOIN (SELECT site, min(point_id) AS point_id FROM cameras GROUP BY site) USING (site)
    JOIN ({_MATCHES}) USING (point_id)
    GROUP BY ALL"""

RECONCILE_COUNTS = f"""
    SELECT year(ts)::INT AS year, month(ts)::INT AS month,
        CASE WHEN site IS NULL THEN 'no_site' WHEN ts IS NULL THEN 'no_time'
            WHEN small + large IS NULL THEN 'missing_count'
            WHEN least(small, large) < 0 THEN 'negative_count'
            WHEN road_id IS NOT NULL THEN 'counted'
            WHEN point_id IS NULL THEN 'no_camera' ELSE 'no_road' END AS outcome,
        count(*) AS n_uploads, count(*) FILTER (repeated) AS n_repeats,
        sum(small) FILTER (NOT repeated)::BIGINT AS small,
        sum(large) FILTER (NOT repeated)::BIGINT AS large
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY site, site_direction, ts, total, small, large, other) > 1 AS repeated
        FROM camera_counts)
    LEFT JOIN (SELECT site, min(point_id) AS point_id FROM cameras GROUP BY site) USING (site)
    LEFT JOIN ({_MATCHES}) USING (point_id)
    GROUP BY ALL"""

REGION_CAMERA_COVERAGE = f"""
    SELECT region_id, count(road_id) AS n_roads, count(covered) AS n_covered,
        coalesce(sum(length_m), 0) / 1000 AS road_km,
        coalesce(sum(length_m) FILTER (covered), 0) / 1000 AS covered_km,
        covered_km / nullif(road_km, 0) AS coverage
    FROM districts
    LEFT JOIN ({OVERLAY_REGIONS}) USING (region_id)
    LEFT JOIN (SELECT DISTINCT road_id, true AS covered FROM ({_MATCHES})) USING (road_id)
    GROUP BY region_id"""
