"""Brute-force DuckDB SQL equivalents of the spatial jobs, without a spatial index."""

from roadplume.plans.coordinates_sql import (
    ROAD_VERTICES_IN_METRES,
    project_sql,
    unproject_sql,
)

_DISTRICT_VERTICES = project_sql("""
    SELECT region_id, polygon_no, ring_no, vertex_no, p.x AS lng, p.y AS lat
    FROM (
        SELECT * EXCLUDE (ring), unnest(ring) AS p, generate_subscripts(ring, 1) AS vertex_no
        FROM (
            SELECT * EXCLUDE (rings), unnest(rings) AS ring,
                generate_subscripts(rings, 1) AS ring_no
            FROM (
                SELECT region_id, unnest(geometry) AS rings,
                    generate_subscripts(geometry, 1) AS polygon_no
                FROM districts)))""")

_DISTRICT_EDGES = f"""
    SELECT region_id, polygon_no, ring_no, x AS u0, y AS v0,
        lead(x) OVER ring AS u1, lead(y) OVER ring AS v1,
        first(x) OVER ring AS first_u, first(y) OVER ring AS first_v
    FROM ({_DISTRICT_VERTICES})
    WINDOW ring AS (PARTITION BY region_id, polygon_no, ring_no ORDER BY vertex_no)
    QUALIFY u1 IS NOT NULL"""

ROAD_SEGMENTS = f"""
    SELECT *, x1 - x0 AS dx, y1 - y0 AS dy, sqrt(dx^2 + dy^2) AS segment_m
    FROM (
        SELECT road_id, line_no, vertex_no, x AS x0, y AS y0,
            lead(x) OVER line AS x1, lead(y) OVER line AS y1
        FROM ({ROAD_VERTICES_IN_METRES})
        WINDOW line AS (PARTITION BY road_id, line_no ORDER BY vertex_no))
    WHERE x1 IS NOT NULL"""

# Parametric interval [t0, t1] of a segment clipped to the box (xmin, ymin, xmax, ymax).
BOX_CLIP_INTERVAL = """
    greatest(0, if(dx = 0, 0, (if(dx > 0, xmin, xmax) - x0) / dx),
                if(dy = 0, 0, (if(dy > 0, ymin, ymax) - y0) / dy)) AS t0,
    least(1, if(dx = 0, 1, (if(dx > 0, xmax, xmin) - x0) / dx),
             if(dy = 0, 1, (if(dy > 0, ymax, ymin) - y0) / dy)) AS t1"""
INTERSECTS_BOX = """greatest(x0, x1) >= xmin AND least(x0, x1) <= xmax
    AND greatest(y0, y1) >= ymin AND least(y0, y1) <= ymax"""

_BOUNDS = "count(*) AS n_vertices, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax"

LAYER_BOUNDS = f"""
    SELECT 'roads' AS layer, (SELECT count(*) FROM roads) AS n_features, {_BOUNDS}
    FROM ({ROAD_VERTICES_IN_METRES})
    UNION ALL
    SELECT 'districts', (SELECT count(*) FROM districts), {_BOUNDS} FROM ({_DISTRICT_VERTICES})"""

_CELLS = f"""
    SELECT ix * ny + iy + 1 AS grid_id, ix = nx - 1 AS last_column, iy = ny - 1 AS last_row,
        west + 1000 * ix AS xmin, south + 1000 * iy AS ymin,
        west + 1000 * (ix + 1) AS xmax, south + 1000 * (iy + 1) AS ymax
    FROM (
        SELECT min(x) AS west, min(y) AS south,
            greatest(1, ceil((max(x) - min(x)) / 1000))::BIGINT AS nx,
            greatest(1, ceil((max(y) - min(y)) / 1000))::BIGINT AS ny
        FROM ({ROAD_VERTICES_IN_METRES}) HAVING count(*) > 0
    ), unnest(range(nx)) AS columns(ix), unnest(range(ny)) AS lines(iy)"""

MAKE_GRID = f"""
    SELECT grid_id, xmin, ymin, xmax, ymax, lng, lat
    FROM ({unproject_sql(f"SELECT *, xmin AS x, ymin AS y FROM ({_CELLS})")})"""

LINE_LENGTH = f"""
    SELECT road_id, coalesce(len(geometry), 0)::INT AS n_lines,
        coalesce(len(flatten(geometry)), 0)::INT AS n_vertices, coalesce(length_m, 0) AS length_m
    FROM roads LEFT JOIN (
        SELECT road_id, sum(segment_m) AS length_m FROM ({ROAD_SEGMENTS}) GROUP BY ALL
    ) USING (road_id)"""

POLYGON_AREA = f"""
    SELECT region_id, count_if(ring_no = 1)::INT AS n_polygons,
        count_if(ring_no > 1)::INT AS n_holes,
        sum(if(ring_no = 1, area, -area)) / 1e6 AS area_km2
    FROM (
        SELECT region_id, polygon_no, ring_no,
            abs(sum((u0 - first_u) * (v1 - first_v) - (u1 - first_u) * (v0 - first_v))) / 2 AS area
        FROM ({_DISTRICT_EDGES}) GROUP BY ALL)
    GROUP BY ALL"""

OVERLAY_GRID = f"""
    WITH segments AS MATERIALIZED (
        SELECT *, sum(segment_m) OVER (PARTITION BY road_id) AS road_m FROM ({ROAD_SEGMENTS}))
    SELECT road_id, grid_id, sum(greatest(t1 - t0, 0) * segment_m) AS length_m,
        length_m / max(road_m) AS ratio
    FROM (
        SELECT *, {BOX_CLIP_INTERVAL} FROM segments JOIN ({_CELLS}) ON {INTERSECTS_BOX}
        WHERE (least(x0, x1) < xmax OR last_column) AND (least(y0, y1) < ymax OR last_row))
    GROUP BY road_id, grid_id HAVING length_m >= 1e-6"""

# Even-odd rule: the infinite line through a segment is inside a polygon from each odd crossing to
# the next. For a vertex exactly on the line, treat the line as shifted slightly east (or north, if
# it is horizontal).
OVERLAY_REGIONS = f"""
    WITH segments AS MATERIALIZED (
        SELECT *, sum(segment_m) OVER (PARTITION BY road_id) AS road_m FROM ({ROAD_SEGMENTS})),
    edges AS MATERIALIZED ({_DISTRICT_EDGES}),
    near AS MATERIALIZED (
        SELECT * FROM segments JOIN (
            SELECT region_id, polygon_no,
                min(u0) AS xmin, min(v0) AS ymin, max(u0) AS xmax, max(v0) AS ymax
            FROM edges GROUP BY ALL
        ) ON {INTERSECTS_BOX} WHERE segment_m > 0),
    crossings AS (
        SELECT *, along0 + (along1 - along0) * side0 / (side0 - side1) AS t
        FROM (
            SELECT road_id, line_no, vertex_no, region_id, polygon_no, segment_m, road_m,
                dx * (v0 - y0) - dy * (u0 - x0) AS side0, dx * (v1 - y0) - dy * (u1 - x0) AS side1,
                (dx * (u0 - x0) + dy * (v0 - y0)) / segment_m^2 AS along0,
                (dx * (u1 - x0) + dy * (v1 - y0)) / segment_m^2 AS along1,
                if(dy = 0, dx < 0, dy > 0) AS left_if_on_line
            FROM near JOIN edges USING (region_id, polygon_no))
        WHERE if(side0 = 0, left_if_on_line, side0 > 0)
            != if(side1 = 0, left_if_on_line, side1 > 0)),
    stretches AS (
        SELECT *, least(lead(t) OVER line, 1) - greatest(t, 0) AS inside FROM crossings
        WINDOW line AS (PARTITION BY road_id, line_no, vertex_no, region_id, polygon_no ORDER BY t)
        QUALIFY row_number() OVER line % 2 = 1)
    SELECT road_id, region_id, sum(greatest(inside, 0) * segment_m) AS length_m,
        length_m / max(road_m) AS ratio
    FROM stretches GROUP BY road_id, region_id HAVING length_m >= 1e-6"""

DISSOLVE_BY_NAME = f"""
    WITH lines AS (
        SELECT DISTINCT ON (road_name, geometry[line_no])
            road_name, len(geometry[line_no]) AS n_vertices, length_m
        FROM roads JOIN (
            SELECT road_id, line_no, sum(segment_m) AS length_m FROM ({ROAD_SEGMENTS}) GROUP BY ALL
        ) USING (road_id))
    SELECT road_name, road_id, road_class, n_roads, count(length_m) AS n_lines,
        coalesce(sum(n_vertices), 0)::BIGINT AS n_vertices, coalesce(sum(length_m), 0) AS length_m
    FROM (
        SELECT road_name, min(road_id) AS road_id, count(*) AS n_roads,
            first(road_class ORDER BY road_class IS NULL, road_id) AS road_class
        FROM roads WHERE road_name IS NOT NULL GROUP BY road_name
    ) LEFT JOIN lines USING (road_name)
    GROUP BY road_name, road_id, road_class, n_roads"""
