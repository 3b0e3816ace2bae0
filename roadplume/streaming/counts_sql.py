"""DuckDB batch queries that define the expected final output of the camera upload streams."""

from roadplume.plans.cameras_sql import HOURLY_ROAD_VOLUME, VALID_RECORDS
from roadplume.plans.coordinates_sql import RESPONSES_IN_WGS
from roadplume.plans.preparation_sql import ROAD_HOUR, nan_to_null_sql

NEW_SITES = f"""
    SELECT site, full_address, full_address NOT IN (
        SELECT full_address FROM ({RESPONSES_IN_WGS})
        WHERE json_type(answer, '$.result.precise') IN ('BIGINT', 'UBIGINT')
            AND json_type(answer, '$.result.confidence') IN ('BIGINT', 'UBIGINT')
            AND json_type(answer, '$.result.comprehension') IN ('BIGINT', 'UBIGINT')
            AND json_type(answer, '$.result.level') = 'VARCHAR') AS needs_lookup
    FROM (
        SELECT DISTINCT site, '云岫省澜汀市' || site AS full_address
        FROM camera_counts WHERE site IS NOT NULL)"""

HOURLY_SITE_COUNTS = f"""
    SELECT site, date_trunc('hour', ts) AS hour_start, count(*) AS n_records,
        sum(small)::BIGINT AS small, sum(large)::BIGINT AS large
    FROM ({VALID_RECORDS}) GROUP BY ALL"""

FAULTY_DAYS = f"""
    SELECT road_id, year, month, day, count(DISTINCT hour)::INT AS n_faulty_hours,
        min(hour) AS first_faulty_hour
    FROM ({HOURLY_ROAD_VOLUME}) JOIN congestion USING ({ROAD_HOUR})
    WHERE small = 0 AND large = 0 AND {nan_to_null_sql("cong")} > 1 GROUP BY ALL"""
