"""DuckDB SQL equivalent of the hourly table validation job."""

from roadplume.plans.preparation_sql import ROAD_HOUR, nan_to_null_sql

VALIDATE_HOURLY_INPUTS = f"""
    SELECT table_name, year, month, count(*) AS n_rows,
        count(*) FILTER (road_id IS NULL OR road_id NOT IN (SELECT road_id FROM roads))
            AS n_unknown_road,
        count(*) FILTER (
            hour < 0 OR hour > 23 OR weekday + 1 != isodow(make_date(year, month, day)))
            AS n_bad_time,
        count(*) FILTER ({nan_to_null_sql("measures")} IS NULL) AS n_missing,
        count(*) - count(DISTINCT ({ROAD_HOUR})) AS n_repeated
    FROM (
        SELECT 'road_volumes' AS table_name, {ROAD_HOUR}, (small + large)::DOUBLE AS measures
        FROM road_volumes
        UNION ALL SELECT 'congestion', {ROAD_HOUR}, cong FROM congestion
        UNION ALL SELECT 'emissions', {ROAD_HOUR}, small_g + large_g + total_g FROM emissions
        UNION ALL SELECT 'volume_predictions', {ROAD_HOUR}, pred_pcu FROM volume_predictions
        UNION ALL SELECT 'share_predictions', {ROAD_HOUR}, pred_share FROM share_predictions)
    GROUP BY table_name, year, month"""
