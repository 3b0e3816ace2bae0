"""DuckDB SQL equivalents of the jobs that process input predictions."""

from roadplume.plans.preparation_sql import ROAD_HOUR, VALID_PAIRS, nan_to_null_sql
from roadplume.plans.spatial_sql import LINE_LENGTH, OVERLAY_REGIONS

_CLASSED_FLOWS = f"""
    SELECT {ROAD_HOUR}, road_class_code,
        CASE road_class_code WHEN 6 THEN '高速公路' WHEN 5 THEN '国道' WHEN 4 THEN '都市高速环线'
            WHEN 3 THEN '省道' WHEN 2 THEN '县道' WHEN 1 THEN '乡镇道路'
            ELSE road_class_code::VARCHAR END AS road_class_label,
        coalesce(road_name, 'NoName') AS road_name,
        {nan_to_null_sql("pred_pcu")} AS pcu, {nan_to_null_sql("pred_share")} AS small_share,
        1 - small_share AS large_share,
        pcu * small_share AS small_flow, pcu * large_share / 2 AS large_flow
    FROM volume_predictions
    JOIN share_predictions USING ({ROAD_HOUR}, road_class_code)
    JOIN roads USING (road_id)"""

FINAL_FLOWS = f"SELECT * EXCLUDE (road_class_code) FROM ({_CLASSED_FLOWS})"

VEHICLE_MIX = f"""
    SELECT source, year, month, count(*) AS n_rows,
        coalesce(sum(small), 0) AS small_total, coalesce(sum(large), 0) AS large_total,
        large_total / nullif(small_total + large_total, 0) AS large_fraction
    FROM (
        SELECT 'counted' AS source, year, month, small, large FROM ({VALID_PAIRS})
        UNION ALL
        SELECT 'estimated', year, month, small_flow, large_flow FROM ({FINAL_FLOWS}))
    GROUP BY source, year, month"""

TRAFFIC_PROFILE = f"""
    WITH flows AS ({FINAL_FLOWS})
    SELECT year, month, 'hour' AS dimension, hour::VARCHAR AS value, count(*) AS n_rows,
        avg(small_flow) AS small_mean, avg(large_flow) AS large_mean
    FROM flows GROUP BY ALL
    UNION ALL
    SELECT year, month, 'road_class', road_class_label, count(*), avg(small_share), avg(large_share)
    FROM flows GROUP BY ALL
    UNION ALL
    SELECT year, month, 'weekday', weekday::VARCHAR, count(*), avg(small_share), avg(large_share)
    FROM flows GROUP BY ALL"""

REGION_VEHICLE_KM = f"""
    SELECT region_id, year, month, day, count(DISTINCT road_id) AS n_roads,
        sum(coalesce(small_flow, 0) * length_m / 1000) AS small_km,
        sum(coalesce(large_flow, 0) * length_m / 1000) AS large_km
    FROM ({FINAL_FLOWS}) JOIN ({OVERLAY_REGIONS}) USING (road_id) GROUP BY ALL"""

_EMISSION_FACTOR = """(
    SELECT first(g_per_km ORDER BY cong_from DESC, factor_id DESC) FROM emission_factors f
    WHERE vehicle_size = '{size}' AND f.road_class_code = hours.road_class_code
        AND cong_from <= hours.cong)"""

FLOWS_TO_EMISSIONS = f"""
    WITH readings AS (
        FROM (FROM congestion UNION ALL FROM congestion_backfill) WHERE {nan_to_null_sql("cong")} > 0),
    indexed AS (
        SELECT flows.*, length_m,
            (SELECT round(avg(cong), 9) FROM readings r
             WHERE (r.road_id, r.year, r.month, r.day, r.weekday, r.hour) = (flows.road_id,
                flows.year, flows.month, flows.day, flows.weekday, flows.hour)) AS observed,
            (SELECT round(avg(cong), 9) FROM readings r
             WHERE r.road_id = flows.road_id AND r.hour = flows.hour
                AND r.weekday BETWEEN 0 AND 6 AND flows.weekday BETWEEN 0 AND 6
                AND (r.weekday < 5) = (flows.weekday < 5)) AS typical
        FROM ({_CLASSED_FLOWS}) flows JOIN ({LINE_LENGTH}) USING (road_id))
    SELECT {ROAD_HOUR}, road_name,
        small_flow * length_m / 1000 * small_factor AS small_g,
        large_flow * length_m / 1000 * large_factor AS large_g,
        small_g + large_g AS total_g, length_m, cong,
        CASE WHEN observed IS NOT NULL THEN 'observed' WHEN typical IS NOT NULL THEN 'typical'
             ELSE 'free_flow' END AS cong_source
    FROM (
        SELECT *, {_EMISSION_FACTOR.format(size="small")} AS small_factor,
            {_EMISSION_FACTOR.format(size="large")} AS large_factor
        FROM (SELECT *, coalesce(observed, typical, 1) AS cong FROM indexed) AS hours)"""

INVENTORY_COMPARISON = f"""
    WITH modelled AS (
        SELECT {ROAD_HOUR}, avg(total_g) AS m FROM ({FLOWS_TO_EMISSIONS})
        WHERE NOT isnan(total_g) GROUP BY ALL),
    delivered AS (
        SELECT {ROAD_HOUR}, avg(total_g) AS d FROM emissions WHERE NOT isnan(total_g) GROUP BY ALL)
    SELECT year, month,
        coalesce(list_position(['rd05', 'rd04', 'rd03', 'rd02', 'rd01', 'rd00'], road_class), 0)
            AS road_class_code,
        count(m - d) AS n_both, count(m) - n_both AS n_modelled_only,
        count(d) - n_both AS n_delivered_only,
        coalesce(sum(m) FILTER (d IS NOT NULL), 0) AS modelled_g,
        coalesce(sum(d) FILTER (m IS NOT NULL), 0) AS delivered_g,
        modelled_g / nullif(delivered_g, 0) AS ratio, sqrt(avg((m - d)^2)) AS rmse_g
    FROM modelled FULL JOIN delivered USING ({ROAD_HOUR}) LEFT JOIN roads USING (road_id)
    GROUP BY 1, 2, 3"""

_PAIRS_PER_TARGET = f"""
    (VALUES ('pcu'), ('small_share')) AS targets(target) LEFT JOIN (
        SELECT 'pcu' AS target, (small + 2 * large)::DOUBLE AS y, pred_pcu AS p
        FROM road_volumes JOIN volume_predictions USING ({ROAD_HOUR})
        WHERE small + 2 * large != 0 AND NOT isnan(pred_pcu)
        UNION ALL
        SELECT 'small_share', small / (small + 2 * large), pred_share
        FROM road_volumes JOIN share_predictions USING ({ROAD_HOUR})
        WHERE small + 2 * large != 0 AND NOT isnan(pred_share)
    ) USING (target)"""

REGRESSION_METRICS = f"""
    SELECT target, count(y) AS n,
        round(avg(abs(y - p) / greatest(abs(y), pow(2, -52))), 3) AS mape,
        CASE WHEN min(y) >= 0 AND min(p) >= 0
             THEN round(avg((ln(1 + abs(y)) - ln(1 + abs(p)))^2), 3) END AS msle,
        round(sqrt(avg((y - p)^2)), 3) AS rmse,
        round(1 - avg((y - p)^2) / nullif(var_pop(y), 0), 3) AS r2
    FROM {_PAIRS_PER_TARGET} GROUP BY target"""

CALIBRATION_LINE = f"""
    SELECT target, count(y) AS n, covar_pop(y, p) / nullif(var_pop(y), 0) AS slope,
        avg(p) - slope * avg(y) AS intercept
    FROM {_PAIRS_PER_TARGET} GROUP BY target"""
