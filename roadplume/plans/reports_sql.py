"""The emission reports restated in DuckDB SQL.

Here every hourly row is shared among its zones first and averaged afterwards, the opposite order
to the jobs'.
"""

from roadplume.plans.preparation_sql import ROAD_HOUR, nan_to_null_sql
from roadplume.plans.spatial_sql import OVERLAY_GRID, OVERLAY_REGIONS, POLYGON_AREA

_DAY_TYPE = "if(weekday < 5, 'weekday', 'weekend') AS day_type"


def per_measure(template: str) -> str:
    """``template`` once each for ``small``, ``large`` and ``total`` in place of ``@``."""
    return ", ".join(
        template.replace("@", name) for name in ("small", "large", "total")
    )


APPORTION_BY_LENGTH = f"""
    SELECT {ROAD_HOUR}, grid_id, ratio, {per_measure(f"{nan_to_null_sql('@_g')} * ratio AS @_g")}
    FROM emissions JOIN ({OVERLAY_GRID}) USING (road_id)"""

APPORTION_BY_DISTRICT = f"""
    SELECT {ROAD_HOUR}, region_id, ratio, {per_measure(f"{nan_to_null_sql('@_g')} * ratio AS @_g")}
    FROM emissions JOIN ({OVERLAY_REGIONS}) USING (road_id)"""

_DISTRICT_DENSITY = f"""
    SELECT {ROAD_HOUR}, region_id, {per_measure("@_g / area_km2 AS @_g")}
    FROM ({APPORTION_BY_DISTRICT}) JOIN ({POLYGON_AREA}) USING (region_id)"""

_NAMED_ROAD_EMISSIONS = f"""
    SELECT {ROAD_HOUR}, road_name, {per_measure(f"{nan_to_null_sql('@_g')} AS @_g")}
    FROM emissions SEMI JOIN roads USING (road_name)"""


def _year_total_sql(rows: str, zone: str, per: str = "") -> str:
    return f"""
    SELECT {zone}, {per_measure(f"sum(@_g) * 365 / 1e6 AS @_t{per}")} FROM (
        SELECT {zone}, road_id, {per_measure("avg(@_g) AS @_g")} FROM (
            SELECT {zone}, road_id, year, month, day, {per_measure("coalesce(sum(@_g), 0) AS @_g")}
            FROM ({rows}) GROUP BY ALL
        ) GROUP BY ALL
    ) GROUP BY ALL"""


def _day_average_sql(rows: str, zone: str, per: str = "") -> str:
    return f"""
    SELECT {zone}, day_type, {per_measure(f"sum(@_g) * 365 / 1e3 AS @_kg{per}")} FROM (
        SELECT {zone}, road_id, day_type, {per_measure("avg(@_g) AS @_g")} FROM (
            SELECT {zone}, road_id, {_DAY_TYPE}, year, month, day,
                {per_measure("coalesce(sum(@_g), 0) AS @_g")}
            FROM ({rows}) WHERE weekday BETWEEN 0 AND 6 GROUP BY ALL
        ) GROUP BY ALL
    ) GROUP BY ALL"""


def _hourly_means_sql(rows: str, zone: str) -> str:
    return f"""
    SELECT {zone}, road_id, {_DAY_TYPE}, hour, {per_measure("avg(@_g) AS @_g")}
    FROM ({rows}) WHERE weekday BETWEEN 0 AND 6 GROUP BY ALL"""


def _peak_hour_average_sql(rows: str, zone: str, per: str = "") -> str:
    return f"""
    SELECT {zone}, day_type, peak, {per_measure(f"coalesce(sum(@_g), 0) AS @_g{per}")} FROM (
        SELECT {zone}, road_id, day_type, if(hour < 12, 'am', 'pm') AS peak,
            {per_measure("avg(@_g) AS @_g")}
        FROM ({_hourly_means_sql(rows, zone)}) WHERE hour IN (7, 8, 9, 17, 18, 19) GROUP BY ALL
    ) GROUP BY ALL"""


def _hourly_profile_sql(rows: str, zone: str, per: str = "") -> str:
    return f"""
    SELECT *, small_g{per} / nullif(small_g{per} + large_g{per}, 0) AS small_contribution FROM (
        SELECT {zone}, day_type, hour, TIMESTAMP '2021-07-01' + to_hours(hour) AS datetime,
            {per_measure(f"coalesce(sum(@_g), 0) AS @_g{per}")}
        FROM ({_hourly_means_sql(rows, zone)}) GROUP BY ALL)"""


GRID_YEAR_TOTAL = _year_total_sql(APPORTION_BY_LENGTH, "grid_id")
GRID_DAY_AVERAGE = _day_average_sql(APPORTION_BY_LENGTH, "grid_id")
GRID_PEAK_HOUR_AVERAGE = _peak_hour_average_sql(APPORTION_BY_LENGTH, "grid_id")
GRID_HOURLY_PROFILE = _hourly_profile_sql(APPORTION_BY_LENGTH, "grid_id")

REGION_YEAR_DENSITY = _year_total_sql(_DISTRICT_DENSITY, "region_id", "_per_km2")
REGION_DAY_DENSITY = _day_average_sql(_DISTRICT_DENSITY, "region_id", "_per_km2")
REGION_PEAK_DENSITY = _peak_hour_average_sql(_DISTRICT_DENSITY, "region_id", "_per_km2")
REGION_HOURLY_DENSITY = _hourly_profile_sql(_DISTRICT_DENSITY, "region_id", "_per_km2")

ROAD_YEAR_TOTAL = _year_total_sql(_NAMED_ROAD_EMISSIONS, "road_name")
ROAD_DAY_AVERAGE = _day_average_sql(_NAMED_ROAD_EMISSIONS, "road_name")
ROAD_PEAK_HOUR_AVERAGE = _peak_hour_average_sql(_NAMED_ROAD_EMISSIONS, "road_name")
ROAD_HOURLY_PROFILE = _hourly_profile_sql(_NAMED_ROAD_EMISSIONS, "road_name")

_YEARLY_PER_ROAD = f"""
    SELECT road_id, coalesce(sum({nan_to_null_sql("total_g")}), 0) / count(DISTINCT (year, month, day))
        * 365 / 1e6 AS road_t
    FROM emissions GROUP BY road_id"""

EMISSION_MASS_BALANCE = f"""
    SELECT layer, n_zones, all_t, mapped_t, mapped_t / nullif(all_t, 0) AS mapped_share
    FROM (
        SELECT 'grid' AS layer, count(*) AS n_zones, coalesce(sum(total_t), 0) AS mapped_t
        FROM ({GRID_YEAR_TOTAL})
        UNION ALL
        SELECT 'region', count(*), coalesce(sum(total_t_per_km2 * area_km2), 0)
        FROM ({REGION_YEAR_DENSITY}) JOIN ({POLYGON_AREA}) USING (region_id)
        UNION ALL
        SELECT 'road', count(*), coalesce(sum(total_t), 0) FROM ({ROAD_YEAR_TOTAL})
    ), (SELECT coalesce(sum(road_t), 0) AS all_t FROM ({_YEARLY_PER_ROAD}))"""

EMISSION_HOTSPOTS = f"""
    SELECT region_id,
        row_number() OVER (PARTITION BY region_id ORDER BY round(total_t, 6) DESC, road_id)::INT
            AS rank,
        road_id, road_name, total_t,
        total_t / nullif(sum(total_t) OVER (PARTITION BY region_id), 0) AS region_share
    FROM (
        SELECT region_id, road_id, road_name, road_t * ratio AS total_t
        FROM ({_YEARLY_PER_ROAD}) JOIN ({OVERLAY_REGIONS}) USING (road_id)
        JOIN roads USING (road_id))
    QUALIFY rank <= 10"""
