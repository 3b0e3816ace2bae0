"""DuckDB batch queries that define the expected final output of the hourly feed streams."""

from roadplume.plans.preparation_sql import ROAD_HOUR, TRAINING_TABLE
from roadplume.plans.reports_sql import APPORTION_BY_LENGTH, per_measure

TRAINING_ROWS = f"SELECT {ROAD_HOUR}, cong, small, large FROM ({TRAINING_TABLE})"

GRID_DAILY_EMISSIONS = f"""
    SELECT grid_id, year, month, day, count(*) AS n_rows,
        {per_measure("coalesce(sum(@_g), 0) AS @_g")}
    FROM ({APPORTION_BY_LENGTH}) GROUP BY ALL"""
