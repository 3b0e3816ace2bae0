"""DuckDB reference query for the expected output of the monthly CSV export."""

from roadplume.plans.preparation_sql import ROAD_HOUR, nan_to_null_sql
from roadplume.plans.reports_sql import per_measure

EXPORTED_EMISSIONS = f"""
    SELECT {ROAD_HOUR}, road_name, {per_measure(f"{nan_to_null_sql('@_g')} AS @_g")} FROM emissions"""
