"""DuckDB SQL equivalent of the modelled emissions map."""

from roadplume.plans.reports_sql import GRID_YEAR_TOTAL
from roadplume.plans.traffic_sql import FLOWS_TO_EMISSIONS

MODELLED_GRID_YEAR_TOTAL = f"""
    WITH emissions AS MATERIALIZED ({FLOWS_TO_EMISSIONS}) SELECT * FROM ({GRID_YEAR_TOTAL})"""
