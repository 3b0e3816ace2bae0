"""DuckDB SQL equivalent of the running annual estimates, fully recomputed for each month."""

from roadplume.plans.preparation_sql import nan_to_null_sql
from roadplume.plans.reports_sql import per_measure

REFRESH_YEAR_TOTALS = f"""
    SELECT until.year, until.month, road_id, count(DISTINCT (e.year, e.month, day))::INT AS n_days,
        {per_measure(f"coalesce(sum({nan_to_null_sql('@_g')}), 0) / n_days * 365 / 1e6 AS @_t")}
    FROM (SELECT DISTINCT year, month FROM emissions) until
    JOIN emissions e ON 12 * e.year + e.month <= 12 * until.year + until.month
    GROUP BY until.year, until.month, road_id"""
