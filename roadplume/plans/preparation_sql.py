"""DuckDB SQL equivalents of the preparation jobs."""

ROAD_HOUR = "road_id, year, month, day, weekday, hour"
CLASS_CODE = """coalesce(7 - list_position(
    ['rd00', 'rd01', 'rd02', 'rd03', 'rd04', 'rd05'], road_class), 0)::INT"""

_ATTRIBUTES = (
    "speed_limit",
    "width_m",
    "poi_count",
    "pop_density",
    "freight_index",
    "tram_lines",
)
_MODEL_FEATURES = ("road0", "road1", "weekday", "hour", "cong", "season", "week")
_SEASON_AND_WEEK = """
    CASE WHEN month IN (3, 4, 5) THEN 0 WHEN month IN (6, 7, 8) THEN 1
         WHEN month IN (9, 10, 11) THEN 2 ELSE 3 END AS season,
    (week(make_date(year, month, day)) - week(make_date(year, month, 1)))::INT AS week"""


def nan_to_null_sql(col_name: str) -> str:
    """Return a SQL expression that replaces NaN with null in the given column."""
    return f"if(isnan({col_name}), NULL, {col_name})"


_FEATURES = f"""
    SELECT road_id, {CLASS_CODE} AS road_class_code,
        {", ".join(f"coalesce({nan_to_null_sql(name)}, 0) AS {name}" for name in _ATTRIBUTES)}
    FROM roads"""

_SCALED = ", ".join(
    f"coalesce(({name} - min({name}) OVER ()) / nullif(max({name}) OVER () - min({name}) OVER (),"
    f" 0), 0) AS {name}"
    for name in ("road_class_code", *_ATTRIBUTES)
)
MINMAX_SCALE = f"SELECT road_id, {_SCALED} FROM ({_FEATURES})"


def _leading_eigenvector_sql(matrix: str) -> str:
    """Build SQL for the leading unit eigenvector (i, loading) of a matrix stored as (i, j, v).

    Uses power iteration, squaring the matrix 40 times.
    """
    return f"""
    WITH RECURSIVE powers AS (
        SELECT 0 AS step, i, j, v FROM {matrix}
        UNION ALL
        SELECT a.step + 1, a.i, b.j, sum(a.v * b.v) / max(abs(sum(a.v * b.v))) OVER ()
        FROM powers a JOIN powers b ON a.j = b.i WHERE a.step < 40 GROUP BY a.step, a.i, b.j)
    SELECT i, v / sqrt(sum(v^2) OVER ()) AS loading FROM powers
    WHERE step = 40 AND j = (SELECT arg_max(j, v) FROM powers WHERE step = 40 AND i = j)"""


ROAD_PCA = f"""
    WITH centred AS MATERIALIZED (
        SELECT road_id, i, v - avg(v) OVER (PARTITION BY i) AS v
        FROM ({MINMAX_SCALE}) UNPIVOT (v FOR i IN (road_class_code, {", ".join(_ATTRIBUTES)}))),
    covariance AS MATERIALIZED (
        SELECT a.i, b.i AS j, avg(a.v * b.v) AS v
        FROM centred a JOIN centred b USING (road_id) GROUP BY ALL),
    first_axis AS MATERIALIZED ({_leading_eigenvector_sql("covariance")}),
    residual AS MATERIALIZED (
        SELECT road_id, i, sum(v * loading) OVER (PARTITION BY road_id) AS road0,
            v - road0 * loading AS rest
        FROM centred JOIN first_axis USING (i)),
    remaining AS MATERIALIZED (
        SELECT a.i, b.i AS j, avg(a.rest * b.rest) AS v
        FROM residual a JOIN residual b USING (road_id) GROUP BY ALL)
    SELECT road_id, max(road0) AS road0, sum(rest * loading) AS road1
    FROM residual JOIN ({_leading_eigenvector_sql("remaining")}) USING (i) GROUP BY road_id"""

_PAIRS = f"""
    SELECT {ROAD_HOUR}, {nan_to_null_sql("cong")} AS cong, small, large,
        coalesce(small + 2 * large = 0 AND {nan_to_null_sql("cong")} > 1, false) AS faulty
    FROM congestion JOIN road_volumes USING ({ROAD_HOUR}) SEMI JOIN roads USING (road_id)"""

VALID_PAIRS = f"""
    SELECT * EXCLUDE (faulty) FROM ({_PAIRS})
    QUALIFY NOT bool_or(faulty) OVER (PARTITION BY road_id, year, month, day)"""

FAULTY_ROAD_DAYS = f"""
    SELECT road_id, year, month, day, count(*) AS n_pairs, count(*) FILTER (faulty) AS n_faulty,
        min(hour) FILTER (faulty) AS first_faulty_hour
    FROM ({_PAIRS}) GROUP BY ALL HAVING n_faulty > 0"""

TRAINING_TABLE = f"""
    SELECT {ROAD_HOUR}, features.* EXCLUDE (road_id), cong, small, large, {_SEASON_AND_WEEK}
    FROM ({VALID_PAIRS}) JOIN ({_FEATURES}) features USING (road_id)"""

TRAINING_TABLE_PCA = f"""
    SELECT {ROAD_HOUR}, road_class_code, road0, road1, cong, small, large, season, week
    FROM ({TRAINING_TABLE}) JOIN ({ROAD_PCA}) USING (road_id)"""

MODEL_TARGETS = f"""
    SELECT *, small + 2 * large AS pcu, small / pcu AS small_share
    FROM ({VALID_PAIRS}) WHERE cong > 1 AND small IS NOT NULL AND large IS NOT NULL"""


def _scaffold_sql(date_source: str) -> str:
    return f"""
    SELECT road_id, year, month, day, (isodow(make_date(year, month, day)) - 1)::INT AS weekday,
        hour::INT AS hour, {_SEASON_AND_WEEK}
    FROM roads, (SELECT DISTINCT year, month, day FROM {date_source}), range(24) AS hours(hour)"""


PREDICTION_SCAFFOLD = _scaffold_sql("road_volumes")

_SCORING_HOURS = f"""
    SELECT * REPLACE ({nan_to_null_sql("cong")} AS cong)
    FROM ({_scaffold_sql(f"({VALID_PAIRS})")}) JOIN congestion USING ({ROAD_HOUR})"""

PREDICTION_INPUT = f"""
    SELECT {ROAD_HOUR}, road_class_code, road0, road1, cong, season, week
    FROM ({_SCORING_HOURS}) JOIN ({_FEATURES}) USING (road_id) JOIN ({ROAD_PCA}) USING (road_id)"""

_Z_SCORES = ", ".join(
    f"({name} - (SELECT avg({name}) FROM learning))"
    f" / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM learning) AS z_{name}"
    for name in _MODEL_FEATURES
)
STANDARDIZE = f"""
    WITH learning AS MATERIALIZED (
        SELECT * FROM ({TRAINING_TABLE_PCA}) WHERE cong > 1 AND small + large IS NOT NULL)
    SELECT {ROAD_HOUR}, {_Z_SCORES} FROM ({PREDICTION_INPUT})"""

LIMIT_SCORING_ROWS = f"""
    SELECT {ROAD_HOUR}, cong, row_number() OVER (
        PARTITION BY year, month ORDER BY road_id, day, hour, cong NULLS LAST)::INT AS row_no
    FROM ({_SCORING_HOURS}) QUALIFY row_no <= 9999"""
