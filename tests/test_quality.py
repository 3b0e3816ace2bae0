import pytest

from roadplume.operators import quality as checks
from roadplume.plans import preparation_sql, quality
from roadplume.sources.tables import ROAD_HOUR_SCHEMA, SchemaError
from tests.builders import NAN, arrow, at, make_data_dir, road
from tests.comparing import collect_sorted_rows, run_sql


def test_violations_are_counted_independently_per_check(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path,
        roads=[road(1)],
        road_volumes=[at(None, "2020-09-01", 24, None, 1)] * 3
        + [at(1, "2020-09-01", 0, 1, 1)],
        congestion=[(1, 2020, 9, 1, 0, 5, NAN), at(2, "2020-09-01", 5, 1.0)],
    )
    assert collect_sorted_rows(quality.validate_hourly_inputs(spark, data_dir)) == [
        ("congestion", 2020, 9, 2, 1, 1, 1, 0),
        ("road_volumes", 2020, 9, 4, 3, 3, 3, 2),
    ]


@pytest.mark.parametrize(
    ("column", "message"),
    [("cong string", "cong is string"), ("index double", "cong is missing")],
)
def test_validation_raises_on_schema_mismatch(spark, tmp_path, column, message):
    data_dir = make_data_dir(
        tmp_path, congestion=arrow(f"{ROAD_HOUR_SCHEMA}, {column}", [])
    )
    with pytest.raises(SchemaError, match=f"congestion: column {message}"):
        quality.validate_hourly_inputs(spark, data_dir)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, small_dir):
    quantile_rows = quality.approx_congestion_quantiles(spark, small_dir).collect()
    groups = run_sql(
        small_dir,
        f"""SELECT {preparation_sql.CLASS_CODE} AS code, hour, list(cong) AS readings
            FROM congestion JOIN roads USING (road_id) WHERE NOT isnan(cong) GROUP BY ALL""",
    )
    readings = {(g["code"], g["hour"]): g["readings"] for g in groups.to_pylist()}
    assert len(quantile_rows) == len(readings)
    for row in quantile_rows:
        values = readings[row.road_class_code, row.hour]
        assert (row.n, row.n_congested) == (
            len(values),
            sum(value > 1 for value in values),
        )
        for q, estimate in [(0.5, row.p50), (0.85, row.p85), (0.95, row.p95)]:
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (q - 0.01) * row.n - 1
            assert sum(value < estimate for value in values) <= (q + 0.01) * row.n + 1


def test_coverage_is_exact_for_small_network(spark, small_dir):
    periods_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS name, road_id,
                unnest([make_date(year, month, day)::TEXT, printf('%d-%02d', year, month), 'all'])
                AS period FROM {name}"""
        for name in ("road_volumes", "congestion", "emissions")
    )
    exact_counts_sql = f"SELECT name, period, count(*), count(DISTINCT road_id) FROM ({periods_sql}) GROUP BY ALL"
    expected = sorted(
        tuple(row.values()) for row in run_sql(small_dir, exact_counts_sql).to_pylist()
    )
    assert (
        collect_sorted_rows(quality.approx_road_coverage(spark, small_dir)) == expected
    )


def test_large_network_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    feed_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 2, NULL, id) AS road_id",
        "2020 AS year",
        "9 AS month",
        "int(id % 3) + 1 AS day",
    )
    coverage, coverage_with_duplicates = (
        dict(
            collect_sorted_rows(
                checks.estimate_road_coverage({"feed": df}), "period", "approx_roads"
            )
        )
        for df in (feed_df, feed_df.union(feed_df).repartition(13))
    )
    assert coverage == coverage_with_duplicates
    expected_daily = {"2020-09-01": 100_000, "2020-09-02": 100_000, "2020-09-03": 0}
    assert coverage == pytest.approx(
        {**expected_daily, "2020-09": 200_000, "all": 200_000}, rel=0.03
    )
