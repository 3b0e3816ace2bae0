import math
import random
from collections import Counter

import pytest
from roadplume.operators import periods, ranking
from roadplume.plans import preparation, preparation_sql, traffic, traffic_sql
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

SCHEMA = "a int, b int"
# Skewed data: a third of the rows are identical, and two other values differ only in null position.
ROWS = (
    [(0, 0)] * 1000
    + [(None, 1), (1, None)] * 100
    + [(i, i % 7) for i in range(2, 1802)]
)


def test_congestion_sample_preserves_month_and_hour_distributions(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sample = preparation.sample_rows(spark, data_dir).toArrow()
    population_sql = "FROM congestion WHERE cong > 1 AND NOT isnan(cong)"
    assert sample.num_rows == 100_000
    assert (
        run_sql(
            data_dir, f"FROM drawn EXCEPT ALL {population_sql}", drawn=sample
        ).num_rows
        == 0
    )
    for column in ("month", "hour"):
        sample_counts = Counter(sample[column].to_pylist())
        population_counts = Counter(
            run_sql(data_dir, population_sql)[column].to_pylist()
        )
        for value, n in population_counts.items():
            assert sample_counts[value] / sample_counts.total() == pytest.approx(
                n / population_counts.total(), abs=0.01
            )


def test_train_test_split_preserves_all_labeled_rows(spark, small_dir):
    split_df = preparation.train_test_split(spark, small_dir)
    labeled_sql = (
        f"SELECT * EXCLUDE (pcu, small_share) FROM ({preparation_sql.MODEL_TARGETS})"
    )
    assert_same_rows(split_df.drop("split"), run_sql(small_dir, labeled_sql))
    assert split_df.filter("split = 'test'").count() == math.ceil(split_df.count() / 5)


@pytest.mark.parametrize("limit", [0, 1, 150, 1200, 9999])
def test_limit_rows_per_month_matches_per_group_sort(spark, limit):
    rows_by_month = {1: ROWS, 2: ROWS[1000:], 3: [(None, None), (5, 5), (5, 5)]}
    input_rows = [
        (2020, month, *row) for month, rows in rows_by_month.items() for row in rows
    ]
    df = make_df(spark, f"year int, month int, {SCHEMA}", input_rows)
    expected = [
        (month, row_no, *row)
        for month, rows in rows_by_month.items()
        for row_no, row in enumerate(
            sorted(rows, key=lambda r: [(v is None, v) for v in r]), 1
        )
        if row_no <= limit
    ]
    limited_df = ranking.limit_rows_per_month(
        df, periods.collect_distinct_months(df), ["a", "b"], limit
    )
    assert collect_sorted_rows(limited_df, "month", "row_no", "a", "b") == expected


def test_samples_full_profiles_for_ten_roads_per_month(spark, small_dir):
    profiles_df = traffic.sample_road_profiles(spark, small_dir)
    sampled_roads_df = profiles_df.select("year", "month", "road_id").distinct()
    assert [
        n
        for *_, n in collect_sorted_rows(
            sampled_roads_df.groupBy("year", "month").count()
        )
    ] == [10] * 4
    expected_sql = f"""
        SELECT year, month, road_id, hour, road_name,
            avg(small_flow) AS small_flow, avg(large_flow) AS large_flow
        FROM ({traffic_sql.FINAL_FLOWS}) SEMI JOIN drawn USING (year, month, road_id)
        GROUP BY ALL"""
    assert_same_rows(
        profiles_df, run_sql(small_dir, expected_sql, drawn=sampled_roads_df.toArrow())
    )
    other_seed_df = traffic.sample_road_profiles(spark, small_dir, seed=1)
    assert set(collect_sorted_rows(other_seed_df, "year", "month", "road_id")) != set(
        collect_sorted_rows(sampled_roads_df)
    )
