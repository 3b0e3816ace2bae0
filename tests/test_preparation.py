import json

import numpy as np
import pytest

from roadplume.functions import calendar, traffic
from roadplume.operators import road_features, scaling, training
from roadplume.plans import preparation
from tests.builders import NAN, at, make_data_dir, make_df, road
from tests.comparing import get_file_mtimes, collect_sorted_rows

FIRST = "2020-09-01"
SECOND = "2020-09-02"
THIRD = "2020-09-03"


def test_calendar_features(spark):
    dates = [
        "2020-09-01",
        "2020-09-07",
        "2020-11-30",
        "2021-01-04",
        "2021-05-31",
        "2024-12-30",
    ]
    congestion_df = make_df(
        spark, "congestion", [at(None, date, 0) for date in dates] * 2
    )
    scaffold_df = training.build_scaffold(
        make_df(spark, "roads", [road(1), road(2)]), congestion_df
    )
    assert scaffold_df.count() == scaffold_df.distinct().count() == 2 * 6 * 24
    assert [
        row[3:]
        for row in collect_sorted_rows(scaffold_df.drop("road_id", "hour").distinct())
    ] == [
        (1, 2, 0),
        (0, 2, 1),
        (0, 2, 5),
        (0, 3, -52),
        (0, 0, 5),
        (0, 3, -47),
    ]


@pytest.mark.parametrize("month", ["2020-9", "2020-13", "september", "2020-09 OR true"])
def test_parse_month_rejects_malformed_input(month):
    with pytest.raises(ValueError, match="like 2020-09"):
        calendar.parse_month(month)


def test_targets_round_trip_to_vehicle_counts(spark):
    rows = [
        (1.5, 80, 10),
        (1.0, 80, 10),
        (NAN, 80, 10),
        (None, 80, 10),
        (1.5, None, 10),
    ]
    training_df = training.learning_rows(
        make_df(spark, "cong double, small long, large long", rows)
    )
    flows_df = training_df.withColumns(traffic.flows_by_vehicle())
    assert collect_sorted_rows(
        flows_df, "pcu", "small_share", "small_flow", "large_flow"
    ) == [pytest.approx((100, 0.8, 80, 10))]


@pytest.fixture
def dead_counter(tmp_path):
    """Create a dataset in which road 1 has a faulty counter on the first day.

    It reports zero traffic during congestion on day 1, but only during free flow on day 2.
    """
    return make_data_dir(
        tmp_path,
        roads=[
            (1, "A", "rd00", None, 9.0, 60.0),
            (2, "B", "RD00", None, NAN, 80.0),
            road(3),
        ],
        road_volumes=[
            *[at(1, FIRST, 8, 0, 0)] * 2,
            at(1, FIRST, 9, 5, 1),
            at(1, "2021-09-01", 9, 6, 1),
            at(1, SECOND, 8, 0, 0),
            at(1, SECOND, 9, 0, 0),
            at(1, SECOND, 10, 0, None),
            at(2, FIRST, 8, 7, 1),
            at(9, THIRD, 8, 7, 1),
            at(None, THIRD, 8, 7, 1),
        ],
        congestion=[
            *[at(1, FIRST, 8, cong) for cong in (1.5, 1.0)],
            at(1, FIRST, 9, 1.5),
            at(1, "2021-09-01", 9, 1.5),
            *[
                at(1, SECOND, hour, cong)
                for hour, cong in [(8, 1.0), (9, NAN), (10, 2.0)]
            ],
            *[at(2, FIRST, 8, 1.2)] * 2,
            *[
                at(3, date, hour, 1.1)
                for date, hour in [(FIRST, 0), (FIRST, 24), (THIRD, 8)]
            ],
            (3, 2020, 9, 1, 6, 1, 1.1),
            at(9, THIRD, 8, 1.1),
            at(3, "2020-10-31", 8, 1.1),
        ],
    )


def test_training_table_drops_only_faulty_road_days(spark, dead_counter):
    assert collect_sorted_rows(preparation.faulty_road_days(spark, dead_counter)) == [
        (1, 2020, 9, 1, 5, 2, 8)
    ]
    training_df = preparation.training_table(spark, dead_counter)
    columns = ["road_id", "year", "day", "hour", "cong", "road_class_code", "width_m"]
    assert collect_sorted_rows(training_df, *columns) == [
        (1, 2020, 2, 8, 1.0, 6, 9),
        (1, 2020, 2, 9, None, 6, 9),
        (1, 2020, 2, 10, 2.0, 6, 9),
        (1, 2021, 1, 9, 1.5, 6, 9),
        *[(2, 2020, 1, 8, 1.2, 0, 0)] * 2,
    ]


def test_prediction_input_covers_all_roads_at_valid_times_on_training_dates(
    spark, dead_counter
):
    prediction_input_df = preparation.prediction_input(
        spark, dead_counter, months=["2020-09"]
    )
    assert collect_sorted_rows(
        prediction_input_df.groupBy("road_id", "day").count()
    ) == [
        (1, 1, 3),
        (1, 2, 3),
        (2, 1, 2),
        (3, 1, 1),
    ]


def test_rerun_overwrites_only_selected_months_and_reports_vehicle_mix(
    spark, dead_counter, tmp_path
):
    preparation.training_table(spark, dead_counter, tmp_path)
    other_month_mtimes = get_file_mtimes(tmp_path / "training" / "period=2020-09")
    rerun_df = preparation.training_table(
        spark, dead_counter, tmp_path, months=["2021-09"]
    )
    assert rerun_df.count() == 1
    assert (
        get_file_mtimes(tmp_path / "training" / "period=2020-09") == other_month_mtimes
    )
    (mix,) = json.loads(
        (tmp_path / "reports" / "training_vehicle_mix.json").read_text()
    )
    assert (mix["small_total"], mix["large_total"], mix["large_fraction"]) == (
        6,
        1,
        1 / 7,
    )


def test_numeric_columns_are_features_unless_excluded(spark):
    schema = """road_id long, road_class string, `坡度 %` float, LaneNum int, shape_leng double,
                note string"""
    features_df = road_features.clean_features(
        make_df(spark, schema, [(1, "rd05", 4.0), (2, "rd09", NAN)])
    )
    feature_names = road_features.get_feature_names(features_df)
    assert feature_names == ["road_class_code", "坡度 %"]
    assert collect_sorted_rows(scaling.minmax_scale(features_df, feature_names)) == [
        (1, 1, 1),
        (2, 0, 0),
    ]


def test_principal_components_match_numpy_svd(spark):
    rng = np.random.default_rng(5)
    matrix = np.c_[
        rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)) * [1, 1e3, 1e-3], [7] * 60
    ]
    features_df = make_df(
        spark,
        "id int, a double, b double, c double, d double",
        [(i, *row) for i, row in enumerate(matrix.tolist())],
    )
    scores_df = scaling.add_principal_components(
        features_df.repartition(5), list("abcd"), ["p", "q"]
    )

    scaled = matrix[:, :3] / np.ptp(matrix[:, :3], axis=0)
    centred = scaled - scaled.mean(axis=0)
    axes = [a * np.sign(a[np.abs(a).argmax()]) for a in np.linalg.svd(centred).Vh[:2]]
    actual = [row[1:] for row in collect_sorted_rows(scores_df, "id", "p", "q")]
    np.testing.assert_allclose(actual, centred @ np.transpose(axes), atol=1e-12)


def test_standardize_uses_statistics_from_fit_data_only(spark):
    schema = "a double, b double"
    input_df = make_df(spark, schema, [(6, 1.1), (None, 0.1)])
    fit_df = make_df(spark, schema, [(0, 0.1), (4, 0.1)] * 3)
    assert collect_sorted_rows(
        scaling.standardize(input_df, fit_df, ["a", "b"]), "z_a", "z_b"
    ) == [
        (2, 1),
        (None, 0),
    ]
    empty_fit_result_df = scaling.standardize(input_df, fit_df.limit(0), ["a", "b"])
    assert collect_sorted_rows(empty_fit_result_df, "z_a", "z_b") == [(None, None)] * 2
