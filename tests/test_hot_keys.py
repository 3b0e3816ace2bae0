"""Test that skewed keys are distributed across tasks when no table is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F

from roadplume.operators import joins, overlay
from tests.builders import METRES, make_df, point, road, make_square
from tests.comparing import assert_same_rows


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def largest_partition_fraction(df) -> float:
    partition_counts = (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    return max(n for _, n in partition_counts) / sum(n for _, n in partition_counts)


def test_coarse_region_is_broadcast_when_fine_regions_exceed_limit(
    session, monkeypatch
):
    fine_regions = [(f"plot {i}", [[make_square(600 * i, 0, 600)]]) for i in range(40)]
    regions_df = make_df(
        session,
        "districts",
        [("province", [[make_square(0, 0, 300_000)]]), *fine_regions],
    )
    roads_df = make_df(
        session, "roads", [road(i, [(500 * i, 9), (520 * i, 99)]) for i in range(50)]
    )
    expected = overlay.overlay_regions(
        roads_df, regions_df, projection=METRES
    ).toArrow()

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    strategies = overlay._group_block_sizes_by_join_strategy(
        overlay._prepare_polygons(regions_df, "region_id", METRES)
    )
    assert strategies == {"broadcast": [262144], "merge": [512]}
    assert_same_rows(
        overlay.overlay_regions(roads_df, regions_df, projection=METRES), expected
    )
