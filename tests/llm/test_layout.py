from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import layout
from roadplume.llm.components import connected_components
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import brute_force_components


@pytest.mark.parametrize("bounds", [[], [3], [-(2**63), 0, 1, 5, 2**62, 2**63 - 1]])
def test_range_index_counts_bounds_below_key(spark, bounds):
    keys = [-(2**63), -1, 0, 1, 2, 3, 5, 6, 2**62 + 1, 2**63 - 1]
    keys_df = make_df(spark, "key bigint", [(key,) for key in [*keys, None]])
    indexed_df = keys_df.withColumn("number", layout.range_index(F.col("key"), bounds))
    assert collect_sorted_rows(indexed_df) == [
        (key, bisect_left(bounds, key)) for key in keys
    ] + [(None, 0)]


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 24)
    skewed_df = session.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "'mine' AS lane"
    )
    lookup_df = session.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = layout.salted_join(skewed_df, lookup_df, ["key"], "id")
    columns = ["id", "key", "lane", "value"]
    assert collect_sorted_rows(joined_df, *columns) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left"), *columns
    )
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 1500


@pytest.mark.parametrize("max_local_edges", [20, 1000])
def test_connected_components_match_brute_force(spark, rng, max_local_edges):
    path_edges = [(node, node + 1) for node in range(60)]
    star_edges = [(100, node) for node in range(70, 100)]
    random_edges = [
        (rng.randrange(110, 200), rng.randrange(110, 200)) for _ in range(50)
    ]
    edges = path_edges + star_edges + star_edges + random_edges + [(300, 300)]
    edges_df = storage.materialize(
        make_df(spark, "node bigint, other bigint", edges), "edges"
    )
    nodes, labels = zip(
        *collect_sorted_rows(connected_components(edges_df, max_local_edges))
    )

    assert set(nodes) == {node for edge in edges for node in edge}
    undirected_edges = set(map(frozenset, edges))
    expected = brute_force_components(
        nodes, lambda a, b: {nodes[a], nodes[b]} in undirected_edges
    )
    assert [nodes[labels.index(label)] for label in labels] == [
        min_id for min_id, _ in expected
    ]
