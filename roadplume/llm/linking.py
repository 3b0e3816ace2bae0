"""Shared similarity join steps: exact deduplication, tiled comparison and per-row summaries.

Rows with the same ``digest`` form one duplicate group, which is compared once and weighted by its
``copies``. Candidate groups are split into blocks of bounded size, and a tile is a pair of blocks
compared by one task. A tile emits one row per linked group, not one per pair, so the output stays
small even when thousands of rows are all similar to each other.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import layout
from roadplume.llm.components import connected_components, merge_sets

Pairs = Iterable[tuple[np.ndarray, np.ndarray]]
LinkFinder = Callable[[pa.Table, np.ndarray, np.ndarray], Pairs]


def group_exact_duplicates(df: DataFrame, *shared_cols: str) -> DataFrame:
    """Return one row per non-null ``digest`` with its min ``id``, ``copies`` and shared columns."""
    shared_aggs = [F.first(name).alias(name) for name in shared_cols]
    grouped = df.filter("digest IS NOT NULL").groupBy("digest")
    return grouped.agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *shared_aggs
    )


def split_buckets(members: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Add ``part`` and ``parts`` to split each ``bucket`` into blocks of about ``block_weight``."""
    num_parts = F.ceil(F.sum(weight) / block_weight).cast("int").alias("parts")
    oversized = members.groupBy("bucket").agg(num_parts).filter("parts > 1")
    return (
        layout.lookup_join(
            members, storage.materialize(oversized, "crowded"), ["bucket"], "digest"
        )
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("digest"), "parts").cast("int"))
    )


def compare_tiles(seats: DataFrame, find_links: LinkFinder) -> DataFrame:
    """Return the ``links`` count and union-find ``root`` of each linked group in each tile.

    ``seats`` holds the tile assignments: one row per ``tile`` and duplicate group, with ``digest``,
    ``id``, ``copies``, and whether it is ``on_left``, ``on_right`` or both. ``find_links`` receives
    a tile's rows sorted by digest and the row indices of both sides. It must yield each linked pair
    exactly once across all tiles.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("digest")
        on_left = tile["on_left"].to_numpy()
        on_right = tile["on_right"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(tile))
        links = np.zeros(len(tile), np.int64)
        for left, right in find_links(
            tile, np.flatnonzero(on_left), np.flatnonzero(on_right)
        ):
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            roots = merge_sets(roots, left, right)
        result = tile.select(["digest", "id"]).append_column(
            "root", tile["digest"].take(roots)
        )
        return result.append_column("links", pa.array(links)).filter(links > 0)

    schema = "digest binary, id bigint, root binary, links bigint"
    return seats.groupBy("tile").applyInArrow(compare_tile, schema)


def with_link_summary(
    df: DataFrame, duplicate_groups: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to a table with every row's ``id`` and ``digest``."""
    matches = storage.materialize(matches, "links")
    components = connected_components(
        matches.selectExpr("digest AS node", "root AS other")
    )
    linked = matches.groupBy("digest", "id").agg(F.sum("links").alias("links"))
    linked = linked.join(components.toDF("digest", "component"), "digest")
    linked = storage.materialize(linked, "linked")
    min_ids = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = layout.lookup_join(
        linked, storage.materialize(min_ids, "smallest"), ["component"], "id"
    )

    exact_links = duplicate_groups.filter("copies > 1").selectExpr(
        "digest", "copies - 1", "id"
    )
    summary = (
        linked.select("digest", "links", "component_id")
        .union(exact_links)
        .groupBy("digest")
        .agg(
            F.sum("links").alias("n_links"), F.min("component_id").alias("component_id")
        )
    )
    joined = layout.lookup_join(
        df, storage.materialize(summary, "outcomes"), ["digest"], "id"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "id")).fillna(
        {"n_links": 0}
    )
