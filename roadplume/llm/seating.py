"""Assign shingle sets to comparison tiles for the Jaccard join.

The tile builders take the join's inverted index. For each ``digest`` it holds ``n_shingles``,
``listed`` (salted keys of the posting lists containing the set), ``reads`` (keys to probe),
``lanes`` (salt count per probed key), ``longest`` (keys of the set's longest posting lists) and
``crowd`` (length of the longest one). They return tile assignments for ``linking.compare_tiles``,
in blocks of roughly ``block_shingles`` shingles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import layout, linking

# The fixed per-set overhead bounds the number of sets in a block, even when they are tiny.
_WEIGHT_SQL = "(n_shingles + 200)"
# Clusters of up to this many blocks are cheaper to compare exhaustively than to pre-link.
_SMALL_CLUSTER_BLOCKS = 2
_CANDIDATE_COLS = ("block", "digest", "n_shingles")


def build_candidate_tiles(index: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles with a block of probe sets on the left and a chunk of its candidates on the right.

    Probe sets are bucketed by their longest posting list to co-locate near-duplicates. Each block
    probes a list once for all its members, so a dense cluster of near-duplicates produces few rows.
    """
    probe_sets = _assign_probe_blocks(
        index.withColumn("bucket", F.col("longest")[0]), block_shingles
    )
    candidates = _probe_index(index, _get_distinct_probes(probe_sets, "block"))
    return _assign_tiles(
        probe_sets, candidates.select(*_CANDIDATE_COLS), block_shingles
    )


def build_dense_cluster_tiles(index: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each dense-cluster member to one random tile for each of its longest posting lists.

    The lists are split independently, so their tiles overlap and transitively connect the cluster.
    """
    members = index.filter(
        f"crowd * {_WEIGHT_SQL} > {_SMALL_CLUSTER_BLOCKS * block_shingles}"
    )
    members = members.selectExpr("digest", "n_shingles", "explode(longest) AS bucket")
    return linking.split_buckets(
        members, F.expr(_WEIGHT_SQL), block_shingles
    ).selectExpr(
        "(bucket, pmod(xxhash64(digest, bucket), parts) AS part) AS tile",
        "digest",
        "true AS on_left",
        "true AS on_right",
    )


def build_cross_component_tiles(
    index: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles like ``build_candidate_tiles``, skipping pairs within the same known component.

    Each component probes a posting list once for all its blocks, then fans out only the candidates
    from outside the component to those blocks.
    """
    index = layout.lookup_join(
        index, components.toDF("digest", "component"), ["digest"], "digest"
    )
    bucket = F.xxhash64(F.col("longest")[0], "component")
    probe_sets = _assign_probe_blocks(
        index.withColumn("bucket", bucket), block_shingles
    )
    block_probes = _get_distinct_probes(probe_sets, "block", "component AS asker")

    probes = block_probes.withColumn(
        "block", F.expr("IF(asker IS NULL, block, NULL)")
    ).distinct()
    hits = _probe_index(index, probes).filter("(asker = component) IS NOT TRUE")
    hits = hits.selectExpr(
        *_CANDIDATE_COLS, "asker", "IF(asker IS NULL, NULL, reads) AS reads"
    )
    hits = storage.materialize(hits.distinct(), "outsiders")

    has_component = F.isnotnull("asker")
    component_hits = hits.filter(has_component).drop("block")
    block_hits = layout.lookup_join(
        block_probes.filter(has_component),
        component_hits,
        ["asker", "reads"],
        "block",
        "inner",
    )
    candidates = (
        hits.filter(~has_component)
        .select(*_CANDIDATE_COLS)
        .union(block_hits.select(*_CANDIDATE_COLS))
    )
    return _assign_tiles(probe_sets, candidates, block_shingles)


def _assign_probe_blocks(index: DataFrame, block_shingles: int) -> DataFrame:
    """Keep sets with at least one probe and assign each to a ``block`` within its ``bucket``."""
    probe_sets = linking.split_buckets(
        index.filter("size(reads) > 0"), F.expr(_WEIGHT_SQL), block_shingles
    )
    return probe_sets.withColumn("block", F.xxhash64("bucket", "part"))


def _get_distinct_probes(probe_sets: DataFrame, *group_exprs: str) -> DataFrame:
    return probe_sets.selectExpr(
        *group_exprs, "inline(arrays_zip(reads, lanes))"
    ).distinct()


def _probe_index(index: DataFrame, probes: DataFrame) -> DataFrame:
    """Join each probe to every set in its posting list, across all salt values."""
    salted_probes = probes.selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
    postings = index.selectExpr(
        "* EXCEPT (listed, reads, lanes)", "explode(listed) AS list"
    )
    return postings.join(
        salted_probes.selectExpr("*", "reads ^ lane AS list").hint("merge"), "list"
    )


def _assign_tiles(
    probe_sets: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Split each probe block's candidates into chunks and build one tile per (block, chunk) pair."""
    candidates = storage.materialize(
        candidates.distinct().withColumnRenamed("block", "bucket"), "candidates"
    )
    candidates = linking.split_buckets(candidates, F.expr(_WEIGHT_SQL), block_shingles)
    right = candidates.selectExpr(
        "bucket AS block", "part", "digest", "false AS is_reader"
    )
    tiles = right.select("block", "part").distinct()
    left = probe_sets.select("block", "digest").join(tiles, "block")
    return (
        right.unionByName(left.withColumn("is_reader", F.lit(True)))
        .groupBy(F.struct("block", "part").alias("tile"), "digest")
        .agg(
            F.expr("any(is_reader) AS on_left"),
            F.expr("any(NOT is_reader) AS on_right"),
        )
    )
