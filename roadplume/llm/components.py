"""Connected components by graph contraction.

Each round maps every node to the lowest-ranked node in its neighbourhood. Edges between distinct
representatives form the next, smaller graph. With a new random ordering per round, any graph
converges in O(log n) rounds (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each round is materialized to shared storage, so losing an executor requires
recomputing at most one step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import layout

MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative member node.

    ``edges`` is a materialized table with non-null ``node`` and ``other`` columns. Edge direction,
    duplicates and self-loops do not matter. Once a round leaves at most ``max_local_edges`` edges,
    the remaining graph is processed in a single task.
    """
    return _contract_graph(edges, 0, max_local_edges)


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each ``(left, right)`` pair with vectorized union-find and return the updated roots.

    ``roots`` maps each item to the smallest member of its set.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_graph(edges: DataFrame, depth: int, max_local_edges: int) -> DataFrame:
    def sort_key(col_name: str) -> Column:
        # Order by node id in the first round, which collapses a star centred on its smallest node.
        return F.xxhash64(col_name, F.lit(depth)) if depth else F.col(col_name)

    min_node = F.when(sort_key("node") < sort_key("other"), F.col("node")).otherwise(
        F.col("other")
    )
    candidates = edges.select(
        min_node.alias("first"), F.explode(F.array("node", "other")).alias("node")
    )
    labels = candidates.groupBy("node").agg(
        F.min_by("first", sort_key("first")).alias("component")
    )
    labels = storage.materialize(labels, "component-moves")

    mapped_edges = layout.lookup_join(
        edges, labels.toDF("node", "left"), ["node"], "other"
    )
    mapped_edges = layout.lookup_join(
        mapped_edges, labels.toDF("other", "right"), ["other"], "node"
    )
    remaining_edges = mapped_edges.filter("left != right").selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS other"
    )
    remaining_edges = storage.materialize(remaining_edges.distinct(), "component-edges")
    edge_count = remaining_edges.count()
    if edge_count == 0:
        return labels
    if edge_count <= max_local_edges:
        merged = storage.materialize(
            remaining_edges.repartition(1).mapInArrow(
                _find_local_components, remaining_edges.schema
            ),
            "merged",
        )
    else:
        merged = _contract_graph(remaining_edges, depth + 1, max_local_edges)
    components = layout.lookup_join(
        labels, merged.toDF("component", "merged"), ["component"], "node"
    )
    components = components.selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
    return storage.materialize(components, "components")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    roots = merge_sets(
        np.arange(len(nodes.dictionary)), *nodes.indices.to_numpy().reshape(2, -1)
    )
    yield pa.record_batch(
        {"node": nodes.dictionary, "other": nodes.dictionary.take(roots)}
    )
