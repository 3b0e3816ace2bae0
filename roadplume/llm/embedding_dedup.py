"""Near-duplicate detection for embeddings, using binary codes and double-precision verification.

Identical vectors are deduplicated, and each distinct vector is stored with its binary code and
correction factor. Random-hyperplane LSH partitions each group into bounded-size buckets over
several bands, so the cost is nearly linear in the row count. Within a bucket, cosine similarities
are estimated from the codes, and only pairs whose upper confidence bound reaches the threshold are
recomputed exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadplume import storage
from roadplume.llm import binary_codes, layout, linking

_QUERY_BATCH_SIZE = 256
_MAX_MATRIX_CELLS = 2**20


@dataclass(frozen=True)
class VectorSearchSettings:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    A pair exactly at the threshold shares a bucket with probability at least ``recall``; more
    similar pairs have a higher probability. ``bucket_rows`` is the target bucket size and the size
    of one tile block. The confidence bound is ``deviations`` standard errors above the estimate.
    """

    threshold: float = 0.93
    recall: float = 0.99
    bucket_rows: int = 2048
    deviations: float = 4.5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and self.bucket_rows >= 1
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, bucket_rows above 0."
            )

    def band_count(self, num_planes: int) -> int:
        """Return how many LSH bands of ``num_planes`` hyperplanes the target recall requires."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            if num_planes
            else 1
        )


def link_vectors(
    df: DataFrame,
    search: VectorSearchSettings = VectorSearchSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
) -> DataFrame:
    """Return one row per vector with its integer id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are compared if they have the same dimension and, when ``group_col`` is set, the same
    non-null value in that column. ``n_links`` is the number of other directly linked vectors,
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the vector
    with that id. Pairs below the threshold are never linked.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or
    has a null id. Identical vectors and duplicate rows are always linked. Other columns are
    ignored, and empty input produces an empty result.
    """
    hashed_df = _with_digests(
        df, id_col, vector_col, F.col(group_col) if group_col else F.lit(0)
    )
    distinct_df = storage.materialize(
        linking.group_exact_duplicates(hashed_df, "space", "vector"), "vectors"
    )
    encoded_df = storage.materialize(_with_codes(distinct_df, search), "vector-codes")

    bucketed_df = encoded_df.select("*", F.posexplode("cells").alias("band", "cell"))
    bucketed_df = bucketed_df.withColumn("bucket", F.struct("space", "band", "cell"))
    blocks_df = linking.split_buckets(bucketed_df, F.lit(1), 2 * search.bucket_rows)
    tiles_df = blocks_df.withColumn(
        "partner", F.expr("explode(sequence(0, parts - 1))")
    ).selectExpr(
        "(bucket, least(part, partner) AS low, greatest(part, partner) AS high) AS tile",
        "part <= partner AS on_left",
        "part >= partner AS on_right",
        "slice(cells, 1, band) AS earlier_cells",
        *["digest", "id", "copies", "vector", "code", "factor"],
    )
    matches_df = linking.compare_tiles(tiles_df, partial(find_links, search))
    linked_df = linking.with_link_summary(
        hashed_df.select("id", "digest"), distinct_df, matches_df
    )
    is_representative = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return linked_df.select(
        F.col("id").alias(id_col), "n_links", "component_id", is_representative
    )


def find_links(
    search: VectorSearchSettings, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> linking.Pairs:
    """Yield the linked pairs in a tile, skipping those that shared a bucket in an earlier band."""
    vectors = binary_codes.normalize_vectors(_to_matrix(tile["vector"]))
    factors = tile["factor"].to_numpy()[right]
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    estimators = binary_codes.build_cosine_estimators(codes[right], factors)
    std_errors = binary_codes.standard_errors(
        factors, estimators.shape[1], search.threshold
    )
    min_estimates = (search.threshold - search.deviations * std_errors).astype(
        np.float32
    )
    earlier_cells = _to_matrix(tile["earlier_cells"])
    is_self_join = np.array_equal(left, right)

    for start in range(0, len(left), _QUERY_BATCH_SIZE):
        query_idx = left[start : start + _QUERY_BATCH_SIZE]
        rotated = binary_codes.rotate(vectors[query_idx], search.seed).astype(
            np.float32
        )
        is_candidate = rotated @ estimators.T >= min_estimates
        if is_self_join:
            is_candidate &= query_idx[:, None] < right
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        left_idx = query_idx[rows]
        right_idx = right[columns]
        cosines = vectors[left_idx] @ vectors[right_idx].T
        matches = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (cosines >= search.threshold)
        )
        left_idx = left_idx[matches[0]]
        right_idx = right_idx[matches[1]]
        for cells in earlier_cells.T:
            is_new_pair = cells[left_idx] != cells[right_idx]
            left_idx = left_idx[is_new_pair]
            right_idx = right_idx[is_new_pair]
        yield left_idx, right_idx


def _with_digests(
    df: DataFrame, id_col: str, vector_col: str, group_key: Column
) -> DataFrame:
    """Hash the group key and dimension as ``space``, and the group key and vector as ``digest``."""

    def compute_digest(*columns: Column | str) -> Column:
        return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, 16)

    vectors_df = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).alias("vector"),
        group_key.alias("label"),
    )
    is_valid = F.expr(
        """id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"""
    )
    return vectors_df.select(
        "id",
        "vector",
        compute_digest("label", F.size("vector")).alias("space"),
        F.when(is_valid, compute_digest("label", "vector")).alias("digest"),
    )


def _with_codes(distinct_df: DataFrame, search: VectorSearchSettings) -> DataFrame:
    """Add each vector's ``code``, ``factor`` and ``cells`` (its LSH hash in each band)."""
    num_planes = F.ceil(F.log2(F.count("*") / search.bucket_rows)).alias("planes")
    large_spaces_df = storage.materialize(
        distinct_df.groupBy("space").agg(num_planes).filter("planes > 0"), "spaces"
    )
    with_planes_df = layout.lookup_join(
        distinct_df, large_spaces_df, ["space"], "digest"
    ).fillna({"planes": 0})

    def encode_batch(batch: pa.RecordBatch, num_planes: int) -> pa.RecordBatch:
        vectors = binary_codes.normalize_vectors(_to_matrix(batch["vector"]))
        codes, factors = binary_codes.encode(binary_codes.rotate(vectors, search.seed))
        rng = np.random.default_rng([search.seed, 1])
        bands = rng.standard_normal(
            (search.band_count(num_planes), vectors.shape[1], num_planes)
        )
        cells = [
            (vectors @ normals > 0) @ 2 ** np.arange(num_planes) for normals in bands
        ]
        return (
            batch.append_column("code", pa.array(map(bytes, codes), pa.binary()))
            .append_column("factor", pa.array(factors))
            .append_column("cells", pa.array(list(np.transpose(cells))))
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [pc.list_value_length(batch["vector"]), batch["planes"]]
            )
            for dim, num_planes in np.unique(shapes, axis=0):
                same_shape_rows = batch.filter(
                    (shapes == (dim, num_planes)).all(axis=1)
                )
                chunk_size = max(_MAX_MATRIX_CELLS // dim, 1)
                for start in range(0, len(same_shape_rows), chunk_size):
                    yield encode_batch(
                        same_shape_rows[start : start + chunk_size], num_planes
                    )

    code_schema = StructType.fromDDL("code binary, factor double, cells array<bigint>")
    return with_planes_df.mapInArrow(
        encode_partition, StructType([*with_planes_df.schema, *code_schema])
    ).drop("planes")


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .reshape(len(list_array), len(list_array[0]))
    )
