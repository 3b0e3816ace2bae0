"""Corpus-wide key aggregation for rows that each contain hundreds of hashed keys.

Exploding to one Spark row per key would cost far more than the aggregation itself. Instead, rows
are grouped into bounded-size batches (the ``lot`` column). Each batch pre-aggregates its keys and
shuffles them to buckets as packed arrays. Each bucket merges the partial sums and returns totals
only for keys found in multiple batches. Even a hot key is sent to its bucket only once per batch.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume.llm import text

KEYS_PER_LOT = 400_000

_PACKED_TOTALS_SCHEMA = "lot bigint, bucket bigint, keys binary, totals binary"


def apply_with_totals(
    df: DataFrame,
    key_count: float,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | int]],
    transform: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``transform`` with each batch of ``df`` and the global total weight of each key in it.

    ``df`` must have a unique ``digest`` per row and about ``key_count`` keys in total.
    ``extract_keys`` returns a batch's uniformly distributed 64-bit keys, at least one per row, and
    their positive integer weights.
    """
    num_batches = max(math.ceil(key_count / KEYS_PER_LOT), 1)

    def compute_subtotals(batch: pa.Table) -> pa.Table:
        keys, totals, _ = _sum_by_key(*extract_keys(batch))
        bucket_ids, keys, totals = _pack_by_destination(
            ((keys >> 32) * np.uint64(num_batches)) >> 32, keys, totals
        )
        batch_ids = pa.repeat(batch["lot"][0], len(bucket_ids))
        return pa.table(
            {"lot": batch_ids, "bucket": bucket_ids, "keys": keys, "totals": totals}
        )

    def merge_subtotals(bucket: pa.Table) -> pa.Table:
        keys, subtotals, batch_ids = _unpack_totals(bucket)
        _, totals, inverse_idx = _sum_by_key(keys, subtotals)
        shared_idx = np.flatnonzero(totals[inverse_idx] != subtotals)
        batch_ids, keys, totals = _pack_by_destination(
            batch_ids[shared_idx], keys[shared_idx], totals[inverse_idx[shared_idx]]
        )
        bucket_ids = pa.repeat(bucket["bucket"][0], len(batch_ids))
        return pa.table(
            {"lot": batch_ids, "bucket": bucket_ids, "keys": keys, "totals": totals}
        )

    def transform_batch(batch: pa.Table, packed_totals: pa.Table) -> pa.Table:
        keys, totals, inverse_idx = _sum_by_key(*extract_keys(batch))
        if len(packed_totals):
            shared_keys, shared_totals, _ = _unpack_totals(packed_totals)
            totals[keys.searchsorted(shared_keys)] = shared_totals
        return transform(batch, totals[inverse_idx])

    by_batch = df.withColumn(
        "lot", F.pmod(F.xxhash64("digest"), F.lit(num_batches))
    ).groupBy("lot")
    totals_df = (
        by_batch.applyInArrow(compute_subtotals, _PACKED_TOTALS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_subtotals, _PACKED_TOTALS_SCHEMA)
    )
    return by_batch.cogroup(totals_df.groupBy("lot")).applyInArrow(
        transform_batch, schema
    )


def _sum_by_key(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their total weights, and each input key's index in them."""
    distinct_keys, inverse_idx = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(distinct_keys), np.int64)
    np.add.at(totals, inverse_idx, weights)
    return distinct_keys, totals, inverse_idx


def _pack_by_destination(
    destinations: np.ndarray, *columns: np.ndarray
) -> list[pa.Array]:
    """Pack each run of equal destinations into one row, with each column's slice as bytes."""
    destinations = destinations.astype(np.int64)
    starts = np.flatnonzero(np.diff(destinations, prepend=-1))
    packed = [
        [part.tobytes() for part in np.split(values, starts)[1:]] for values in columns
    ]
    return [
        pa.array(destinations[starts]),
        *(pa.array(parts, pa.binary()) for parts in packed),
    ]


def _unpack_totals(
    packed_totals: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into parallel arrays of keys, totals and batch ids."""
    keys = text.as_bytes(packed_totals["keys"])
    totals = text.as_bytes(packed_totals["totals"])
    batch_ids = np.repeat(
        packed_totals["lot"].to_numpy(), [len(packed) // 8 for packed in keys]
    )
    return (
        np.frombuffer(b"".join(keys), np.uint64),
        np.frombuffer(b"".join(totals), np.int64),
        batch_ids,
    )
