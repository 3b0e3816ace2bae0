"""Split documents into contiguous, size-balanced shards using a distributed prefix sum.

Documents are range-partitioned by id. Per-range totals (a few numbers per partition) give each
range's starting offset, and a window within the range gives each document's offset. The total byte
range is then split evenly. No step sorts a whole shard or the whole corpus in a single task.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import layout


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    *,
    row_overhead: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (zero-based position within the shard) columns.

    ``size`` is the text's UTF-8 byte length (zero for null) plus ``row_overhead``. Shards are
    ordered by integer id, nulls first. Each document is assigned to the shard containing its byte
    midpoint, so a shard deviates from its target size by at most the largest document, and a very
    long text may leave an adjacent shard empty. Duplicate ids are ordered by size and content hash,
    and duplicate rows each get their own slot. Empty input returns an empty result.
    """
    if shard_count < 1 or row_overhead < 1:
        raise ValueError("shard_count and row_overhead must be at least 1.")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + row_overhead
    doc_sizes = storage.materialize(
        docs.select(id_col, size.alias("size")), "shard-sizes"
    )
    range_offsets = _ByteLine.measure(doc_sizes, id_col)

    first_row_by_shard = dict(
        range_offsets.place(doc_sizes, id_col, shard_count)
        .groupBy("shard")
        .min("slot")
        .collect()
    )
    shard_starts = layout.constant_array(
        first_row_by_shard.get(shard, 0) for shard in range(shard_count)
    )
    sharded_docs = range_offsets.place(
        docs.withColumn("size", size), id_col, shard_count, F.xxhash64(text_col)
    )
    return sharded_docs.withColumn(
        "slot", F.col("slot") - F.get(shard_starts, F.col("shard"))
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as a new Parquet table partitioned by shard.

    Each task writes its portion of a shard in slot order, with no additional shuffle.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


@dataclass(frozen=True)
class _ByteLine:
    """Id range bounds and each range's starting byte and row offset; the last offsets are totals."""

    bounds: list[int]
    bytes_before: list[int]
    rows_before: list[int]

    @classmethod
    def measure(cls, doc_sizes: DataFrame, id_col: str) -> "_ByteLine":
        bounds = layout.compute_range_bounds(doc_sizes, F.col(id_col))
        sizes = [0] * (len(bounds) + 1)
        counts = [0] * (len(bounds) + 1)
        ranges = doc_sizes.groupBy(
            layout.range_index(F.col(id_col), bounds).alias("id_range")
        )
        for range_id, size, count in ranges.agg(F.sum("size"), F.count("*")).collect():
            sizes[range_id], counts[range_id] = size, count
        return cls(bounds, [0, *accumulate(sizes)], [0, *accumulate(counts)])

    def place(
        self, docs: DataFrame, id_col: str, shard_count: int, *tiebreakers: Column
    ) -> DataFrame:
        """Add ``shard`` and ``slot`` columns, where ``slot`` is the zero-based global row index."""
        range_col = layout.unique_column_name(docs, "id_range")
        running_window = (
            Window.partitionBy(range_col)
            .orderBy(id_col, "size", *tiebreakers)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        end_offset = F.get(layout.constant_array(self.bytes_before), range_col) + F.sum(
            "size"
        ).over(running_window)
        row_number = F.get(
            layout.constant_array(self.rows_before), range_col
        ) + F.row_number().over(running_window)
        shard = F.floor(
            (end_offset - F.col("size") / 2)
            * shard_count
            / max(self.bytes_before[-1], 1)
        )
        return (
            docs.withColumn(range_col, layout.range_index(F.col(id_col), self.bounds))
            .withColumns({"shard": shard.cast("int"), "slot": row_number - 1})
            .drop(range_col)
        )
