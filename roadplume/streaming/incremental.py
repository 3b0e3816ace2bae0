"""Incrementally maintain a result table that matches a batch job over all rows received so far.

Uploads can arrive months late and must still be counted, so no watermark could ever expire
streaming state, which would grow to the size of the whole feed. Rows are therefore stored in a
Parquet journal partitioned by date and hash bucket. Each micro-batch recomputes only the affected
keys from their journal partitions and merges them into the matching result partitions. Both writes
are idempotent, so a restart neither loses nor duplicates rows.

Each journal partition has a fixed number of subpartitions (pages), which batches are merged into
round-robin. The number of directories and files a batch opens therefore depends on the partitions
it affects, not on the age of the stream.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadplume import storage
from roadplume.functions.calendar import DATE_COLS, Date
from roadplume.parallel import estimate_num_partitions
from roadplume.sources.partitioned import PartitionedTable

DEFAULT_NUM_BUCKETS = 2

_PARTITION_COLUMNS = [*DATE_COLS, "bucket"]
_PAGES = 4


class IncrementalTable:
    """An incrementally maintained result table at ``path``, backed by a journal of input rows.

    ``template_df`` is any DataFrame with the input schema. ``compute`` takes input rows and their
    dates and returns the result rows. It must process each value of ``key`` independently.
    The key includes the date, and its first column (site, road or cell) determines the bucket.
    A late row rewrites one of its day's ``buckets``; the bucket count is fixed on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        template_df: DataFrame,
        key: Sequence[str],
        compute: Callable[[DataFrame, list[Date]], DataFrame],
        buckets: int = DEFAULT_NUM_BUCKETS,
    ) -> None:
        self._key = list(key)
        self._compute = compute
        journal_path = f"{path}_journal"
        self._bucket = f"pmod(hash({key[0]}), {_get_or_init_bucket_count(spark, journal_path, buckets)}) AS bucket"
        journal_schema = self._entries(template_df, 0).schema
        self._journal = PartitionedTable(
            spark, journal_path, journal_schema, [*_PARTITION_COLUMNS, "page"]
        )
        result_schema = self._result_of(self._journal.read([]), []).schema
        self._result = PartitionedTable(spark, path, result_schema, _PARTITION_COLUMNS)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the journal and recompute the results for its keys."""
        entries = self._entries(batch, batch_id).persist()
        try:
            pages = sorted(
                map(
                    tuple,
                    entries.select(*_PARTITION_COLUMNS, "page").distinct().collect(),
                )
            )
            if not pages:
                return
            num_partitions = estimate_num_partitions(entries)
            batch_id_df = batch.sparkSession.range(batch_id, batch_id + 1).toDF(
                "batch_id"
            )
            self._journal.merge(entries, batch_id_df, pages)
        finally:
            entries.unpersist()

        new_entries = self._journal.read(pages).filter(f"batch_id = {batch_id:d}")
        affected_keys = (
            new_entries.select(*self._key)
            .repartition(num_partitions, *self._key)
            .distinct()
        )
        affected_partitions = [page[:-1] for page in pages]
        history = self._journal.read(affected_partitions)
        if batch_id > 0:
            history = history.join(affected_keys, self._key, "left_semi")
        dates = sorted({partition[:-1] for partition in affected_partitions})
        self._result.merge(
            self._result_of(history, dates), affected_keys, affected_partitions
        )

    def read(self) -> DataFrame:
        """Read the current result table."""
        return self._result.read().drop("bucket")

    def _entries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        page_expr = f"{batch_id % _PAGES} AS page"
        return batch.selectExpr(
            "*", self._bucket, f"{batch_id:d}L AS batch_id", page_expr
        )

    def _result_of(self, history: DataFrame, dates: list[Date]) -> DataFrame:
        rows = history.drop("bucket", "batch_id", "page")
        return self._compute(rows, dates).selectExpr("*", self._bucket)


def run(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> None:
    """Process all available files and stop, or keep polling for new ones if ``interval`` is set."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    ).start().awaitTermination()


def _get_or_init_bucket_count(
    spark: SparkSession, journal_path: str, requested_count: int
) -> int:
    """Return the bucket count saved on the first run, so bucketing is stable across restarts."""
    if requested_count < 1:
        raise ValueError("A stream needs at least one bucket.")
    path = f"{journal_path}/_buckets.json"
    if (stored_count := storage.read_json(spark, path)) is None:
        storage.write_json(spark, path, requested_count)
    return stored_count or requested_count
