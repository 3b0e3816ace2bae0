"""Parquet tables with partition-level updates."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadplume import storage

Partition = tuple[int, ...]


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table partitioned by integer columns. Concurrent writers are not supported.

    A partition is identified by a tuple of its values; a prefix selects all partitions under it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    def read(self, partitions: Iterable[Partition] = ((),)) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        folders = [self._folder(partition) for partition in self.existing(partitions)]
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_cols)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*self.schema.fieldNames())

    def existing(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Return the ``partitions`` that exist in storage."""
        return [p for p in partitions if storage.exists(self.spark, self._folder(p))]

    def partitions(self) -> list[Partition]:
        """Discover all stored partitions from their folder names."""
        patterns = [f"{name}=*" for name in self.partition_by]
        folders = storage.glob_paths(self.spark, "/".join([self.path, *patterns]))
        partition_specs = [folder.split("/")[-len(patterns) :] for folder in folders]
        return sorted(
            tuple(int(segment.partition("=")[2]) for segment in spec)
            for spec in partition_specs
        )

    def write(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in ``df``. The write is idempotent.

        ``rebalance`` adds a shuffle to produce a few well-sized files per partition.
        """
        if rebalance:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.partitionBy(*self.partition_by)
        with storage.unsorted_writes(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )

    def refresh(self, df: DataFrame, versions: Mapping[Partition, str]) -> None:
        """Sync the table with ``df``, rewriting only the partitions whose version has changed.

        ``versions`` must cover exactly the partitions in ``df``. A partition is removed from the
        manifest while it is being written, so the next refresh retries a partial write.
        """
        manifest_path = f"{self.path}/_versions.json"
        stored_versions = {
            tuple(p): version
            for p, version in storage.read_json(self.spark, manifest_path) or []
        }
        target_versions = dict.fromkeys(self.partitions(), "empty") | dict(versions)
        unchanged = {
            p: version
            for p, version in target_versions.items()
            if stored_versions.get(p) == version
        }
        storage.write_json(self.spark, manifest_path, list(unchanged.items()))
        if changed := versions.keys() - unchanged:
            predicates = [
                " AND ".join(self._levels(partition)) for partition in changed
            ]
            self.write(df.filter(" OR ".join(predicates)), rebalance=False)
        self._empty(target_versions.keys() - versions - unchanged.keys())
        storage.write_json(self.spark, manifest_path, list(target_versions.items()))

    def merge(
        self, updates: DataFrame, keys: DataFrame, partitions: Sequence[Partition]
    ) -> None:
        """Delete the stored rows matching ``keys`` and insert ``updates``.

        Both inputs must fall within ``partitions``. Merged partitions are staged before they
        overwrite the stored ones. A merge interrupted after staging is completed by the next
        merge, so no rows are lost and replays are idempotent.
        """
        pending_dir = f"{self.path}/_pending"
        for name in storage.list_names(self.spark, pending_dir):
            self._publish(f"{pending_dir}/{name}")

        affected_partitions = self.existing(partitions)
        if not affected_partitions:
            self.write(updates)
            return
        merged = updates.unionByName(
            self.read(affected_partitions).join(keys, keys.columns, "left_anti")
        )
        with storage.staging_folder(self.spark, pending_dir) as staging_dir:
            merged.write.parquet(f"{staging_dir}/rows")
            storage.write_json(
                self.spark, f"{staging_dir}/replaces.json", affected_partitions
            )
            self._publish(staging_dir)

    def _publish(self, staging_dir: str) -> None:
        replaced_partitions = storage.read_json(
            self.spark, f"{staging_dir}/replaces.json"
        )
        if not replaced_partitions:
            return
        staged_df = self.spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")
        self.write(staged_df)
        written_partitions = staged_df.select(*self.partition_by).distinct().collect()
        self._empty(
            set(map(tuple, replaced_partitions)) - set(map(tuple, written_partitions))
        )
        storage.write_json(self.spark, f"{staging_dir}/replaces.json", [])

    def _empty(self, partitions: Iterable[Partition]) -> None:
        for partition in partitions:
            empty_df = self.read([]).drop(*self.partition_by)
            empty_df.write.parquet(self._folder(partition), mode="overwrite")

    def _folder(self, partition: Partition) -> str:
        return "/".join([self.path, *self._levels(partition)])

    def _levels(self, partition: Partition) -> list[str]:
        column_values = zip(self.partition_by, partition, strict=False)
        return [f"{name}={value:d}" for name, value in column_values]
