"""Inserts, updates and deletes on a stored table.

The table is hash-partitioned by key, so a change rewrites only the affected buckets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from skillweave.storage import files
from skillweave.storage.store import Store, TableFiles

_BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table that is updated by key.

    ``bucket_by`` lists some or all of the key columns. ``bucket_count`` is fixed at each full write and defaults
    to the cluster's core count.
    """

    store: Store
    name: str
    bucket_by: Sequence[str]
    bucket_count: int | None = None

    def stage(self, df: DataFrame) -> TableFiles:
        """Stage rows that will overwrite the whole table on commit."""
        return self._stage_buckets(
            df, self.bucket_count or df.sparkSession.sparkContext.defaultParallelism
        )

    def stage_change(
        self, changes: DataFrame, apply_changes: Callable[[DataFrame], DataFrame]
    ) -> TableFiles:
        """Stage a rewrite of the buckets containing changed keys by calling ``apply_changes`` on their stored rows."""
        current = self.store.files_of(self.name)
        if current is None or current.bucket_count is None:
            return self.stage(apply_changes(self.store[self.name]))
        affected_folders = self._touched_folders(current, changes)
        existing_df = self.store.read(
            self.name, replace(current, folders=affected_folders)
        )
        rewritten = self._stage_buckets(
            apply_changes(existing_df), current.bucket_count
        )
        unchanged_folders = sorted(set(current.folders) - set(affected_folders))
        return replace(rewritten, folders=[*unchanged_folders, *rewritten.folders])

    def _bucket(self, bucket_count: int) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(bucket_count))

    def _touched_folders(
        self, current: TableFiles, changes: DataFrame
    ) -> Sequence[str]:
        # Collects at most one row per bucket to the driver.
        buckets = (
            changes.select(self._bucket(current.bucket_count)).distinct().collect()
        )
        partition_names = {f"{_BUCKET_COLUMN}={bucket}" for (bucket,) in buckets}
        return [
            folder
            for folder in current.folders
            if folder.rpartition("/")[2] in partition_names
        ]

    def _stage_buckets(self, df: DataFrame, bucket_count: int) -> TableFiles:
        bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket(bucket_count)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        (staged_folder,) = self.store.stage(
            self.name, bucketed, partition_by=_BUCKET_COLUMN
        ).folders
        names = files.list_names(
            self.store.spark, f"{self.store.root}/{self.name}/{staged_folder}"
        )
        folders = [
            f"{staged_folder}/{name}"
            for name in names
            if name.startswith(_BUCKET_COLUMN)
        ]
        return TableFiles(dict(df.dtypes), folders, bucket_count=bucket_count)
