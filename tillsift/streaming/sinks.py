"""Idempotent table sinks for streaming micro-batches.

Spark replays interrupted batches. Each write is versioned by batch ID and depends only on earlier
versions, so a replay publishes the same content without duplicating data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsift.operators.ranking import top_n_per_group
from tillsift.operators.staging import Sized, stage
from tillsift.sources.versions import AppendOnlyTable, VersionedTable, read_parquet

# Compact changes into a snapshot every this many batches, limiting how many a reader must merge.
SNAPSHOT_EVERY = 16


class RunningSums(VersionedTable):
    """Running totals of additive metrics, grouped by key."""

    def add(self, increments_df: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Add the increments to the version preceding `batch_id` and publish the result."""
        previous_df = self.read_as(increments_df.schema, before=batch_id)
        sums = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in keys
        ]
        self.write(increments_df.union(previous_df).groupBy(*keys).agg(*sums), batch_id)


class UpsertTable:
    """A merge-on-read table of the latest row per key, by a strictly increasing version column.

    Parquet can't be updated in place, and rewriting the full table for every batch is expensive.
    Each batch writes only its changed rows, which readers merge with the latest snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str, version: str
    ):
        self.spark = spark
        self.schema = schema
        self.key = key
        self.version = version
        self.changes = AppendOnlyTable(spark, f"{path}/changes")
        self.snapshots = VersionedTable(spark, f"{path}/snapshots")

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert rows and return them as read back from storage. Keys must be unique in `rows`."""
        written_df = self.changes.append(rows, batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            self.snapshots.write(self.read(before=batch_id + 1), batch_id)
        return written_df

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, using only batch IDs below `before` if given."""
        snapshot_paths, change_paths = self._folders(before)
        changes_df = read_parquet(self.spark, self.schema, *change_paths)
        if len(change_paths) > 1:
            changes_df = self._newest(changes_df)
        if not snapshot_paths:
            return changes_df
        changed_keys_df = stage(changes_df.select(self.key)).join_side
        snapshot_df = read_parquet(self.spark, self.schema, *snapshot_paths)
        return snapshot_df.join(changed_keys_df, self.key, "left_anti").unionByName(
            changes_df
        )

    def find(self, keys: Sized, before: int) -> DataFrame:
        """Return the latest row for each given key, using only batch IDs below `before`."""
        snapshot_paths, change_paths = self._folders(before)
        all_versions_df = read_parquet(
            self.spark, self.schema, *snapshot_paths, *change_paths
        )
        return self._newest(all_versions_df.join(keys.join_side, self.key, "left_semi"))

    def _folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of subsequent change batches."""
        before = self.changes.next_number() if before is None else before
        snapshot_id = self.snapshots.newest(before)
        snapshot_paths = (
            [] if snapshot_id is None else [self.snapshots.folder_of(snapshot_id)]
        )
        change_batch_ids = range(0 if snapshot_id is None else snapshot_id + 1, before)
        return snapshot_paths, list(
            filter(None, map(self.changes.folder_of, change_batch_ids))
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_n_per_group(rows, [self.key], [F.desc(self.version)], 1).drop("rank")
