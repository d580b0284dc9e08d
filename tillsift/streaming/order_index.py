"""An index of per-order metrics that lets a batch read only the partitions containing its IDs."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.limits import BUCKET_ROWS, FILE_ROWS
from tillsift.operators.staging import stage
from tillsift.sources import storage
from tillsift.sources.versions import Versions

# Up to this many IDs are pushed down as a filter, so Parquet can skip pages with no matches.
_MAX_PUSHDOWN_IDS = 1_000


class OrderIndex:
    """A lookup table hash-partitioned into buckets by `order_id` and sorted by it within each.

    Files in a bucket hold non-overlapping ID ranges, so no task has to sort a whole bucket.
    """

    def __init__(self, rows: DataFrame, path: str, get_max_rows: Callable[[], int]):
        """Build the index if it does not exist. `get_max_rows` is called only to size a new one."""
        spark = rows.sparkSession
        output = Versions(rows.sparkSession, path)
        if output.current() is None:
            with output.publish() as index_dir:
                n_rows = get_max_rows()
                n_buckets = n_rows // BUCKET_ROWS.of(spark) + 1
                n_partitions = n_rows // FILE_ROWS.of(spark) + 1
                bucketed_df = _with_bucket(rows, n_buckets)
                partitioned_df = bucketed_df.repartitionByRange(
                    n_partitions, "bucket", "order_id"
                )
                sorted_df = partitioned_df.sortWithinPartitions("bucket", "order_id")
                sorted_df.write.partitionBy("bucket").parquet(index_dir)
                storage.write_text(
                    spark, f"{index_dir}/_buckets.json", json.dumps(n_buckets)
                )
        index_dir = output.require_current()
        self._n_buckets = json.loads(
            storage.read_text(spark, f"{index_dir}/_buckets.json")
        )
        self._stored = spark.read.schema(_with_bucket(rows, 1).schema).parquet(
            index_dir
        )
        self.rows = self._stored.drop("bucket")

    def find(self, ids_df: DataFrame) -> DataFrame:
        """Return the rows matching the given order IDs."""
        lookup = stage(
            _with_bucket(ids_df, self._n_buckets), buckets=F.collect_set("bucket")
        )
        pruned_df = self._stored.where(
            F.col("bucket").isin(lookup.figures["buckets"])
        ).drop("bucket")
        if lookup.n_rows <= _MAX_PUSHDOWN_IDS:
            return pruned_df.where(
                F.col("order_id").isin([row.order_id for row in lookup.frame.collect()])
            )
        return pruned_df.join(lookup.join_side, "order_id", "left_semi")


def _with_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.hash("order_id"), n_buckets))
