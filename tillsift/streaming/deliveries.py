"""Deduplicate feed messages, regardless of how often or how late they are redelivered."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `feed_id` and `columns`, deduplicated by `feed_id`. Only the IDs are kept in state.

    On a stream, `dropDuplicates` shuffles every input row, so a producer that keeps resending one
    message would skew the load onto a single task. Duplicates are therefore dropped within each
    Arrow batch before the shuffle.
    """

    # A nested function is serialized with the task, so executors don't need this package.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["feed_id"], return_index=True)
            yield batch.take(first_indices)

    projected = messages.select("feed_id", *columns)
    return projected.mapInArrow(deduplicate_batches, projected.schema).dropDuplicates(
        ["feed_id"]
    )
