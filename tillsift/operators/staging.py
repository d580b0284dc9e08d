"""Materialize intermediate results and measure their size before choosing an execution plan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillsift.limits import BROADCAST_BYTES, SKETCH_TASKS, TASK_ROWS
from tillsift.session import defaults_in_force
from tillsift.sources.storage import ensure_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Sized:
    """A DataFrame that is cheap to reread, with its measured size and any observed metrics."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def fits_one_task(self) -> bool:
        """Whether the data is small enough for an unpartitioned window."""
        return (
            self.n_rows <= TASK_ROWS.of(self.frame.sparkSession) and self.fits_broadcast
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the data is small enough to broadcast to every executor."""
        return self.n_bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough.

        Use `lookup_join` if the other side of the join may be skewed.
        """
        return F.broadcast(self.frame) if self.fits_broadcast else self.frame

    def bounding(self, derived_df: DataFrame) -> "Sized":
        """Reuse this size as an upper bound after a transform that adds no rows, like a filter."""
        return replace(self, frame=derived_df)


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss.

    Upstream shuffle files are cleaned up immediately rather than at the next garbage collection.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    with defaults_in_force(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df_with_cleanup = rows.select("*")
    return df_with_cleanup.checkpoint()


def stage(rows: DataFrame, **aggregates: Column) -> Sized:
    """Checkpoint the DataFrame, observing its size and the named aggregates in the same pass.

    Small results are coalesced to one partition to avoid downstream shuffles.
    """
    observation = Observation()
    aliased = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    checkpointed = checkpoint_eagerly(
        rows.observe(observation, *_size_aggregates(rows.schema), *aliased)
    )
    metrics = observation.get
    staged = Sized(checkpointed, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics)
    return staged.bounding(checkpointed.coalesce(1)) if staged.fits_one_task else staged


def measure(table: DataFrame) -> Sized:
    """Measure the size of a table that is already materialized."""
    return Sized(table, *table.agg(*_size_aggregates(table.schema)).first())


def _size_aggregates(schema: StructType) -> list[Column]:
    """Return aggregates for the row count and estimated memory as the build side of a hash join."""
    widths = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)}L"] + [
        f"coalesce({_byte_width_expr(column)}, 0)"
        for column in schema
        if isinstance(column.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return [
        F.expr("count(*) AS n_rows"),
        F.expr(f"coalesce(sum({' + '.join(widths)}), 0) AS n_bytes"),
    ]


def _byte_width_expr(column: StructField) -> str:
    """Build a SQL expression that estimates the size of a variable-width value in bytes.

    Numeric arrays are sized by element count instead of being cast to a string.
    """
    data_type = column.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_FIELD_BYTES}L * (2 + array_size(`{column.name}`))"
    return f"octet_length(string(`{column.name}`))"


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has too few partitions to use all cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores)


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce a very large scan so that each task reads several input splits.

    Every task emits a sketch of many kilobytes, and a single task merges them all. With one sketch
    per split, the merge task would read more data than any other.
    """
    return rows.coalesce(SKETCH_TASKS.of(rows.sparkSession))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from pre-aggregated rows on the driver and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    values = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(values), schema)
