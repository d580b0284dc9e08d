"""Global ranks and running sums that avoid sorting a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsift.operators.staging import Sized, stage


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Build a total ordering: `measure` descending, then the tie-breakers in code point order."""
    return [F.desc(measure), *(F.asc(key) for key in tie_breakers)]


def with_running_sums(
    rows: Sized, order: Sequence[Column | str], **exprs: Column
) -> Sized:
    """Add a running sum of each named expression, up to and including the current row.

    `order` must have no ties. Large inputs are range-partitioned on the full sort key, so rows
    with equal leading values are distributed too. Each partition is summed independently, then
    offset by the total of the preceding partitions.
    """
    if rows.fits_one_task:
        global_window = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        sums = {name: F.sum(expr).over(global_window) for name, expr in exprs.items()}
        return rows.bounding(rows.frame.withColumns(sums))

    # Range boundaries are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned = rows.frame.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    staged_df = stage(partitioned).frame
    offset_cols = {name: f"_shift_{name}" for name in exprs}
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = staged_df.groupBy("_range").agg(
        *(
            F.sum(F.sum(expr)).over(preceding).alias(offset_cols[name])
            for name, expr in exprs.items()
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(expr).over(window) + F.coalesce(offset_cols[name], F.lit(0))
        for name, expr in exprs.items()
    }
    summed = staged_df.join(F.broadcast(partition_offsets), "_range").withColumns(sums)
    return rows.bounding(summed.drop("_range", *offset_cols.values()))


def with_ranks(rows: Sized, **orders: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based INT rank, without gaps or ties, for each named sort order."""
    for name, order in orders.items():
        rows = with_running_sums(rows, order, **{name: F.lit(1)})
    return rows.frame.withColumns({name: F.col(name).cast("int") for name in orders})


def top_n(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top n rows with their `rank`. Each task emits only its local top n."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "*"
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top n rows of each group with their `rank`.

    Spark also applies the row number filter before the shuffle, so even a heavily skewed group
    shuffles at most n rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)
