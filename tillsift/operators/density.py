"""Histograms and kernel density estimates of a numeric column."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BINS = 50
CURVE_POINTS = 100

# Values are pre-aggregated into this many bins per bandwidth, and the kernel is truncated at this
# many bandwidths. Together these keep the approximation error within 0.5% of the exact peak.
_BINS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 10


class Extent(NamedTuple):
    """The count, minimum, maximum and sample standard deviation of a column."""

    n: int
    least: float | None
    greatest: float | None
    std: float | None


def compute_extent(df: DataFrame, column: str = "amount") -> Extent:
    """Compute the extent of a column of finite values, used to define the bins and the grid."""
    stats = df.agg(F.count(column), F.min(column), F.max(column), F.stddev_samp(column))
    return Extent(*stats.first())


def _sum_per_step(weights: DataFrame, n_steps: int) -> DataFrame:
    """Sum `weight` by zero-based `step`, filling missing steps with 0."""
    zeros = weights.sparkSession.range(n_steps, numPartitions=1).selectExpr("id", "0")
    return weights.union(zeros).groupBy("step").agg(F.sum("weight").alias("weight"))


def histogram(
    df: DataFrame, extent: Extent, column: str = "amount", bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute counts and densities in equal-width bins, including empty ones.

    The last bin includes its upper edge.
    """
    lower = extent.least or 0.0
    upper = extent.greatest or 0.0
    if lower == upper:
        lower, upper = lower - 0.5, upper + 0.5
    width = (upper - lower) / bins
    bin_index = F.floor(
        F.try_divide(bins * (F.col(column) - lower), F.lit(upper - lower))
    )
    weights = df.select(
        F.least(bin_index, F.lit(bins - 1)).alias("step"), F.expr("1 AS weight")
    )
    step = F.col("step")
    return _sum_per_step(weights, bins if extent.n else 0).select(
        step.cast("int").alias("bin"),
        (lower + step * width).alias("bin_start"),
        (lower + (step + 1) * width).alias("bin_end"),
        F.col("weight").alias("count"),
        F.try_divide("weight", F.lit(extent.n * width)).alias("density"),
    )


def density_curve(
    df: DataFrame, extent: Extent, column: str = "amount", n_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth, on a grid from the
    minimum to the maximum. The result is empty for fewer than two distinct values.

    Rows are pre-aggregated into narrow bins, so the kernel is evaluated per bin, not per row.
    """
    if extent.least == extent.greatest:
        columns = ("0 AS point", "0D AS x", "0D AS bandwidth", "0D AS density")
        return df.sparkSession.range(0).selectExpr(*columns)
    bandwidth = extent.std * extent.n ** (-1 / 5)
    spacing = (extent.greatest - extent.least) / (n_points - 1)

    offset = F.col(column) - extent.least
    bins = df.groupBy(F.floor(offset / bandwidth * _BINS_PER_BANDWIDTH)).agg(
        F.count("*").alias("size"), F.avg(offset).alias("centre")
    )
    centre, step = F.col("centre"), F.col("step")
    first = F.greatest(
        F.floor((centre - _KERNEL_RADIUS * bandwidth) / spacing), F.lit(0)
    )
    last = F.least(
        F.ceil((centre + _KERNEL_RADIUS * bandwidth) / spacing), F.lit(n_points - 1)
    )
    kernel = F.exp(-F.pow((step * spacing - centre) / bandwidth, 2) / 2)
    weights = bins.withColumn("step", F.explode(F.sequence(first, last))).select(
        "step", (F.col("size") * kernel).alias("weight")
    )
    return _sum_per_step(weights, n_points).select(
        step.cast("int").alias("point"),
        F.when(step < n_points - 1, extent.least + step * spacing)
        .otherwise(extent.greatest)
        .alias("x"),
        F.lit(bandwidth).alias("bandwidth"),
        (F.col("weight") / (extent.n * bandwidth * math.sqrt(2 * math.pi))).alias(
            "density"
        ),
    )
