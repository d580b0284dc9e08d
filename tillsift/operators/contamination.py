"""Detect inflated amounts and use them to evaluate the outlier fence.

The fence uses only the amount. Quantity times unit price gives the expected amount, which reveals
the fence's false negatives (inflated orders kept) and false positives (valid orders removed).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.functions.dates import month_label, month_start
from tillsift.functions.inflation import (
    amount_ratio,
    classify_amount,
    is_inflated,
    list_amount,
)
from tillsift.functions.numbers import finite_or_null, is_missing, sum_where
from tillsift.operators.cleaning import fill_missing_labels
from tillsift.operators.fences import Bounds, Fence

SEGMENT_COLUMNS = ("region", "category", "payment_method", "product_name")
SWEEP_FACTORS = (0.5, 1.0, 1.5, 2.0, 3.0, 5.0)


def _inflation_aggregates() -> list[Column]:
    inflated = is_inflated()
    return [
        F.count("*").alias("n_rows"),
        F.count_if(inflated).alias("n_inflated"),
        F.try_divide(F.count_if(inflated), F.count("*")).alias("share"),
        sum_where(inflated, F.col("amount") - list_amount()).alias("excess"),
    ]


def audit_inflated_amounts(orders: DataFrame) -> DataFrame:
    """Summarize inflated amounts in one row: their count, ratio range and excess revenue."""
    ratio = amount_ratio()
    inflated_ratio = F.when(is_inflated(), ratio)
    return orders.agg(
        *_inflation_aggregates(),
        F.count(ratio).alias("n_checked"),
        F.min(inflated_ratio).alias("min_ratio"),
        F.max(inflated_ratio).alias("max_ratio"),
    ).select(
        "n_rows", "n_checked", "n_inflated", "share", "min_ratio", "max_ratio", "excess"
    )


def audit_by_segment(
    orders: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Summarize inflated orders by each segment column and by month, in a single scan."""
    segments = {name: F.col(name) for name in columns} | {"month": month_label("month")}
    dimension = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in segments))
    return (
        fill_missing_labels(orders)
        .fillna("", list(columns))
        .withColumn("month", month_start("order_date"))
        .groupingSets([[name] for name in segments], *segments)
        .agg(dimension.alias("dimension"), *_inflation_aggregates())
        .withColumn("segment", F.coalesce(*segments.values(), F.lit("")))
        .select("dimension", "segment", "n_rows", "n_inflated", "share", "excess")
    )


def compare_with_fence(orders: DataFrame, bounds: Bounds) -> DataFrame:
    """Aggregate row counts and revenue by amount classification and fence status."""
    fence_status = F.when(is_missing("amount"), "missing").when(
        bounds.contain(), "inside"
    )
    return orders.groupBy(
        classify_amount().alias("verdict"),
        fence_status.otherwise("outside").alias("fence"),
    ).agg(F.count("*").alias("n_rows"), F.sum(finite_or_null("amount")).alias("total"))


def sweep_fence_factors(
    orders: DataFrame, fence: Fence, factors: Sequence[float] = SWEEP_FACTORS
) -> DataFrame:
    """Summarize the orders the fence would remove and keep for each IQR factor.

    The fences are nested, so a single scan that groups rows by the number of fences they fall
    outside covers all factors. That leaves only two rows per factor to aggregate.
    """
    factors = sorted(set(factors))
    fences = [Fence.around(fence.n, fence.q1, fence.q3, factor) for factor in factors]
    n_crossed = sum((~bounds.contain()).cast("int") for bounds in fences)
    buckets = (
        orders.where(~is_missing("amount"))
        .groupBy(n_crossed.alias("crossed"), is_inflated().alias("inflated"))
        .agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    )
    grid = [
        (index, float(factor), bounds.lower, bounds.upper)
        for index, (factor, bounds) in enumerate(zip(factors, fences))
    ]
    stacked_grid = F.stack(
        F.lit(len(grid)), *(F.lit(value) for row in grid for value in row)
    )
    inside = F.col("crossed") <= F.col("place")
    inflated = F.col("inflated")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        buckets.select("*", stacked_grid.alias("place", "factor", "lower", "upper"))
        .groupBy("factor", "lower", "upper")
        .agg(
            count_where(~inside & inflated).alias("inflated_removed"),
            count_where(~inside & ~inflated).alias("other_removed"),
            count_where(inside & inflated).alias("inflated_kept"),
            count_where(inside).alias("kept_rows"),
            sum_where(inside, "total").alias("kept_total"),
        )
    )
