"""Repair amounts from quantity and unit price for orders the outlier filter would otherwise drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.functions.inflation import is_inflated, list_amount
from tillsift.functions.numbers import is_finite, is_missing, sum_where
from tillsift.operators.cleaning import fill_missing_labels
from tillsift.operators.fences import Bounds
from tillsift.schema import GROUP_COLUMNS


def repaired(orders: DataFrame) -> DataFrame:
    """Repair amounts, adding each order's `original_amount` and `repair` type, if any.

    A missing amount is 'filled' with quantity times unit price if both are known, and an inflated
    amount is 'deflated' to that value. Repairs to `amount` are idempotent.
    """
    can_fill = is_missing("amount") & list_amount().isNotNull()
    repair_type = F.when(can_fill, "filled").when(is_inflated(), "deflated")
    amount = F.when(repair_type.isNull(), F.col("amount")).otherwise(list_amount())
    return orders.withColumns(
        {"original_amount": F.col("amount"), "repair": repair_type, "amount": amount}
    )


def summarize_repairs(repaired_orders: DataFrame, bounds: Bounds | None) -> DataFrame:
    """Summarize repairs per region and category.

    Reports repair counts, revenue after repair, and original revenue within the outlier bounds.
    """
    in_bounds = F.lit(False) if bounds is None else bounds.contain("original_amount")
    return (
        fill_missing_labels(repaired_orders)
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(repair = 'filled') AS n_filled"),
            F.expr("count_if(repair = 'deflated') AS n_deflated"),
            F.count_if(is_missing("amount")).alias("n_missing"),
            sum_where(is_finite("amount"), "amount").alias("repaired_total"),
            sum_where(in_bounds, "original_amount").alias("fenced_total"),
        )
    )
