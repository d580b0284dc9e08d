"""The cleaning step shared by all analyses, and reports on the rows it removes.

A missing amount is unknown and an outlier is implausible. They need different fixes, so they are
always reported separately. Rows with a missing region or category are kept and get a default label.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.functions.labels import DEFAULT_LABELS, fill_missing_label
from tillsift.functions.numbers import is_missing, nan_as_null, sum_where
from tillsift.operators.fences import Bounds, Fence, fence_of


def fill_missing_labels(
    df: DataFrame, labels: Mapping[str, str] = DEFAULT_LABELS
) -> DataFrame:
    """Replace null and empty values in the given columns with each column's default label."""
    return df.withColumns(
        {name: fill_missing_label(name, label) for name, label in labels.items()}
    )


def kept_rows(orders: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """Filter to orders whose amount is within the bounds, by default their own outlier fence."""
    return orders.where((bounds or fence_of(orders)).contain())


def clean(
    orders: DataFrame,
    bounds: Bounds | None = None,
    labels: Mapping[str, str] = DEFAULT_LABELS,
) -> DataFrame:
    """Drop orders with a missing or outlier amount and fill missing labels.

    Other values are unchanged, and rows are not deduplicated.
    """
    return fill_missing_labels(kept_rows(orders, bounds), labels)


def removal_reason(bounds: Bounds, column: str = "amount") -> Column:
    """Return 'missing', 'below' or 'above', or null for a value within the bounds."""
    value = F.col(column)
    return (
        F.when(is_missing(value), "missing")
        .when(value < bounds.lower, "below")
        .when(value > bounds.upper, "above")
    )


def get_removed_rows(orders: DataFrame, bounds: Bounds) -> DataFrame:
    """Return the orders that cleaning removes, with their `reason`. NaN amounts become null."""
    removed_df = orders.withColumn("reason", removal_reason(bounds)).where(
        "reason IS NOT NULL"
    )
    return removed_df.withColumn("amount", nan_as_null("amount"))


def summarize_cleaning_by(
    orders: DataFrame, bounds: Bounds, keys: Sequence[Column | str]
) -> DataFrame:
    """Return row counts by cleaning outcome and the total outlier revenue for each group."""
    amount = nan_as_null("amount")
    is_below = amount < bounds.lower
    is_above = amount > bounds.upper
    return orders.groupBy(*keys).agg(
        F.count("*").alias("rows_before"),
        F.count_if(amount.isNull()).alias("missing_removed"),
        F.count_if(is_below).alias("below_removed"),
        F.count_if(is_above).alias("above_removed"),
        F.count_if(bounds.contain()).alias("rows_after"),
        sum_where(is_below | is_above, amount).alias("outlier_total"),
    )


def cleaning_record(orders: DataFrame, fence: Fence) -> DataFrame:
    """Return one row with the counts before and after cleaning, removals by reason and the fence."""
    counts = summarize_cleaning_by(orders, fence, []).selectExpr(
        "rows_before",
        "missing_removed",
        "below_removed + above_removed AS outlier_removed",
        "missing_removed + below_removed + above_removed AS rows_removed",
        "rows_after",
        "try_divide(rows_before - rows_after, rows_before) AS removed_share",
    )
    return counts.withColumns(
        {name: F.lit(value) for name, value in fence.figures().items()}
    )
