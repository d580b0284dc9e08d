"""Expressions for detecting order amounts that far exceed quantity times unit price."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsift.functions.numbers import finite_or_null

# An 8x threshold, with a margin for rounded amounts.
INFLATED_RATIO = 7.999
CONSISTENCY_TOLERANCE = 0.001


def list_amount() -> Column:
    """Return quantity times unit price, as a double to avoid integer overflow."""
    return F.col("quantity").cast("double") * F.col("unit_price").cast("double")


def amount_ratio() -> Column:
    """Return amount / list amount; null if either is missing or invalid, or the divisor is 0."""
    return F.try_divide(finite_or_null("amount"), list_amount())


def is_inflated() -> Column:
    """Return true if the amount is inflated; false (never null) if the ratio is undefined."""
    return F.coalesce(amount_ratio() >= INFLATED_RATIO, F.lit(False))


def classify_amount() -> Column:
    """Classify the amount as 'unchecked', 'inflated', 'consistent' or 'other'."""
    ratio = amount_ratio()
    return (
        F.when(ratio.isNull(), "unchecked")
        .when(ratio >= INFLATED_RATIO, "inflated")
        .when(F.abs(ratio - 1) <= CONSISTENCY_TOLERANCE, "consistent")
        .otherwise("other")
    )
