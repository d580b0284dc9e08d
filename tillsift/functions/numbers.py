"""Floating-point helpers. Spark treats NaN as a non-null value that is greater than infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")
RELATIVE_TOLERANCE = 1e-9
ZERO_TOLERANCE = 1e-12


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sql_double(number: float) -> str:
    """Format a finite number as a SQL literal that round-trips to the same double."""
    return f"{float(number)!r}D"


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregate functions skip it."""
    return F.nanvl(as_column(value), F.lit(None).cast("double"))


def is_missing(value: Column | str) -> Column:
    """Return true if the value is null or NaN."""
    value = as_column(value)
    return value.isNull() | F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return true for finite values and false (never null) for null, NaN and +/-infinity."""
    value = as_column(value)
    return value.isNotNull() & (value > -INFINITY) & (value < INFINITY)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), as_column(value))


def exceeds_tolerance(
    left: Column, right: Column, tolerance: float = RELATIVE_TOLERANCE
) -> Column:
    """Return true if two doubles differ by more than the tolerance allowed for summation order.

    The tolerance is relative to the larger magnitude. A missing value (null or NaN) equals only
    another missing value, and an infinity equals only itself.
    """
    is_mismatch = F.abs(left - right) > tolerance * F.greatest(
        F.abs(left), F.abs(right)
    )
    return F.when(is_finite(left) & is_finite(right), is_mismatch).otherwise(
        ~nan_as_null(left).eqNullSafe(nan_as_null(right))
    )


def zero_if_negligible(value: Column | str) -> Column:
    """Replace values within rounding error of zero with exactly zero."""
    value = as_column(value)
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def quantile_of_sorted(array: str, probability: float) -> Column:
    """Return a sorted array's quantile, linearly interpolated at index (n-1)p; null if empty."""
    position = f"((size(`{array}`) - 1) * {sql_double(probability)})"
    lower, upper = (
        f"get(`{array}`, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
    )
    interpolated = f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
    return F.expr(f"if({lower} = {upper}, {lower}, {interpolated})")


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum the values in rows that match the condition, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0.0))


def is_non_constant(value: Column | str) -> Column:
    """Return true if a group contains more than one distinct value.

    Merging partial variances can leave a tiny positive number for a constant column, so
    comparing the variance with zero would make the result depend on partitioning.
    """
    return F.min(value) < F.max(value)


def sample_variance(value: Column | str) -> Column:
    """Return a group's sample variance: exactly 0 if constant, null for fewer than two values."""
    return F.when(is_non_constant(value), F.var_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def sample_std(value: Column | str) -> Column:
    """Return a group's sample standard deviation, the square root of `sample_variance`."""
    return F.sqrt(sample_variance(value))


def population_variance(value: Column | str) -> Column:
    """Return a group's population variance: exactly 0 if constant, null if it has no values."""
    return F.when(is_non_constant(value), F.var_pop(value)).when(
        F.count(value) > 0, 0.0
    )


def correlation(left: str, right: str) -> Column:
    """Return Pearson's r over rows where both columns are non-null; null if either is constant."""
    args_sql = f"`{left}`, `{right}`"
    non_null_filter = f"FILTER (WHERE `{left}` IS NOT NULL AND `{right}` IS NOT NULL)"
    both_non_constant = " AND ".join(
        f"min(`{name}`) {non_null_filter} < max(`{name}`) {non_null_filter}"
        for name in (left, right)
    )
    denominator = f"sqrt(regr_sxx({args_sql})) * sqrt(regr_syy({args_sql}))"
    return F.expr(
        f"if({both_non_constant}, try_divide(regr_sxy({args_sql}), {denominator}), NULL)"
    )
