"""Tukey outlier fences: the inclusive range [Q1 - k*IQR, Q3 + k*IQR]."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.errors import UnusableDataError
from tillsift.functions.dates import month_label, to_epoch_month, from_epoch_month
from tillsift.functions.numbers import is_finite, sql_double
from tillsift.operators.group_quantiles import group_quantiles
from tillsift.operators.joins import lookup_join
from tillsift.operators.quantiles import Distribution, Slices
from tillsift.operators.staging import create_small_dataframe, stage

IQR_FACTOR = 1.5
FENCE_QUARTILES = {"q1": 0.25, "q3": 0.75}
FENCE_FIGURES = ("q1", "q3", "iqr", "lower", "upper")


@dataclass(frozen=True)
class Bounds:
    """A range of accepted values. The bounds are literals, which allows predicate pushdown."""

    lower: float
    upper: float

    def __post_init__(self):
        if math.isnan(self.lower) or math.isnan(self.upper):
            raise UnusableDataError(
                f"[{self.lower}, {self.upper}] is not a range of numbers"
            )

    def contain(self, column: str = "amount") -> Column:
        """Return a predicate: true inside the range, false outside it or for NaN, null for null."""
        return F.col(column).between(float(self.lower), float(self.upper))


@dataclass(frozen=True)
class Fence(Bounds):
    """Bounds derived from the quartiles of n values."""

    n: int
    q1: float
    q3: float

    @classmethod
    def around(
        cls, n: int, q1: float, q3: float, factor: float = IQR_FACTOR
    ) -> "Fence":
        """Build a fence that extends `factor` times the IQR beyond each quartile."""
        return cls(q1 - factor * (q3 - q1), q3 + factor * (q3 - q1), n, q1, q3)

    @property
    def iqr(self) -> float:
        """The interquartile range."""
        return self.q3 - self.q1

    def figures(self) -> dict[str, float]:
        """Return the quartiles, IQR and bounds, keyed by name."""
        return {name: getattr(self, name) for name in FENCE_FIGURES}


def fence_of(
    rows: DataFrame, column: str = "amount", factor: float = IQR_FACTOR
) -> Fence:
    """Compute a column's exact fence, ignoring null and NaN. Raise if no values remain."""
    distribution = Distribution(rows, column)
    if distribution.n == 0:
        raise UnusableDataError(
            f"there is no valid value of {column} to set a fence by"
        )
    return Fence.around(distribution.n, *distribution.quantiles([0.25, 0.75]), factor)


def with_fence_ends(quartiles: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    """Add the `lower` and `upper` bounds, computed from `q1` and `q3`."""
    margin = f"{sql_double(factor)} * (q3 - q1)"
    return quartiles.selectExpr(
        "*", f"q1 - {margin} AS lower", f"q3 + {margin} AS upper"
    )


def summarize_fences_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    column: str = "amount",
    basis: DataFrame | None = None,
    factor: float = IQR_FACTOR,
) -> DataFrame:
    """Summarize outlier removal using a separate exact fence for each group.

    Fences are computed from the finite values of `basis`, which defaults to `rows`. Returns one
    row per group: its fence (n, q1, q3, lower, upper; null if it has no basis values), its row
    counts (rows_before, missing_removed, outlier_removed) and the count, total and mean of the
    remaining values.
    """
    quartiles = group_quantiles(
        rows if basis is None else basis, keys, column, FENCE_QUARTILES
    )
    joined = lookup_join(rows.select(*keys, column), stage(quartiles), keys, "left")
    finite = is_finite(column)
    in_bounds = F.expr(f"`{column}` >= lower AND `{column}` <= upper")
    inlier_value = F.when(finite & in_bounds, F.col(column))
    return (
        with_fence_ends(joined, factor)
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"first({name}) AS {name}")
                for name in ("n", "q1", "q3", "lower", "upper")
            ),
            F.count("*").alias("rows_before"),
            F.count_if(~finite).alias("missing_removed"),
            F.count_if(finite & ~in_bounds).alias("outlier_removed"),
            F.count(inlier_value).alias("count"),
            F.sum(inlier_value).alias("total"),
            F.avg(inlier_value).alias("mean"),
        )
    )


def compute_trailing_fences(orders: DataFrame, months: int = 3) -> DataFrame:
    """Count each month's outliers using a fence computed from the preceding calendar months."""
    valid_orders = orders.where(F.col("order_date").isNotNull() & is_finite("amount"))
    amounts = valid_orders.select(to_epoch_month("order_date").alias("month"), "amount")
    target_months = ", ".join(f"month + {offset + 1}" for offset in range(months))
    history = amounts.selectExpr(f"stack({months}, {target_months}) AS month", "amount")
    return summarize_fences_by_group(amounts, ["month"], basis=history).select(
        month_label(from_epoch_month("month")).alias("month"),
        F.expr("rows_before AS n"),
        F.expr("coalesce(n, 0) AS n_history"),
        "lower",
        "upper",
        F.expr("if(lower IS NULL, NULL, outlier_removed) AS n_outliers"),
    )


def compute_iterative_fences(rows: DataFrame, column: str = "amount") -> DataFrame:
    """Remove outliers iteratively until none remain, returning one row per iteration.

    The remaining values always form a contiguous range of ranks, so all iterations reuse the same
    slice counts and share their scans. No intermediate table is materialized.
    """

    def compute_iterations(slices: Slices) -> list[tuple]:
        history, ranks = [], range(slices.n)
        while ranks:
            fence = Fence.around(
                len(ranks), slices.quantile(0.25, ranks), slices.quantile(0.75, ranks)
            )
            ranks = range(
                max(ranks.start, slices.count_below(fence.lower)),
                min(ranks.stop, slices.count_up_to(fence.upper)),
            )
            stats = (fence.n, fence.q1, fence.q3, fence.lower, fence.upper)
            history.append((len(history) + 1, *stats, fence.n - len(ranks)))
            if len(ranks) == fence.n:
                break
        return history

    return create_small_dataframe(
        rows.sparkSession,
        Distribution(rows.where(is_finite(column)), column).exactly(compute_iterations),
        "round_no INT, rows_before BIGINT, q1 DOUBLE, q3 DOUBLE, lower DOUBLE, upper DOUBLE, "
        "rows_removed BIGINT",
    )
