"""Approximate quartiles from bounded-size sketches, for when a known rank error is acceptable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.errors import UnusableDataError
from tillsift.functions.numbers import is_finite
from tillsift.operators.fences import Fence
from tillsift.operators.quantiles import QUARTILES
from tillsift.operators.staging import coalesce_for_sketching

# An estimated fence's quartiles have a relative rank error of at most 1 / FENCE_ACCURACY.
FENCE_ACCURACY = 4_000

# A KLL sketch of this size takes under 25 KB, with a rank error within 0.4% at 99% confidence.
SKETCH_SIZE = 800


def estimated_fence(rows: DataFrame, column: str = "amount") -> Fence:
    """Estimate the outlier fence of a column's finite values in a single scan."""
    n, quartiles = (
        coalesce_for_sketching(rows.where(is_finite(column)))
        .agg(F.count("*"), F.percentile_approx(column, [0.25, 0.75], FENCE_ACCURACY))
        .first()
    )
    if n == 0:
        raise UnusableDataError(
            f"there is no valid value of {column} to set a fence by"
        )
    return Fence.around(n, *quartiles)


def build_sketches(
    rows: DataFrame, keys: Sequence[Column | str], column: str = "amount"
) -> DataFrame:
    """Compute the count `n` and a mergeable KLL `sketch` of each group's finite values."""
    sketch = F.kll_sketch_agg_double(column, SKETCH_SIZE)
    finite_df = coalesce_for_sketching(rows.where(is_finite(column)))
    return finite_df.groupBy(*keys).agg(F.count("*").alias("n"), sketch.alias("sketch"))


def estimate_quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by `keys` and return each group's `n` and approximate quartiles."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quartiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
        for name, p in QUARTILES.items()
    }
    return merged.withColumns(quartiles).drop("sketch")
