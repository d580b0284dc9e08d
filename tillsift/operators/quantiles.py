"""Exact quantiles of a whole column, using iterative histogram refinement instead of a sort.

Spark's `percentile` collects every distinct value in one task, and `percentile_approx` would shift
the outlier fence. Here the first scan counts values per slice (histogram bin), which locates the
slice containing each target rank. Later scans subdivide only those slices, until each holds a
single value. Input rows are never shuffled, and each scan returns a bounded number of counts
regardless of table size. Two or three scans of the column are typical.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.errors import UnusableDataError, VerificationError
from tillsift.functions.numbers import as_column, sql_double

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The first scan's slices are 1/64 wide on a natural log scale. Doubles of either sign span less
# than 1,500 on that scale, so there are fewer than 200,000 slices, and about 1,000 in practice.
COARSE_SLICE = "if(value = 0, 0, floor(signum(value) * (ln(abs(value)) + 750) * 64))"

# The number of slices a refinement scan may return, divided among the slices being refined.
SLICES_PER_SCAN = 65_536
_FEWEST_CUTS = 16
_PUSHED_RANGES = 8

Answer = TypeVar("Answer")


def sub_slice_key(n_bins: int) -> Column:
    """Build a grouping key that subdivides a slice into `n_bins` equal-width bins.

    If the slice has at most `n_bins` values, the key is `value` itself.
    """
    return F.expr(
        f"if(size <= {n_bins}, value, rint((value - low) / (high - low) * {n_bins}))"
    )


def slice_aggregates() -> list[Column]:
    """Return the min, max and count aggregates for a slice of `value`."""
    agg_exprs = ("min(value) AS low", "max(value) AS high", "count(value) AS size")
    return [F.expr(expr) for expr in agg_exprs]


class Slices:
    """A histogram of a column: sorted, disjoint value ranges and their counts.

    A result that falls inside a range of several values is interpolated, and the index of that
    range is recorded in `guessed` for refinement.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, sizes: np.ndarray):
        order = np.argsort(lows)
        self.lows = lows[order]
        self.highs = highs[order]
        self.sizes = sizes[order]
        self._starts = np.append(0, np.cumsum(self.sizes))
        self.n = int(self._starts[-1])
        self.guessed: set[int] = set()

    def value_at(self, rank: int) -> float:
        """Return the value at the given zero-based rank in the sorted column."""
        index = int(np.searchsorted(self._starts, rank, side="right")) - 1
        low = float(self.lows[index])
        high = float(self.highs[index])
        offset = int(rank - self._starts[index])
        last_offset = int(self.sizes[index]) - 1
        if offset == 0 or low == high:
            return low
        if offset == last_offset:
            return high
        self.guessed.add(index)
        return low + (high - low) * (offset / last_offset)

    def count_below(self, limit: float) -> int:
        """Count the values less than `limit`."""
        index = int(np.searchsorted(self.highs, limit))
        n_preceding = int(self._starts[index])
        if index == len(self.lows) or self.lows[index] >= limit:
            return n_preceding
        self.guessed.add(index)
        fraction = (limit - self.lows[index]) / (self.highs[index] - self.lows[index])
        return n_preceding + int(fraction * self.sizes[index])

    def count_up_to(self, limit: float) -> int:
        """Count the values less than or equal to `limit`."""
        return (
            self.n
            if limit == math.inf
            else self.count_below(math.nextafter(limit, math.inf))
        )

    def quantile(self, probability: float, run: range | None = None) -> float:
        """Return the quantile, interpolated linearly at position (n-1)p.

        If `run` is given, use only the values in that range of ranks.
        """
        run = range(self.n) if run is None else run
        if not run:
            raise UnusableDataError("there is no valid value to take quantiles of")
        if not 0 <= probability <= 1:
            raise ValueError(
                f"a probability lies between 0 and 1, unlike {probability}"
            )
        index, fraction = divmod((len(run) - 1) * Fraction(str(probability)), 1)
        lower = self.value_at(run[index])
        upper = self.value_at(run[index + 1]) if fraction else lower
        if lower == upper:
            return lower
        if math.isinf(upper - lower):
            return float(1 - fraction) * lower + float(fraction) * upper
        return lower + float(fraction) * (upper - lower)


class Distributions:
    """Distributions of numeric columns, excluding null and NaN. Columns are scanned together.

    Slices are cached between calls, so related queries often need no further scan. The input is
    read several times and must not change between scans.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[Column | str]):
        doubles = [as_column(column).cast("double") for column in columns]
        # Skip the explode for a single column so later scans benefit from predicate pushdown.
        exprs = (
            [F.lit(0), *doubles]
            if len(doubles) == 1
            else [F.posexplode(F.array(*doubles))]
        )
        values = rows.select(*exprs).toDF("series", "value")
        self._values = values.where("value IS NOT NULL AND NOT isnan(value)")
        series, *stats = _count_slices(self._values, F.expr(COARSE_SLICE))
        self._slices = [
            Slices(*(x[series == i] for x in stats)) for i in range(len(doubles))
        ]

    def each(self, query: Callable[[Slices], Answer]) -> list[Answer]:
        """Evaluate `query` on every column, refining slices until all results are exact.

        Each iteration refines all slices that required interpolation in a single scan.
        """
        while True:
            for slices in self._slices:
                slices.guessed.clear()
            results = list(map(query, self._slices))
            if not any(slices.guessed for slices in self._slices):
                return results
            self._cut()

    def _cut(self) -> None:
        to_refine = [
            (i, slices.lows[index], slices.highs[index], slices.sizes[index])
            for i, slices in enumerate(self._slices)
            for index in sorted(slices.guessed)
        ]
        series, *stats = _refine_slices(self._values, *map(np.array, zip(*to_refine)))
        for i, slices in enumerate(self._slices):
            unchanged = (
                np.delete(x, list(slices.guessed))
                for x in (slices.lows, slices.highs, slices.sizes)
            )
            refined = Slices(
                *(
                    np.append(old, new[series == i])
                    for old, new in zip(unchanged, stats)
                )
            )
            if refined.n != slices.n:
                raise VerificationError(
                    "the rows changed while their quantiles were being computed"
                )
            self._slices[i] = refined


class Distribution(Distributions):
    """The distribution of a single column with `n` valid values."""

    def __init__(self, rows: DataFrame, column: Column | str):
        super().__init__(rows, [column])
        self.n = self._slices[0].n

    def quantiles(self, probabilities: Sequence[float]) -> list[float]:
        """Return exact quantiles, interpolated linearly at position (n-1)p."""
        return self.exactly(lambda slices: [slices.quantile(p) for p in probabilities])

    def exactly(self, query: Callable[[Slices], Answer]) -> Answer:
        """Evaluate `query`, refining slices until the result is exact."""
        return self.each(query)[0]


def _refine_slices(
    values: DataFrame,
    series: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    sizes: np.ndarray,
) -> list[np.ndarray]:
    """Subdivide the slices in one scan, filtered to a few value ranges that cover them."""
    indices_by_series = [np.flatnonzero(series == i) for i in np.unique(series)]
    ranges = [
        (series[chunk[0]], sql_double(lows[chunk[0]]), sql_double(highs[chunk[-1]]))
        for indices in indices_by_series
        for chunk in np.array_split(indices, min(len(indices), _PUSHED_RANGES))
    ]
    predicates = (
        f"(series = {i} AND value >= {a} AND value <= {b})" for i, a, b in ranges
    )
    filtered = values.where(" OR ".join(predicates))
    if len(ranges) == len(lows) and sizes.sum() <= SLICES_PER_SCAN:
        # The remaining values fit within the per-scan limit, so collect them to avoid a shuffle.
        remaining = (
            np.array([column.to_numpy() for column in filtered.toArrow().columns]) + 0.0
        )
        (series_ids, distinct), counts = np.unique(
            remaining, axis=1, return_counts=True
        )
        return [series_ids, distinct, distinct, counts]
    n_bins = max(SLICES_PER_SCAN // len(lows), _FEWEST_CUTS)
    assigned = _assign_slices(filtered, series, lows, highs, sizes)
    return _count_slices(assigned, "place", sub_slice_key(n_bins))


def _assign_slices(
    values: DataFrame,
    series: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    sizes: np.ndarray,
) -> DataFrame:
    """Add the index (`place`), `low`, `high` and `size` of each value's slice.

    Values outside every slice become null. The lookup is a binary search, so its cost is
    logarithmic in the number of slices.
    """
    df = values.selectExpr("series", "value", "0 AS place")
    for power in reversed(range((len(lows) - 1).bit_length())):
        candidate = f"place + {2**power}"
        series_id, low = (
            f"get({_sql_array(array)}, {candidate})" for array in (series, lows)
        )
        should_advance = (
            f"series > {series_id} OR series = {series_id} AND value >= {low}"
        )
        df = df.selectExpr(
            "series", "value", f"if({should_advance}, {candidate}, place) AS place"
        )
    return df.selectExpr(
        "series",
        "place",
        f"get({_sql_array(lows)}, place) AS low",
        f"get({_sql_array(highs)}, place) AS high",
        f"get({_sql_array(sizes)}, place) AS size",
        # Avoid a filter: pushing it below the search would double the expression at every step.
        f"if(value <= get({_sql_array(highs)}, place), value, NULL) AS value",
    )


def _count_slices(values: DataFrame, *slice_keys: Column | str) -> list[np.ndarray]:
    slices = (
        values.groupBy("series", *slice_keys)
        .agg(*slice_aggregates())
        .where("size > 0")
        .toArrow()
    )
    return [slices[name].to_numpy() for name in ("series", "low", "high", "size")]


def _sql_array(numbers: np.ndarray) -> str:
    return f"array({', '.join(map(sql_double, numbers))})"
