"""Per-group counts, means, minima, maxima and covariances, computed in a single scan.

These statistics roll up exactly, so totals, tests and linear fits for any coarser grouping can be
derived without rescanning the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.operators.joins import with_group_aggregates
from tillsift.operators.staging import Sized, stage


@dataclass(frozen=True)
class GroupedMoments:
    """Per-group statistics: `n` and, for measures x and y, `sum_x`, `min_x`, `max_x` and `x_by_y`.

    `x_by_y` is the population covariance, stored where x is at or before y in `measures`.
    """

    groups: Sized
    measures: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
    ) -> "GroupedMoments":
        """Aggregate by `keys`. A measure's statistics are only valid where its group has no nulls."""
        agg_exprs = ["count(*) AS n"]
        agg_exprs += [
            f"{func}(double({x})) AS {func}_{x}"
            for x in measures
            for func in ("sum", "min", "max")
        ]
        agg_exprs += [
            f"covar_pop({x}, {y}) AS {x}_by_{y}" for x, y in _measure_pairs(measures)
        ]
        return cls(stage(df.groupBy(*keys).agg(*map(F.expr, agg_exprs))), measures)

    def where(self, condition: Column | str) -> "GroupedMoments":
        """Filter the groups by a condition on their keys."""
        return replace(
            self, groups=self.groups.bounding(self.groups.frame.where(condition))
        )

    def merged(self, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Roll up to a subset of the keys and measures, with `avg_x` in place of `sum_x`.

        Covariances are centred on each merged group's means, and are exactly 0 if either measure
        is constant.
        """
        totals = {f"total_{x}": F.sum(f"sum_{x}") for x in measures}
        # Add a constant join key so the same join works when `keys` is empty.
        groups = self.groups.bounding(
            self.groups.frame.withColumn("whole", F.col("n") > 0)
        )
        with_totals = with_group_aggregates(
            groups, [*keys, "whole"], size=F.sum("n"), **totals
        ).frame

        agg_exprs = ["coalesce(sum(n), 0) AS n"]
        for x in measures:
            agg_exprs.append(f"sum(sum_{x}) / sum(n) AS avg_{x}")
            agg_exprs += [
                f"{func}({func}_{x}) AS {func}_{x}" for func in ("min", "max")
            ]
        for x, y in _measure_pairs(measures):
            both_vary = " AND ".join(f"min(min_{z}) < max(max_{z})" for z in (x, y))
            deviation_product = " * ".join(
                f"(sum_{z} / n - total_{z} / size)" for z in (x, y)
            )
            covariance = f"sum(n * ({x}_by_{y} + {deviation_product})) / sum(n)"
            agg_exprs.append(f"if({both_vary}, {covariance}, 0D) AS {x}_by_{y}")
        return with_totals.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _measure_pairs(measures: Sequence[str]) -> list[tuple[str, str]]:
    return list(combinations_with_replacement(measures, 2))
