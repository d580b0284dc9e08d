"""Exact quantiles per group, scaling to a few huge groups or millions of small ones.

Group sizes are computed first. A group that fits in one task is collected into an array and
sorted. Larger groups use the algorithm in `quantiles`, with the slices (value ranges) held in a
DataFrame instead of in memory: count the values per slice, keep the slices that contain a target
rank, and subdivide those. Windows therefore run over a group's slices, whose number is bounded,
and never over its rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsift.functions.numbers import is_finite, quantile_of_sorted, sql_double
from tillsift.limits import TASK_ROWS
from tillsift.operators.joins import lookup_join
from tillsift.operators.quantiles import (
    COARSE_SLICE,
    QUARTILES,
    sub_slice_key,
    slice_aggregates,
)
from tillsift.operators.staging import Sized, stage

# Each scan splits a slice that contains a target rank into this many sub-slices.
CUTS = 65_536

# Up to this many small groups are processed with the large ones, which avoids a separate scan.
FEW_GROUPS = 1_000


def group_sizes(
    rows: DataFrame, keys: Sequence[str], column: str, *aggs: Column
) -> Sized:
    """Compute each group's count `n` of finite values and any extra aggregates of those rows."""
    counts = (
        rows.where(is_finite(column)).groupBy(*keys).agg(F.count("*").alias("n"), *aggs)
    )
    return stage(counts, n_large=F.count_if(_is_large(rows)))


def _is_large(rows: DataFrame) -> Column:
    return F.col("n") > TASK_ROWS.of(rows.sparkSession)


def group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float] = QUARTILES,
    sizes: Sized | None = None,
) -> DataFrame:
    """Return one row per group with finite values: their count `n` and each named quantile.

    Pass a precomputed `group_sizes` result as `sizes` to save a scan.
    """
    values = rows.where(is_finite(column)).select(
        *keys, F.expr(f"double(`{column}`) AS value")
    )
    sizes = sizes or group_sizes(rows, keys, column)
    if sizes.figures["n_large"] == 0:
        return _quantiles_by_sorting(values, keys, probabilities)
    if sizes.n_rows - sizes.figures["n_large"] <= FEW_GROUPS:
        return _quantiles_by_slicing(values, keys, probabilities)
    large_keys = stage(sizes.frame.where(_is_large(rows)).select(*keys))
    return _quantiles_by_sorting(
        lookup_join(values, large_keys, keys, "left_anti"), keys, probabilities
    ).union(
        _quantiles_by_slicing(
            lookup_join(values, large_keys, keys, "left_semi"), keys, probabilities
        )
    )


def _quantiles_by_sorting(
    values: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    groups = values.groupBy(*keys).agg(
        F.sort_array(F.collect_list("value")).alias("in_order")
    )
    return groups.select(
        *keys,
        F.expr("bigint(size(in_order)) AS n"),
        *(
            quantile_of_sorted("in_order", p).alias(name)
            for name, p in probabilities.items()
        ),
    )


def _quantiles_by_slicing(
    values: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    values = values.withColumn("coarse", F.expr(COARSE_SLICE))
    positions = {
        name: f"((n - 1) * {sql_double(p)})" for name, p in probabilities.items()
    }
    has_target_rank = " OR ".join(
        f"(start <= ceil({position}) AND floor({position}) < start + size)"
        for position in positions.values()
    )

    slices = _build_initial_slices(values, keys).where(has_target_rank)
    while True:
        staged = stage(slices, largest_mixed=F.expr("max(if(low < high, size, 0))"))
        max_unresolved_size = staged.figures["largest_mixed"] or 0
        slices = staged.frame.where("low = high")
        if max_unresolved_size:
            slices = slices.unionByName(
                _refine_slices(values, staged, keys).where(has_target_rank)
            )
        if max_unresolved_size <= CUTS:
            break

    def value_at(rank: str) -> str:
        return f"max(if(start <= {rank}, low, NULL))"

    def interpolate(position: str) -> str:
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    return slices.groupBy(*keys, "n").agg(
        *(
            F.expr(interpolate(position)).alias(name)
            for name, position in positions.items()
        )
    )


def _build_initial_slices(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each group's slices, with the group size `n` and each slice's first rank `start`."""
    ordered_window = Window.partitionBy(*keys).orderBy("low")
    group = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slices = values.groupBy(*keys, "coarse").agg(*slice_aggregates())
    return slices.withColumns(
        {
            "n": F.sum("size").over(group),
            "start": F.sum("size").over(ordered_window) - F.col("size"),
        }
    )


def _refine_slices(values: DataFrame, slices: Sized, keys: Sequence[str]) -> DataFrame:
    """Subdivide the slices that still contain more than one distinct value."""
    unresolved = slices.bounding(slices.frame.where("low < high"))
    in_range = lookup_join(values, unresolved, [*keys, "coarse"]).where(
        "value >= low AND value <= high"
    )
    sub_slices = in_range.groupBy(
        *keys, "coarse", "n", "start", sub_slice_key(CUTS).alias("part")
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*keys, "start").orderBy("low")
    )
    return (
        sub_slices.agg(*slice_aggregates())
        .withColumn("start", F.expr("start - size") + cumulative_size)
        .drop("part")
    )
