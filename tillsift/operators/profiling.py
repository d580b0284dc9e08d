"""Data profiling for any table: row counts, missing values, cardinality and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from tillsift.functions.numbers import finite_or_null, sample_std
from tillsift.operators.group_quantiles import group_quantiles, group_sizes
from tillsift.operators.joins import null_safe_join
from tillsift.operators.quantiles import QUARTILES, Distributions, Slices
from tillsift.operators.staging import coalesce_for_sketching, create_small_dataframe
from tillsift.session import run_concurrently

SUMMARY_COLUMNS = ("count", "mean", "std", "min", *QUARTILES, "max")

# 2**15 registers give a relative standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def _is_present(column: StructField) -> str:
    """Build a SQL predicate that is true unless the value is null, NaN or the empty string."""
    if isinstance(column.dataType, StringType):
        return f"`{column.name}` != ''"
    if isinstance(column.dataType, (DoubleType, FloatType)):
        return f"`{column.name}` IS NOT NULL AND NOT isnan(`{column.name}`)"
    return f"`{column.name}` IS NOT NULL"


def _aggregate_per_column(rows: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Compute each column's list of SQL aggregates, all in one scan."""
    records = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"struct({column_aggs}) AS figures"),
        )
        for name, column_aggs in zip(rows.columns, agg_exprs)
    ]
    return (
        rows.agg(F.array(*records).alias("records"))
        .selectExpr("inline(records)")
        .select("column_name", "figures.*")
    )


def profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal, data type, and missing and present counts."""
    return _aggregate_per_column(
        rows,
        [
            f"{ordinal} AS ordinal, '{column.dataType.simpleString()}' AS data_type, "
            f"count(*) AS n_rows, count(*) - count_if({_is_present(column)}) AS n_missing, "
            f"count_if({_is_present(column)}) AS n_present"
            for ordinal, column in enumerate(rows.schema, start=1)
        ],
    )


def estimate_cardinalities(rows: DataFrame) -> DataFrame:
    """Return each column's non-missing count and a HyperLogLog estimate of its distinct count."""
    return _aggregate_per_column(
        coalesce_for_sketching(rows),
        [
            f"count_if({_is_present(column)}) AS n_present, hll_sketch_estimate(hll_sketch_agg("
            f"if({_is_present(column)}, xxhash64(`{column.name}`), NULL), {DISTINCT_SKETCH_BITS}"
            ")) AS distinct_estimate"
            for column in rows.schema
        ],
    )


def _moments(value: Column) -> list[Column]:
    return [
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        sample_std(value).alias("std"),
    ]


def describe(rows: DataFrame) -> DataFrame:
    """Return one row per numeric column with its count, mean, std, min, max and exact quartiles."""
    values = {
        column.name: finite_or_null(F.col(column.name).cast("double"))
        for column in rows.schema
        if isinstance(column.dataType, NumericType)
    }

    def five_number_summary(slices: Slices) -> list[float | None]:
        return [
            slices.quantile(p) if slices.n else None
            for p in (0, *QUARTILES.values(), 1)
        ]

    moments, quantiles = run_concurrently(
        rows.sparkSession,
        rows.select(*(F.struct(*_moments(value)) for value in values.values())).first,
        lambda: Distributions(rows, list(values.values())).each(five_number_summary),
    )
    return create_small_dataframe(
        rows.sparkSession,
        [(name, *moments[i], *quantiles[i]) for i, name in enumerate(values)],
        "column_name STRING, count BIGINT, "
        + ", ".join(f"{name} DOUBLE" for name in SUMMARY_COLUMNS[1:]),
    )


def describe_by(
    rows: DataFrame, keys: Sequence[str], column: str = "amount"
) -> DataFrame:
    """Compute the `describe` statistics per group for one column's finite values."""
    min_max = (F.min(column).alias("min"), F.max(column).alias("max"))
    groups = group_sizes(rows, keys, column, *_moments(F.col(column)), *min_max)
    quartiles = group_quantiles(rows, keys, column, sizes=groups)
    return null_safe_join(quartiles, groups.join_side, keys, "inner").select(
        *keys, *SUMMARY_COLUMNS
    )
