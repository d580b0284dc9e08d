"""The linear amount model: least squares with an intercept and an indicator per categorical level.

Fitting does not rescan the orders. The squared error decomposes into a between-group part (the
error of each level combination's means, weighted by row count) and a within-group part that
depends only on the two slopes.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.functions.numbers import sql_double
from tillsift.models.amount import AmountModel
from tillsift.models.least_squares import solve_least_squares
from tillsift.models.preparation import (
    LEVEL_EXPRS,
    MEASURES,
    NUMERIC_FEATURES,
    Preparation,
)
from tillsift.operators.staging import Sized, create_small_dataframe, stage

# A level's `code` is its effect quantized to 1/32 standard deviation, coarser for large effects.
# Rare levels are first shrunk toward zero, as if they had this many extra rows with no effect.
_CODE_STEPS = 32
_SMOOTHING_ROWS = 10


class LinearFit(NamedTuple):
    """The fitted model, its slopes in won per unit of each numeric feature, and its training R²."""

    model: AmountModel
    slopes: list[float]
    training_r2: float | None


def fit_linear(preparation: Preparation) -> LinearFit:
    """Fit exact least squares for any number of levels. Unseen levels get a weighted mean effect."""
    preparation.require_rows()
    n = preparation.train_rows
    amount_stddev = preparation.spread("amount")
    coefficients, explained_ss = solve_least_squares(_design(preparation))
    terms = _with_mean_effects(coefficients, preparation)

    mean_effects = F.create_map(
        *(F.lit(x) for name in LEVEL_EXPRS for x in (name, terms.figures[name]))
    )
    effect = F.col("coefficient") - mean_effects[F.col("feature")]
    code = F.rint(
        _CODE_STEPS * F.asinh(effect * F.col("n") / (F.col("n") + _SMOOTHING_ROWS))
    )
    levels = terms.frame.where("feature IS NOT NULL")
    levels = levels.select(
        "level", (amount_stddev * effect).alias("effect"), code.alias("code")
    )

    weights = {name: amount_stddev * terms.figures[name] for name in NUMERIC_FEATURES}
    intercept = preparation.mean("amount") + amount_stddev * sum(
        terms.figures[name] for name in LEVEL_EXPRS
    )
    term_exprs = [
        f"{sql_double(weights[x])} * {preparation.standardized(x, x)}"
        for x in NUMERIC_FEATURES
    ]
    term_exprs += [f"coalesce({name}_effect, 0D)" for name in LEVEL_EXPRS]
    return LinearFit(
        AmountModel(
            terms.bounding(levels), " + ".join([sql_double(intercept), *term_exprs]), n
        ),
        [
            weights[name] and weights[name] / preparation.spread(name)
            for name in NUMERIC_FEATURES
        ],
        explained_ss / (n - 1) if amount_stddev else None,
    )


def _design(preparation: Preparation) -> DataFrame:
    """Build the standardized design matrix: a row per combination and three within-group rows."""
    scatter_aggs = {
        f"{i}_{j}": F.expr(f"sum(n * {MEASURES[i]}_by_{MEASURES[j]})")
        for i, j in zip(*np.triu_indices(len(MEASURES)))
    }
    indexed_df = preparation.combinations.withColumn(
        "row", F.monotonically_increasing_id()
    )
    combinations = stage(indexed_df, **scatter_aggs)

    weighted_means = {
        name: f"sqrt(n) * {preparation.standardized(name, f'avg_{name}')}"
        for name in MEASURES
    }
    entries = [f"'{name}', {weighted_means[name]}" for name in NUMERIC_FEATURES]
    entries += [f"{level_expr}, sqrt(n)" for level_expr in LEVEL_EXPRS.values()]
    stack_expr = f"stack({len(entries)}, {', '.join(entries)}) AS (term, value)"
    between_df = combinations.frame.selectExpr(
        "row", stack_expr, f"{weighted_means['amount']} AS target"
    )

    scatter_matrix = np.zeros((len(MEASURES), len(MEASURES)))
    scatter_matrix[np.triu_indices_from(scatter_matrix)] = [
        combinations.figures[name] for name in scatter_aggs
    ]
    scales = np.array([preparation.spread(name) or 1.0 for name in MEASURES])
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter_matrix / np.outer(scales, scales), UPLO="U"
    )
    scatter_root = (eigenvectors * np.sqrt(eigenvalues.clip(min=0))).T
    within_entries = [
        (-1 - index, name, value, target)
        for index, (*values, target) in enumerate(scatter_root.tolist())
        for name, value in zip(NUMERIC_FEATURES, values)
    ]
    return between_df.union(
        create_small_dataframe(
            between_df.sparkSession, within_entries, between_df.schema.toDDL()
        )
    )


def _with_mean_effects(coefficients: DataFrame, preparation: Preparation) -> Sized:
    """Stage the terms with their level counts, storing the slopes and mean effects in `figures`.

    A categorical feature's mean effect is the average of its levels' effects, weighted by the
    variance of their indicators.
    """
    level_coefficients = coefficients.withColumnRenamed("term", "level")
    grouped = level_coefficients.unionByName(
        preparation.levels(), allowMissingColumns=True
    ).groupBy("level")
    terms = grouped.agg(
        *(F.max(name).alias(name) for name in ("feature", "n", "coefficient"))
    )

    def build_mean_effect_sql(name: str) -> str:
        weight = f"if(feature = '{name}', n * ({preparation.train_rows}D - n), 0D)"
        mean = f"try_divide(sum({weight} * coefficient), sum({weight}))"
        return f"coalesce({mean}, max(if(feature = '{name}', coefficient, NULL)))"

    agg_exprs = {name: build_mean_effect_sql(name) for name in LEVEL_EXPRS}
    agg_exprs |= {
        name: f"sum(if(level = '{name}', coefficient, 0D))" for name in NUMERIC_FEATURES
    }
    return stage(terms, **{name: F.expr(expr) for name, expr in agg_exprs.items()})
