"""Target leakage diagnostics for R-squared: quantity times unit price largely determines amount.

Around the means, q*p = (terms linear in q and p) + (q - mean q)(p - mean p). A linear model can
fit all but the last term, the interaction, whose share of the variance limits its R-squared.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.functions.inflation import list_amount
from tillsift.functions.numbers import correlation, population_variance
from tillsift.operators.staging import create_small_dataframe

# Features whose correlation matrix has an eigenvalue below this count as linearly dependent.
_COLLINEARITY_TOLERANCE = 1e-11


def feature_correlations(orders: DataFrame) -> DataFrame:
    """Compute each numeric feature's correlation and R-squared with amount, ignoring its nulls."""
    features = {
        name: F.col(name).cast("double")
        for name in ("quantity", "unit_price", "customer_age")
    }
    features["quantity_times_price"] = list_amount()
    records = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n"),
            correlation(name, "amount").alias("correlation"),
        )
        for name in features
    ]
    stats = orders.withColumns(features).agg(F.array(*records).alias("records"))
    return stats.selectExpr("inline(records)").selectExpr(
        "*", "pow(correlation, 2) AS r2"
    )


def _with_interaction(
    orders: DataFrame,
) -> tuple[DataFrame, float | None, float | None]:
    """Add `interaction` to rows with non-null quantity and price; return them and both means."""
    valid_df = orders.where("quantity IS NOT NULL AND unit_price IS NOT NULL")
    mean_quantity, mean_price = valid_df.agg(
        F.avg("quantity"), F.avg("unit_price")
    ).first()
    interaction = (F.col("quantity") - mean_quantity) * (
        F.col("unit_price") - mean_price
    )
    return valid_df.withColumn("interaction", interaction), mean_quantity, mean_price


def interaction_variance(orders: DataFrame) -> DataFrame:
    """Return one row with the interaction's share of Var(q*p) and the maximum linear R-squared."""
    df, mean_quantity, mean_price = _with_interaction(orders)
    stats = df.agg(
        F.count("*").alias("n"),
        F.lit(mean_quantity).cast("double").alias("mean_quantity"),
        F.lit(mean_price).cast("double").alias("mean_price"),
        population_variance(list_amount()).alias("product_variance"),
        population_variance("interaction").alias("interaction_variance"),
    )
    share = F.try_divide("interaction_variance", "product_variance")
    return stats.withColumns({"share": share, "linear_ceiling": 1 - share})


def fit_with_and_without_interaction(orders: DataFrame) -> DataFrame:
    """Fit amount on quantity and price by exact least squares, with and without their product.

    Both fits use covariances from a single aggregation. The product is nearly collinear with its
    factors, so the centred interaction is fitted instead and the coefficients are converted back.
    """
    df, mean_quantity, mean_price = _with_interaction(orders)
    columns = ("quantity", "unit_price", "interaction", "amount")
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n, *entries = df.agg(
        F.count("*"),
        *(
            (
                population_variance(columns[i])
                if i == j
                else F.covar_pop(columns[i], columns[j])
            )
            for i, j in index_pairs
        ),
    ).first()
    covariances = np.zeros((len(columns), len(columns)))
    for (i, j), entry in zip(index_pairs, entries):
        covariances[i, j] = covariances[j, i] = entry or 0.0

    additive = with_product = (None,) * 4
    if fit := _solve_least_squares(covariances, 2):
        b_qty, b_price, r2 = fit
        additive = (b_qty, b_price, None, r2)
    if fit := _solve_least_squares(covariances, 3):
        b_qty, b_price, b_product, r2 = fit
        coefs = (
            b_qty - b_product * mean_price,
            b_price - b_product * mean_quantity,
            b_product,
        )
        with_product = (*coefs, max(r2, additive[-1]))
    return create_small_dataframe(
        orders.sparkSession,
        [("additive", n, *additive), ("with_product", n, *with_product)],
        "model STRING, n BIGINT, coef_quantity DOUBLE, coef_unit_price DOUBLE, "
        "coef_product DOUBLE, r2 DOUBLE",
    )


def _solve_least_squares(
    covariances: np.ndarray, n_features: int
) -> list[float] | None:
    """Regress the last variable on the first `n_features` variables.

    Returns the coefficients and R-squared, or None for a constant variable or collinear features.
    """
    indices = [*range(n_features), -1]
    stddevs = np.sqrt(np.diag(covariances)[indices])
    if not stddevs.all():
        return None
    correlations = covariances[np.ix_(indices, indices)] / np.outer(stddevs, stddevs)
    feature_corr = correlations[:-1, :-1]
    target_corr = correlations[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < _COLLINEARITY_TOLERANCE:
        return None
    coefs = np.linalg.solve(feature_corr, target_corr)
    return [
        *(coefs * stddevs[-1] / stddevs[:-1]).tolist(),
        min(float(coefs @ target_corr), 1.0),
    ]
