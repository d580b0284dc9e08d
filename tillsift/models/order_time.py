"""Predict an order's amount without quantity and unit price, which leak the target.

The model is a hierarchy of group means, each shrunk toward its parent: overall, category, then
product. A group with n training rows gets the weight n / (n + k), where k is the ratio of
within-group to between-group variance (Bühlmann credibility). Best sellers thus stay close to
their own mean, rare products shrink toward their category, and unseen products fall back to it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.errors import UnusableDataError
from tillsift.functions.labels import has_text
from tillsift.functions.numbers import INFINITY
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import Sized, stage
from tillsift.session import run_concurrently

# From the coarsest grouping to the finest.
GROUP_COLUMNS = ("category", "product_name")


@dataclass(frozen=True)
class GroupMeans:
    """The training row count `n` and `mean` per group, and the shrinkage constant k."""

    column: str
    table: Sized
    k: float


@dataclass(frozen=True)
class ShrunkenMeans:
    """A fitted model. Its tables grow with the number of products, so they stay distributed."""

    overall: float
    groupings: Sequence[GroupMeans]

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a finite `prediction` to every order."""
        predictions = orders.withColumn("prediction", F.lit(self.overall))
        for means in self.groupings:
            weight = F.col("n") / (F.col("n") + means.k)
            adjustment = F.coalesce(
                weight * (F.col("mean") - F.col("prediction")), F.lit(0.0)
            )
            predictions = (
                lookup_join(predictions, means.table, [means.column], "left")
                .withColumn("prediction", F.col("prediction") + adjustment)
                .drop("n", "mean")
            )
        return predictions


def fit_shrunken_means(
    train: DataFrame, columns: Sequence[str] = GROUP_COLUMNS
) -> ShrunkenMeans:
    """Fit the mean amount per group and the shrinkage constant for each grouping column."""
    (overall_mean,), *groupings = run_concurrently(
        train.sparkSession,
        train.agg(F.avg("amount")).first,
        *(partial(_fit_group_means, train, column) for column in columns),
    )
    if overall_mean is None:
        raise UnusableDataError("not enough data: there is no row to train on")
    return ShrunkenMeans(overall_mean, groupings)


def _fit_group_means(train: DataFrame, column: str) -> GroupMeans:
    """Compute the group means and estimate k with a one-way ANOVA."""
    groups = stage(
        train.where(has_text(column))
        .groupBy(column)
        .agg(
            F.expr("double(count(*)) AS n"),
            F.expr("avg(amount) AS mean"),
            F.expr("var_pop(amount) AS variance"),
        ),
        size=F.expr("sum(n)"),
        within=F.expr("sum(n * variance)"),
        between=F.expr("sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n)"),
        effective_size=F.expr("sum(n) - sum(n * n) / sum(n)"),
    )
    sums, k = groups.figures, INFINITY
    if groups.n_rows > 1:
        within_variance = sums["within"] / max(sums["size"] - groups.n_rows, 1)
        between_variance = (
            sums["between"] - (groups.n_rows - 1) * within_variance
        ) / sums["effective_size"]
        k = within_variance / between_variance if between_variance > 0 else INFINITY
    return GroupMeans(column, groups.bounding(groups.frame.drop("variance")), k)
