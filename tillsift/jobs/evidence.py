"""Aggregates and statistics for the study, all derived from a single scan of the cleaned orders."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillsift.functions.dates import month_start
from tillsift.functions.inflation import list_amount
from tillsift.models.preparation import (
    CATEGORICAL_FEATURES,
    MEASURES,
    NUMERIC_FEATURES,
    Preparation,
)
from tillsift.models.samples import in_fold, has_quantity_and_price
from tillsift.operators import monthly
from tillsift.operators.association import chi_square_test
from tillsift.operators.density import Extent
from tillsift.operators.mean_tests import compare_summaries
from tillsift.operators.moments import GroupedMoments
from tillsift.schema import GROUP_COLUMNS
from tillsift.session import run_concurrently

_TOTAL = "sum(sum_amount) AS total"
_COUNT = "sum(n) AS count"
_VARIANCE = "try_divide(n * amount_by_amount, n - 1) AS variance"


class StudyStatistics(NamedTuple):
    """The t-test, chi-square and monthly variation results, and the linear R² upper bound."""

    mean_test: Row
    association: Row
    months: Row
    linear_ceiling: float | None


class OrderCube:
    """Moments of the cleaned orders, grouped by categorical features, month and train/test split."""

    def __init__(self, cleaned: DataFrame):
        split = (
            F.when(~has_quantity_and_price(), "neither")
            .when(in_fold(), "test")
            .otherwise("train")
        )
        keys = [
            *CATEGORICAL_FEATURES,
            month_start("order_date").alias("month"),
            split.alias("side"),
        ]
        df = cleaned.withColumn("product", list_amount())
        self._moments = GroupedMoments.of(df, keys, (*MEASURES, "product"))
        self._cells = self._moments.groups.frame

    def group_totals(self) -> DataFrame:
        """Return the total, mean and count by region and category."""
        agg_exprs = map(F.expr, (_TOTAL, "sum(sum_amount) / sum(n) AS mean", _COUNT))
        return self._cells.groupBy(*GROUP_COLUMNS).agg(*agg_exprs)

    def trend(self) -> DataFrame:
        """Return the monthly totals with daily averages to adjust for month length."""
        by_month = self._cells.where("month IS NOT NULL").groupBy("month")
        return monthly.with_daily_average(by_month.agg(F.expr(_TOTAL), F.expr(_COUNT)))

    def extent(self) -> Extent:
        """Return the count, minimum, maximum and standard deviation of the amounts."""
        overall = self._moments.merged([], ["amount"])
        *stats, variance = overall.selectExpr(
            "n", "min_amount", "max_amount", _VARIANCE
        ).first()
        return Extent(*stats, variance and math.sqrt(variance))

    def preparation(self) -> Preparation:
        """Fit the feature preprocessing on the training split."""
        return Preparation.of(self._moments.where("side = 'train'"))

    def evidence(self, regions: Sequence[str]) -> StudyStatistics:
        """Compute the t-test, chi-square test, monthly variation and linear R² upper bound."""
        by_region = self._moments.merged(["region"], ["amount"])
        summaries = by_region.selectExpr("region", "n", "avg_amount AS mean", _VARIANCE)
        results = run_concurrently(
            self._cells.sparkSession,
            lambda: compare_summaries(summaries, regions).first(),
            lambda: chi_square_test(self._cells, weight=F.col("n")).first(),
            lambda: monthly.summarize_variation(self.trend()).first(),
            self._linear_ceiling,
        )
        return StudyStatistics(*results)

    def _linear_ceiling(self) -> float | None:
        """Estimate the highest R² a linear model can reach on quantity * unit price.

        The interaction term has the same variance as the product minus each factor multiplied by
        the other factor's mean.
        """
        columns = (*NUMERIC_FEATURES, "product")
        moments = self._moments.where("side != 'neither'").merged([], columns).first()
        if not moments.product_by_product:
            return None
        pairs = [[sorted((x, y), key=columns.index) for y in columns] for x in columns]
        covariance = np.array(
            [[moments["_by_".join(pair)] for pair in row] for row in pairs]
        )
        weights = np.array([-moments.avg_unit_price, -moments.avg_quantity, 1])
        return 1 - float(weights @ covariance @ weights) / moments.product_by_product
