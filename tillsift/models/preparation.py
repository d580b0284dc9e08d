"""Feature preprocessing shared by all amount models, fitted on training rows only.

Numeric features are standardized. Categorical values, called *levels*, are stored in a lookup
table and joined to the orders, which supports any cardinality without merging levels.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillsift.errors import UnusableDataError
from tillsift.functions.labels import UNKNOWN_CATEGORY, UNKNOWN_REGION
from tillsift.functions.numbers import sql_double
from tillsift.operators.joins import null_safe_join, lookup_join, with_group_aggregates
from tillsift.operators.moments import GroupedMoments
from tillsift.operators.ranking import with_ranks
from tillsift.operators.staging import Sized, stage

NUMERIC_FEATURES = ("quantity", "unit_price")
CATEGORICAL_FEATURES = ("region", "category", "payment_method")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
MEASURES = (*NUMERIC_FEATURES, "amount")

# Each level is prefixed with its feature name, so that all three features can share one table.
LEVEL_EXPRS = {
    "region": f"'region=' || coalesce(nullif(region, ''), '{UNKNOWN_REGION}')",
    "category": f"'category=' || coalesce(nullif(category, ''), '{UNKNOWN_CATEGORY}')",
    "payment": "'payment=' || coalesce(payment_method, '')",
}

SCALED_COLUMNS = [f"{name}_z" for name in NUMERIC_FEATURES]
SLOT_COLUMNS = [f"{name}_slot" for name in LEVEL_EXPRS]


@dataclass(frozen=True)
class Preparation:
    """Training set moments, both `overall` and for all `combinations` of categorical values."""

    overall: Row
    combinations: DataFrame

    @classmethod
    def of(cls, moments: GroupedMoments) -> "Preparation":
        """Build from training set moments whose grouping keys include the categorical features."""
        return cls(
            moments.merged([], MEASURES).first(),
            moments.merged(CATEGORICAL_FEATURES, MEASURES),
        )

    @property
    def train_rows(self) -> int:
        """The number of training rows."""
        return self.overall.n

    def require_rows(self) -> None:
        """Raise `UnusableDataError` if the training set is empty."""
        if self.train_rows == 0:
            raise UnusableDataError("not enough data: there is no row to train on")

    def mean(self, measure: str) -> float:
        """Return a measure's mean over the training rows."""
        return self.overall[f"avg_{measure}"]

    def spread(self, measure: str) -> float:
        """Return a measure's sample standard deviation, or exactly 0 if it is constant."""
        variance = self.overall[f"{measure}_by_{measure}"]
        n = self.train_rows
        return math.sqrt(variance * n / (n - 1)) if variance > 0 else 0.0

    def standardized(self, measure: str, value_expr: str) -> str:
        """Return SQL for a value's z-score on a measure's scale; 0 if the measure is constant."""
        if not self.spread(measure):
            return "0D"
        mean, stddev = map(sql_double, (self.mean(measure), self.spread(measure)))
        return f"(({value_expr} - {mean}) / {stddev})"

    def levels(self) -> DataFrame:
        """Return each `level` in the training set, with its `feature` and row count `n`."""
        stack_args = ", ".join(
            f"'{name}', {level_expr}" for name, level_expr in LEVEL_EXPRS.items()
        )
        unpivoted_df = self.combinations.selectExpr(
            f"stack({len(LEVEL_EXPRS)}, {stack_args}) AS (feature, level)", "n"
        )
        return unpivoted_df.groupBy("feature", "level").agg(F.sum("n").alias("n"))

    def readable(self, df: DataFrame) -> DataFrame:
        """Add the standardized numeric features and the slots, which are null for unseen levels.

        A slot is a one-hot index: the level's position among its feature's training levels.
        """
        levels = stage(self.levels())
        ranked = levels.bounding(with_ranks(levels, place=["level"]))
        with_offsets = with_group_aggregates(
            ranked, ["feature"], first=F.min("place")
        ).frame
        slots = stage(with_offsets.selectExpr("level", "place - first AS slot"))
        scaled_exprs = [
            f"coalesce({self.standardized(name, name)}, 0D) AS {name}_z"
            for name in NUMERIC_FEATURES
        ]
        return with_levels(df.selectExpr("*", *scaled_exprs), slots)


def fit_preparation(train: DataFrame) -> Preparation:
    """Fit the scaling and levels in one scan. Rows must have a quantity, unit price and amount."""
    return Preparation.of(GroupedMoments.of(train, CATEGORICAL_FEATURES, MEASURES))


def with_levels(
    orders: DataFrame, lookup: Sized, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each categorical feature to a lookup table on `level` and any additional join keys.

    Each non-key column x of the table is added as `region_x`, `category_x` and `payment_x`.
    `orders` may be a streaming DataFrame.
    """
    join_keys, df = [*join_keys, "level"], orders
    for name, level_expr in LEVEL_EXPRS.items():
        df = df.withColumn("level", F.expr(level_expr))
        if df.isStreaming:
            df = null_safe_join(df, lookup.join_side, join_keys, "left")
        else:
            df = lookup_join(
                df,
                lookup,
                join_keys,
                "left",
                orders.withColumn("level", F.expr(level_expr)),
            )
        renames = {x: f"{name}_{x}" for x in lookup.frame.columns if x not in join_keys}
        df = df.drop("level").withColumnsRenamed(renames)
    return df
