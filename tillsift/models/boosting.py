"""Gradient-boosted tree amount model, which can learn the quantity * unit price interaction.

Boosting scans its input once per level of every tree. Orders are therefore pre-aggregated into
*cells* of identical features, each with a row count and mean amount, which yield the same splits.

- Numeric features are binned on a fixed logarithmic grid. This needs no scan, and gives the long
  tail of bulk orders the same resolution as common values.
- Categorical levels are ordered by their effect in the linear fit, as encoded in `code`. One split
  can then separate high-priced levels from low-priced ones, regardless of cardinality.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.models.amount import AmountModel
from tillsift.models.preparation import LEVEL_EXPRS, NUMERIC_FEATURES
from tillsift.models.samples import SEED
from tillsift.operators.staging import Sized, checkpoint_eagerly, stage

MIN_LEAF_ROWS = 10
CELLS_PER_TASK = 25_000

# Bins are 1/48 wide on a natural log scale, or 2%. Spark tries up to _MAX_SPLITS per feature.
_BIN_EXPR = "rint(48 * signum({0}) * log1p(abs({0})))"
_MAX_SPLITS = 512

_FEATURES = {
    **{
        f"{x}_bin": _BIN_EXPR.format(f"coalesce(double({x}), 0D)")
        for x in NUMERIC_FEATURES
    },
    **{f"{x}_code": f"coalesce({x}_code, 0D)" for x in LEVEL_EXPRS},
}


class TreeParams(NamedTuple):
    """Ensemble hyperparameters. Each level of each tree costs one Spark job.

    For the same number of jobs, a few deep trees fit a smooth interaction better than many shallow
    ones. Spark fits each tree to twice the residual, so a step of 0.3 corrects 60% of the fitted
    residual.
    """

    count: int = 3
    depth: int = 11
    step: float = 0.3


def build_weighted_cells(prepared: DataFrame, keys: Sequence[str] = ()) -> Sized:
    """Aggregate orders joined to their levels into cells, also grouping by any extra `keys`."""
    features = [F.expr(feature).alias(name) for name, feature in _FEATURES.items()]
    aggregates = F.count("*").alias("weight"), F.avg("amount").alias("amount")
    return stage(prepared.groupBy(*keys, *features).agg(*aggregates))


def fit_boosted(
    linear: AmountModel, cells: Sized, params: TreeParams = TreeParams()
) -> AmountModel:
    """Fit boosted trees with squared error loss on the cells of a linear model's training rows."""
    # Spark samples candidate splits by row position, so fix the layout for reproducibility.
    max_partitions = int(
        cells.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(cells.n_rows // CELLS_PER_TASK + 1, max_partitions)
    train_df = cells.frame.repartition(n_partitions, *_FEATURES).sortWithinPartitions(
        *_FEATURES
    )
    features = array_to_vector(F.array(*_FEATURES)).alias("features")
    estimator = GBTRegressor(
        labelCol="amount",
        weightCol="weight",
        predictionCol="sum_of_trees",
        maxIter=params.count,
        maxDepth=params.depth,
        stepSize=params.step,
        maxBins=_MAX_SPLITS,
        minWeightFractionPerNode=min(MIN_LEAF_ROWS / linear.train_rows, 0.01),
        seed=SEED,
    )
    ensemble = estimator.fit(
        checkpoint_eagerly(train_df.select(features, "amount", "weight"))
    )
    return replace(
        linear, formula=f"array({', '.join(_FEATURES.values())})", trees=ensemble
    )
