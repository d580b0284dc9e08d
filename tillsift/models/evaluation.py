"""Train the amount models with shared preprocessing and evaluate them on held-out rows.

A high R² here reflects target leakage: quantity times unit price determines the amount. The scores
show which model type can learn that interaction. See `order_time` and `demand` for real forecasts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.errors import UnusableDataError
from tillsift.functions.numbers import population_variance
from tillsift.models.amount import AmountModel
from tillsift.models.boosting import TreeParams, fit_boosted, build_weighted_cells
from tillsift.models.linear import fit_linear
from tillsift.models.preparation import (
    CATEGORICAL_FEATURES,
    MEASURES,
    Preparation,
    fit_preparation,
    with_levels,
)
from tillsift.models.samples import (
    N_FOLDS,
    TrainTestSplit,
    fold_index,
    has_quantity_and_price,
)
from tillsift.operators.moments import GroupedMoments
from tillsift.operators.staging import create_small_dataframe, stage
from tillsift.session import run_concurrently

# The default parameters with more trees, so that the curve shows where the error plateaus.
CURVE_TREE_PARAMS = TreeParams(count=30)

_SCORE_SCHEMA = "train_rows BIGINT, test_rows BIGINT, r2 DOUBLE, mae DOUBLE"


@dataclass(frozen=True)
class Score:
    """Evaluation metrics for one model. R² is None if the amount has zero variance."""

    n_rows: int
    r2: float | None
    mae: float


@dataclass(frozen=True)
class ModelComparison:
    """Models trained with the same preprocessing and split, and their test scores."""

    split: TrainTestSplit
    train_rows: int
    models: Mapping[str, AmountModel]
    scores: Mapping[str, Score]

    @property
    def best(self) -> str:
        """The name of the model with the highest R². Ties go to the first, simpler model."""
        return max(self.scores, key=lambda name: self.scores[name].r2 or 0.0)

    def figures(self, name: str) -> tuple:
        """Return a model's training and test row counts, R² and mean absolute error."""
        model_score = self.scores[name]
        return self.train_rows, model_score.n_rows, model_score.r2, model_score.mae

    def table(self) -> DataFrame:
        """Return one row of metrics per model, with an `is_best` flag."""
        return create_small_dataframe(
            self.split.test.sparkSession,
            [(name, *self.figures(name), name == self.best) for name in self.models],
            f"model STRING, {_SCORE_SCHEMA}, is_best BOOLEAN",
        )


def r_squared(prediction_col: str) -> Column:
    """Return an aggregate expression for R²: 1 - MSE / variance of the amount."""
    mse = F.expr(f"avg(pow(`{prediction_col}` - amount, 2))")
    return 1 - F.try_divide(mse, population_variance("amount"))


def predict(
    model: AmountModel, orders: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Add the predicted amount, or null if quantity or unit price is null. Supports streaming."""
    return with_predictions(orders, {prediction_col: model})


def with_predictions(df: DataFrame, models: Mapping[str, AmountModel]) -> DataFrame:
    """Add a prediction column named after each model. Shared levels are looked up once."""
    output_cols, levels = list(df.columns), None
    for name, model in models.items():
        if model.levels is not levels:
            df = with_levels(df.select(*output_cols), model.levels)
            levels = model.levels
        df = model.with_prediction(df, name)
        output_cols.append(name)
    return df.select(*output_cols).withColumns(
        {x: F.when(has_quantity_and_price(), F.col(x)) for x in models}
    )


def score(models: Mapping[str, AmountModel], df: DataFrame) -> dict[str, Score]:
    """Evaluate each model on all rows in a single scan."""
    n_rows, *model_metrics = (
        with_predictions(df, models).agg(*_metric_aggregates(list(models))).first()
    )
    if n_rows == 0:
        raise UnusableDataError("not enough data: there is no row to test on")
    return {
        name: Score(n_rows, *metrics) for name, metrics in zip(models, model_metrics)
    }


def _metric_aggregates(prediction_cols: Sequence[str]) -> list[Column]:
    """Return aggregates for the row count, then each prediction's R² and mean absolute error."""
    metrics = [
        F.struct(r_squared(x), F.expr(f"avg(abs(`{x}` - amount))"))
        for x in prediction_cols
    ]
    return [F.count("*"), *metrics]


def fit_models(
    preparation: Preparation, train: DataFrame, tree_params: TreeParams = TreeParams()
) -> dict[str, AmountModel]:
    """Fit each model type with shared preprocessing, simplest first. Scans the rows once more."""
    linear = fit_linear(preparation).model
    cells = build_weighted_cells(with_levels(train, linear.levels))
    return {"linear": linear, "boosted": fit_boosted(linear, cells, tree_params)}


def compare_models(
    split: TrainTestSplit, preparation: Preparation | None = None
) -> ModelComparison:
    """Train and evaluate each model type, reusing the training set's `preparation` if given."""
    preparation = preparation or fit_preparation(split.train)
    models = fit_models(preparation, split.train)
    return ModelComparison(
        split, preparation.train_rows, models, score(models, split.test)
    )


def cross_validate(df: DataFrame) -> DataFrame:
    """Return scores per model and fold, fitting preprocessing and models on the other folds.

    All folds share three scans: one each for the moments, the weighted cells and the scores.
    """
    spark, folds = df.sparkSession, range(N_FOLDS)
    df = df.withColumn("fold", fold_index())
    moments = GroupedMoments.of(df, ["fold", *CATEGORICAL_FEATURES], MEASURES)

    def fit_linear_fold(fold: int) -> AmountModel:
        return fit_linear(Preparation.of(moments.where(f"NOT fold <=> {fold}"))).model

    linear_models = run_concurrently(
        spark, *(partial(fit_linear_fold, fold) for fold in folds)
    )
    level_dfs = (
        linear_models[fold].levels.frame.withColumn("fold", F.lit(fold))
        for fold in folds
    )
    levels = stage(reduce(DataFrame.union, level_dfs))
    other_folds = F.explode(F.array_except(F.lit(list(folds)), F.array("fold")))
    cells = build_weighted_cells(
        with_levels(df.withColumn("fold", other_folds), levels, ["fold"]), ["fold"]
    )

    def fit_boosted_fold(fold: int) -> AmountModel:
        return fit_boosted(
            linear_models[fold], stage(cells.frame.where(F.col("fold") == fold))
        )

    models = {
        "linear": linear_models,
        "boosted": run_concurrently(
            spark, *(partial(fit_boosted_fold, x) for x in folds)
        ),
    }
    test_df = with_levels(df.where("fold IS NOT NULL"), levels, ["fold"])
    for name, fold_models in models.items():
        for fold in folds:
            test_df = fold_models[fold].with_prediction(test_df, f"{name}_{fold}")
        out_of_fold_predictions = (
            F.when(F.col("fold") == fold, F.col(f"{name}_{fold}")) for fold in folds
        )
        test_df = test_df.withColumn(name, F.coalesce(*out_of_fold_predictions))
    scores = test_df.groupBy("fold").agg(*_metric_aggregates(list(models))).collect()
    if len(scores) < N_FOLDS:
        raise UnusableDataError("not enough data: a fold has no row to test on")
    score_rows = [
        (name, fold, linear_models[fold].train_rows, n_rows, *metrics)
        for fold, n_rows, *model_metrics in scores
        for name, metrics in zip(models, model_metrics)
    ]
    return create_small_dataframe(
        spark, score_rows, f"model STRING, fold INT, {_SCORE_SCHEMA}"
    )


def linear_report(split: TrainTestSplit) -> DataFrame:
    """Return one row with the linear model's slopes in original units and train/test metrics."""
    preparation = fit_preparation(split.train)
    model, slopes, training_r2 = fit_linear(preparation)
    test_score = score({"linear": model}, split.test)["linear"]
    row_counts = (preparation.train_rows, test_score.n_rows)
    metrics = (training_r2, test_score.r2, test_score.mae)
    return create_small_dataframe(
        split.train.sparkSession,
        [(*row_counts, *slopes, *metrics)],
        "train_rows BIGINT, test_rows BIGINT, coef_quantity DOUBLE, coef_unit_price DOUBLE, "
        "train_r2 DOUBLE, test_r2 DOUBLE, test_mae DOUBLE",
    )


def compute_errors_by_group(
    models: Mapping[str, AmountModel], df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each model's mean absolute error and mean signed error per group."""
    predictions = with_predictions(df, models)
    return (
        predictions.unpivot([*keys, "amount"], list(models), "model", "prediction")
        .groupBy("model", *keys)
        .agg(
            F.expr("count(*) AS test_rows"),
            F.expr("avg(amount) AS mean_amount"),
            F.expr("avg(abs(prediction - amount)) AS mae"),
            F.expr("avg(prediction - amount) AS mean_error"),
        )
    )


def boosting_curve(
    split: TrainTestSplit, tree_params: TreeParams = CURVE_TREE_PARAMS
) -> DataFrame:
    """Return train and test error per boosting iteration, evaluating each set in one scan."""
    preparation = fit_preparation(split.train)
    train_rows = preparation.train_rows
    model = fit_models(preparation, split.train, tree_params)["boosted"]

    def compute_mse_per_iteration(df: DataFrame) -> list[float]:
        features_df = model.with_features(with_levels(df, model.levels))
        unweighted_df = features_df.withColumn("weight", F.lit(1.0))
        return list(model.trees.evaluateEachIteration(unweighted_df, "squared"))

    (test_rows, variance), train_errors, test_errors = run_concurrently(
        split.train.sparkSession,
        split.test.agg(F.count("*"), population_variance("amount")).first,
        *(partial(compute_mse_per_iteration, df) for df in split),
    )
    curve = [
        (
            math.sqrt(train_mse),
            math.sqrt(test_mse),
            1 - test_mse / variance if variance else None,
        )
        for train_mse, test_mse in zip(train_errors, test_errors)
    ]
    return create_small_dataframe(
        split.train.sparkSession,
        [
            (iteration, train_rows, test_rows, *metrics)
            for iteration, metrics in enumerate(curve, start=1)
        ],
        "round_no INT, train_rows BIGINT, test_rows BIGINT, train_rmse DOUBLE, test_rmse DOUBLE, "
        "test_r2 DOUBLE",
    )
