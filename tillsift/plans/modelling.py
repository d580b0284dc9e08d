"""Training, evaluation and leakage checks for amount and demand models on cleaned orders."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.functions.numbers import is_missing
from tillsift.models import evaluation, samples
from tillsift.models.demand import forecast_demand
from tillsift.models.order_time import fit_shrunken_means
from tillsift.models.preparation import SCALED_COLUMNS, SLOT_COLUMNS, fit_preparation
from tillsift.models.store import ModelStore
from tillsift.operators import leakage
from tillsift.operators.staging import create_small_dataframe
from tillsift.plans.inputs import load_cleaned_orders
from tillsift.sources.storage import make_work_dir_path
from tillsift.sources.tables import read_orders
from tillsift.sources.versions import VersionedTable

FORECAST_MONTH = datetime.date(2025, 6, 1)


def _load_train_test_split(
    spark: SparkSession, data_dir: str
) -> samples.TrainTestSplit:
    return samples.split_amount_model_rows(load_cleaned_orders(spark, data_dir))


def feature_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for target leakage by correlating each numeric feature with the amount."""
    return leakage.feature_correlations(load_cleaned_orders(spark, data_dir))


def interaction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of variance in quantity * unit_price that additive models can't explain."""
    return leakage.interaction_variance(load_cleaned_orders(spark, data_dir))


def linear_ceiling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact linear fits with and without the quantity * unit_price interaction term."""
    return leakage.fit_with_and_without_interaction(
        load_cleaned_orders(spark, data_dir)
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = samples.SEED
) -> DataFrame:
    """Assign each cleaned order to the train or test set with a reproducible random split."""
    orders = samples.require_min_rows(load_cleaned_orders(spark, data_dir))
    row_counts = orders.groupBy("order_id").agg(F.count("*").alias("n_rows"))
    return row_counts.withColumn("split", samples.assign_random_split(seed=seed))


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the shared feature preprocessing on the training set and apply it to both splits."""
    orders = load_cleaned_orders(spark, data_dir).where(
        samples.has_quantity_and_price()
    )
    features = fit_preparation(samples.split_by_fold(orders).train).readable(orders)
    split_label = F.when(samples.in_fold(), "test").otherwise("train")
    return features.select(
        "order_id", split_label.alias("split"), "amount", *SCALED_COLUMNS, *SLOT_COLUMNS
    )


def linear_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear regression's coefficients and test set metrics."""
    return evaluation.linear_report(_load_train_test_split(spark, data_dir))


def boosted_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the amount of each test row with gradient-boosted trees."""
    train, test = _load_train_test_split(spark, data_dir)
    model = evaluation.fit_models(fit_preparation(train), train)["boosted"]
    predictions = evaluation.predict(model, test)
    return predictions.select(
        "order_id", "quantity", "unit_price", "amount", "prediction"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear and boosted models using the same preprocessing and split."""
    return evaluation.compare_models(_load_train_test_split(spark, data_dir)).table()


def cross_validated_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate both models over five folds, so model selection doesn't rely on one split."""
    return evaluation.cross_validate(
        samples.select_amount_model_rows(load_cleaned_orders(spark, data_dir))
    )


def model_errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' test errors by category, to show where each performs poorly."""
    train, test = _load_train_test_split(spark, data_dir)
    models = evaluation.fit_models(fit_preparation(train), train)
    return evaluation.compute_errors_by_group(models, test, ["category"])


def boosting_rounds_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors after each boosting round, to help tune the number of trees."""
    return evaluation.boosting_curve(_load_train_test_split(spark, data_dir))


def model_save_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the best model and verify that all test predictions match after reloading it."""
    comparison = evaluation.compare_models(_load_train_test_split(spark, data_dir))
    store = ModelStore(spark, output or make_work_dir_path(spark, "amount-model"))
    reload_check = store.save_verified(
        comparison.models[comparison.best], comparison.split.test
    )
    return create_small_dataframe(
        spark,
        [(comparison.best, *reload_check)],
        "model STRING, checked_rows BIGINT, differing_rows BIGINT, reload_ok BOOLEAN, "
        "size_bytes BIGINT, reloaded_r2 DOUBLE",
    )


def score_missing_amounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a `model`, and publish its `estimates` for orders with a missing amount."""
    output_dir = output or make_work_dir_path(spark, "missing-amounts")
    model = ModelStore(spark, f"{output_dir}/model").train(
        load_cleaned_orders(spark, data_dir)
    )
    predictions = evaluation.predict(
        model, read_orders(spark, data_dir).where(is_missing("amount"))
    )
    return VersionedTable(spark, f"{output_dir}/estimates").write(
        predictions.select("order_id", "quantity", "unit_price", "prediction")
    )


def order_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set amounts without quantity or price, to avoid target leakage."""
    train, test = samples.split_by_fold(load_cleaned_orders(spark, data_dir))
    return (
        fit_shrunken_means(train)
        .predict(test)
        .select("order_id", "amount", "prediction")
    )


def next_month_demand_forecast(
    spark: SparkSession, data_dir: str, month: datetime.date = FORECAST_MONTH
) -> DataFrame:
    """Forecast a month's demand per product from prior months only, and compare with actuals."""
    return forecast_demand(load_cleaned_orders(spark, data_dir), month)
