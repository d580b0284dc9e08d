"""Retrain the saved amount model after applying the order feed, and keep the better model."""

from pyspark.sql import DataFrame

from tillsift.errors import UnusableDataError
from tillsift.models.amount import AmountModel
from tillsift.models.evaluation import fit_models, score
from tillsift.models.preparation import FEATURES, fit_preparation
from tillsift.models.samples import (
    split_by_fold,
    has_quantity_and_price,
    require_min_rows,
)
from tillsift.models.store import ModelStore, verify_saved
from tillsift.operators.cleaning import kept_rows
from tillsift.operators.corrections import get_latest_versions, merge_corrections
from tillsift.operators.fences import fence_of
from tillsift.operators.staging import checkpoint_eagerly, create_small_dataframe
from tillsift.session import run_concurrently


def refresh_model(
    stored: DataFrame, messages: DataFrame, store: ModelStore
) -> DataFrame:
    """Evaluate the `previous` and `refreshed` boosted models on the feed's held-out orders.

    The previous model is loaded from the store; if the store is empty, one is first trained on the
    stored orders and saved. The refreshed model is trained on the merged orders and is promoted
    only if its R² is higher. Both use the outlier fence of the stored orders, so they are
    evaluated on the same rows. A failed save leaves the previous model in use.
    """
    spark = stored.sparkSession
    fence = fence_of(stored)

    def prepare(orders: DataFrame) -> DataFrame:
        return (
            kept_rows(orders, fence)
            .where(has_quantity_and_price())
            .select("order_id", *FEATURES, "amount")
        )

    def load_or_train_previous() -> AmountModel:
        if store.current():
            return store.load()
        store.save(initial_model := _train(split_by_fold(prepare(stored)).train))
        return initial_model

    previous_model, refreshed_model, test_df = run_concurrently(
        spark,
        load_or_train_previous,
        lambda: _train(
            checkpoint_eagerly(
                split_by_fold(prepare(merge_corrections(stored, messages))).train
            )
        ),
        lambda: checkpoint_eagerly(
            split_by_fold(prepare(get_latest_versions(messages))).test
        ),
    )
    models = {"previous": store.load(), "refreshed": refreshed_model}
    scores = score(models, test_df)
    if scores["previous"].r2 is None:
        raise UnusableDataError(
            "the feed's held-out amounts don't vary, so there is no R²"
        )
    best_name = max(scores, key=lambda name: scores[name].r2)
    if best_name == "refreshed":
        store.save_verified(refreshed_model, test_df)
    else:
        verify_saved(previous_model, store.require_current(), test_df)
    return create_small_dataframe(
        spark,
        [
            (
                x,
                models[x].train_rows,
                metrics.n_rows,
                metrics.r2,
                metrics.mae,
                x == best_name,
            )
            for x, metrics in scores.items()
        ],
        "model STRING, train_rows BIGINT, test_rows BIGINT, r2 DOUBLE, mae DOUBLE, in_use BOOLEAN",
    )


def _train(train_df: DataFrame) -> AmountModel:
    return fit_models(fit_preparation(require_min_rows(train_df)), train_df)["boosted"]
