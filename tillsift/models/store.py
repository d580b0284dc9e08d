"""Save a model together with its preprocessing, and verify the saved copy by reloading it."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.errors import VerificationError
from tillsift.functions.numbers import exceeds_tolerance
from tillsift.models.amount import AmountModel
from tillsift.models.evaluation import fit_models, r_squared, with_predictions
from tillsift.models.preparation import fit_preparation
from tillsift.models.samples import has_quantity_and_price
from tillsift.sources import storage
from tillsift.sources.versions import Versions


class ReloadCheck(NamedTuple):
    """The result of comparing a reloaded model with the original."""

    checked_rows: int
    differing_rows: int
    reload_ok: bool
    size_bytes: int
    reloaded_r2: float | None


def verify_saved(model: AmountModel, path: str, df: DataFrame) -> ReloadCheck:
    """Reload the model from `path` and raise unless all its predictions match the original's."""
    spark = df.sparkSession
    predictions = with_predictions(
        df, {"original": model, "reloaded": AmountModel.load(spark, path)}
    )
    mismatch_agg = F.count_if(exceeds_tolerance(F.col("original"), F.col("reloaded")))
    n_rows, n_mismatches, r2 = predictions.agg(
        F.count("*"), mismatch_agg, r_squared("reloaded")
    ).first()
    if n_mismatches:
        raise VerificationError(
            f"the reloaded model predicts differently for {n_mismatches} of {n_rows} rows"
        )
    return ReloadCheck(
        n_rows, n_mismatches, True, storage.size_in_bytes(spark, path), r2
    )


class ModelStore(Versions):
    """Versioned model storage. Each save replaces the current model only if it succeeds."""

    def train(self, valid_orders: DataFrame) -> AmountModel:
        """Train a boosted model on all usable rows, publish it and return the reloaded copy."""
        train_df = valid_orders.where(has_quantity_and_price())
        self.save(fit_models(fit_preparation(train_df), train_df)["boosted"])
        return self.load()

    def save(self, model: AmountModel) -> None:
        """Publish the model."""
        with self.publish() as path:
            model.save(path)

    def save_verified(self, model: AmountModel, df: DataFrame) -> ReloadCheck:
        """Publish the model only if its saved copy gives the same predictions for all rows."""
        with self.publish() as path:
            model.save(path)
            return verify_saved(model, path, df)

    def load(self) -> AmountModel:
        """Load the current model version."""
        return AmountModel.load(self.spark, self.require_current())
