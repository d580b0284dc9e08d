"""A fitted order amount model bundled with its preprocessing, so both can be saved together."""

import json
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsift.operators.staging import Sized, stage
from tillsift.session import run_concurrently
from tillsift.sources import storage
from tillsift.sources.versions import read_parquet

LEVEL_SCHEMA = "level STRING, effect DOUBLE, code DOUBLE"


@dataclass(frozen=True)
class AmountModel:
    """A `LEVEL_SCHEMA` table and a SQL `formula` over orders joined to their three category levels.

    The formula evaluates to the prediction or, if `trees` is set, to the trees' feature array.
    """

    levels: Sized
    formula: str
    train_rows: int
    trees: GBTRegressionModel | None = None

    def with_features(self, prepared: DataFrame) -> DataFrame:
        """Add the trees' `features` vector to orders already joined to their levels."""
        return prepared.withColumn("features", array_to_vector(F.expr(self.formula)))

    def with_prediction(self, prepared: DataFrame, name: str) -> DataFrame:
        """Add the prediction as column `name` to orders already joined to their levels."""
        if self.trees is None:
            return prepared.withColumn(name, F.expr(self.formula))
        predicted = self.trees.transform(self.with_features(prepared))
        return predicted.select(
            *prepared.columns, F.col(self.trees.getPredictionCol()).alias(name)
        )

    def save(self, path: str) -> None:
        """Write all model artifacts to a new directory."""
        spark = self.levels.frame.sparkSession
        levels = self.levels
        writes = [lambda: levels.frame.write.parquet(f"{path}/levels")]
        if self.trees is not None:
            writes.append(
                lambda: self.trees.write().session(spark).save(f"{path}/trees")
            )
        run_concurrently(spark, *writes)
        metadata = {
            "formula": self.formula,
            "train_rows": self.train_rows,
            "has_trees": self.trees is not None,
        }
        storage.write_text(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AmountModel":
        """Load a model from its saved files alone. It stays valid if `path` is overwritten."""
        metadata = json.loads(storage.read_text(spark, f"{path}/model.json"))
        levels = read_parquet(spark, StructType.fromDDL(LEVEL_SCHEMA), f"{path}/levels")
        reader = GBTRegressionModel.read().session(spark)
        return cls(
            stage(levels),
            metadata["formula"],
            metadata["train_rows"],
            reader.load(f"{path}/trees") if metadata["has_trees"] else None,
        )
