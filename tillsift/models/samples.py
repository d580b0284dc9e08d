"""Deterministic train/test splits.

Both split methods depend only on the order id. All rows of an order are therefore in the same set,
and unlike with `randomSplit`, neither partitioning nor a retried task can reassign a row.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.errors import UnusableDataError

SEED = 42
N_FOLDS = 5
TEST_FRACTION = 0.2
MIN_ROWS = 100

_HASH_BUCKETS = 1_000_000


class TrainTestSplit(NamedTuple):
    """Training rows and held-out rows."""

    train: DataFrame
    test: DataFrame


def has_quantity_and_price() -> Column:
    """Return a predicate for non-null quantity and unit price, which the amount models require."""
    return F.expr("quantity IS NOT NULL AND unit_price IS NOT NULL")


def require_min_rows(df: DataFrame) -> DataFrame:
    """Return `df`, or raise if it is too small to split. Fetches at most `MIN_ROWS` rows."""
    n_rows = len(df.select("order_id").take(MIN_ROWS))
    if n_rows < MIN_ROWS:
        raise UnusableDataError(
            f"not enough data: {n_rows} rows to split, at least {MIN_ROWS} needed"
        )
    return df


def fold_index() -> Column:
    """Return an order's fold: its id modulo `N_FOLDS`."""
    return F.expr(f"int(pmod(order_id, {N_FOLDS}))")


def in_fold(fold: int = 0) -> Column:
    """Return a null-safe predicate for the orders in a fold."""
    return fold_index().eqNullSafe(fold)


def split_by_fold(df: DataFrame, fold: int = 0) -> TrainTestSplit:
    """Hold out one fold for testing and use the others for training."""
    return TrainTestSplit(df.where(~in_fold(fold)), df.where(in_fold(fold)))


def select_amount_model_rows(valid_orders: DataFrame) -> DataFrame:
    """Filter to rows with a quantity and unit price, raising if too few remain to split."""
    return require_min_rows(valid_orders.where(has_quantity_and_price()))


def split_amount_model_rows(valid_orders: DataFrame) -> TrainTestSplit:
    """Return the default train/test split of the rows that the amount models can use."""
    return split_by_fold(select_amount_model_rows(valid_orders))


def assign_random_split(
    test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign 'train' or 'test' by hashing the order id, for when a modulo split may be biased."""
    bucket = F.pmod(F.xxhash64("order_id", F.lit(seed)), F.lit(_HASH_BUCKETS))
    return F.when(bucket < test_fraction * _HASH_BUCKETS, "test").otherwise("train")
