"""Shared helpers for loading plan inputs and publishing results."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators.cleaning import clean
from tillsift.operators.fences import Fence, fence_of
from tillsift.sources.storage import make_work_dir_path
from tillsift.sources.tables import read_orders
from tillsift.sources.versions import VersionedTable


def load_orders_and_fence(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Fence]:
    """Load the raw orders and compute the exact IQR fence of their amounts."""
    orders = read_orders(spark, data_dir)
    return orders, fence_of(orders)


def load_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders with amounts within the IQR fence, and fill in missing labels."""
    return clean(read_orders(spark, data_dir))


def published(df: DataFrame, output: str | None, work_dir_label: str) -> DataFrame:
    """Write a DataFrame as the current version of a table, and read it back."""
    spark = df.sparkSession
    return VersionedTable(
        spark, output or make_work_dir_path(spark, work_dir_label)
    ).write(df)
