"""Data profiling and summary statistics for the order table."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators import profiling
from tillsift.plans.inputs import load_cleaned_orders
from tillsift.schema import GROUP_COLUMNS
from tillsift.sources.tables import read_orders


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count and each column's data type and missing value count."""
    return profiling.profile(read_orders(spark, data_dir))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each raw numeric column."""
    return profiling.describe(read_orders(spark, data_dir))


def group_amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for cleaned amounts by region and category."""
    return profiling.describe_by(load_cleaned_orders(spark, data_dir), GROUP_COLUMNS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to find candidates for grouping and one-hot encoding."""
    return profiling.estimate_cardinalities(read_orders(spark, data_dir))
