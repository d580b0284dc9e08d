"""Hypothesis tests on cleaned orders. Each test reports a p-value and an effect size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsift.functions.dates import month_label, month_start
from tillsift.functions.labels import has_text
from tillsift.operators import association, mean_tests
from tillsift.operators.mean_tests import COMPARED_REGIONS
from tillsift.plans.inputs import load_cleaned_orders
from tillsift.schema import GROUP_COLUMNS


def region_ttest(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = COMPARED_REGIONS
) -> DataFrame:
    """Run a t-test on two regions' mean amounts. The conclusion never claims they are equal."""
    return mean_tests.compare_two_groups(load_cleaned_orders(spark, data_dir), regions)


def pairwise_region_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on mean amounts for each pair of regions."""
    return mean_tests.compare_pairwise(load_cleaned_orders(spark, data_dir))


def product_region_ttests(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = COMPARED_REGIONS
) -> DataFrame:
    """Run a t-test on two regions' mean amounts for each product."""
    orders_df = load_cleaned_orders(spark, data_dir).where(has_text("product_name"))
    return mean_tests.compare_two_groups_within(orders_df, ["product_name"], regions)


def region_category_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region-by-category contingency table of observed and expected order counts."""
    return association.build_contingency_table(load_cleaned_orders(spark, data_dir))


def region_category_chi2(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Run a chi-square test on two columns. The conclusion never claims they are independent."""
    return association.chi_square_test(load_cleaned_orders(spark, data_dir), columns)


def monthly_chi2_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the region-by-category chi-square test per month to detect drift in the sales mix."""
    orders_df = load_cleaned_orders(spark, data_dir).where("order_date IS NOT NULL")
    with_month_df = orders_df.withColumn("month", month_start("order_date"))
    return association.chi_square_tests(with_month_df, ["month"]).withColumn(
        "month", month_label("month")
    )


def column_pair_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test for each pair of categorical columns.

    Includes pairs with the product column, whose contingency tables are wide and sparse.
    """
    return association.compute_column_associations(load_cleaned_orders(spark, data_dir))
