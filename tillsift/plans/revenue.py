"""Revenue aggregations over cleaned orders by region, category and product."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillsift.functions.labels import DEFAULT_LABELS, has_text
from tillsift.functions.money import plain_label, won_label
from tillsift.functions.numbers import is_finite
from tillsift.operators import totals, warehouse
from tillsift.operators.cleaning import clean, kept_rows, fill_missing_labels
from tillsift.operators.fences import Bounds
from tillsift.operators.ranking import top_n_per_group
from tillsift.operators.staging import spread
from tillsift.plans.inputs import load_cleaned_orders, load_orders_and_fence
from tillsift.schema import GROUP_COLUMNS, RESULT_COLUMNS
from tillsift.session import run_concurrently
from tillsift.sources.tables import read_orders, read_table

# Default amount bounds, shared across runs unless overridden.
AGREED_BOUNDS = Bounds(0.0, 3_780_000.0)

_PRODUCT = ["product_name"]


def region_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all region and category groups by cleaned revenue."""
    return totals.ranked(totals.group_totals(load_cleaned_orders(spark, data_dir)))


def top_groups(spark: SparkSession, data_dir: str, n: int = totals.TOP_N) -> DataFrame:
    """Return the top `n` groups by cleaned revenue, with formatted currency labels."""
    return totals.format_top_groups(
        totals.group_totals(load_cleaned_orders(spark, data_dir)), n
    )


def totals_for_given_bounds(
    spark: SparkSession,
    data_dir: str,
    bounds: Bounds = AGREED_BOUNDS,
    labels: Mapping[str, str] = DEFAULT_LABELS,
) -> DataFrame:
    """Return ranked totals of amounts within `bounds`, so multiple runs can use the same filter."""
    totals_df = totals.group_totals(clean(read_orders(spark, data_dir), bounds, labels))
    return totals.ranked(totals_df).select(*RESULT_COLUMNS, "rank")


def totals_for_given_bounds_sql(
    spark: SparkSession,
    data_dir: str,
    bounds: Bounds = AGREED_BOUNDS,
    labels: Mapping[str, str] = DEFAULT_LABELS,
) -> DataFrame:
    """Compute the result of `totals_for_given_bounds` with one parameterized SQL statement."""
    return totals.group_totals_by_sql(
        read_orders(spark, data_dir), bounds, labels, with_rank=True
    )


def product_totals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by cleaned revenue and add their cumulative share of the total."""
    orders_df = load_cleaned_orders(spark, data_dir).where(has_text("product_name"))
    return totals.with_cumulative_share(
        totals.group_totals(orders_df, _PRODUCT), _PRODUCT
    )


def top_products_per_group(
    spark: SparkSession, data_dir: str, n: int = totals.TOP_N
) -> DataFrame:
    """Return the top `n` products by revenue for each region and category."""
    orders_df = load_cleaned_orders(spark, data_dir).where(has_text("product_name"))
    totals_df = totals.group_totals(orders_df, [*GROUP_COLUMNS, *_PRODUCT])
    top_products_df = top_n_per_group(
        totals_df, GROUP_COLUMNS, totals.revenue_order(_PRODUCT), n
    )
    return top_products_df.select(
        *GROUP_COLUMNS, "rank", *_PRODUCT, "total", "mean", "count"
    )


def volume_versus_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order volume and average order value as drivers of each group's revenue rank."""
    return totals.compare_volume_and_order_value(
        totals.group_totals(load_cleaned_orders(spark, data_dir))
    )


def group_mean_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative range of mean order value across regions, categories and top groups."""
    return totals.compute_mean_spread(
        totals.group_totals(load_cleaned_orders(spark, data_dir))
    )


def outlier_effect_on_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's total, mean and rank before and after outlier removal."""
    return totals.measure_outlier_effect(*load_orders_and_fence(spark, data_dir))


def missing_label_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue that would be lost by dropping orders with no region or category."""
    return totals.revenue_by_missing_label(kept_rows(read_orders(spark, data_dir)))


def warehouse_region_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked totals of cleaned warehouse line items by customer region and part type."""
    sales_df = warehouse.select_sales_lines(read_table(spark, data_dir, "lineitem"))
    dimension_tables = {
        name: read_table(spark, data_dir, name) for name in warehouse.DIMENSIONS
    }
    cleaned_df, dimensions = run_concurrently(
        spark,
        lambda: kept_rows(sales_df),
        lambda: warehouse.measure_dimensions(dimension_tables),
    )
    enriched_df = fill_missing_labels(warehouse.with_dimensions(cleaned_df, dimensions))
    return totals.ranked(totals.group_totals(enriched_df))


def money_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each finite amount in Korean won units and as a plain number."""
    amounts_df = (
        read_orders(spark, data_dir)
        .where(is_finite("amount"))
        .select("order_id", "amount")
    )
    label_columns = {
        "won_label": won_label("amount"),
        "plain_label": plain_label("amount"),
    }
    return spread(amounts_df).withColumns(label_columns)
