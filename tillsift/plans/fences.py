"""Exact and approximate quantiles and IQR outlier fences, overall and per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.functions.dates import month_start
from tillsift.functions.labels import UNKNOWN_CATEGORY, has_text
from tillsift.functions.numbers import is_finite
from tillsift.operators import fences, sketches
from tillsift.operators.cleaning import fill_missing_labels
from tillsift.operators.quantiles import Distribution
from tillsift.operators.staging import create_small_dataframe
from tillsift.plans.inputs import published
from tillsift.sources.tables import read_orders, read_table


def amount_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact amount quartiles and the IQR fence shared by all cleaning steps."""
    fence = fences.fence_of(read_orders(spark, data_dir))
    return create_small_dataframe(
        spark,
        [(fence.n, *fence.figures().values())],
        "n BIGINT, q1 DOUBLE, q3 DOUBLE, iqr DOUBLE, lower DOUBLE, upper DOUBLE",
    )


def exact_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 0 through 100 of the finite amounts."""
    distribution = Distribution(
        read_orders(spark, data_dir).where(is_finite("amount")), "amount"
    )
    percentiles = (
        distribution.quantiles([pct / 100 for pct in range(101)])
        if distribution.n
        else []
    )
    return create_small_dataframe(
        spark, list(enumerate(percentiles)), "pct INT, value DOUBLE"
    )


def iterated_iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat IQR outlier removal until convergence, to show how much a single pass leaves."""
    return fences.compute_iterative_fences(read_orders(spark, data_dir))


def product_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an IQR fence per product to detect product-specific outliers."""
    orders = read_orders(spark, data_dir).where(
        has_text("product_name") & is_finite("amount")
    )
    return fences.summarize_fences_by_group(orders, ["product_name"]).selectExpr(
        "product_name",
        "n",
        "q1",
        "q3",
        "lower",
        "upper",
        "outlier_removed AS n_outliers",
        "total AS kept_total",
    )


def trailing_fence_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly outlier detection using the IQR fence of the preceding three months."""
    return fences.compute_trailing_fences(read_orders(spark, data_dir))


def event_value_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR fence, removed row counts and cleaned value aggregates per event type."""
    events = fill_missing_labels(
        read_table(spark, data_dir, "events"), {"event_type": UNKNOWN_CATEGORY}
    )
    count_columns = ("rows_before", "missing_removed", "outlier_removed")
    return fences.summarize_fences_by_group(events, ["event_type"], "value").select(
        "event_type", *count_columns, "lower", "upper", "count", "total", "mean"
    )


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR fence from approximate quartiles, with an exact count of its outliers."""
    orders = read_orders(spark, data_dir)
    fence = sketches.estimated_fence(orders)
    return orders.where(is_finite("amount") & ~fence.contain()).agg(
        F.lit(fence.n).cast("long").alias("n"),
        *(
            F.lit(value).alias(name)
            for name, value in fence.figures().items()
            if name != "iqr"
        ),
        F.count("*").alias("n_outliers"),
    )


def approx_quartile_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store amount sketches per region and month, and roll them up into approximate quartiles."""
    dated_orders = fill_missing_labels(
        read_orders(spark, data_dir).where("order_date IS NOT NULL")
    )
    amount_sketches = sketches.build_sketches(
        dated_orders, ["region", month_start("order_date").alias("month")]
    )
    sketches_by_level = published(
        amount_sketches, output, "amount-sketches"
    ).selectExpr(
        """stack(4, 'region_month', region, date_format(month, 'yyyy-MM'),
                    'region_year', region, date_format(month, 'yyyy'),
                    'month', '', date_format(month, 'yyyy-MM'),
                    'all', '', '') AS (level, region, period)""",
        "n",
        "sketch",
    )
    return sketches.estimate_quartiles(sketches_by_level, ["level", "region", "period"])
