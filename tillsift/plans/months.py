"""Monthly revenue trends for cleaned orders, normalized by the number of days in each month."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators import monthly
from tillsift.plans.inputs import load_cleaned_orders
from tillsift.schema import GROUP_COLUMNS


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average daily revenue for each month."""
    return monthly.trend(load_cleaned_orders(spark, data_dir))


def monthly_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize variation in monthly revenue before and after normalizing by month length."""
    variation_df = monthly.summarize_variation(monthly_trend(spark, data_dir))
    return variation_df.select(
        "n_months", "mean_total", "mean_daily", "cv_total", "cv_daily"
    )


def lowest_months(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the `n` lowest-revenue months, with their rank by daily average for comparison."""
    return monthly.get_lowest_months(monthly_trend(spark, data_dir), n)


def group_monthly_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's revenue variation and lowest month, by total and by daily average."""
    monthly_df = monthly.trend(load_cleaned_orders(spark, data_dir), GROUP_COLUMNS)
    lowest_month_columns = ("lowest_total_month", "lowest_daily_month")
    return monthly.summarize_variation(monthly_df, GROUP_COLUMNS).select(
        *GROUP_COLUMNS, "n_months", "cv_total", "cv_daily", *lowest_month_columns
    )
