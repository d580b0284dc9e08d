"""Monthly revenue totals, with daily averages to normalize for month length.

A month is represented by its first date until it is formatted for output. The number of months is
bounded by the calendar, so a window over one monthly series stays small regardless of order volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsift.functions.dates import days_in_month, month_label, month_start
from tillsift.functions.numbers import sample_std
from tillsift.operators.ranking import top_n


def month_sums(clean_orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the total and count per month and group, excluding orders with a null date."""
    return (
        clean_orders.where("order_date IS NOT NULL")
        .groupBy(*keys, month_start("order_date").alias("month"))
        .agg(F.sum("amount").alias("total"), F.count("*").alias("count"))
    )


def with_daily_average(monthly_totals: DataFrame) -> DataFrame:
    """Format each month as a label, and add its number of days and average daily revenue."""
    n_days = days_in_month("month")
    return monthly_totals.withColumns(
        {
            "month": month_label("month"),
            "n_days": n_days,
            "daily_avg": F.col("total") / n_days,
        }
    )


def trend(clean_orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute total, count, n_days and daily_avg per month and group."""
    return with_daily_average(month_sums(clean_orders, keys))


def summarize_variation(trend_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarize the monthly totals and daily averages of each group.

    Reports the mean, coefficient of variation and lowest month for both series.
    """
    aggregates = [F.count("*").alias("n_months")]
    for name, column in (("total", "total"), ("daily", "daily_avg")):
        mean = F.avg(column)
        aggregates += [
            mean.alias(f"mean_{name}"),
            F.try_divide(sample_std(column), mean).alias(f"cv_{name}"),
            F.expr(f"min(struct({column}, month)).month AS lowest_{name}_month"),
        ]
    return trend_df.groupBy(*keys).agg(*aggregates)


def get_lowest_months(trend_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the n months with the lowest total, along with their rank by daily average."""
    daily_rank = F.row_number().over(Window.orderBy("daily_avg", "month"))
    return top_n(
        trend_df.drop("count").withColumn("daily_rank", daily_rank),
        ["total", "month"],
        n,
    )
