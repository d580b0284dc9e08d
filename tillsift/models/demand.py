"""Forecast each product's monthly demand from its sales history.

Best sellers have steady demand, but most products sell nothing in most months, and for those a
forecast of 0 minimizes absolute error. Several simple candidates are therefore evaluated:
exponentially smoothed daily demand with different decay factors, a recent median that is robust to
outlier months, and 0. Products are classified by sales regularity, and each class uses the
candidate with the lowest backtest error over the preceding months.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.functions.dates import days_in_month, to_epoch_month, from_epoch_month
from tillsift.functions.labels import has_text
from tillsift.functions.numbers import quantile_of_sorted
from tillsift.operators.staging import stage

# A month's weight relative to the next: 1 gives the long-run average, 0 uses only the last month.
DECAY_FACTORS = (1.0, 0.9, 0.7, 0.4, 0.0)
MEDIAN_MONTHS = 7
BACKTEST_MONTHS = 4
REGULARITY_CLASSES = 5
# Products with fewer months of history than this form a separate class.
NEW_PRODUCT_MONTHS = 3


def forecast_demand(orders: DataFrame, target: datetime.date) -> DataFrame:
    """Return last_month, actual and forecast demand per product sold before the target month."""
    forecasts = stage(_build_forecast_candidates(orders, target.replace(day=1))).frame
    indices = range(len(_daily_forecasts()))
    errors = F.array(
        *(F.expr(f"sum(abs(candidates[{index}] - actual))") for index in indices)
    )
    best_index = (F.array_position(errors, F.array_min(errors)) - 1).cast("int")
    class_best = (
        forecasts.where("months_back > 0")
        .groupBy("class")
        .agg(best_index.alias("winner"))
    )
    target_df = forecasts.where("months_back = 0").join(
        F.broadcast(class_best), "class", "left"
    )
    return target_df.selectExpr(
        "product_name",
        "last_month",
        "actual",
        "candidates[coalesce(winner, 0)] AS forecast",
    )


def _build_forecast_candidates(orders: DataFrame, target: datetime.date) -> DataFrame:
    """Return the actual demand, class and candidate forecasts per product and forecast month.

    The class and candidates use only months before the forecast month (`age` >= 1).
    """
    monthly = (
        orders.where(has_text("product_name") & F.col("quantity").isNotNull())
        .where(F.col("order_date") < F.add_months(F.lit(target), 1))
        .groupBy("product_name", to_epoch_month("order_date").alias("month"))
        .agg(F.sum("quantity").alias("demand"))
        .withColumn(
            "per_day", F.col("demand") / days_in_month(from_epoch_month("month"))
        )
    )
    # Each product has at most one row per month here, and rows are exploded after the shuffle.
    history = (
        monthly.repartition("product_name")
        .withColumn("months_back", F.expr(f"explode(sequence(0, {BACKTEST_MONTHS}))"))
        .withColumn(
            "age", to_epoch_month(F.lit(target)) - F.col("months_back") - F.col("month")
        )
    )
    regularity = (
        f"floor(try_divide({REGULARITY_CLASSES} * count_if(age > 0), max(age)))"
    )
    recent = [
        F.expr(f"sum(if(age = {age + 1}, per_day, 0))") for age in range(MEDIAN_MONTHS)
    ]
    demand_stats = history.groupBy("product_name", "months_back").agg(
        F.expr("max(age) AS months_known"),
        F.expr("sum(if(age = 0, demand, 0)) AS actual"),
        F.expr("sum(if(age = 1, demand, 0)) AS last_month"),
        F.expr(f"if(max(age) < {NEW_PRODUCT_MONTHS}, -1, {regularity}) AS class"),
        F.array(*map(_smoothed_daily_demand, DECAY_FACTORS)).alias("smoothed"),
        F.sort_array(F.array(*recent)).alias("recent"),
    )
    n_days = days_in_month(F.add_months(F.lit(target), -F.col("months_back")))
    candidates = F.array(*(per_day * n_days for per_day in _daily_forecasts()))
    with_history = demand_stats.where("months_known > 0")
    return with_history.withColumn("candidates", candidates).drop("smoothed", "recent")


def _smoothed_daily_demand(memory: float) -> Column:
    """Return an aggregate for exponentially weighted mean daily demand with decay factor `memory`.

    Months without sales have no row, so the weights are summed in closed form.
    """
    weights = (
        "max(age)" if memory == 1 else f"(1 - pow({memory}, max(age))) / (1 - {memory})"
    )
    return F.expr(
        f"try_divide(sum(if(age > 0, per_day * pow({memory}, age - 1), 0)), {weights})"
    )


def _daily_forecasts() -> list[Column]:
    """Return the candidate forecasts of daily demand."""
    smoothed = [F.col("smoothed")[index] for index in range(len(DECAY_FACTORS))]
    return [*smoothed, quantile_of_sorted("recent", 0.5), F.lit(0.0)]
