"""The cleaned orders table and summaries of the rows removed by cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.functions.dates import month_label, month_start
from tillsift.jobs.runs import job_run
from tillsift.operators import cleaning
from tillsift.plans.inputs import load_orders_and_fence, published
from tillsift.session import run_concurrently
from tillsift.sources.storage import make_work_dir_path


def clean_orders_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cleaned `orders` table together with its `cleaning_record` summary."""
    orders, fence = load_orders_and_fence(spark, data_dir)
    summary = cleaning.cleaning_record(orders, fence)
    with job_run(spark, output or make_work_dir_path(spark, "clean-orders")) as run:
        run_concurrently(
            spark,
            lambda: run.write_table("orders", cleaning.clean(orders, fence)),
            lambda: run.write_table("cleaning_record", summary),
        )
    return run.read_table("orders")


def cleaning_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by cleaning, split into missing amounts and outliers."""
    return cleaning.cleaning_record(*load_orders_and_fence(spark, data_dir))


def removed_rows_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write removed orders and their removal reasons to a quarantine table for review."""
    removed = cleaning.get_removed_rows(*load_orders_and_fence(spark, data_dir))
    return published(removed, output, "removed-orders")


def monthly_cleaning_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows and revenue removed by cleaning, per month and region."""
    orders, fence = load_orders_and_fence(spark, data_dir)
    group_keys = [month_start("order_date").alias("month"), "region"]
    summary = cleaning.summarize_cleaning_by(
        cleaning.fill_missing_labels(orders), fence, group_keys
    )
    return summary.withColumn(
        "month", F.coalesce(month_label("month"), F.lit("unknown"))
    )
