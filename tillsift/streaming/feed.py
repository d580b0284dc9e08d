"""Streaming metrics over the order feed, treating each message as a separate order.

Outlier bounds are fixed from historical orders, so filtering never depends on batch boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.functions.dates import utc_date
from tillsift.functions.inflation import is_inflated
from tillsift.functions.labels import has_text
from tillsift.functions.numbers import is_missing, sum_where
from tillsift.models.amount import AmountModel
from tillsift.models.evaluation import predict
from tillsift.models.preparation import FEATURES
from tillsift.operators import mean_tests
from tillsift.operators.cleaning import clean, kept_rows
from tillsift.operators.fences import Bounds
from tillsift.operators.totals import group_totals
from tillsift.schema import GROUP_COLUMNS, ORDER_COLUMNS
from tillsift.sources.versions import AppendOnlyTable, VersionedTable, read_parquet
from tillsift.streaming.deliveries import deduplicate_messages
from tillsift.streaming.job import StreamJob
from tillsift.streaming.sinks import RunningSums

LATE_AFTER_DAYS = 7
WINDOW_LENGTH = "24 hours"
WINDOW_STEP = "6 hours"


def _build_snapshot_job(
    aggregate: DataFrame,
    output_dir: str,
    table_name: str,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that publishes a full snapshot of a low-cardinality aggregate per micro-batch."""
    spark = aggregate.sparkSession
    table = VersionedTable(spark, f"{output_dir}/{table_name}")

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        table.write(postprocess(batch_df), batch_id)

    def read_result() -> DataFrame:
        return table.read_as(postprocess(read_parquet(spark, aggregate.schema)).schema)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    return StreamJob(spark, writer, output_dir, read_result)


def live_group_totals(
    messages: DataFrame, bounds: Bounds, output_dir: str
) -> StreamJob:
    """Build a job that maintains cleaned totals by region and category in `group_totals`."""
    deduplicated = deduplicate_messages(
        clean(messages, bounds), *GROUP_COLUMNS, "amount"
    )
    return _build_snapshot_job(group_totals(deduplicated), output_dir, "group_totals")


def quality_monitor(messages: DataFrame, bounds: Bounds, output_dir: str) -> StreamJob:
    """Build a job that writes data quality issue counts per sliding sent_at window to `quality`."""
    is_amount_missing = is_missing("amount")
    window_counts = (
        deduplicate_messages(
            messages, "sent_at", *GROUP_COLUMNS, "quantity", "unit_price", "amount"
        )
        .groupBy(
            F.window("sent_at", WINDOW_LENGTH, WINDOW_STEP).start.alias("window_start")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(~has_text("region")).alias("n_no_region"),
            F.count_if(~has_text("category")).alias("n_no_category"),
            F.count_if(is_amount_missing).alias("n_no_amount"),
            F.count_if(~is_amount_missing & ~bounds.contain()).alias("n_outliers"),
            F.count_if(is_inflated()).alias("n_inflated"),
        )
    )
    return _build_snapshot_job(window_counts, output_dir, "quality")


def running_region_test(
    messages: DataFrame,
    bounds: Bounds,
    output_dir: str,
    regions: Sequence[str] = mean_tests.COMPARED_REGIONS,
) -> StreamJob:
    """Build a job that maintains each day's cumulative t-test of two regions in `daily_tests`.

    The state stores per-day moments, so a late message also updates the tests for all later days.
    """
    region_messages = kept_rows(messages, bounds).where(F.col("region").isin(*regions))
    deduplicated = deduplicate_messages(
        region_messages, utc_date("sent_at").alias("sent_date"), "region", "amount"
    )

    def compute_t_tests(daily_moments: DataFrame) -> DataFrame:
        results = mean_tests.compare_to_date(daily_moments, "sent_date")
        return results.select(
            "sent_date", *mean_tests.SAMPLE_COLUMNS, "statistic", "pvalue"
        )

    moments = mean_tests.compute_daily_moments(deduplicated, "sent_date", regions)
    return _build_snapshot_job(moments, output_dir, "daily_tests", compute_t_tests)


def daily_totals(messages: DataFrame, bounds: Bounds, output_dir: str) -> StreamJob:
    """Build a job that maintains on-time and late revenue per order date in `daily_totals`.

    Late messages are also appended to `late_messages`.
    """
    spark = messages.sparkSession
    totals = RunningSums(spark, f"{output_dir}/daily_totals")
    late_messages = AppendOnlyTable(spark, f"{output_dir}/late_messages")
    valid_messages = kept_rows(messages, bounds).where("order_date IS NOT NULL")
    deduplicated = deduplicate_messages(valid_messages, "sent_at", *ORDER_COLUMNS)
    is_late = F.datediff(utc_date("sent_at"), "order_date") > LATE_AFTER_DAYS

    def aggregate_by_date(df: DataFrame) -> DataFrame:
        return df.groupBy("order_date").agg(
            F.count_if(~is_late).alias("on_time_count"),
            sum_where(~is_late, "amount").alias("on_time_total"),
            F.count_if(is_late).alias("late_count"),
            sum_where(is_late, "amount").alias("late_total"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            late_messages.append(batch_df.where(is_late), batch_id)
            totals.add(aggregate_by_date(batch_df), ["order_date"], batch_id)
        finally:
            batch_df.unpersist()

    writer = deduplicated.writeStream.foreachBatch(process_batch)
    return StreamJob(
        spark,
        writer,
        output_dir,
        lambda: totals.read_as(aggregate_by_date(deduplicated).schema),
    )


def score_orders(messages: DataFrame, model: AmountModel, output_dir: str) -> StreamJob:
    """Build a job that appends each message's predicted amount to `predictions` exactly once."""
    spark = messages.sparkSession
    path = f"{output_dir}/predictions"
    deduplicated = deduplicate_messages(messages, "order_id", *FEATURES)
    predictions = predict(model, deduplicated).select(
        "feed_id", "order_id", "prediction"
    )
    writer = predictions.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, output_dir, lambda: read_parquet(spark, predictions.schema, path)
    )
