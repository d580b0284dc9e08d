"""Streaming and batch processing of the order feed and file uploads.

These streams process all available data and then stop. When rerun with the same `output`, they
resume from their checkpoints. Use `tillsift.streaming` to run them indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsift.jobs.merge import merge_feed
from tillsift.jobs.refresh import refresh_model
from tillsift.jobs.restatement import restate_summary
from tillsift.models.store import ModelStore
from tillsift.operators.fences import Fence, fence_of
from tillsift.plans.inputs import load_cleaned_orders
from tillsift.sources.storage import make_work_dir_path
from tillsift.sources.tables import read_orders, read_table, stream_table
from tillsift.streaming import corrections, feed, intake
from tillsift.streaming.job import load_or_compute_fence


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "order_feed")


def _get_pinned_fence(spark: SparkSession, data_dir: str, folder: str) -> Fence:
    return load_or_compute_fence(
        spark, folder, lambda: fence_of(read_orders(spark, data_dir))
    )


def stream_group_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the feed by region and category, filtered by the IQR fence of historical orders."""
    output_dir = output or make_work_dir_path(spark, "live-totals")
    fence = _get_pinned_fence(spark, data_dir, output_dir)
    return feed.live_group_totals(
        _read_feed_stream(spark, data_dir), fence, output_dir
    ).catch_up()


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum cleaned revenue per order date, with separate totals for orders over a week late."""
    output_dir = output or make_work_dir_path(spark, "daily-totals")
    fence = _get_pinned_fence(spark, data_dir, output_dir)
    return feed.daily_totals(
        _read_feed_stream(spark, data_dir), fence, output_dir
    ).catch_up()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing values, outliers and inflated amounts over sliding 24-hour windows."""
    output_dir = output or make_work_dir_path(spark, "feed-quality")
    fence = _get_pinned_fence(spark, data_dir, output_dir)
    return feed.quality_monitor(
        _read_feed_stream(spark, data_dir), fence, output_dir
    ).catch_up()


def stream_region_ttest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a running t-test between two regions, reported per day."""
    output_dir = output or make_work_dir_path(spark, "running-test")
    fence = _get_pinned_fence(spark, data_dir, output_dir)
    return feed.running_region_test(
        _read_feed_stream(spark, data_dir), fence, output_dir
    ).catch_up()


def stream_score_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each message's amount, first training and saving a model if none exists."""
    output_dir = output or make_work_dir_path(spark, "scored-feed")
    store = ModelStore(spark, f"{output_dir}/model")
    model = (
        store.load()
        if store.current()
        else store.train(load_cleaned_orders(spark, data_dir))
    )
    return feed.score_orders(
        _read_feed_stream(spark, data_dir), model, output_dir
    ).catch_up()


def stream_latest_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest version of each order in the feed, regardless of arrival order."""
    output_dir = output or make_work_dir_path(spark, "latest-orders")
    return corrections.latest_orders(
        _read_feed_stream(spark, data_dir), output_dir
    ).catch_up()


def stream_corrected_monthly_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the day-adjusted monthly trend with new and corrected orders from the feed."""
    output_dir = output or make_work_dir_path(spark, "corrected-trend")
    stored_orders = read_orders(spark, data_dir)
    fence = _get_pinned_fence(spark, data_dir, output_dir)
    return corrections.corrected_trend(
        _read_feed_stream(spark, data_dir), stored_orders, fence, output_dir
    ).catch_up()


def stream_file_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and load uploads as they arrive, and return daily ingestion metrics."""
    output_dir = output or make_work_dir_path(spark, "file-intake")
    return intake.file_intake(
        stream_table(spark, data_dir, "order_files"), output_dir
    ).catch_up()


def merge_feed_into_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the entire feed into the stored orders table in one batch run."""
    messages = read_table(spark, data_dir, "order_feed")
    output_dir = output or make_work_dir_path(spark, "merged-orders")
    return merge_feed(read_orders(spark, data_dir), messages, output_dir)


def summary_restatement_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare ranked group totals before and after the feed, breaking down changes by cause."""
    messages = read_table(spark, data_dir, "order_feed")
    output_dir = output or make_work_dir_path(spark, "restatement")
    return restate_summary(read_orders(spark, data_dir), messages, output_dir)


def model_refresh_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the amount model with the feed applied, replacing the saved one only if it improves."""
    store = ModelStore(spark, output or make_work_dir_path(spark, "refreshed-model"))
    messages = read_table(spark, data_dir, "order_feed")
    return refresh_model(read_orders(spark, data_dir), messages, store)
