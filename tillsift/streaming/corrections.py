"""Streaming jobs for order corrections, where a later message replaces an order's prior version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.operators.cleaning import kept_rows
from tillsift.operators.corrections import get_latest_versions
from tillsift.operators.fences import Bounds
from tillsift.operators.monthly import with_daily_average, month_sums
from tillsift.operators.staging import measure
from tillsift.schema import ORDER_COLUMNS
from tillsift.streaming.deliveries import deduplicate_messages
from tillsift.streaming.job import StreamJob
from tillsift.streaming.order_index import OrderIndex
from tillsift.streaming.sinks import RunningSums, UpsertTable

_KEY_COLUMNS = ["order_id"]


def _build_order_upserts(
    messages: DataFrame, output_dir: str
) -> tuple[DataFrame, UpsertTable]:
    """Return a stream of each order's latest version and the table to upsert it into."""
    order_columns = [name for name in ORDER_COLUMNS if name in messages.columns]
    latest = get_latest_versions(
        deduplicate_messages(messages, "sent_at", *order_columns)
    )
    latest = latest.select(*order_columns, "feed_id", "sent_at", "n_versions")
    path = f"{output_dir}/latest_orders"
    return latest, UpsertTable(
        messages.sparkSession, path, latest.schema, "order_id", "n_versions"
    )


def latest_orders(messages: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts each micro-batch's changed orders into `latest_orders`."""
    latest, table = _build_order_upserts(messages, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(messages.sparkSession, writer, output_dir, table.read)


def corrected_trend(
    messages: DataFrame, stored_orders: DataFrame, bounds: Bounds, output_dir: str
) -> StreamJob:
    """Build a job that maintains `month_sums` for the stored orders, applying feed corrections.

    Each micro-batch adds the new order versions and retracts the old ones: the previous feed
    version if any, otherwise the stored rows. Stored rows come from an index built on first start.
    """
    spark = messages.sparkSession
    required_columns = ("order_id", "order_date", "amount")
    latest, table = _build_order_upserts(
        messages.select("feed_id", "sent_at", *required_columns), output_dir
    )
    running_sums = RunningSums(spark, f"{output_dir}/month_sums")
    order_sums = month_sums(kept_rows(stored_orders, bounds), _KEY_COLUMNS)
    order_index = OrderIndex(
        order_sums, f"{output_dir}/stored_orders", stored_orders.count
    )
    initial_sums = order_index.rows.groupBy("month").agg(
        *(F.sum(name).alias(name) for name in ("total", "count"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_versions = table.upsert(batch_df, batch_id)
        changed_keys = measure(new_versions.select(*_KEY_COLUMNS))
        previous_versions = table.find(changed_keys, before=batch_id)
        replaced_sums = order_index.find(
            changed_keys.frame.join(previous_versions, _KEY_COLUMNS, "left_anti")
        ).drop(*_KEY_COLUMNS)
        old_sums = month_sums(kept_rows(previous_versions, bounds)).unionByName(
            replaced_sums
        )
        retractions = old_sums.selectExpr("month", "-total", "-count")
        deltas = month_sums(kept_rows(new_versions, bounds)).union(retractions)
        running_sums.add(
            deltas.union(initial_sums) if batch_id == 0 else deltas, ["month"], batch_id
        )

    def read_result() -> DataFrame:
        sums = (
            running_sums.read_as(initial_sums.schema)
            if running_sums.current()
            else initial_sums
        )
        return with_daily_average(sums.where("count > 0"))

    writer = latest.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob(spark, writer, output_dir, read_result)
