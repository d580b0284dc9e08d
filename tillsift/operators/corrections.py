"""Upsert orders from the feed, where each message is a complete new or corrected order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import stage
from tillsift.schema import ORDER_COLUMNS


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return each order's latest message, by sent_at and then feed_id, and its message count.

    This is an aggregation, so it combines map-side before the shuffle and also works on a stream.
    """
    value_columns = [name for name in messages.columns if name != "order_id"]
    latest = F.max_by(F.struct(*value_columns), F.struct("sent_at", "feed_id"))
    return (
        messages.groupBy("order_id")
        .agg(latest.alias("latest"), F.count("*").alias("n_versions"))
        .select("order_id", "latest.*", "n_versions")
    )


def merge_corrections(target: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the target orders with the feed upserted, tagging each row with its `origin`.

    Matching ids are found by reading only the key columns. They are usually few enough to
    broadcast, which avoids shuffling the wide target rows.
    """
    keys = ["order_id"]
    feed_ids = stage(messages.select(*keys).distinct())
    matched_ids = stage(
        lookup_join(target.select(*keys), feed_ids, keys, "left_semi").distinct()
    )
    unchanged = lookup_join(target, matched_ids, keys, "left_anti")
    updated_ids = matched_ids.bounding(
        matched_ids.frame.withColumn("origin", F.lit("updated"))
    )
    upserts = get_latest_versions(messages).join(updated_ids.join_side, keys, "left")
    return unchanged.selectExpr(*ORDER_COLUMNS, "'unchanged' AS origin").union(
        upserts.selectExpr(*ORDER_COLUMNS, "coalesce(origin, 'inserted')")
    )
