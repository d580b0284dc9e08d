"""Batch upsert of the order feed into the stored orders table."""

from pyspark.sql import DataFrame

from tillsift.jobs.runs import job_run
from tillsift.operators.corrections import merge_corrections
from tillsift.schema import ORDERS_SCHEMA
from tillsift.sources.versions import Versions, read_parquet

MERGE_ACTIONS = ("inserted", "updated", "unchanged")


def merge_feed(
    initial_orders: DataFrame, messages: DataFrame, output: str
) -> DataFrame:
    """Upsert the feed messages and publish the merged `orders` and the `counts` per merge action.

    The merge target is the latest table published at `output`, or `initial_orders` on the first
    run. It stays readable until the new version is fully written.
    """
    spark = initial_orders.sparkSession
    latest = Versions(spark, output).current()
    stored = (
        read_parquet(spark, ORDERS_SCHEMA, f"{latest}/orders")
        if latest
        else initial_orders
    )
    with job_run(spark, output) as run:
        merged = run.write_table("orders", merge_corrections(stored, messages))
        by_action = merged.selectExpr(
            *(f"count_if(origin = '{x}') AS {x}" for x in MERGE_ACTIONS)
        )
        counts = run.write_table("counts", by_action).first()
        run.note(", ".join(f"{counts[action]:,} {action}" for action in MERGE_ACTIONS))
    return run.read_table("orders")
