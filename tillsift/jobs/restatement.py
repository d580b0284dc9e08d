"""Restate the ranked summary after the order feed and break down each group's change by cause.

A total can change for three reasons: orders were added, orders were corrected, or the recomputed
outlier fence now includes or excludes orders that did not change.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.errors import VerificationError
from tillsift.functions.numbers import sum_where
from tillsift.jobs.runs import Run, job_run
from tillsift.operators.cleaning import clean, cleaning_record
from tillsift.operators.corrections import get_latest_versions
from tillsift.operators.fences import fence_of
from tillsift.operators.joins import lookup_join
from tillsift.operators.ranking import with_ranks
from tillsift.operators.staging import checkpoint_eagerly, stage
from tillsift.operators.totals import revenue_order
from tillsift.schema import GROUP_COLUMNS
from tillsift.session import run_concurrently

RESTATED = "restated_totals"
SIDES = ("old", "new")
CAUSES = ("added", "corrected", "fence")

_KEY = ["order_id"]


def restate_summary(stored: DataFrame, messages: DataFrame, output: str) -> DataFrame:
    """Publish each group's old and new total, count and rank, and its change by cause.

    Also publishes each snapshot's cleaning record. The run fails before writing any table if a
    snapshot has no valid amounts or its group counts don't sum to its cleaned row count.
    """
    with job_run(stored.sparkSession, output) as run:
        tasks = (
            partial(_summarize_snapshot, run, *args)
            for args in zip(SIDES, _build_snapshots(stored, messages))
        )
        (old, new), records = zip(*run_concurrently(run.spark, *tasks))
        joined = old.join(new, list(GROUP_COLUMNS), "full")
        joined = joined.fillna(
            0, [name for name in joined.columns if not name.endswith("_rank")]
        )
        metrics = [
            f"{side}_{name}" for name in ("total", "count", "rank") for side in SIDES
        ]
        changes = [f"new_{cause} - old_{cause} AS {cause}_change" for cause in CAUSES]
        run.write_table(RESTATED, joined.selectExpr(*GROUP_COLUMNS, *metrics, *changes))
        run.write_table("cleaning_records", records[0].union(records[1]))
    return run.read_table(RESTATED)


def _build_snapshots(
    stored: DataFrame, messages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the orders before and after the feed, with a `cause` column for change attribution."""
    columns = [*_KEY, *GROUP_COLUMNS, "amount"]
    latest = stage(
        get_latest_versions(messages.select("feed_id", "sent_at", *columns)).select(
            *columns
        )
    )
    feed_keys = latest.bounding(latest.frame.select(*_KEY))
    matched_keys = stage(
        lookup_join(stored.select(*_KEY), feed_keys, _KEY, "left_semi").distinct()
    )
    corrected = matched_keys.bounding(
        matched_keys.frame.withColumn("cause", F.lit("corrected"))
    )

    def with_cause(orders: DataFrame, default_cause: str) -> DataFrame:
        labeled = lookup_join(orders.select(*columns), corrected, _KEY, "left")
        return checkpoint_eagerly(labeled.fillna({"cause": default_cause}).drop(*_KEY))

    old = with_cause(stored, "fence")
    return old, old.where("cause = 'fence'").union(with_cause(latest.frame, "added"))


def _summarize_snapshot(
    run: Run, side: str, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a snapshot's verified, ranked totals and its cleaning record.

    The metric columns of the totals are prefixed with `side`.
    """
    fence = fence_of(orders)
    record = stage(
        cleaning_record(orders, fence).select(F.lit(side).alias("side"), "*")
    ).frame
    counts = record.first()
    run.note(
        f"{side} fence [{fence.lower}, {fence.upper}]: removed {counts.missing_removed:,} rows "
        f"without an amount and {counts.outlier_removed:,} outliers"
    )
    by_cause = [
        sum_where(F.col("cause") == cause, "amount").alias(cause) for cause in CAUSES
    ]
    agg_exprs = F.expr("sum(amount) AS total"), F.expr("count(*) AS count"), *by_cause
    groups = clean(orders, fence).groupBy(*GROUP_COLUMNS).agg(*agg_exprs)
    groups = stage(groups, counted=F.expr("coalesce(sum(count), 0)"))
    if (n_rows := groups.figures["counted"]) != counts.rows_after:
        raise VerificationError(
            f"{side} counts add up to {n_rows}, kept rows: {counts.rows_after}"
        )
    ranked = with_ranks(groups, rank=revenue_order())
    renames = {
        name: f"{side}_{name}" for name in ranked.columns if name not in GROUP_COLUMNS
    }
    return ranked.withColumnsRenamed(renames), record
