"""Repair job: publish all orders with repaired amounts and summarize the impact of the repairs."""

from pyspark.sql import DataFrame

from tillsift.errors import UnusableDataError, VerificationError
from tillsift.jobs.runs import job_run
from tillsift.operators.fences import Fence, fence_of
from tillsift.operators.repair import summarize_repairs, repaired
from tillsift.session import run_concurrently


def repair_orders(orders: DataFrame, output: str) -> DataFrame:
    """Publish the repaired `orders` and return the `account` audit table.

    Raises `VerificationError` if the input and output row counts differ.
    """
    with job_run(orders.sparkSession, output) as run:
        repaired_orders, fence, n_read = run_concurrently(
            run.spark,
            lambda: run.write_table("orders", repaired(orders)),
            lambda: _try_compute_fence(orders),
            orders.count,
        )
        audit = run.write_table("account", summarize_repairs(repaired_orders, fence))
        sum_exprs = (
            f"coalesce(sum({name}), 0)" for name in ("n_rows", "n_filled", "n_deflated")
        )
        n_written, n_filled, n_deflated = audit.selectExpr(*sum_exprs).first()
        if n_written != n_read:
            raise VerificationError(
                f"{n_read:,} orders were read, but {n_written:,} written"
            )
        run.note(
            f"filled {n_filled:,} missing amounts and deflated {n_deflated:,} inflated ones"
        )
    return run.read_table("account")


def _try_compute_fence(orders: DataFrame) -> Fence | None:
    """Return the outlier fence, or None if no amount is valid, since repair can still proceed."""
    try:
        return fence_of(orders)
    except UnusableDataError:
        return None
