"""Summary job: aggregate raw sales into verified, ranked totals by region and category."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tillsift.errors import UnusableDataError, VerificationError
from tillsift.jobs import reports
from tillsift.jobs.intake import load_uploads
from tillsift.jobs.routes import BASELINE, StrategyComparison, follow_routes
from tillsift.jobs.runs import Run, job_run
from tillsift.operators import profiling
from tillsift.operators.cleaning import clean, cleaning_record
from tillsift.operators.fences import Fence, fence_of
from tillsift.operators.invariants import verify_result
from tillsift.operators.totals import TOP_N, group_totals, ranked
from tillsift.session import run_concurrently
from tillsift.sources.exports import SalesExport

REPORT = "report.md"
GROUP_TOTALS = "group_totals"


class SummaryResult(NamedTuple):
    """A completed run's output folder, cleaned row count and published result table."""

    folder: str
    kept_rows: int
    table: DataFrame


def record_cleaning(run: Run, orders: DataFrame, fence: Fence) -> Row:
    """Write and log the cleaning record. Raise `UnusableDataError` if no rows remain."""
    record = run.write_table("cleaning_record", cleaning_record(orders, fence)).first()
    run.note(
        f"kept {record.rows_after:,} of {record.rows_before:,} rows: removed "
        f"{record.missing_removed:,} without an amount and {record.outlier_removed:,} outliers"
    )
    if record.rows_after == 0:
        raise UnusableDataError(
            f"no amount lies within the fence [{fence.lower}, {fence.upper}]"
        )
    return record


def summarize_export(export: SalesExport, output: str) -> SummaryResult:
    """Validate, profile, clean and aggregate a sales export, and publish the totals with a report.

    An invariant violation fails the run without a report, since the results cannot be trusted. If
    the execution strategies disagree, the report is written before failing to show the mismatches.
    """
    with job_run(export.spark, output) as run:
        orders = export.loaded
        (record, comparison, totals), column_profiles, numeric_stats = run_concurrently(
            export.spark,
            lambda: _compute_verified_totals(run, export),
            lambda: profiling.profile(orders).collect(),
            lambda: profiling.describe(orders).collect(),
        )
        top_groups = totals.orderBy("rank").take(TOP_N)
        report = reports.summary_report(
            record, top_groups, comparison.comparisons, column_profiles, numeric_stats
        )
        run.write_report(REPORT, report)
        comparison.require(f"; see {run.folder}/{REPORT}")
    return SummaryResult(run.folder, record.rows_after, run.read_table(GROUP_TOTALS))


def _compute_verified_totals(
    run: Run, export: SalesExport
) -> tuple[Row, StrategyComparison, DataFrame]:
    fence = fence_of(export.loaded)
    record, comparison = run_concurrently(
        export.spark,
        lambda: record_cleaning(run, export.loaded, fence),
        lambda: follow_routes(export.loaded, export, fence),
    )
    totals = run.write_table(GROUP_TOTALS, ranked(comparison.totals[BASELINE].frame))
    verify_result(totals, fence, record.rows_after)
    return record, comparison, totals


def summarize_uploads(files: DataFrame, output: str) -> SummaryResult:
    """Combine the accepted uploads, clean them with one outlier fence and publish ranked totals."""
    with job_run(files.sparkSession, output) as run:
        loaded = load_uploads(files, run.folder)
        fence = fence_of(loaded.orders)
        totals = group_totals(clean(loaded.orders, fence))
        record, ranked_totals, n_rejected = run_concurrently(
            files.sparkSession,
            lambda: record_cleaning(run, loaded.orders, fence),
            lambda: run.write_table(GROUP_TOTALS, ranked(totals)),
            lambda: run.write_table("rejected_files", loaded.rejected).count(),
        )
        if n_rejected:
            run.warn(f"rejected {n_rejected:,} files; see {run.folder}/rejected_files")
        (n_rows,) = ranked_totals.selectExpr("sum(count)").first()
        if n_rows != record.rows_after:
            raise VerificationError(
                f"counts add up to {n_rows}, kept rows: {record.rows_after}"
            )
    return SummaryResult(run.folder, record.rows_after, run.read_table(GROUP_TOTALS))
