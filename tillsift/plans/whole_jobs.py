"""End-to-end jobs. Jobs that read a sales export first write the order table to CSV."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillsift.jobs.everything import run_everything
from tillsift.jobs.routes import follow_routes
from tillsift.jobs.study import study_export
from tillsift.jobs.summary import summarize_export, summarize_uploads
from tillsift.operators.fences import fence_of
from tillsift.session import run_concurrently
from tillsift.sources.exports import SalesExport, write_export
from tillsift.sources.storage import scratch_folder, make_work_dir_path
from tillsift.sources.tables import read_orders, read_table


@contextmanager
def _temporary_export(spark: SparkSession, data_dir: str) -> Iterator[SalesExport]:
    """Yield a temporary CSV export of the order table and delete it on exit."""
    with (
        scratch_folder(spark) as temp_dir,
        write_export(read_orders(spark, data_dir), f"{temp_dir}/sales") as export,
    ):
        yield export


def aggregate_route_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that totals match across the table, a lazy scan of its CSV export and SQL."""
    orders_df = read_orders(spark, data_dir)
    with _temporary_export(spark, data_dir) as export:
        fence, _ = run_concurrently(spark, lambda: fence_of(orders_df), export.check)
        comparison = follow_routes(orders_df, export, fence)
    comparison.require()
    return comparison.table()


def sales_summary_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Produce reconciled, ranked totals and a summary report from the sales CSV."""
    with _temporary_export(spark, data_dir) as export:
        return summarize_export(
            export, output or make_work_dir_path(spark, "summary")
        ).table


def sales_study_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study job on the sales CSV.

    Builds chart data, runs two hypothesis tests, fits two models, and saves and verifies one.
    """
    with _temporary_export(spark, data_dir) as export:
        return study_export(export, output or make_work_dir_path(spark, "study")).table


def run_all_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the summary and study jobs on one export, continuing on failure, and list the outputs."""
    with _temporary_export(spark, data_dir) as export:
        return run_everything(
            export, output or make_work_dir_path(spark, "all-jobs")
        ).table(spark)


def uploaded_files_summary_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize raw uploads: reject invalid files in full, then combine, clean and rank the rest."""
    output_dir = output or make_work_dir_path(spark, "uploads-summary")
    return summarize_uploads(
        read_table(spark, data_dir, "order_files"), output_dir
    ).table
