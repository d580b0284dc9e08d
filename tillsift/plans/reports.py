"""Standalone reports generated directly from the order table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsift.jobs import reports, study, summary
from tillsift.jobs.evidence import OrderCube
from tillsift.jobs.runs import publish_text
from tillsift.models.evaluation import compare_models
from tillsift.models.samples import split_amount_model_rows
from tillsift.operators.cleaning import clean, cleaning_record
from tillsift.operators.mean_tests import COMPARED_REGIONS
from tillsift.operators.ranking import top_n
from tillsift.operators.staging import create_small_dataframe
from tillsift.operators.totals import TOP_N, group_totals, revenue_order
from tillsift.plans.inputs import load_orders_and_fence
from tillsift.session import run_concurrently
from tillsift.sources.storage import make_work_dir_path


def summary_report_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the summary report and return its metrics and table rows as text."""
    orders_df, fence = load_orders_and_fence(spark, data_dir)
    cleaning_stats, top_groups = run_concurrently(
        spark,
        cleaning_record(orders_df, fence).first,
        top_n(group_totals(clean(orders_df, fence)), revenue_order(), TOP_N).collect,
    )
    output_dir = output or make_work_dir_path(spark, "summary-report")
    publish_text(
        spark,
        output_dir,
        summary.REPORT,
        reports.summary_report(cleaning_stats, top_groups),
    )
    report_lines = reports.summary_items(cleaning_stats, top_groups)
    return create_small_dataframe(
        spark, list(report_lines.items()), "item STRING, line STRING"
    )


def study_findings_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    regions: Sequence[str] = COMPARED_REGIONS,
) -> DataFrame:
    """Publish the study findings, conclusions first, and return them in report order."""
    orders_df, fence = load_orders_and_fence(spark, data_dir)
    cleaned_df = clean(orders_df, fence)
    cube = OrderCube(cleaned_df)
    findings = reports.study_findings(
        *run_concurrently(
            spark,
            cleaning_record(orders_df, fence).first,
            lambda: cube.evidence(regions),
            lambda: compare_models(
                split_amount_model_rows(cleaned_df), cube.preparation()
            ),
        )
    )
    output_dir = output or make_work_dir_path(spark, "study-findings")
    publish_text(
        spark, output_dir, study.FINDINGS, reports.render_findings_report(findings)
    )
    return create_small_dataframe(
        spark,
        [(position, *finding) for position, finding in enumerate(findings, start=1)],
        "position INT, section STRING, topic STRING, finding STRING",
    )
