"""Study job: build chart data, run two hypothesis tests, train two models and save the best one."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tillsift.jobs import reports
from tillsift.jobs.evidence import StudyStatistics, OrderCube
from tillsift.jobs.runs import Run, job_run, only_warning
from tillsift.jobs.summary import GROUP_TOTALS, record_cleaning
from tillsift.models.evaluation import ModelComparison, compare_models
from tillsift.models.preparation import FEATURES
from tillsift.models.samples import split_amount_model_rows
from tillsift.models.store import ReloadCheck, verify_saved
from tillsift.operators import charts, density
from tillsift.operators.cleaning import clean
from tillsift.operators.fences import fence_of
from tillsift.operators.mean_tests import COMPARED_REGIONS
from tillsift.operators.staging import checkpoint_eagerly, create_small_dataframe
from tillsift.operators.totals import ranked
from tillsift.session import run_concurrently
from tillsift.sources.exports import SalesExport

FINDINGS = "findings.md"
MONTHLY_TREND = "monthly_trend"
CHART_DATA = "chart_data"
MODEL = "model"


class StudyResult(NamedTuple):
    """A completed run's output folder, cleaned row count, one-row metrics table and findings."""

    folder: str
    kept_rows: int
    table: DataFrame
    findings: Sequence[reports.Finding]


def study_export(
    export: SalesExport, output: str, regions: Sequence[str] = COMPARED_REGIONS
) -> StudyResult:
    """Clean and pre-aggregate a sales export once, then run all analyses concurrently."""
    with job_run(export.spark, output) as run:
        orders = export.loaded
        fence = fence_of(orders)
        cleaned = clean(orders, fence)
        record, cube = run_concurrently(
            export.spark,
            lambda: record_cleaning(run, orders, fence),
            lambda: OrderCube(cleaned),
        )
        stats, (comparison, reload_check), *_ = run_concurrently(
            export.spark,
            lambda: cube.evidence(regions),
            lambda: _train_and_save(run, cleaned, cube),
            lambda: _write_totals(run, cube),
            lambda: _write_trend_and_density(run, cleaned, cube),
        )
        findings = reports.study_findings(record, stats, comparison)
        for finding in findings:
            run.note(finding.text, logging.DEBUG)
        run.write_report(FINDINGS, reports.render_findings_report(findings))
        run.write_table(
            "key_figures",
            _build_key_metrics(run, record, stats, comparison, reload_check),
        )
    return StudyResult(
        run.folder, record.rows_after, run.read_table("key_figures"), findings
    )


def _train_and_save(
    run: Run, cleaned: DataFrame, cube: OrderCube
) -> tuple[ModelComparison, ReloadCheck]:
    split = split_amount_model_rows(cleaned.select("order_id", *FEATURES, "amount"))
    preparation, test_df = run_concurrently(
        run.spark, cube.preparation, lambda: checkpoint_eagerly(split.test)
    )
    comparison = compare_models(split._replace(test=test_df), preparation)
    model = comparison.models[comparison.best]
    folder = f"{run.folder}/{MODEL}"
    model.save(folder)
    reload_check = verify_saved(model, folder, test_df)
    run.note(
        f"saved the {comparison.best} model; its copy agrees on {reload_check.checked_rows:,} rows"
    )
    return comparison, reload_check


def _write_totals(run: Run, cube: OrderCube) -> None:
    totals = run.write_table(GROUP_TOTALS, ranked(cube.group_totals()))
    run.write_table(f"{CHART_DATA}/groups", charts.build_group_bars(totals))


def _write_trend_and_density(run: Run, cleaned: DataFrame, cube: OrderCube) -> None:
    with only_warning("the monthly trend", run.warn):
        monthly_trend = run.write_table(MONTHLY_TREND, cube.trend())
        run.write_table(
            f"{CHART_DATA}/monthly", charts.build_monthly_lines(monthly_trend)
        )
    with only_warning("the amount density", run.warn):
        run.write_table("amount_density", density.density_curve(cleaned, cube.extent()))


def _build_key_metrics(
    run: Run,
    record: Row,
    stats: StudyStatistics,
    comparison: ModelComparison,
    reload_check: ReloadCheck,
) -> DataFrame:
    metrics = (
        record.rows_before,
        record.rows_after,
        stats.mean_test.statistic,
        stats.mean_test.pvalue,
        stats.association.statistic,
        stats.association.pvalue,
        comparison.scores["linear"].r2,
        comparison.scores["boosted"].r2,
        comparison.best,
        reload_check.reload_ok,
    )
    return create_small_dataframe(
        run.spark,
        [metrics],
        "rows_before BIGINT, rows_after BIGINT, t_statistic DOUBLE, t_pvalue DOUBLE, "
        "chi2_statistic DOUBLE, chi2_pvalue DOUBLE, linear_r2 DOUBLE, boosted_r2 DOUBLE, "
        "best_model STRING, reload_ok BOOLEAN",
    )
