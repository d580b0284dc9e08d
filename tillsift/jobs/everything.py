"""Run the summary and study jobs on one export and validate their deliverables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillsift.errors import TillsiftError
from tillsift.jobs import study, summary
from tillsift.jobs.runs import format_error
from tillsift.operators.mean_tests import COMPARED_REGIONS
from tillsift.operators.staging import create_small_dataframe
from tillsift.sources import storage
from tillsift.sources.exports import SalesExport

logger = logging.getLogger(__name__)

# Job name -> deliverable name -> path relative to the job's output folder.
DELIVERABLES = {
    "summary": {"report": summary.REPORT, "group_totals": summary.GROUP_TOTALS},
    "study": {
        "monthly_trend": study.MONTHLY_TREND,
        "chart_data": study.CHART_DATA,
        "model": study.MODEL,
    },
}
ROW_COUNT_DELIVERABLES = ("group_totals", "monthly_trend")


class DeliverableStatus(NamedTuple):
    """Whether a deliverable exists, with its row counts where available."""

    deliverable: str
    job: str
    present: bool
    kept_rows: int | None = None
    n_rows: int | None = None


@dataclass
class PipelineResult:
    """The status of every deliverable and an error message for each failure."""

    deliveries: list[DeliverableStatus] = field(default_factory=list)
    failures: list[str] = field(default_factory=list)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per deliverable."""
        schema = "deliverable STRING, job STRING, present BOOLEAN, kept_rows BIGINT, n_rows BIGINT"
        return create_small_dataframe(spark, self.deliveries, schema)


def run_everything(
    export: SalesExport, output: str, regions: Sequence[str] = COMPARED_REGIONS
) -> PipelineResult:
    """Run both jobs in separate output folders, continuing if either one fails.

    The jobs share the export, so it is validated and parsed only once.
    """
    storage.require_path_exists(export.spark, export.path)
    jobs = {
        "summary": summary.summarize_export,
        "study": partial(study.study_export, regions=regions),
    }
    result = PipelineResult()
    for job, run_job in jobs.items():
        try:
            job_result = run_job(export, f"{output}/{job}")
        except Exception as error:
            result.failures.append(f"{job}: {format_error(error)}")
            logger.warning("going on after the failure of %s", result.failures[-1])
            result.deliveries += [
                DeliverableStatus(name, job, False) for name in DELIVERABLES[job]
            ]
            continue
        statuses = [
            _inspect_deliverable(export.spark, job, name, job_result)
            for name in DELIVERABLES[job]
        ]
        result.deliveries += statuses
        result.failures += [
            f"{job}: {x.deliverable} is missing" for x in statuses if not x.present
        ]
    return result


def validate_deliverables(status_df: DataFrame) -> None:
    """Raise an error listing any missing deliverables in a `PipelineResult` table."""
    if missing := status_df.where("NOT present").collect():
        raise TillsiftError(
            "; ".join(f"{x.job}: {x.deliverable} is missing" for x in missing)
        )


def _inspect_deliverable(
    spark: SparkSession,
    job: str,
    name: str,
    job_result: summary.SummaryResult | study.StudyResult,
) -> DeliverableStatus:
    path = f"{job_result.folder}/{DELIVERABLES[job][name]}"
    size = storage.size_in_bytes(spark, path)
    logger.info("%s: %s bytes at %s", name, f"{size:,}", path)
    if size == 0:
        return DeliverableStatus(name, job, False)
    n_rows = (
        spark.read.parquet(path).count() if name in ROW_COUNT_DELIVERABLES else None
    )
    return DeliverableStatus(name, job, True, job_result.kept_rows, n_rows)
