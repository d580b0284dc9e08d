"""Command-line interface. Exits with 0 on success, 1 on failure and 130 if interrupted."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillsift.errors import TillsiftError
from tillsift.jobs.everything import validate_deliverables, run_everything
from tillsift.jobs.intake import load_folder
from tillsift.jobs.reports import render_findings_report
from tillsift.jobs.runs import JOB_FAILURES, format_error
from tillsift.jobs.study import study_export
from tillsift.jobs.summary import SummaryResult, summarize_export, summarize_uploads
from tillsift.operators.mean_tests import COMPARED_REGIONS
from tillsift.operators.totals import format_top_groups
from tillsift.plans import catalogue
from tillsift.plans.whole_jobs import run_all_jobs
from tillsift.session import build_session
from tillsift.sources import storage
from tillsift.sources.exports import SalesExport
from tillsift.sources.upload_folder import UploadFolder
from tillsift.sources.versions import CURRENT, VersionedTable, Versions

logger = logging.getLogger(__name__)

SUCCESS, FAILURE, INTERRUPTED = 0, 1, 130


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        width = max(map(len, catalogue.QUERIES))
        for name in catalogue.QUERIES:
            print(f"{name:{width}}  {catalogue.get_query_description(name)}")
        return SUCCESS

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillsift").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except JOB_FAILURES as error:
        logger.error("%s failed: %s", options.command, format_error(error))
        return FAILURE
    except KeyboardInterrupt:
        logger.error(
            "%s was interrupted; earlier outputs are unchanged", options.command
        )
        return INTERRUPTED
    return SUCCESS


def _print_output_path(path: str) -> None:
    print(f"The outputs are in {path}")


def _print_top_groups(summary: SummaryResult) -> None:
    top_groups_df = format_top_groups(summary.table.drop("rank"))
    top_groups_df.drop("total", "mean").show(truncate=False)
    _print_output_path(summary.folder)


def _summary_command(spark: SparkSession, options: Namespace) -> None:
    """Check, clean and aggregate a sales export; write ranked totals and a report."""
    with SalesExport(spark, options.input) as export:
        _print_top_groups(summarize_export(export, options.output))


def _study_command(spark: SparkSession, options: Namespace) -> None:
    """Write chart data, test results and a verified model for a sales export."""
    with SalesExport(spark, options.input) as export:
        study = study_export(export, options.output, options.regions)
    print(render_findings_report(study.findings))
    _print_output_path(study.folder)


def _all_command(spark: SparkSession, options: Namespace) -> None:
    """Run the summary and the study, carry on after a failure, and check the deliverables."""
    with SalesExport(spark, options.input) as export:
        result = run_everything(export, options.output, options.regions)
    result.table(spark).show(truncate=False)
    if result.failures:
        raise TillsiftError("; ".join(result.failures))


def _uploads_command(spark: SparkSession, options: Namespace) -> None:
    """Summarize a folder of shop exports, each with its own header; bad files are set aside."""
    _print_top_groups(
        summarize_uploads(UploadFolder(spark, options.input).uploads(), options.output)
    )


def _load_command(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of shop exports into an order table, and account for every file in it."""
    file_status_df = load_folder(UploadFolder(spark, options.input), options.output)
    counts = file_status_df.selectExpr(
        "count_if(status = 'ok')", "count_if(status != 'ok')"
    ).first()
    print("Loaded {:,} files and rejected {:,}".format(*counts))
    _print_output_path(Versions(spark, options.output).require_current())


def _query_command(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    query = catalogue.QUERIES[options.name]
    if catalogue.writes_outputs(options.name):
        result_df = query(spark, options.tables, output=options.output)
    else:
        result_df = query(spark, options.tables)
        if options.output:
            result_df = VersionedTable(spark, options.output).write(result_df)
    result_df.show(options.show, truncate=False)
    if options.output:
        current_path = f"{options.output.rstrip('/')}/{CURRENT}"
        _print_output_path(
            current_path if storage.exists(spark, current_path) else options.output
        )
    if query is run_all_jobs:
        validate_deliverables(result_df)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillsift", description="Sales analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    job_handlers = {
        "summary": _summary_command,
        "study": _study_command,
        "all": _all_command,
        "uploads": _uploads_command,
        "load": _load_command,
    }
    for name, handler in job_handlers.items():
        job_parser = add_command(name, handler)
        job_parser.add_argument("input", help="a CSV file or a folder of them")
        job_parser.add_argument(
            "output", help="the folder in which each run publishes a new version"
        )
        if handler in (_study_command, _all_command):
            job_parser.add_argument(
                "--regions",
                nargs=2,
                default=COMPARED_REGIONS,
                help="the two regions to compare",
            )

    query_parser = add_command("query", _query_command)
    query_parser.add_argument(
        "name", choices=catalogue.QUERIES, metavar="name", help="see `list`"
    )
    query_parser.add_argument(
        "tables", help="the folder that holds order_rows.parquet and the others"
    )
    query_parser.add_argument(
        "--output", help="where to publish the result, or to resume a stream"
    )
    query_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )
    subparsers.add_parser(
        "list", help="Name the ready-made queries and their purposes."
    )
    return parser
