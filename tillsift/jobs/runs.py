"""Job run lifecycle: each run writes outputs and a log to a folder, published only on success."""

import datetime
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsift.errors import TillsiftError
from tillsift.sources import storage
from tillsift.sources.versions import Versions, read_parquet, write_parquet

logger = logging.getLogger(__name__)

LOG_FILE = "run.log"

WRITE_FAILURES = (OSError, Py4JError, PySparkException)
JOB_FAILURES = (TillsiftError, *WRITE_FAILURES)


def format_error(error: BaseException) -> str:
    """Return the error message without the JVM stack trace."""
    return " ".join(str(error).partition("\n\tat ")[0].split()) or type(error).__name__


@contextmanager
def only_warning(
    what: str, warn: Callable[[str], None] = logger.warning
) -> Iterator[None]:
    """Log a warning instead of raising when writing an optional output fails."""
    try:
        yield
    except WRITE_FAILURES as error:
        warn(f"{what} could not be written: {format_error(error)}")


def publish_text(spark: SparkSession, output: str, name: str, text: str) -> None:
    """Publish a report as a single-file output. Write failures are logged as warnings."""
    with only_warning(name), Versions(spark, output).publish() as folder:
        storage.write_text(spark, f"{folder}/{name}", text)


class Run:
    """The output folder and log of a running job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log_lines: list[str] = []
        self._schemas: dict[str, StructType] = {}

    def note(self, message: str, level: int = logging.INFO) -> None:
        """Log a message to both the run log and the application logger."""
        logger.log(level, message)
        now = datetime.datetime.now(datetime.timezone.utc).isoformat(timespec="seconds")
        self.log_lines.append(f"{now} {logging.getLevelName(level)} {message}\n")

    def warn(self, message: str) -> None:
        """Log a non-fatal problem as a warning."""
        self.note(message, logging.WARNING)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back. The result is valid only until the run ends."""
        self._schemas[name] = df.schema
        return write_parquet(df, f"{self.folder}/{name}")

    def read_table(self, name: str) -> DataFrame:
        """Read a table written by this run from its current location."""
        return read_parquet(self.spark, self._schemas[name], f"{self.folder}/{name}")

    def write_report(self, name: str, text: str) -> None:
        """Write a text output. Write failures are logged as warnings."""
        with only_warning(name, self.warn):
            storage.write_text(self.spark, f"{self.folder}/{name}", text)


@contextmanager
def job_run(spark: SparkSession, output: str) -> Iterator[Run]:
    """Run a job in a new folder under `output`, replacing the previous version on success.

    A failed run's folder is not published, but is kept with its log for debugging.
    """
    versions = Versions(spark, output)
    with versions.publish() as folder:
        run = Run(spark, folder)
        try:
            yield run
            run.note("finished")
        except BaseException as error:
            run.note(f"failed: {format_error(error)}", logging.ERROR)
            raise
        finally:
            run.write_report(LOG_FILE, "".join(run.log_lines))
    run.folder = versions.require_current()
