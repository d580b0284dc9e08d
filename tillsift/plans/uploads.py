"""Validation and ingestion of raw CSV files uploaded by shops."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.jobs.intake import IngestionStore
from tillsift.operators import upload_audits
from tillsift.plans.inputs import published
from tillsift.sources.storage import make_work_dir_path
from tillsift.sources.tables import read_table
from tillsift.sources.uploads import UploadBatch


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_files")


def csv_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status, with the root cause and line number of any failure."""
    return (
        UploadBatch(_files(spark, data_dir)).verdicts().drop("file_name", "arrived_at")
    )


def csv_ingest_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new valid files and return the full typed order table."""
    store = IngestionStore(spark, output or make_work_dir_path(spark, "intake"))
    store.load_new(_files(spark, data_dir))
    return store.read().orders.drop("arrived_at")


def csv_bad_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each invalid line with its file, line number and error cause for later repair."""
    return published(
        UploadBatch(_files(spark, data_dir)).faulty_lines(), output, "faulty-lines"
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header layout, when it was first seen and which columns it is missing."""
    return upload_audits.summarize_header_layouts(_files(spark, data_dir))


def csv_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are not valid UTF-8 and how much of each is corrupt."""
    return upload_audits.audit_encodings(_files(spark, data_dir))


def per_file_cleaning_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows that would be dropped if each valid file were cleaned independently."""
    return upload_audits.summarize_cleaning_per_file(
        UploadBatch(_files(spark, data_dir))
    )
