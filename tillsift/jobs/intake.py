"""Ingest raw uploads into a typed orders table, loading each file atomically and only once."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.errors import VerificationError
from tillsift.jobs.runs import job_run
from tillsift.operators.staging import stage
from tillsift.schema import FILE_VALIDATION_SCHEMA, LOADED_ORDERS_SCHEMA
from tillsift.session import run_concurrently
from tillsift.sources.upload_folder import UploadFolder
from tillsift.sources.uploads import UploadBatch
from tillsift.sources.versions import AppendOnlyOutput, read_parquet, write_parquet


class Loaded(NamedTuple):
    """Orders from the accepted files and validation results for all files, accepted or rejected."""

    orders: DataFrame
    files: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """The rejected files and their rejection reasons."""
        return self.files.where("status != 'ok'").drop("n_records")


def load_uploads(files: DataFrame, folder: str) -> Loaded:
    """Write the `orders` and `files` tables to a new folder and read them back."""
    uploads = UploadBatch(files)
    records = uploads.records()
    validation_results = uploads.verdicts()
    return Loaded(
        *run_concurrently(
            files.sparkSession,
            lambda: write_parquet(records, f"{folder}/orders"),
            lambda: write_parquet(validation_results, f"{folder}/files"),
        )
    )


def load_folder(folder: UploadFolder, output: str) -> DataFrame:
    """Publish a folder's `orders` and `rejected_files`, and return the `account` audit table.

    The audit reconciles the folder listing with per-file row counts in the written table, so the
    run fails if a file was dropped or only partially loaded.
    """
    with job_run(folder.spark, output) as run:
        loaded = load_uploads(folder.uploads(), run.folder)
        run.write_table("rejected_files", loaded.rejected)
        row_counts = loaded.orders.groupBy("file_id").agg(
            F.count("*").alias("loaded_rows")
        )
        validation_results = loaded.files.select("file_id", "status", "n_records")
        files = folder.listing.frame.join(validation_results, "file_id", "left")
        is_unreconciled = F.expr(
            "status IS NULL OR loaded_rows != coalesce(n_records, 0)"
        )
        audit = stage(
            files.join(row_counts, "file_id", "left").fillna({"loaded_rows": 0}),
            astray=F.min(F.when(is_unreconciled, F.col("file_name"))),
            n_loaded=F.expr("count_if(status = 'ok')"),
        )
        if (file_name := audit.figures["astray"]) is not None:
            raise VerificationError(
                f"{file_name} was neither loaded whole nor rejected"
            )
        n_loaded = audit.figures["n_loaded"]
        run.note(f"loaded {n_loaded:,} files and rejected {audit.n_rows - n_loaded:,}")
        columns = "file_name AS name", "n_bytes", "status", "loaded_rows"
        run.write_table("account", audit.frame.selectExpr(*columns))
    return run.read_table("account")


class IngestionStore(AppendOnlyOutput):
    """Ingested batches. Each batch's orders and validation results are committed atomically."""

    def load(self, files: DataFrame, batch_id: int | None = None) -> Loaded:
        """Append the files as a single batch."""
        with self.publish(batch_id) as folder:
            return load_uploads(files, folder)

    def load_new(self, files: DataFrame) -> None:
        """Append only files that are not in a committed batch, so reruns are idempotent."""
        if self.numbers():
            new_ids = stage(
                files.select("file_id").join(self.read().files, "file_id", "left_anti")
            )
            if new_ids.n_rows == 0:
                return
            files = files.join(new_ids.join_side, "file_id", "left_semi")
        self.load(files)

    def read(self) -> Loaded:
        """Read the orders and validation results of all committed batches."""
        paths = self.in_use()
        return Loaded(
            read_parquet(
                self.spark, LOADED_ORDERS_SCHEMA, *(f"{path}/orders" for path in paths)
            ),
            read_parquet(
                self.spark, FILE_VALIDATION_SCHEMA, *(f"{path}/files" for path in paths)
            ),
        )
