"""Streaming ingestion of raw uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.functions.dates import utc_date
from tillsift.jobs.intake import IngestionStore, Loaded
from tillsift.streaming.job import StreamJob
from tillsift.streaming.sinks import RunningSums


def file_intake(files_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that ingests files into `intake` and updates daily metrics in `daily_intake`."""
    spark = files_df.sparkSession
    ingestion_store = IngestionStore(spark, f"{job_dir}/intake")
    metrics = RunningSums(spark, f"{job_dir}/daily_intake")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics.add(
            _aggregate_daily_metrics(ingestion_store.load(batch_df, batch_id)),
            ["arrival_date"],
            batch_id,
        )

    def read_daily_metrics() -> DataFrame:
        return (
            metrics.read()
            if metrics.current()
            else _aggregate_daily_metrics(ingestion_store.read())
        )

    return StreamJob(
        spark,
        files_df.writeStream.foreachBatch(process_batch),
        job_dir,
        read_daily_metrics,
    )


def _aggregate_daily_metrics(loaded: Loaded) -> DataFrame:
    arrival_date = utc_date("arrived_at").alias("arrival_date")
    file_metrics_df = loaded.files.groupBy(arrival_date).agg(
        F.expr("count(*) AS n_files"),
        F.expr("count_if(status = 'ok') AS n_accepted"),
        F.expr("count_if(status != 'ok') AS n_rejected"),
    )
    order_metrics_df = loaded.orders.groupBy(arrival_date).agg(
        F.expr("count(*) AS n_records"),
        F.expr("count_if(amount IS NULL) AS n_missing"),
        F.expr("sum(amount) AS total"),
    )
    return file_metrics_df.join(order_metrics_df, "arrival_date", "left").fillna(0)
