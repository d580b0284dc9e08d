"""Run streaming jobs that store their checkpoints and outputs in a single directory."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillsift.operators.fences import Fence
from tillsift.session import defaults_in_force, get_local_settings
from tillsift.sources import storage
from tillsift.sources.versions import Versions

# Late messages must not be dropped, so there is no watermark and state grows without bound.
# RocksDB stores state on executor disks, and each batch checkpoints only its changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. Restarting in the same directory resumes from its checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, for example with `processingTime="1 minute"`.

        A query copies the session config at startup, so the state store settings are applied
        only while it starts. They do not override values already set on the session.
        """
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        with defaults_in_force(
            self.spark, STATE_STORE_SETTINGS | get_local_settings(self.spark)
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the job's main output table."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def load_or_compute_fence(
    spark: SparkSession, job_dir: str, compute: Callable[[], Fence]
) -> Fence:
    """Load the job's fence, or compute and persist it so it stays fixed across restarts."""
    fence_output = Versions(spark, f"{job_dir}/fence")
    if current_dir := fence_output.current():
        return Fence(
            **json.loads(storage.read_text(spark, f"{current_dir}/fence.json"))
        )
    with fence_output.publish() as version_dir:
        fence = compute()
        storage.write_text(
            spark, f"{version_dir}/fence.json", json.dumps(asdict(fence))
        )
        return fence
