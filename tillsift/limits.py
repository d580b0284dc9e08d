"""Size limits for tuning query plans. Each is a session config; none affects exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A size limit with its Spark config key and default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured in the session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum number of rows that an operator deliberately sorts in a single task.
TASK_ROWS = ConfigLimit("spark.tillsift.taskRows", 100_000)

# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = ConfigLimit("spark.tillsift.broadcastBytes", 32 * 1024**2)

# Join keys with more rows than this are treated as skewed and spread across multiple tasks.
HOT_KEY_ROWS = ConfigLimit("spark.tillsift.hotKeyRows", 200_000)

# Uploaded files larger than this are split into chunks across multiple tasks.
UPLOAD_BYTES = ConfigLimit("spark.tillsift.uploadBytes", 2 * 1024**2)

# Maximum number of tasks that build sketches, which also caps the sketches one task must merge.
SKETCH_TASKS = ConfigLimit("spark.tillsift.sketchTasks", 8_192)

# Maximum input size per micro-batch, so that a stream processes a backlog in restartable steps.
BATCH_BYTES = ConfigLimit("spark.tillsift.batchBytes", 16 * 1024**3)

# Rows per bucket in the copy of the orders table that a stream uses for point lookups.
BUCKET_ROWS = ConfigLimit("spark.tillsift.bucketRows", 20_000_000)

# Rows of that bucketed copy that each task sorts and writes.
FILE_ROWS = ConfigLimit("spark.tillsift.fileRows", 2_000_000)
