"""Read every file in an upload folder, including those that Spark ignores.

Spark's readers silently skip empty files and files whose name or folder starts with an underscore
or a dot. The folder is therefore listed explicitly, and tasks read the skipped files with PyArrow.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.operators.staging import create_small_dataframe, stage
from tillsift.sources import storage

_IGNORED_PATH_PATTERN = r"(?:\A|/)[_.]|\._COPYING_\z"


class UploadFolder:
    """The files in an upload folder, listed recursively at construction time.

    `listing` contains each file's `file_id` (a hash of its path), `file_name` (relative to the
    folder), `arrived_at` (its modification time) and `n_bytes`.
    """

    def __init__(self, spark: SparkSession, path: str):
        storage.require_path_exists(spark, path)
        self.spark, self.path = spark, path
        schema = "path STRING, file_name STRING, n_bytes BIGINT, modified BIGINT"
        files = create_small_dataframe(
            spark, storage.list_files(spark, path), schema
        ).withColumns(
            {
                "file_id": F.xxhash64("path"),
                "arrived_at": F.timestamp_millis("modified"),
                "is_skipped": (F.col("n_bytes") == 0)
                | F.col("file_name").rlike(_IGNORED_PATH_PATTERN),
            }
        )
        self.listing = stage(files, n_skipped=F.count_if("is_skipped"))

    def uploads(self) -> DataFrame:
        """Return one row per listed file, with its content in `file_bytes`."""

        def read_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(index, 1)
                for batch in batches
                for index in range(len(batch))
            ):
                content = b""
                if row["n_bytes"][0].as_py():
                    uri = quote(
                        row["path"][0].as_py().replace("s3a://", "s3://", 1), safe=":/@"
                    )
                    fs, file_path = FileSystem.from_uri(uri)
                    with fs.open_input_file(file_path) as file:
                        content = file.readall()
                yield row.append_column("content", pa.array([content]))

        listed_files = self.listing.frame
        skipped_files = listed_files.where("is_skipped")
        files = skipped_files.withColumn("content", F.lit(b""))
        if self.listing.figures["n_skipped"]:
            n_partitions = self.spark.sparkContext.defaultParallelism
            files = skipped_files.repartition(n_partitions).mapInArrow(
                read_contents, files.schema
            )
        if self.listing.figures["n_skipped"] < self.listing.n_rows:
            visible_files = self.listing.bounding(
                listed_files.where("NOT is_skipped")
            ).join_side
            binary_files = self.spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            )
            files = files.unionByName(
                binary_files.select("path", "content").join(visible_files, "path")
            )
        return files.selectExpr(
            "file_id", "file_name", "arrived_at", "content AS file_bytes"
        )
