"""Read input tables stored as `<data_dir>/<name>.parquet`, each a file or a folder of parts."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsift.limits import BATCH_BYTES
from tillsift.schema import TABLE_SCHEMAS
from tillsift.sources import storage


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        _table_path(data_dir, table_name)
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, uncleaned orders."""
    return read_table(spark, data_dir, "order_rows")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    return stream_parquet(
        spark, _table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a Parquet file or a folder of Parquet files."""
    storage.require_path_exists(spark, path)
    if storage.is_file(spark, path):
        # The file stream source only accepts folders and globs, so convert the path to a glob.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BATCH_BYTES.of(spark)
    )
    return reader.parquet(path)
