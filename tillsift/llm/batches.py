"""Helpers for running vectorized functions on Arrow batches and adding the results as columns."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillsift.llm.arrays import chunk_by_size
from tillsift.session import apply_default_settings
from tillsift.sources import storage

# Vectorized functions use tens of bytes of memory per byte of text, so limit the input per call.
SLICE_SIZE = 2**19
_ROW_SIZE = 16

# Both the JVM and Python hold copies of an in-flight batch. Used unless the session sets a size.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_PACKAGE = __name__.partition(".")[0]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_of(column: Column | str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of whole rows with a bounded total length."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return chunk_by_size(
        length_func(values).fill_null(0).to_numpy() + _ROW_SIZE, SLICE_SIZE
    )


def apply_sliced(
    func: Callable[..., pa.Array | list], type_ddl: str, *columns: Column | str
) -> Column:
    """Apply `func` to the columns as an Arrow UDF, in slices sized by the first column."""
    _prepare_session(SparkSession.active())
    result_type = DataType.fromDDL(type_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for chunk in iter_slices(arrays[0]):
                yield pa.array(func(*(array[chunk] for array in arrays)), arrow_type)

    return F.arrow_udf(apply_to_slices, result_type)(F.struct(*columns))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Map each partition's batches with `func`, which yields column dicts of any row count."""
    _prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def expand_struct(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    return unpack_columns(pack_columns(rows, result=result), F.col("result"))


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with the added columns."""
    aliased = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased)


def unpack_columns(rows: DataFrame, result: Column | None = None) -> DataFrame:
    """Restore the columns packed in `row`, adding the fields of the `result` struct if given."""
    if result is None:
        return rows.select("row.*")
    temp_column = f"result_{uuid.uuid4().hex}"
    df = rows.select("row.*", result.alias(temp_column))
    fields = {
        name: F.col(temp_column)[name] for name in df.schema[temp_column].dataType.names
    }
    return df.withColumns(fields).drop(temp_column)


def _prepare_session(spark: SparkSession) -> None:
    apply_default_settings(spark, BATCH_SETTINGS)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so they don't need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [(_PACKAGE, resources.files(_PACKAGE))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{storage.make_work_dir_path(spark, 'package')}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
