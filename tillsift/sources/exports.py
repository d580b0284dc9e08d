"""Read and write sales exports: a CSV file of any size, or a folder of parts sharing a header."""

from contextlib import AbstractContextManager, ExitStack
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillsift.functions import csv_text
from tillsift.operators.staging import spread
from tillsift.schema import ORDER_COLUMNS, ORDERS_SCHEMA
from tillsift.sources import storage
from tillsift.sources.export_check import CSV_OPTIONS, ExportLayout, validate_export
from tillsift.sources.versions import write_parquet


def write_export(orders: DataFrame, output_dir: str) -> "SalesExport":
    """Write orders to a new folder as UTF-8 CSV parts, each with a BOM and the header."""
    # CSV has no infinity literal, but 1e999 and -1e999 parse back as infinities.
    amount = F.expr("replace(string(amount), 'Infinity', '1e999')")
    first_column, *other_columns = ORDER_COLUMNS
    df = spread(orders.select(*ORDER_COLUMNS)).withColumn("amount", amount)
    df_with_bom = df.toDF(csv_text.BYTE_ORDER_MARK + first_column, *other_columns)
    df_with_bom.write.csv(output_dir, emptyValue="", **CSV_OPTIONS)
    return SalesExport(orders.sparkSession, output_dir)


class SalesExport(AbstractContextManager):
    """A sales export that is validated on first read and raises `InputError` if invalid.

    Use it as a context manager so that the Parquet copy backing `loaded` is deleted on exit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._layout: ExportLayout | None = None
        self._scratch = ExitStack()

    def __exit__(self, *exc_info) -> None:
        self._scratch.close()

    def scan(self) -> DataFrame:
        """Read orders directly from the CSV, parsing only the columns that a query uses.

        Columns are matched by name, and missing columns are null. NaN amounts are preserved so
        that filters on the amount can be pushed down; every operator treats NaN as missing.
        """
        layout = self.check()
        fields = [
            (
                ORDERS_SCHEMA[name]
                if name in ORDER_COLUMNS and layout.names.index(name) == index
                else StructField(f"_unused_{index}", StringType())
            )
            for index, name in enumerate(layout.names)
        ]
        if layout.records is None:
            df = self.spark.read.csv(self.path, StructType(fields), **CSV_OPTIONS)
        else:
            parsed = F.from_csv("value", StructType(fields).toDDL(), CSV_OPTIONS)
            df = layout.records.select(F.inline(F.array(parsed)))
        missing_fields = [
            field for field in ORDERS_SCHEMA if field.name not in layout.names
        ]
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ]
        return df.select("*", *null_columns).select(*ORDER_COLUMNS)

    @cached_property
    def loaded(self) -> DataFrame:
        """The orders materialized as Parquet in the checkpoint directory, for repeated scans."""
        scratch_dir = self._scratch.enter_context(storage.scratch_folder(self.spark))
        return write_parquet(self.scan(), f"{scratch_dir}/orders")

    def check(self) -> ExportLayout:
        """Validate the whole export and cache its layout. Only the most basic error is raised."""
        if self._layout is None:
            self._layout = validate_export(self.spark, self.path)
        return self._layout
