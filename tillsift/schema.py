"""Declared layouts of the tables. Nothing is inferred, so a read costs no job."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in columns.items()])


ORDERS_SCHEMA = _build_schema(
    order_id=LongType(),
    order_date=DateType(),
    region=StringType(),
    category=StringType(),
    product_name=StringType(),
    quantity=LongType(),
    unit_price=LongType(),
    payment_method=StringType(),
    customer_age=IntegerType(),
    customer_gender=StringType(),
    amount=DoubleType(),
)

FEED_SCHEMA = StructType(
    _build_schema(feed_id=LongType(), sent_at=TimestampType()).fields
    + ORDERS_SCHEMA.fields
)

UPLOADS_SCHEMA = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    arrived_at=TimestampType(),
    file_bytes=BinaryType(),
)

FILE_VALIDATION_SCHEMA = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    arrived_at=TimestampType(),
    status=StringType(),
    n_records=LongType(),
    first_bad_line=LongType(),
    message=StringType(),
)

LOADED_ORDERS_SCHEMA = StructType(
    _build_schema(
        file_id=LongType(), arrived_at=TimestampType(), line_no=LongType()
    ).fields
    + ORDERS_SCHEMA.fields
)

LEDGER_SCHEMA = _build_schema(
    order_id=LongType(),
    region=StringType(),
    category=StringType(),
    amount=DoubleType(),
)

SUBMITTED_RUNS_SCHEMA = _build_schema(
    run_id=LongType(),
    export_id=LongType(),
    tool=StringType(),
    lower_fence=DoubleType(),
    upper_fence=DoubleType(),
    kept_rows=LongType(),
    column_names=ArrayType(StringType()),
)

SUBMITTED_TOTALS_SCHEMA = _build_schema(
    run_id=LongType(),
    row_no=IntegerType(),
    region=StringType(),
    category=StringType(),
    total=DoubleType(),
    mean=DoubleType(),
    order_count=LongType(),
)

# Of the warehouse and event tables, only the columns in use are declared.
TABLE_SCHEMAS = {
    "order_rows": ORDERS_SCHEMA,
    "order_feed": FEED_SCHEMA,
    "order_files": UPLOADS_SCHEMA,
    "order_ledger": LEDGER_SCHEMA,
    "submitted_runs": SUBMITTED_RUNS_SCHEMA,
    "submitted_totals": SUBMITTED_TOTALS_SCHEMA,
    "events": _build_schema(event_type=StringType(), value=DoubleType()),
    "lineitem": _build_schema(
        l_orderkey=LongType(), l_partkey=LongType(), l_extendedprice=DoubleType()
    ),
    "orders": _build_schema(o_orderkey=LongType(), o_custkey=LongType()),
    "customer": _build_schema(c_custkey=LongType(), c_nationkey=LongType()),
    "nation": _build_schema(n_nationkey=LongType(), n_regionkey=LongType()),
    "region": _build_schema(r_regionkey=LongType(), r_name=StringType()),
    "part": _build_schema(p_partkey=LongType(), p_type=StringType()),
}

ORDER_COLUMNS = tuple(ORDERS_SCHEMA.fieldNames())
GROUP_COLUMNS = ("region", "category")
REQUIRED_COLUMNS = (*GROUP_COLUMNS, "amount")
RESULT_COLUMNS = (*GROUP_COLUMNS, "total", "mean", "count")
