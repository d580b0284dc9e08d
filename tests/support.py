"""Shared test helpers for building small tables and comparing results."""

import datetime
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsift.schema import TABLE_SCHEMAS

NAN = float("nan")
INF = float("inf")


def make_order(order_id: int, amount: float | None, **values) -> dict:
    """Build an order record, overriding the defaults with the given values."""
    defaults = {
        "order_id": order_id,
        "order_date": datetime.date(2024, 1, 15),
        "region": "가온",
        "category": "악기",
        "product_name": "피리",
        "quantity": 1,
        "unit_price": 1_000,
        "payment_method": "QR",
        "customer_age": 40,
        "customer_gender": "F",
        "amount": amount,
    }
    return defaults | values


def utc_datetime(*parts: int) -> datetime.datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime.datetime(*parts, tzinfo=datetime.timezone.utc)


def message(feed_id: int, order_id: int, amount: float | None, **values) -> dict:
    """Build an order feed message, overriding the defaults with the given values."""
    envelope = {"feed_id": feed_id, "sent_at": utc_datetime(2025, 7, 1, 12)}
    return (
        envelope
        | make_order(order_id, amount, order_date=datetime.date(2025, 7, 1))
        | values
    )


def make_upload(file_id: int, content: bytes, day: int = 1) -> dict:
    """Build a record for an uploaded file."""
    metadata = {
        "file_name": f"shop{file_id}.csv",
        "arrived_at": utc_datetime(2025, 1, day),
    }
    return {"file_id": file_id, **metadata, "file_bytes": content}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. They must be unset beforehand, as old values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def frame(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts, given a schema or a table name from TABLE_SCHEMAS."""
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(
    data_dir: Path, name: str, rows: Sequence[dict], part: str | None = None
) -> str:
    """Write a table, or one part file, with its declared schema and return the data directory."""
    path = data_dir / f"{name}.parquet"
    path = path if part is None else path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), path
    )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table into a list of dicts without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in the data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS and re.search(rf"\b{path.stem}\b", query):
                connection.register(f"stored_{path.stem}", pq.read_table(path))
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM stored_{path.stem}"
                )
        return connection.sql(query).to_arrow_table()


def _strip_timezone(value):
    """Drop the time zone from datetimes; actual and expected values are both in UTC."""
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows of an Arrow table or DataFrame as tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_strip_timezone, row)) for row in rows), key=sort_key)


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing doubles with a relative tolerance."""
    _assert_rows_match(to_tuples(actual), expected, tolerance)


def _assert_rows_match(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float
):
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert field.type == expected_field.type or pa.types.is_timestamp(
            field.type
        ), f"{field} is not {expected_field}"
    _assert_rows_match(to_tuples(actual), to_tuples(expected), 1e-9)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
