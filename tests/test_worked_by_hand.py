"""Tests for queries on a small synthetic dataset with manually calculated expected results.

The five non-null amounts have Q1 = 200 and Q3 = 400, so the IQR bounds are [-100, 700].
"""

import math
from datetime import date

import pytest

from tests.support import assert_rows, message, make_order, utc_datetime, write_table
from tillsift.plans.catalogue import QUERIES
from tillsift.schema import ORDERS_SCHEMA, TABLE_SCHEMAS

NOWHERE, UNSORTED = "미상", "미분류"

SALES_COLUMNS = ("order_date", "region", "category", "quantity", "unit_price")
STORED_ORDERS = [
    (1, 100.0, date(2024, 1, 10), "A", "x", 1, 100),
    (2, 200.0, date(2024, 2, 1), "A", "x", 2, 100),
    (3, 300.0, date(2024, 2, 5), "A", "", 1, 30),
    (4, 400.0, date(2024, 2, 6), "B", "x", 2, 250),
    (5, 5_000.0, date(2024, 4, 1), "B", "x", 1, 250),
    (6, None, None, None, "x", 1, 100),
]
FEED = [
    *[message(1, 1, 650.0, order_date=date(2024, 3, 1), region="A", category="x")] * 2,
    message(
        2, 9, 9_000.0, region=None, category="x", sent_at=utc_datetime(2025, 7, 1, 18)
    ),
    message(3, 10, 750.0, region="B", category="x"),
]
HEADER = ["region", "category", "total", "mean", "count"]
OTHER_TABLES = {
    "order_ledger": [
        (1, "A", "x", 100.0000000001),
        *[(2, "A", "x", 200.0)] * 2,
        (3, "A", None, 310.0),
        (4, "B", "z", 400.0),
        (6, "", "x", None),
        (7, "C", "x", 50.0),
    ],
    "submitted_runs": [
        (1, 1, "eager", 0.0, 9.0, 2, HEADER),
        (2, 1, "lazy", 0.0, 9.0, 2, HEADER[::-1]),
        (3, 1, "sql", 0.0, 9.0, 2, HEADER),
        (4, 1, "sql", 0.0, 9.0, 2, HEADER),
        (5, 1, "lazy", 0.0, 9.0, 2, None),
        (6, 2, "sql", 0.0, 9.0, 2, HEADER),
    ],
    "submitted_totals": [
        (1, 1, "A", None, 8.0, 4.0, 2),
        (2, 1, "A", None, 8.000000000001, 4.0, 2),
        (3, 1, "A", None, 8.5, 4.0, 3),
        (4, 1, "A", None, 8.0, 4.0, 2),
        (4, 2, "A", None, 8.0, 4.0, 2),
        (5, 1, "A", None, 8.0, 4.0, 2),
    ],
    "lineitem": [
        (1, 1, 100.0),
        (1, 1, 200.0),
        (2, 1, 300.0),
        (1, 9, 400.0),
        (1, 1, 5_000.0),
    ],
    "orders": [(1, 1), (2, 9)],
    "customer": [(1, 1)],
    "nation": [(1, 1)],
    "region": [(1, "north")],
    "part": [(1, "brass")],
}


def coefficient_of_variation(a, b):
    return math.sqrt(2) * abs(a - b) / (a + b)


def expected_correlation(name, sum_cross_products, sum_squares):
    """Build the expected correlation row; the cleaned amounts' squared deviations sum to 50,000."""
    correlation = sum_cross_products / math.sqrt(sum_squares * 50_000)
    return name, 4, correlation, correlation**2


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in OTHER_TABLES.items():
        write_table(
            tables_dir,
            name,
            [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows],
        )
    write_table(tables_dir, "order_feed", FEED)
    return write_table(
        tables_dir,
        "order_rows",
        [make_order(*x[:2], **dict(zip(SALES_COLUMNS, x[2:]))) for x in STORED_ORDERS],
    )


def test_clean_orders_table_writes_cleaning_stats(spark, tables, tmp_path):
    assert QUERIES["clean_orders_table"](spark, tables, str(tmp_path)).count() == 4
    stats_df = spark.read.parquet(f"{tmp_path}/current/cleaning_record")
    assert_rows(stats_df, [(6, 1, 1, 2, 4, 1 / 3, 200.0, 400.0, 200.0, -100.0, 700.0)])
