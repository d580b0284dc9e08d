"""Tests for the parameters of the core revenue aggregation."""

import pytest

from tests.support import NAN, assert_rows, make_order, write_table
from tillsift.errors import UnusableDataError
from tillsift.operators.fences import Bounds
from tillsift.plans import revenue


@pytest.mark.parametrize(
    "query", [revenue.totals_for_given_bounds, revenue.totals_for_given_bounds_sql]
)
def test_applies_custom_bounds_and_labels(spark, tmp_path, query):
    orders = [make_order(1, amount) for amount in (-1.5, -1.0, 4.0, 4.5, NAN, None)]
    orders += [
        make_order(2, 3.0, region="", category=None),
        make_order(3, -0.5, region="누리"),
    ]
    input_dir = write_table(tmp_path, "order_rows", orders)
    assert_rows(
        query(
            spark,
            input_dir,
            Bounds(-1, 4),
            {"region": "don't know", "category": "{none}"},
        ),
        [
            ("don't know", "{none}", 3.0, 3.0, 1, 1),
            ("가온", "악기", 3.0, 1.5, 2, 2),
            ("누리", "악기", -0.5, -0.5, 1, 3),
        ],
    )


def test_bounds_reject_nan():
    with pytest.raises(UnusableDataError, match="not a range"):
        Bounds(0, NAN)


def test_top_groups_respects_limit(spark, odd_dir):
    assert [row.rank for row in revenue.top_groups(spark, odd_dir, 3).collect()] == [
        1,
        2,
        3,
    ]
