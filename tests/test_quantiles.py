"""Tests of exact quantiles against sorting, and approximate ones against rank error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest

from tests import by_hand
from tests.support import INF, NAN, assert_rows, read_table_rows
from tillsift.errors import UnusableDataError
from tillsift.operators import group_quantiles, quantiles
from tillsift.operators.fences import fence_of, compute_iterative_fences
from tillsift.operators.quantiles import QUARTILES, Distribution
from tillsift.operators.sketches import estimated_fence
from tillsift.operators.staging import create_small_dataframe
from tillsift.plans import fences

_rng = random.Random(7)
DISTRIBUTIONS = {
    "single": [4.0],
    "constant": [2.5] * 50,
    "mostly_tied": [1.0] * 400 + [_rng.uniform(0.999, 1.001) for _ in range(600)],
    "around_zero": [0.0, -0.0, 5e-324, -5e-324]
    + [_rng.gauss(0, 1) for _ in range(997)],
    "all_magnitudes": [
        _rng.choice([-1, 1]) * 10 ** _rng.uniform(-300, 300) for _ in range(999)
    ],
    "neighbouring_doubles": [1e15 + _rng.randrange(900) / 8 for _ in range(1_002)],
    "nested_clusters": [
        1 + _rng.random() * 10 ** -_rng.randrange(3, 14) for _ in range(1_000)
    ],
}


def amounts(spark, values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "amount DOUBLE"
    ).repartition(3)


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
@pytest.mark.parametrize("per_scan", [1, quantiles.SLICES_PER_SCAN])
def test_quantiles_are_exact_regardless_of_scan_count(
    spark, monkeypatch, shape, per_scan
):
    monkeypatch.setattr(quantiles, "SLICES_PER_SCAN", per_scan)
    values = DISTRIBUTIONS[shape]
    probabilities = [0, 0.125, 0.25, 0.5, 0.75, 1]
    actual = Distribution(amounts(spark, [*values, None, NAN]), "amount").quantiles(
        probabilities
    )
    assert actual == [by_hand.quantile(values, p) for p in probabilities]


@pytest.mark.usefixtures("either_plan")
def test_group_quantiles_are_exact_for_mixed_group_sizes(spark, monkeypatch):
    monkeypatch.setattr(group_quantiles, "CUTS", 64)
    monkeypatch.setattr(group_quantiles, "FEW_GROUPS", 0)
    groups = {**DISTRIBUTIONS, None: [1.0, 2.0]}
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, INF, None]
    ]
    result_df = group_quantiles.group_quantiles(
        create_small_dataframe(spark, rows, "shape STRING, amount DOUBLE"),
        ["shape"],
        "amount",
    )
    expected = [
        (name, len(values), *(by_hand.quantile(values, p) for p in QUARTILES.values()))
        for name, values in groups.items()
    ]
    assert_rows(result_df, expected, tolerance=0)


def test_fence_interpolates_between_values(spark):
    fence = fence_of(amounts(spark, [*range(1, 10), 100]))
    assert fence.figures() == {
        "q1": 3.25,
        "q3": 7.75,
        "iqr": 4.5,
        "lower": -3.5,
        "upper": 14.5,
    }


@pytest.mark.parametrize("find_fence", [fence_of, estimated_fence])
def test_fence_raises_without_valid_values(spark, find_fence):
    with pytest.raises(UnusableDataError, match="no valid value"):
        find_fence(amounts(spark, [None, NAN]))


def test_iterative_outlier_removal_stops_when_no_rows_are_removed(spark):
    iterations_df = compute_iterative_fences(
        amounts(spark, [1, 2, 3, 4, 5, 6, 12, 100, INF])
    )
    removals_df = iterations_df.select("round_no", "rows_before", "rows_removed")
    assert_rows(removals_df, [(1, 8, 1), (2, 7, 1), (3, 6, 0)])
    assert compute_iterative_fences(amounts(spark, [None])).isEmpty()


def assert_near_rank(estimate, sorted_values, probability, rank_error):
    n = len(sorted_values)
    assert bisect_left(sorted_values, estimate) <= (probability + rank_error) * n + 1
    assert bisect_right(sorted_values, estimate) >= (probability - rank_error) * n - 1


def test_approximate_fence_is_within_rank_error_bound(spark, folder):
    values = sorted(by_hand.finite_amounts(read_table_rows(folder, "order_rows")))
    result = fences.approx_iqr_bounds(spark, folder).first()
    assert_near_rank(result.q1, values, 0.25, 0.001)
    assert_near_rank(result.q3, values, 0.75, 0.001)
    assert result.n == len(values)
    assert result.n_outliers == sum(
        not result.lower <= value <= result.upper for value in values
    )


def test_sketch_rollup_estimates_quartiles_at_every_level(spark, folder):
    dated_rows = [
        row for row in read_table_rows(folder, "order_rows") if row["order_date"]
    ]
    levels = {
        "region_month": lambda row: (
            row["region"] or "미상",
            f"{row['order_date']:%Y-%m}",
        ),
        "region_year": lambda row: (row["region"] or "미상", f"{row['order_date']:%Y}"),
        "month": lambda row: ("", f"{row['order_date']:%Y-%m}"),
        "all": lambda row: ("", ""),
    }
    groups = {
        (level, *key): values
        for level, key_fn in levels.items()
        for key, rows in by_hand.group_rows(dated_rows, key_fn).items()
        if (values := sorted(by_hand.finite_amounts(rows)))
    }
    actual = fences.approx_quartile_rollup(spark, folder).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (*key, len(x)) for key, x in groups.items()
    )
    for row in actual:
        for name, probability in QUARTILES.items():
            assert_near_rank(row[name], groups[row[:3]], probability, 0.02)
