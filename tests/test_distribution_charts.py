"""Tests of density curves, overview panels and cardinality estimates against reference values."""

import math

import numpy as np
import pytest

from tests import by_hand
from tests.support import NAN, assert_rows, read_table_rows
from tillsift.operators import density, profiling
from tillsift.operators.staging import create_small_dataframe
from tillsift.plans import charts, profiles
from tillsift.schema import ORDER_COLUMNS


def test_density_is_within_one_percent_of_exact_kde(spark, odd_dir, odd_cleaned):
    amounts = np.array(by_hand.finite_amounts(odd_cleaned))
    grid = np.linspace(amounts.min(), amounts.max(), 100)
    bandwidth = amounts.std(ddof=1) * len(amounts) ** -0.2
    kernels = np.exp(-(((grid[:, None] - amounts) / bandwidth) ** 2) / 2)
    exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))

    curve = sorted(charts.amount_density(spark, odd_dir).collect())
    points, x, bandwidths, actual = np.array(curve).T
    assert points.tolist() == list(range(100))
    assert x == pytest.approx(grid) and bandwidths == pytest.approx(bandwidth)
    assert actual.min() >= 0 and np.abs(actual - exact).max() <= 0.01 * exact.max()


def test_constant_amounts_produce_histogram_but_no_density_curve(spark):
    df = create_small_dataframe(spark, [(7.0,)] * 4, "amount DOUBLE")
    extent = density.compute_extent(df)
    assert density.density_curve(df, extent).isEmpty()
    bins = density.histogram(df, extent, bins=2)
    assert_rows(bins, [(0, 6.5, 7.0, 0, 0.0), (1, 7.0, 7.5, 4, 2.0)])


def test_overview_panels_match_order_aggregates(spark, odd_dir, odd_cleaned):
    points = charts.overview_panel_data(spark, odd_dir).collect()
    series = by_hand.group_rows(points, lambda point: point[:2])
    assert (
        len(series["amounts", "histogram"]) == 50
        and len(series["amounts", "density"]) == 100
    )

    def assert_series(panel, name, rows, key_fn, agg_fn):
        groups = by_hand.group_rows(rows, key_fn).items()
        expected = {
            label: agg_fn(by_hand.finite_amounts(group)) for label, group in groups
        }
        assert {x.x_label: x.y for x in series[panel, name]} == pytest.approx(expected)

    dated_rows = [row for row in odd_cleaned if row["order_date"]]
    assert_series(
        "months", "total", dated_rows, lambda row: f"{row['order_date']:%Y-%m}", sum
    )
    assert_series(
        "regions", "median", odd_cleaned, lambda row: row["region"], np.median
    )
    assert_series("categories", "total", odd_cleaned, lambda row: row["category"], sum)


def test_monthly_chart_write_failure_only_warns(spark, odd_dir, tmp_path, caplog):
    (tmp_path / "monthly").write_text("a file where the folder should be")
    written_df = charts.chart_data_export(spark, odd_dir, str(tmp_path))
    assert_rows(written_df.select("chart").distinct(), [("groups",)])
    assert "the monthly chart could not be written" in caplog.text


def test_cardinalities_are_within_five_percent(spark, folder):
    orders = read_table_rows(folder, "order_rows")
    actual = profiles.approx_column_cardinality(spark, folder).collect()
    assert tuple(row.column_name for row in actual) == ORDER_COLUMNS
    for name, n_present, estimate in actual:
        values = [row[name] for row in orders if row[name] not in (None, "")]
        values = [x for x in values if not (isinstance(x, float) and math.isnan(x))]
        assert n_present == len(values)
        assert abs(estimate - len(set(values))) <= max(1, 0.05 * len(set(values)))


def test_profiles_columns_with_only_missing_values(spark):
    df = create_small_dataframe(
        spark, [(NAN, 3, "")], "void DOUBLE, single INT, blank STRING"
    )
    assert_rows(
        profiling.estimate_cardinalities(df),
        [("void", 0, 0), ("single", 1, 1), ("blank", 0, 0)],
    )
    summaries = [("void", 0, *[None] * 7), ("single", 1, 3.0, None, *[3.0] * 5)]
    assert_rows(profiling.describe(df), summaries)
