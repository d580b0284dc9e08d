"""Tests that result comparison and invariant checks detect deliberately corrupted results."""

import pytest
from pyspark.sql import functions as F

from tillsift.errors import VerificationError
from tillsift.operators.comparison import compare_results
from tillsift.operators.fences import Bounds
from tillsift.operators.invariants import verify_result
from tillsift.operators.staging import create_small_dataframe

BOUNDS, KEPT_ROWS = Bounds(0, 100), 6


@pytest.fixture
def result(spark):
    return create_small_dataframe(
        spark,
        [
            (1, "a", "x", 90.0, 30.0, 3),
            (2, "b", None, 50.0, 25.0, 2),
            (3, "c", "x", 50.0, 50.0, 1),
        ],
        "rank INT, region STRING, category STRING, total DOUBLE, mean DOUBLE, count BIGINT",
    )


def changed(df, column_name, expression):
    return df.withColumn(column_name, F.expr(expression))


def test_comparison_ignores_ordering_types_and_rounding_error(result):
    other_df = changed(
        changed(result, "total", "total * (1 + 1e-12)"), "count", "int(count)"
    )
    assert compare_results(
        result, other_df.select(*other_df.columns[::-1]).orderBy("mean")
    ).matches


@pytest.mark.parametrize(
    ("tamper", "reason"),
    [
        (
            lambda df: changed(df, "total", "if(rank = 2, 51, total)"),
            "51.0 instead of 50.0",
        ),
        (
            lambda df: changed(df, "count", "if(rank = 3, 2, count)"),
            "count of region 'c'",
        ),
        (lambda df: df.where("rank > 1"), "rows of region 'a'"),
        (lambda df: df.union(df.where("rank = 1")), "2.0 instead of 1.0"),
        (lambda df: df.drop("mean"), "the columns are"),
    ],
)
def test_comparison_reports_mismatch_reason(result, tamper, reason):
    assert reason in compare_results(result, tamper(result)).reason


def test_valid_result_passes_verification(result):
    verify_result(result, BOUNDS, KEPT_ROWS)


@pytest.mark.parametrize(
    ("tamper", "violation"),
    [
        (
            lambda df: df.where("rank < 3"),
            "count_sum: counts add up to 5, kept rows: 6",
        ),
        (lambda df: changed(df, "rank", "4 - rank"), "sorted: 1 totals"),
        (lambda df: df.withColumnRenamed("region", "area"), "columns: 2 column names"),
        (lambda df: changed(df, "mean", "mean + 1"), "mean_times_count: in 3 groups"),
    ],
)
def test_invariant_violation_fails_verification(result, tamper, violation):
    with pytest.raises(VerificationError, match=violation):
        verify_result(tamper(result), BOUNDS, KEPT_ROWS)


def test_inverted_bounds_fail_verification(result):
    with pytest.raises(
        VerificationError, match="fence 100.0 must be below the upper 0.0"
    ):
        verify_result(result, Bounds(100, 0), KEPT_ROWS)
