"""Tests for column expressions."""

import datetime
import random
import sys
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import INF, NAN, assert_rows, to_tuples, utc_datetime
from tillsift.functions import csv_text, dates
from tillsift.functions.distributions import chi_square_tail, student_two_tails
from tillsift.functions.money import plain_label, won_label
from tillsift.functions.numbers import exceeds_tolerance, sample_variance
from tillsift.operators.staging import create_small_dataframe


def test_currency_unit_is_chosen_before_rounding(spark):
    labels = {
        7_300.0: "7,300원",
        9_999.5: "10,000원",
        2.5: "2원",
        12_500.0: "1.2만원",
        99_999_999.0: "10,000.0만원",
        -31_240_000_000.0: "-312.4억원",
        1e12: "1.00조원",
        None: None,
    }
    df = create_small_dataframe(
        spark, [(amount,) for amount in labels], "amount DOUBLE"
    )
    assert_rows(df.select("amount", won_label("amount")), labels.items())


def test_plain_label_matches_python_formatting_across_magnitudes(spark):
    rng = random.Random(1)
    values = [
        rng.uniform(-10, 10) * 10.0**power
        for power in [*range(-3, 30)] * 20 + [99, 307]
    ]
    values += [
        0.005,
        0.125,
        0.375,
        2.675,
        2.0**43 + 0.125,
        2.0**62,
        2.0**63,
        sys.float_info.max,
    ]
    df = create_small_dataframe(spark, [(value,) for value in values], "amount DOUBLE")
    assert to_tuples(df.select(plain_label("amount"))) == [
        (f"{x:,.2f}",) for x in values
    ]


def test_student_t_pvalues_match_numerical_integration(spark):
    cases = list(
        product([0.0, -0.3, 0.999, 2.0, -6.0], [1.0, 1.7, 9.0, 4e3, 9e5, 2e6, 1e12])
    )
    df = create_small_dataframe(spark, cases, "t DOUBLE, dof DOUBLE")
    expected = [(*case, by_hand.student_t_pvalue(*case)) for case in cases]
    assert_rows(df.select("*", student_two_tails("t", "dof")), expected, 1e-6)


def test_chi_square_pvalues_match_numerical_integration(spark):
    param_grid = product([1.0, 2.0, 64.0, 1e5, 9e6, 2e7, 1e11], [-0.6, 0, 2, 5])
    cases = [(dof + z * (2 * dof) ** 0.5, dof) for dof, z in param_grid] + [
        (0.0, 3.0),
        (1e9, 3.0),
    ]
    df = create_small_dataframe(spark, cases, "x DOUBLE, dof DOUBLE")
    expected = [(*case, by_hand.chi_square_pvalue(*case)) for case in cases]
    assert_rows(df.select("*", chi_square_tail("x", "dof")), expected, 1e-6)


def test_pvalues_at_five_percent_critical_values(spark):
    df = create_small_dataframe(
        spark, [(2.228139, 18.307038, 10)], "t DOUBLE, x DOUBLE, dof INT"
    )
    pvalues = df.select(
        student_two_tails("t", "dof"), chi_square_tail("x", "dof")
    ).first()
    assert list(pvalues) == pytest.approx([0.05, 0.05], rel=1e-6)


def test_exceeds_tolerance_ignores_rounding_error(spark):
    cases = [
        (1e9, 1e9 + 0.5, False),
        (1e9, 1e9 + 2, True),
        (0.0, 1e-300, True),
        (NAN, None, False),
        (None, 0.0, True),
        (INF, INF, False),
        (INF, 1e308, True),
    ]
    df = create_small_dataframe(spark, cases, "a DOUBLE, b DOUBLE, expected BOOLEAN")
    assert_rows(df.select("a", "b", exceeds_tolerance(F.col("a"), F.col("b"))), cases)


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr("0.1D AS value")
    assert df.select(sample_variance("value")).first()[0] == 0


def test_split_fields_respects_quotes_and_preserves_whitespace(spark):
    fields_by_line = {
        "a, b ,,": ["a", " b ", "", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '5" disk,x': ['5" disk', "x"],
        f'"{"긴," * 50_000}",1': ["긴," * 50_000, "1"],
    }
    df = create_small_dataframe(
        spark, [(line,) for line in fields_by_line], "line STRING"
    )
    assert_rows(
        df.select("line", csv_text.split_fields(F.col("line"))), fields_by_line.items()
    )


def test_date_functions_ignore_session_time_zone(spark):
    df = create_small_dataframe(
        spark,
        [(utc_datetime(2024, 2, 1),), (utc_datetime(1969, 12, 31, 23),)],
        "at TIMESTAMP",
    )
    day = dates.utc_date("at")
    month = dates.from_epoch_month(dates.to_epoch_month(day))
    assert to_tuples(
        df.select(day, dates.month_label(month), dates.days_in_month(day))
    ) == [
        (datetime.date(2024, 2, 1), "2024-02", 29),
        (datetime.date(1969, 12, 31), "1969-12", 31),
    ]
