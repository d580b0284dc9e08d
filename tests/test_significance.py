"""Tests of t-test and chi-square results against textbook formulas, and of interpretation text."""

from itertools import combinations

import pytest

from tests import by_hand
from tests.support import assert_rows, frame, make_order
from tillsift.errors import UnusableDataError
from tillsift.operators import association
from tillsift.operators.mean_tests import COMPARED_REGIONS, compare_two_groups
from tillsift.plans import significance

# Numerical integration gives the expected p-values to about seven digits.
TOLERANCE = 1e-6


def get_region_amounts(rows, region):
    return [row["amount"] for row in rows if row["region"] == region]


def get_value_pairs(rows, first_col="region", second_col="category"):
    return [
        (row[first_col], row[second_col])
        for row in rows
        if row[first_col] and row[second_col]
    ]


def regions(spark, **amounts):
    rows = [
        make_order(1, amount, region=name)
        for name, values in amounts.items()
        for amount in values
    ]
    return frame(spark, rows, "order_rows")


def table(spark, counts):
    rows = [
        make_order(1, 1.0, region=f"r{row_index}", category=f"c{col_index}")
        for row_index, cells in enumerate(counts)
        for col_index, count in enumerate(cells)
        for _ in range(count)
    ]
    return frame(spark, rows, "order_rows")


@pytest.mark.parametrize("compared", [COMPARED_REGIONS, COMPARED_REGIONS[::-1]])
def test_region_ttest_matches_reference(spark, odd_dir, odd_cleaned, compared):
    expected = by_hand.welch_t_test(
        *(get_region_amounts(odd_cleaned, region) for region in compared)
    )
    result_df = significance.region_ttest(spark, odd_dir, compared)
    assert_rows(result_df.drop("interpretation"), [expected], TOLERANCE)


@pytest.mark.usefixtures("either_plan")
def test_pairwise_region_ttests_match_reference(spark, odd_dir, odd_cleaned):
    samples = {row["region"]: None for row in odd_cleaned}
    samples = {
        x: amounts
        for x in sorted(samples)
        if len(amounts := get_region_amounts(odd_cleaned, x)) > 1
    }
    expected = [
        (a, b, *by_hand.welch_t_test(samples[a], samples[b]))
        for a, b in combinations(samples, 2)
    ]
    assert_rows(
        significance.pairwise_region_ttests(spark, odd_dir), expected, TOLERANCE
    )


def test_product_region_ttests_match_reference(spark, odd_dir, odd_cleaned):
    ttests = [
        (
            product,
            *by_hand.welch_t_test(
                *(get_region_amounts(rows, region) for region in COMPARED_REGIONS)
            ),
        )
        for product, rows in by_hand.group_rows(
            odd_cleaned, lambda row: row["product_name"]
        ).items()
    ]
    expected = [ttest for ttest in ttests if ttest[0] and min(ttest[1:3]) > 1]
    assert_rows(significance.product_region_ttests(spark, odd_dir), expected, TOLERANCE)


@pytest.mark.parametrize("columns", [("region", "category"), ("category", "region")])
def test_region_category_chi2_matches_reference(spark, odd_dir, odd_cleaned, columns):
    result_df = significance.region_category_chi2(spark, odd_dir, columns).drop(
        "interpretation"
    )
    assert_rows(
        result_df, [by_hand.chi_square(get_value_pairs(odd_cleaned))], TOLERANCE
    )


@pytest.mark.usefixtures("either_plan")
def test_monthly_chi2_matches_reference(spark, odd_dir, odd_cleaned):
    dated_rows = [row for row in odd_cleaned if row["order_date"]]
    by_month = by_hand.group_rows(dated_rows, lambda row: f"{row['order_date']:%Y-%m}")
    expected = [
        (month, *by_hand.chi_square(get_value_pairs(rows)))
        for month, rows in by_month.items()
    ]
    assert_rows(significance.monthly_chi2_tests(spark, odd_dir), expected, TOLERANCE)


@pytest.mark.usefixtures("either_plan")
def test_column_pair_associations_match_reference(spark, odd_dir, odd_cleaned):
    expected = [
        (*columns, *by_hand.chi_square(get_value_pairs(odd_cleaned, *columns)))
        for columns in combinations(association.CATEGORICAL_COLUMNS, 2)
    ]
    assert_rows(
        significance.column_pair_associations(spark, odd_dir), expected, TOLERANCE
    )


def test_column_pair_without_complete_cases_is_still_reported(spark):
    df = frame(spark, [make_order(1, 1.0, product_name=None)], "order_rows")
    result_df = association.compute_column_associations(df, ["region", "product_name"])
    assert_rows(result_df, [("region", "product_name", 0, None, 0, None, None, None)])


def test_ttest_interpretation_never_claims_equal_means(spark):
    df = regions(spark, a=[1.0, 2.0, 3.0], b=[1.0, 2.0, 4.0], c=[50.0, 51.0, 52.0])
    nonsignificant_row, significant_row = (
        compare_two_groups(df, ("a", other)).first() for other in "bc"
    )
    assert (nonsignificant_row.significant, significant_row.significant) == (
        False,
        True,
    )
    assert (
        "0.05" in nonsignificant_row.interpretation
        and "0.05" in significant_row.interpretation
    )
    assert "증거를 찾지 못했습니다" in nonsignificant_row.interpretation
    assert "증명된 것이 아니라" in nonsignificant_row.interpretation
    assert "차이가 있다고 판단합니다" in significant_row.interpretation


def test_chi2_interpretation_never_claims_independence(spark):
    nonsignificant_row = association.chi_square_test(
        table(spark, [[3, 7, 11], [9, 21, 33]])
    ).first()
    significant_row = association.chi_square_test(
        table(spark, [[9, 0], [0, 9]])
    ).first()
    assert nonsignificant_row[:6] == (84, 0.0, 2, 1.0, 0.0, False)
    assert (
        significant_row.statistic,
        significant_row.cramers_v,
        significant_row.associated,
    ) == (18, 1, True)
    assert (
        "0.05" in nonsignificant_row.interpretation
        and "0.05" in significant_row.interpretation
    )
    assert "찾지 못했습니다" in nonsignificant_row.interpretation
    assert "증명된 것이 아니라" in nonsignificant_row.interpretation
    assert "찾지 못했습니다" not in significant_row.interpretation


@pytest.mark.parametrize(
    ("other", "complaint"),
    [("x", "existing: 'a', 'b', 'c'"), ("b", "at least two"), ("c", "vary in neither")],
)
def test_undefined_ttest_raises_descriptive_error(spark, other, complaint):
    with pytest.raises(UnusableDataError, match=complaint):
        compare_two_groups(
            regions(spark, a=[1.0, 1.0], b=[5.0], c=[2.0, 2.0]), ("a", other)
        )


def test_unknown_group_error_writes_long_group_list_to_parquet(spark):
    with pytest.raises(UnusableDataError, match="all 150 are listed in") as exc_info:
        compare_two_groups(
            regions(spark, **{f"r{n}": [1.0] for n in range(150)}), ("x", "y")
        )
    assert (
        spark.read.parquet(str(exc_info.value).rpartition(" in ")[2]).distinct().count()
        == 150
    )


@pytest.mark.parametrize("counts", [[[3, 4]], [[3], [4]], []])
def test_chi2_rejects_contingency_table_smaller_than_2x2(spark, counts):
    with pytest.raises(UnusableDataError, match="too small"):
        association.chi_square_test(table(spark, counts))
