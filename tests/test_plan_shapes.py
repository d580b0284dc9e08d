"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from tests.support import get_physical_plan, settings
from tillsift.plans.catalogue import QUERIES


@pytest.fixture
def plan(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, odd_dir))


def test_top_groups_uses_predicate_pushdown_column_pruning_and_top_k(plan):
    plan_text = plan("top_groups")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(amount.*LessThanOrEqual\(amount",
        plan_text,
    )
    assert (
        "ReadSchema: struct<region:string,category:string,amount:double>" in plan_text
    )
    assert "partial_sum" in plan_text and "TakeOrderedAndProject" in plan_text


def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_products_per_group"))


@pytest.mark.parametrize("name", ["csv_file_gate", "per_file_cleaning_account"])
def test_per_file_checks_need_no_hash_shuffle_join_or_python_udf(plan, name):
    assert not re.search("hashpartitioning|Join|Python", plan(name))


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    "name", ["region_category_contingency", "pairwise_region_ttests", "amount_density"]
)
def test_grid_queries_avoid_cross_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoop|Python", plan(name))


@pytest.mark.usefixtures("tight_limits")
def test_large_product_ranking_partitions_windows_by_range(plan):
    partition_cols = re.findall(
        r"windowspecdefinition\((\w+)", plan("product_totals_ranked")
    )
    assert set(partition_cols) == {"_range"}


def test_ranking_sql_scans_orders_once(spark, odd_dir):
    df = QUERIES["totals_for_given_bounds_sql"](spark, odd_dir)
    df.collect()
    assert get_physical_plan(df).partition("Initial Plan")[0].count("FileScan") == 1
