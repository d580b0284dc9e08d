"""Tests that size-adaptive operators return the same result under every physical plan."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan, settings, to_tuples
from tillsift.operators.joins import null_safe_join, lookup_join, lookup_join_many
from tillsift.operators.ranking import descending_order, with_running_sums
from tillsift.operators.staging import create_small_dataframe, stage


def make_skewed_df(spark, n_rows, id_col="id"):
    """Build a DataFrame where a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(n_rows, numPartitions=12).selectExpr(key_expr, f"id AS {id_col}")


@pytest.fixture
def names(spark):
    rows = [(0, "hot"), (None, "none"), (4, "rare"), (-1, "unused")]
    return create_small_dataframe(spark, rows, "key BIGINT, name STRING")


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, names, how):
    fact_df = make_skewed_df(spark, 3_000)
    expected = to_tuples(null_safe_join(fact_df, names, ["key"], how))
    assert_rows(lookup_join(fact_df, stage(names), ["key"], how), expected)


@pytest.mark.usefixtures("tight_limits")
def test_hot_key_is_spread_across_partitions(spark, names):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(make_skewed_df(spark, 9_000), stage(names), ["key"])
        rows = joined_df.select("name", F.spark_partition_id()).collect()
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert len({partition_id for name, partition_id in rows if name == "hot"}) == 3


@pytest.mark.usefixtures("tight_limits")
def test_skew_on_both_sides_does_not_drop_or_duplicate_rows(spark):
    fact_df = make_skewed_df(spark, 600)
    lookup_df = make_skewed_df(spark, 450, "other")
    expected_df = null_safe_join(fact_df, lookup_df, ["key"], "inner")
    assert sorted(
        to_tuples(lookup_join_many(fact_df, stage(lookup_df), ["key"]).drop("key"))
    ) == sorted(to_tuples(expected_df.drop("key")))


@pytest.mark.usefixtures("either_plan")
def test_running_sums_follow_global_order_with_many_ties(spark):
    df = spark.range(500, numPartitions=4).selectExpr(
        "id", "greatest(id % 7, 3) - 4 AS total"
    )
    order = descending_order("total", "id")
    result = with_running_sums(stage(df), order, rank=F.lit(1), so_far=F.col("total"))
    sorted_rows = sorted(to_tuples(df), key=lambda row: (-row[1], row[0]))
    sums = accumulate(total for _, total in sorted_rows)
    assert_rows(
        result.frame, [(*row, n + 1, next(sums)) for n, row in enumerate(sorted_rows)]
    )


def test_stage_collects_metrics_and_uses_reliable_checkpoint(spark):
    staged = stage(
        spark.range(10).selectExpr("repeat('x', 1000) AS text"), longest=F.max("text")
    )
    assert (staged.n_rows, len(staged.figures["longest"])) == (10, 1_000)
    assert staged.n_bytes > 10_000
    assert b"ReliableCheckpointRDD" in staged.frame.rdd.toDebugString()


def test_stage_handles_empty_dataframe(spark):
    staged = stage(
        spark.range(10).where("false").groupBy("id").count(), most=F.max("count")
    )
    assert (staged.n_rows, staged.n_bytes, staged.figures) == (0, 0, {"most": None})
