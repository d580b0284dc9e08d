"""Revenue totals by group, their rankings, and breakdowns that explain those rankings."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.functions.labels import DEFAULT_LABELS, has_text
from tillsift.functions.money import won_label
from tillsift.functions.numbers import is_finite, sum_where
from tillsift.operators.cleaning import fill_missing_labels
from tillsift.operators.fences import Bounds
from tillsift.operators.ranking import (
    descending_order,
    top_n,
    with_ranks,
    with_running_sums,
)
from tillsift.operators.staging import stage
from tillsift.schema import GROUP_COLUMNS

TOP_N = 10

TOTALS_WITHIN_BOUNDS = """
SELECT coalesce(nullif(region, ''), :region) AS region,
       coalesce(nullif(category, ''), :category) AS category,
       sum(amount) AS total, avg(amount) AS mean, count(*) AS count
FROM {orders}
WHERE amount BETWEEN :lower AND :upper
GROUP BY 1, 2
"""

# Plain SQL can't check the input size before choosing a plan, so groups are ranked within narrow
# bands of their total, then offset by the number of groups in higher bands. Counting over all three
# aggregate columns keeps both references to `totals` identical, so that they share one scan.
RANKED_TOTALS_WITHIN_BOUNDS = f"""
WITH totals AS ({TOTALS_WITHIN_BOUNDS}),
banded AS (SELECT *, signum(total) * rint(log1p(abs(total)) * 64) AS band FROM totals),
bands AS (
    SELECT band, sum(count(total, mean, count)) OVER (ORDER BY band DESC) - count(*) AS groups_above
    FROM banded GROUP BY band
)
SELECT region, category, total, mean, count,
       int(groups_above
           + row_number() OVER (PARTITION BY band ORDER BY total DESC, region, category)) AS rank
FROM banded JOIN bands USING (band)
"""


def revenue_order(keys: Sequence[str] = GROUP_COLUMNS) -> list[Column]:
    """Return the sort order for all result tables: total descending, with ties broken by `keys`."""
    return descending_order("total", *keys)


def group_totals(
    df: DataFrame, keys: Sequence[str] = GROUP_COLUMNS, column: str = "amount"
) -> DataFrame:
    """Compute the total, mean and count of a column per group. Supports streaming input."""
    return df.groupBy(*keys).agg(
        F.sum(column).alias("total"),
        F.avg(column).alias("mean"),
        F.count(column).alias("count"),
    )


def group_totals_by_sql(
    orders: DataFrame,
    bounds: Bounds,
    labels: Mapping[str, str] = DEFAULT_LABELS,
    with_rank: bool = False,
) -> DataFrame:
    """Run the equivalent of cleaning, `group_totals` and optionally `ranked` as one SQL query."""
    statement = RANKED_TOTALS_WITHIN_BOUNDS if with_rank else TOTALS_WITHIN_BOUNDS
    parameters = {"lower": float(bounds.lower), "upper": float(bounds.upper), **labels}
    return orders.sparkSession.sql(statement, parameters, orders=orders)


def ranked(totals: DataFrame, keys: Sequence[str] = GROUP_COLUMNS) -> DataFrame:
    """Rank groups by revenue, returning rank, keys, total, mean and count, sorted by rank."""
    ranked_df = with_ranks(stage(totals), rank=revenue_order(keys))
    return ranked_df.select("rank", *keys, "total", "mean", "count").orderBy("rank")


def format_top_groups(totals: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top n region and category groups with human-readable currency labels."""
    labels = {"total_label": won_label("total"), "mean_label": won_label("mean")}
    return top_n(totals, revenue_order(), n).withColumns(labels)


def with_cumulative_share(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a BIGINT `rank` and the cumulative share of total revenue up to that rank."""
    staged = stage(totals, revenue=F.sum("total"))
    summed = with_running_sums(
        staged, revenue_order(keys), rank=F.lit(1), so_far=F.col("total")
    )
    share = F.try_divide("so_far", F.lit(staged.figures["revenue"])).alias(
        "running_share"
    )
    return summed.frame.select(*keys, "rank", "total", "mean", "count", share)


def compare_volume_and_order_value(
    totals: DataFrame, keys: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Break down each group's revenue into indexes and ranks of volume and average order value."""
    staged = stage(
        totals, usual_count=F.avg("count"), usual_mean=F.expr("sum(total) / sum(count)")
    )
    measures = ("total", "count", "mean")
    orderings = {
        f"{measure}_rank": descending_order(measure, *keys) for measure in measures
    }
    return with_ranks(staged, **orderings).select(
        *totals.columns,
        F.try_divide("count", F.lit(staged.figures["usual_count"])).alias(
            "volume_index"
        ),
        F.try_divide("mean", F.lit(staged.figures["usual_mean"])).alias("ticket_index"),
        *orderings,
    )


def compute_mean_spread(totals: DataFrame, n: int = TOP_N) -> DataFrame:
    """Compute the relative range of mean amounts across regions, categories and the top n groups."""
    groups = stage(totals).frame
    pooled_mean = F.expr("sum(total) / sum(count) AS mean")
    scopes = {key: groups.groupBy(key).agg(pooled_mean) for key in GROUP_COLUMNS}
    scopes["top_groups"] = groups.orderBy(*revenue_order()).limit(n)
    spreads = [
        means.selectExpr(
            f"'{scope}' AS scope",
            "count(*) AS n_groups",
            "min(mean) AS min_mean",
            "max(mean) AS max_mean",
            "if(min(mean) > 0, (max(mean) - min(mean)) / min(mean), NULL) AS spread",
        )
        for scope, means in scopes.items()
    ]
    return reduce(DataFrame.union, spreads)


def measure_outlier_effect(orders: DataFrame, bounds: Bounds) -> DataFrame:
    """Compare group count, total, mean and rank before (raw) and after (kept) outlier removal."""
    in_bounds = bounds.contain()
    group_stats = (
        fill_missing_labels(orders.where(is_finite("amount")))
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.count("*").alias("raw_count"),
            F.sum("amount").alias("raw_total"),
            F.count_if(in_bounds).alias("kept_count"),
            sum_where(in_bounds, "amount").alias("kept_total"),
        )
    )
    prefixes = ("raw", "kept")
    orderings = {
        f"{prefix}_rank": descending_order(f"{prefix}_total", *GROUP_COLUMNS)
        for prefix in prefixes
    }
    templates = (
        "{0}_count",
        "{0}_total",
        "try_divide({0}_total, {0}_count) AS {0}_mean",
        "{0}_rank",
    )
    return with_ranks(stage(group_stats), **orderings).selectExpr(
        *GROUP_COLUMNS,
        *(template.format(prefix) for prefix in prefixes for template in templates),
    )


def revenue_by_missing_label(orders: DataFrame) -> DataFrame:
    """Break down revenue by whether region and category are missing. Always returns four rows.

    Expects orders whose missing labels have not been filled yet.
    """
    flags = [f"{key}_missing" for key in GROUP_COLUMNS]
    flagged = orders.select(*(~has_text(key) for key in GROUP_COLUMNS), "amount")
    values_sql = ", ".join(
        f"({a}, {b}, double(NULL))" for a, b in product((False, True), repeat=2)
    )
    all_combinations = orders.sparkSession.sql(f"VALUES {values_sql}")
    return group_totals(
        flagged.union(all_combinations).toDF(*flags, "amount"), flags
    ).selectExpr(
        *flags,
        "count",
        "coalesce(total, 0) AS total",
        "try_divide(coalesce(total, 0), sum(total) OVER ()) AS share",
    )
