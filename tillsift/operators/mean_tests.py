"""Welch's two-sample t-test with Cohen's d, for one pair of groups or for millions.

The test needs only each sample's size, mean and variance. A single partial aggregation computes
these summary statistics, and all other results are derived from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.errors import UnusableDataError
from tillsift.functions.distributions import student_two_tails
from tillsift.functions.numbers import sample_variance, zero_if_negligible
from tillsift.functions.verdicts import ALPHA, interpret_mean_difference
from tillsift.operators.joins import expand_by_position
from tillsift.operators.ranking import with_ranks
from tillsift.operators.staging import create_small_dataframe, stage
from tillsift.sources.storage import make_work_dir_path

# The retailer's two largest regions, which are compared by default.
COMPARED_REGIONS = ("가온", "누리")

SIDES = ("a", "b")
SAMPLE_COLUMNS = ("n_a", "n_b", "mean_a", "mean_b")
TEST_COLUMNS = (
    *SAMPLE_COLUMNS,
    "statistic",
    "dof",
    "pvalue",
    "cohens_d",
    "significant",
)

_MOMENTS = ("n", "mean", "variance")
_MAX_LISTED_GROUPS = 100


def _moments(value: Column, suffix: str = "") -> list[Column]:
    aggregates = (F.count(value), F.avg(value), sample_variance(value))
    return [agg.alias(name + suffix) for name, agg in zip(_MOMENTS, aggregates)]


def _select_two_groups(df: DataFrame, by: str, groups: Sequence[str]) -> DataFrame:
    """Filter to the two groups and copy each amount into its group's column, `a` or `b`."""
    group = F.col(by)
    amounts = {
        side: F.when(group == name, F.col("amount"))
        for side, name in zip(SIDES, groups)
    }
    return df.where(group.isin(*groups)).withColumns(amounts)


def _summarize_two_samples(
    df: DataFrame, by: str, groups: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    aggregates = [agg for side in SIDES for agg in _moments(F.col(side), f"_{side}")]
    return _select_two_groups(df, by, groups).groupBy(*keys).agg(*aggregates)


def welch_test(sample_stats: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add Welch's t-test results to rows with n, mean and variance for samples a and b.

    Results are null if either sample has fewer than two values or both have zero variance.
    """
    sq_error_a = "try_divide(variance_a, n_a)"
    sq_error_b = "try_divide(variance_b, n_b)"
    pooled_variance = (
        "try_divide((n_a - 1) * variance_a + (n_b - 1) * variance_b, n_a + n_b - 2)"
    )
    dof = (
        f"try_divide(pow({sq_error_a} + {sq_error_b}, 2), "
        f"try_divide(pow({sq_error_a}, 2), n_a - 1) + try_divide(pow({sq_error_b}, 2), n_b - 1))"
    )

    def standardize_mean_diff(variance: str) -> Column:
        return zero_if_negligible(
            F.expr(f"try_divide(mean_a - mean_b, sqrt({variance}))")
        )

    test_columns = {
        "statistic": standardize_mean_diff(f"{sq_error_a} + {sq_error_b}"),
        "dof": F.expr(dof),
        "cohens_d": standardize_mean_diff(pooled_variance),
    }
    return (
        sample_stats.withColumns(test_columns)
        .withColumn("pvalue", student_two_tails("statistic", "dof"))
        .withColumns(
            {
                "pvalue": zero_if_negligible("pvalue"),
                "significant": F.col("pvalue") < alpha,
            }
        )
    )


def compare_two_groups(
    clean_orders: DataFrame,
    groups: Sequence[str] = COMPARED_REGIONS,
    by: str = "region",
    alpha: float = ALPHA,
) -> DataFrame:
    """Return one row with the t-test of two groups' amounts and its `interpretation`.

    Raises `UnusableDataError` if the test is undefined.
    """
    summaries = clean_orders.groupBy(by).agg(*_moments(F.col("amount")))
    return compare_summaries(summaries, groups, by, alpha)


def compare_summaries(
    summaries: DataFrame,
    groups: Sequence[str] = COMPARED_REGIONS,
    by: str = "region",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run the `compare_two_groups` test from each group's `n`, `mean` and sample `variance`."""
    group_stats = {
        row[by]: row for row in summaries.where(F.col(by).isin(*groups)).collect()
    }
    for name in groups:
        if name not in group_stats or group_stats[name].n == 0:
            raise UnusableDataError(
                f"no row has {by} {name!r}; existing: {_describe_available_groups(summaries, by)}"
            )
        if group_stats[name].n == 1:
            raise UnusableDataError(
                f"{by} {name!r} has one row, and a t-test needs at least two"
            )
    if not any(row.variance for row in group_stats.values()):
        raise UnusableDataError(
            f"the amounts vary in neither {groups[0]!r} nor {groups[1]!r}"
        )
    stats_row = [group_stats[name][moment] for name in groups for moment in _MOMENTS]
    schema_ddl = ", ".join(
        f"n_{x} BIGINT, mean_{x} DOUBLE, variance_{x} DOUBLE" for x in SIDES
    )
    result = welch_test(
        create_small_dataframe(summaries.sparkSession, [stats_row], schema_ddl), alpha
    )
    interpretation = interpret_mean_difference(*groups, alpha)
    return result.select(*TEST_COLUMNS, interpretation.alias("interpretation"))


def _describe_available_groups(df: DataFrame, by: str) -> str:
    """Format the group names for an error message.

    If there are too many to list, write them all to Parquet and include the path.
    """
    groups = stage(df.select(by).distinct())
    preview = ", ".join(
        repr(name) for (name,) in groups.frame.orderBy(by).take(_MAX_LISTED_GROUPS)
    )
    if groups.n_rows <= _MAX_LISTED_GROUPS:
        return preview
    path = make_work_dir_path(df.sparkSession, "existing-groups")
    groups.frame.write.parquet(path)
    return f"{preview} and more; all {groups.n_rows:,} are listed in {path}"


def compare_two_groups_within(
    clean_orders: DataFrame,
    keys: Sequence[str],
    groups: Sequence[str] = COMPARED_REGIONS,
    by: str = "region",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run the t-test for each key combination with at least two rows in both groups."""
    sample_stats = _summarize_two_samples(clean_orders, by, groups, keys).where(
        "n_a >= 2 AND n_b >= 2"
    )
    return welch_test(sample_stats, alpha).select(*keys, *TEST_COLUMNS)


def compare_pairwise(
    clean_orders: DataFrame, by: str = "region", alpha: float = ALPHA
) -> DataFrame:
    """Run the t-test for every pair of groups with at least two rows each.

    Sample a is the group whose name sorts first. Only aggregated moments are joined, not raw rows.
    """
    groups = stage(
        clean_orders.groupBy(by).agg(*_moments(F.col("amount"))).where("n >= 2")
    )
    ranked = with_ranks(groups, place=[by])
    side_a, side_b = (
        ranked.toDF(*(f"{name}_{side}" for name in ranked.columns)) for side in SIDES
    )
    n_pairs = groups.n_rows * (groups.n_rows - 1) // 2
    pairs = expand_by_position(side_b, side_a, "place_a", F.col("place_b") - 1, n_pairs)
    return welch_test(pairs, alpha).select(f"{by}_a", f"{by}_b", *TEST_COLUMNS)


def compute_daily_moments(
    clean_orders: DataFrame,
    date_col: str,
    groups: Sequence[str] = COMPARED_REGIONS,
    by: str = "region",
) -> DataFrame:
    """Compute both groups' daily statistics for `compare_to_date`. Supports streaming input."""
    aggregates = [
        F.expr(f"{function}({side}) AS {function}_{side}")
        for side in SIDES
        for function in ("count", "avg", "var_pop", "min", "max")
    ]
    return (
        _select_two_groups(clean_orders, by, groups).groupBy(date_col).agg(*aggregates)
    )


def compare_to_date(
    daily_moments: DataFrame, date_col: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a cumulative t-test for each day, using all data up to and including that day.

    The window holds only one row per calendar day. Daily means are merged as offsets from the
    first day's mean to avoid catastrophic cancellation in the variance.
    """
    window = f"OVER (ORDER BY `{date_col}`)"
    offsets, cumulative_exprs = [], []
    for side in SIDES:
        offsets.append(
            f"avg_{side} - first(avg_{side}, true) {window} AS offset_{side}"
        )
        n = f"sum(count_{side}) {window}"
        sum_squares = (
            f"sum(count_{side} * (var_pop_{side} + pow(offset_{side}, 2))) {window}"
        )
        correction = (
            f"try_divide(pow(sum(count_{side} * offset_{side}) {window}, 2), {n})"
        )
        has_variance = f"min(min_{side}) {window} < max(max_{side}) {window}"
        cumulative_exprs += [
            f"{n} AS n_{side}",
            f"try_divide(sum(count_{side} * avg_{side}) {window}, {n}) AS mean_{side}",
            f"CASE WHEN {has_variance} THEN try_divide({sum_squares} - {correction}, {n} - 1) "
            f"WHEN {n} > 1 THEN 0 END AS variance_{side}",
        ]
    sample_stats = daily_moments.selectExpr("*", *offsets).selectExpr(
        f"`{date_col}`", *cumulative_exprs
    )
    return welch_test(sample_stats, alpha).select(date_col, *TEST_COLUMNS)
