"""Cross-tabulations and Pearson's chi-square test of association, with Cramér's V."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.errors import UnusableDataError
from tillsift.functions.distributions import chi_square_tail
from tillsift.functions.numbers import zero_if_negligible
from tillsift.functions.verdicts import ALPHA, interpret_association
from tillsift.operators.joins import (
    expand_by_position,
    null_safe_join,
    with_group_aggregates,
)
from tillsift.operators.ranking import with_ranks
from tillsift.operators.staging import create_small_dataframe, spread, stage
from tillsift.schema import GROUP_COLUMNS

CATEGORICAL_COLUMNS = (
    "region",
    "category",
    "payment_method",
    "customer_gender",
    "product_name",
)
TEST_COLUMNS = ("n", "statistic", "dof", "pvalue", "cramers_v", "associated")

# Maximum rounding error in the statistic of a perfectly proportional table, relative to n.
_ROUNDING_TOLERANCE = 1e-14


def build_contingency_table(
    df: DataFrame, columns: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return observed and expected counts for every combination of two columns' values."""
    first_col, second_col = columns
    count_cols = [f"{name}_count" for name in columns]
    cells = stage(
        df.groupBy(*columns).agg(F.count("*").alias("observed")), n=F.sum("observed")
    )
    row_totals, column_totals = (
        stage(cells.frame.groupBy(name).agg(F.sum("observed").alias(count_col)))
        for name, count_col in zip(columns, count_cols)
    )
    grid = expand_by_position(
        row_totals.frame,
        with_ranks(column_totals, place=[second_col]),
        "place",
        F.lit(column_totals.n_rows),
        row_totals.n_rows * column_totals.n_rows,
    )
    observed = F.coalesce("observed", F.lit(0))
    expected = (
        F.col(count_cols[0]).cast("double")
        * F.col(count_cols[1])
        / F.lit(cells.figures["n"])
    )
    return null_safe_join(grid, cells.frame, columns, "left").select(
        first_col,
        second_col,
        observed.alias("observed"),
        *count_cols,
        expected.alias("expected"),
        (F.pow(observed - expected, 2) / expected).alias("contribution"),
    )


def _compute_contingency_stats(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Compute each contingency table's n, chi-square statistic, `height` and `width`.

    The statistic equals n * sum(observed² / (row total * column total)) - n, to which empty cells
    add nothing. Cost therefore scales with the number of orders rather than height * width, even
    for a million products. It is cheapest with the lower-cardinality column first.
    """
    first_col, second_col = columns
    observed = F.count("*") if weight is None else F.sum(weight)
    cells = stage(df.groupBy(*keys, *columns).agg(observed.alias("observed")))
    cells = with_group_aggregates(
        cells, [*keys, first_col], line_n=F.sum("observed"), line_cells=F.count("*")
    )
    column_stats = cells.frame.groupBy(*keys, second_col).agg(
        F.expr("sum(observed) AS column_n"),
        F.expr("sum(pow(observed, 2) / line_n) / sum(observed) AS fit"),
        F.expr("sum(1 / line_cells) AS line_shares"),
    )
    phi_squared = F.sum("fit") - 1
    return column_stats.groupBy(*keys).agg(
        F.expr("coalesce(sum(column_n), 0) AS n"),
        F.when(phi_squared > _ROUNDING_TOLERANCE, F.sum("column_n") * phi_squared)
        .otherwise(0.0)
        .alias("statistic"),
        F.expr("coalesce(bigint(rint(sum(line_shares))), 0) AS height"),
        F.expr("count(*) AS width"),
    )


def _with_test_results(stats_df: DataFrame, alpha: float) -> DataFrame:
    """Add the test results. A table with one row or column gets dof 0 and nulls for the rest."""
    min_dim = "least(height, width)"
    result_exprs = {
        "dof": f"if({min_dim} > 1, (height - 1) * (width - 1), 0)",
        "statistic": f"if({min_dim} > 1, statistic, NULL)",
        "cramers_v": f"if({min_dim} > 1, sqrt(statistic / n / ({min_dim} - 1)), NULL)",
    }
    return (
        stats_df.withColumns(
            {name: F.expr(expr) for name, expr in result_exprs.items()}
        )
        .withColumn("pvalue", chi_square_tail("statistic", "dof"))
        .withColumns(
            {
                "pvalue": zero_if_negligible("pvalue"),
                "associated": F.col("pvalue") < alpha,
            }
        )
    )


def chi_square_tests(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = GROUP_COLUMNS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a chi-square test of two columns per group, without continuity correction."""
    results_df = _with_test_results(
        _compute_contingency_stats(df, columns, keys), alpha
    )
    return results_df.select(*keys, *TEST_COLUMNS)


def chi_square_test(
    df: DataFrame,
    columns: Sequence[str] = GROUP_COLUMNS,
    alpha: float = ALPHA,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row with the chi-square test of two columns and its `interpretation`.

    Raises if the test is undefined. For pre-aggregated input, `weight` gives each row's count.
    """
    stats_df = _compute_contingency_stats(df, columns, [], weight)
    stats = stats_df.first()
    if min(stats.height, stats.width) < 2:
        raise UnusableDataError(
            f"the table is too small for a chi-square test: {stats.height} value(s) of "
            f"{columns[0]} by {stats.width} of {columns[1]}"
        )
    collected_df = create_small_dataframe(
        df.sparkSession, [stats], stats_df.schema.toDDL()
    )
    interpretation = interpret_association(*columns, alpha)
    return _with_test_results(collected_df, alpha).select(
        *TEST_COLUMNS, interpretation.alias("interpretation")
    )


def compute_column_associations(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS, alpha: float = ALPHA
) -> DataFrame:
    """Test every pair of categorical columns in one scan, using rows where both are non-empty."""
    pairs = [(pair_id, *pair) for pair_id, pair in enumerate(combinations(columns, 2))]
    stack_args = ", ".join(f"{pair_id}, `{a}`, `{b}`" for pair_id, a, b in pairs)
    unpivoted_df = spread(df.select(*columns)).selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    )
    stats_df = _compute_contingency_stats(
        unpivoted_df.where("a != '' AND b != ''"), ["a", "b"], ["pair"]
    )
    pairs_df = create_small_dataframe(
        df.sparkSession, pairs, "pair INT, column_a STRING, column_b STRING"
    )
    stats_df = pairs_df.join(stats_df, "pair", "left").fillna(
        0, ["n", "height", "width"]
    )
    return _with_test_results(stats_df, alpha).select(
        "column_a", "column_b", *TEST_COLUMNS
    )
