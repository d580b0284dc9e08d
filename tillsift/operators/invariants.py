"""Five invariants that a table of group totals must satisfy for any input.

count_sum         the group counts sum to the number of rows that passed the filter
fence             the lower fence is below the upper fence
sorted            no total exceeds an earlier one
columns           the columns are region, category, total, mean and count
mean_times_count  each group's mean times its count equals its total
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsift.errors import VerificationError
from tillsift.functions.numbers import RELATIVE_TOLERANCE, nan_as_null
from tillsift.operators.fences import Bounds
from tillsift.operators.staging import create_small_dataframe
from tillsift.schema import RESULT_COLUMNS

# Line numbers are 32-bit, so this caps both lines per chunk and chunks per run at 65,536.
CHUNK_BITS = 16

_REQUIRED_COLUMNS_EXPR = f"array{RESULT_COLUMNS}"
_COLUMN_NAMES_EXPR = "coalesce(column_names, array())"

# Check name -> (actual value, comparison operator, expected value, message template).
_CHECKS = {
    "count_sum": (
        "coalesce(counted, 0)",
        "=",
        "kept_rows",
        "counts add up to %s, kept rows: %s",
    ),
    "fence": (
        "lower_fence",
        "<",
        "upper_fence",
        "the lower fence %s must be below the upper %s",
    ),
    "sorted": (
        "coalesce(unsorted, 0)",
        "=",
        "0",
        "%s totals exceed an earlier one, expected %s",
    ),
    "columns": (
        f"size(array_except({_COLUMN_NAMES_EXPR}, {_REQUIRED_COLUMNS_EXPR})) + size(array_except({_REQUIRED_COLUMNS_EXPR}, {_COLUMN_NAMES_EXPR}))",
        "=",
        "0",
        "%s column names are missing or unknown, expected %s",
    ),
    "mean_times_count": (
        "coalesce(inconsistent, 0)",
        "=",
        "0",
        "in %s groups mean times count is not the total, expected %s",
    ),
}


def find_violations(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per submitted run and failed check, with the actual and expected values."""
    run_stats = runs.join(_compute_line_stats(lines), "run_id", "left").withColumns(
        {bound: nan_as_null(bound) for bound in ("lower_fence", "upper_fence")}
    )
    check_structs = ", ".join(
        f"""struct('{name}' AS check_name, double({actual}) AS actual,
                   double({expected}) AS expected,
                   format_string('{template}', {actual}, {expected}) AS message,
                   {actual} {operator} {expected} AS holds)"""
        for name, (actual, operator, expected, template) in _CHECKS.items()
    )
    check_results = run_stats.selectExpr("run_id", f"inline(array({check_structs}))")
    return check_results.where("holds IS NOT TRUE").drop("holds")


def _compute_line_stats(lines: DataFrame) -> DataFrame:
    """Compute each run's total order count and its numbers of unsorted and inconsistent lines.

    The running minimum of earlier totals is computed within chunks of lines and then across a
    run's chunks, so a run of any length is distributed over many tasks.
    """
    lines = lines.withColumns(
        {
            "total": nan_as_null("total"),
            "mean": nan_as_null("mean"),
            "chunk": F.shiftright("row_no", CHUNK_BITS),
        }
    )
    preceding = (Window.unboundedPreceding, -1)
    line_window = (
        Window.partitionBy("run_id", "chunk").orderBy("row_no").rowsBetween(*preceding)
    )
    chunk_window = Window.partitionBy("run_id").orderBy("chunk").rowsBetween(*preceding)
    prior_chunk_mins = lines.groupBy("run_id", "chunk").agg(
        F.min(F.min("total")).over(chunk_window).alias("lowest_before")
    )
    is_consistent = (
        "mean * order_count = total "
        f"OR abs(mean * order_count - total) <= {RELATIVE_TOLERANCE} * abs(total)"
    )
    return (
        lines.withColumn("lowest_within", F.min("total").over(line_window))
        .join(
            prior_chunk_mins.where("lowest_before IS NOT NULL"),
            ["run_id", "chunk"],
            "left",
        )
        .groupBy("run_id")
        .agg(
            F.expr("sum(CAST(order_count AS DECIMAL(19, 0))) AS counted"),
            F.expr("count_if(total > least(lowest_within, lowest_before)) AS unsorted"),
            F.expr(f"count_if(({is_consistent}) IS NOT TRUE) AS inconsistent"),
        )
    )


def verify_result(result: DataFrame, bounds: Bounds, kept_rows: int) -> None:
    """Check one table of totals with a `rank` column, raising an error listing any violations."""
    columns = [name for name in result.columns if name != "rank"]
    run = create_small_dataframe(
        result.sparkSession,
        [(0, float(bounds.lower), float(bounds.upper), kept_rows, columns)],
        "run_id INT, lower_fence DOUBLE, upper_fence DOUBLE, kept_rows BIGINT, "
        "column_names ARRAY<STRING>",
    )
    missing_cols = {
        name: F.expr("double(NULL)") for name in RESULT_COLUMNS if name not in columns
    }
    lines = result.withColumns({**missing_cols, "run_id": F.lit(0)})
    lines = lines.withColumnsRenamed({"rank": "row_no", "count": "order_count"})
    violations = find_violations(run, lines).collect()
    if violations:
        raise VerificationError(
            "; ".join(f"{row.check_name}: {row.message}" for row in violations)
        )
