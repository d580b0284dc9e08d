"""Compare result tables: groups and counts must match exactly, and sums within a tolerance.

Both sides are unioned and aggregated by group rather than joined, so duplicate keys on both sides
can't cause fan-out, and null keys need no special handling.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillsift.functions.numbers import exceeds_tolerance, nan_as_null
from tillsift.operators.joins import lookup_join, lookup_join_many
from tillsift.operators.staging import Sized, stage
from tillsift.schema import GROUP_COLUMNS

BASELINE_TOOL = "eager"
SUBMITTED_FIELDS = ("total", "mean", "order_count")


class Comparison(NamedTuple):
    """The number of groups that differ between two tables, and a description of the first."""

    differing_groups: int | None
    reason: str | None

    @property
    def matches(self) -> bool:
        """Whether the tables match."""
        return self.reason is None


def find_differences(
    baseline: DataFrame, other: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per group and differing numeric field: keys, field, baseline_value, run_value.

    Doubles are compared with a tolerance, other types exactly. A group that is missing or
    duplicated on either side reports only the field 'rows', with each side's row count.
    """
    return _find_weighted_differences(
        baseline.withColumn("_lines", F.lit(1)), other, keys, fields
    )


def _find_weighted_differences(
    baseline: DataFrame, other: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Like `find_differences`, but each baseline row counts as `_lines` rows of its group."""
    combined = baseline.select(
        *keys, *fields, "_lines", F.expr("true AS is_baseline")
    ).union(other.select(*keys, *fields, F.lit(1), F.lit(False)))
    aggs = []
    for side, cond in (("baseline", "is_baseline"), ("run", "NOT is_baseline")):
        aggs.append(F.expr(f"sum(if({cond}, _lines, 0)) AS {side}_rows"))
        aggs += [
            F.expr(f"max(if({cond}, `{name}`, NULL)) AS `{side}_{name}`")
            for name in fields
        ]
    is_one_to_one = F.expr("baseline_rows = 1 AND run_rows = 1")

    def compare_field(name: str) -> Column:
        left = F.col(f"baseline_{name}")
        right = F.col(f"run_{name}")
        if name == "rows":
            differs = ~is_one_to_one
        elif isinstance(combined.schema[name].dataType, DoubleType):
            differs = is_one_to_one & exceeds_tolerance(left, right)
        else:
            differs = is_one_to_one & ~left.eqNullSafe(right)
        values = (
            left.cast("double").alias("left"),
            right.cast("double").alias("right"),
        )
        return F.struct(F.lit(name).alias("field"), *values, differs.alias("differs"))

    comparisons = F.inline(F.array(*map(compare_field, ("rows", *fields))))
    diffs = (
        combined.groupBy(*keys).agg(*aggs).select(*keys, comparisons).where("differs")
    )
    values = (
        nan_as_null("left").alias("baseline_value"),
        nan_as_null("right").alias("run_value"),
    )
    return diffs.select(*keys, "field", *values)


def compare_results(
    baseline: DataFrame, other: DataFrame, keys: Sequence[str] = GROUP_COLUMNS
) -> Comparison:
    """Compare two tables, ignoring row and column order."""
    if set(baseline.columns) != set(other.columns):
        return Comparison(
            None, f"the columns are {other.columns} instead of {baseline.columns}"
        )
    diffs = find_differences(
        baseline, other, keys, [c for c in baseline.columns if c not in keys]
    )
    n_groups, first = diffs.agg(
        F.count_distinct(F.struct(*keys)), F.min(F.struct("*"))
    ).first()
    if first is None:
        return Comparison(0, None)
    group = ", ".join(f"{key} {first[key]!r}" for key in keys)
    values = f"{first.run_value} instead of {first.baseline_value}"
    return Comparison(n_groups, f"{first.field} of {group} is {values}")


def _with_baselines(runs: DataFrame, *columns: str) -> Sized:
    """Join each non-baseline run to the id and given columns of its export's first baseline."""
    is_baseline = F.col("tool") == BASELINE_TOOL
    aggs = [
        F.expr(f"min_by({name}, run_id) AS baseline_{name}")
        for name in ("run_id", *columns)
    ]
    baselines = stage(runs.where(is_baseline).groupBy("export_id").agg(*aggs))
    other_runs = runs.where(~is_baseline).select("run_id", "export_id", *columns)
    return stage(lookup_join(other_runs, baselines, ["export_id"], "left"))


def _diff_against_baseline(pairs: Sized, condition: str, lines: DataFrame) -> DataFrame:
    """Return the differences for the run/baseline pairs that satisfy `condition`.

    Baseline groups are replicated per run. Each replicated group either matches a line of the run
    or is itself a difference, so the fan-out is bounded by the combined input and output size.
    """
    selected = pairs.frame.where(condition).select("run_id", "baseline_run_id")
    actual = lookup_join(
        lines, pairs.bounding(selected.select("run_id")), ["run_id"], "left_semi"
    )
    groups = lines.groupBy(
        F.col("run_id").alias("baseline_run_id"), *GROUP_COLUMNS
    ).agg(
        F.count("*").alias("_lines"),
        *(F.max(name).alias(name) for name in SUBMITTED_FIELDS),
    )
    expected = lookup_join_many(groups, pairs.bounding(selected), ["baseline_run_id"])
    return _find_weighted_differences(
        expected, actual, ["run_id", *GROUP_COLUMNS], SUBMITTED_FIELDS
    )


def find_submission_differences(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each submission's differences from its baseline: the group, field and both values."""
    return _diff_against_baseline(
        _with_baselines(runs), "baseline_run_id IS NOT NULL", lines
    )


def validate_submissions(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Report whether each submission matches its baseline, with the first reason if it doesn't.

    Only results with the same columns and the same number of lines are compared line by line.
    """
    line_counts = lines.groupBy("run_id").agg(F.count("*").alias("n_lines"))
    run_shapes = runs.join(line_counts, "run_id", "left").selectExpr(
        "run_id",
        "export_id",
        "tool",
        "sort_array(array_distinct(coalesce(column_names, array()))) AS names",
        "coalesce(n_lines, 0) AS n_lines",
    )
    pairs = _with_baselines(run_shapes, "names", "n_lines")
    diffs = _diff_against_baseline(
        pairs, "names = baseline_names AND n_lines = baseline_n_lines", lines
    )
    mismatches = diffs.groupBy("run_id").agg(
        F.expr("bool_or(field = 'rows') AS groups_differ")
    )
    reason = F.expr("""CASE WHEN baseline_run_id IS NULL THEN 'no_baseline'
                WHEN names != baseline_names THEN 'columns'
                WHEN n_lines != baseline_n_lines OR groups_differ THEN 'groups'
                WHEN groups_differ IS NOT NULL THEN 'values'
                ELSE 'match' END""")
    return pairs.frame.join(mismatches, "run_id", "left").select(
        "run_id",
        "export_id",
        "baseline_run_id",
        (reason == "match").alias("matches"),
        reason.alias("reason"),
    )
