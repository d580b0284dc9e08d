"""Three independent strategies for computing an export's group totals, whose results must match.

eager  DataFrame API on the loaded table
lazy   DataFrame API directly on the raw CSV, parsing only the three required columns
sql    a single SQL statement on the raw CSV
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.errors import VerificationError
from tillsift.operators.cleaning import clean
from tillsift.operators.comparison import Comparison, compare_results
from tillsift.operators.fences import Bounds
from tillsift.operators.staging import Sized, create_small_dataframe, stage
from tillsift.operators.totals import group_totals, group_totals_by_sql
from tillsift.session import run_concurrently
from tillsift.sources.exports import SalesExport

BASELINE = "eager"

EXECUTION_STRATEGIES: dict[
    str, Callable[[DataFrame, SalesExport, Bounds], DataFrame]
] = {
    BASELINE: lambda orders, export, bounds: group_totals(clean(orders, bounds)),
    "lazy": lambda orders, export, bounds: group_totals(clean(export.scan(), bounds)),
    "sql": lambda orders, export, bounds: group_totals_by_sql(export.scan(), bounds),
}


@dataclass(frozen=True)
class StrategyComparison:
    """The totals from each strategy and their comparisons against the baseline."""

    totals: Mapping[str, Sized]
    comparisons: Mapping[str, Comparison]

    def require(self, message_suffix: str = "") -> None:
        """Raise if any strategy differs from the baseline, naming a mismatched group and column."""
        reasons = [
            f"{name}: {c.reason}"
            for name, c in self.comparisons.items()
            if not c.matches
        ]
        if reasons:
            raise VerificationError(
                f"the routes disagree; {'; '.join(reasons)}{message_suffix}"
            )

    def table(self) -> DataFrame:
        """Return a DataFrame with one row per strategy."""
        comparisons = {BASELINE: Comparison(0, None), **self.comparisons}
        return create_small_dataframe(
            self.totals[BASELINE].frame.sparkSession,
            [
                (
                    name,
                    result.n_rows,
                    result.figures["kept_rows"],
                    result.figures["grand_total"],
                )
                + (comparisons[name].differing_groups, comparisons[name].matches)
                for name, result in self.totals.items()
            ],
            "route STRING, n_groups BIGINT, kept_rows BIGINT, grand_total DOUBLE, "
            "differing_groups BIGINT, matches BOOLEAN",
        )


def follow_routes(
    orders: DataFrame, export: SalesExport, bounds: Bounds
) -> StrategyComparison:
    """Run all strategies concurrently with the same bounds and compare their totals."""

    def run_strategy(name: str) -> Sized:
        df = EXECUTION_STRATEGIES[name](orders, export, bounds)
        return stage(df, kept_rows=F.sum("count"), grand_total=F.sum("total"))

    def compare(name: str) -> Comparison:
        return compare_results(totals[BASELINE].frame, totals[name].frame)

    def map_concurrently(func: Callable, names: list[str]) -> dict:
        return dict(
            zip(
                names,
                run_concurrently(export.spark, *(partial(func, x) for x in names)),
            )
        )

    export.check()
    totals = map_concurrently(run_strategy, list(EXECUTION_STRATEGIES))
    return StrategyComparison(
        totals,
        map_concurrently(
            compare, [name for name in EXECUTION_STRATEGIES if name != BASELINE]
        ),
    )
