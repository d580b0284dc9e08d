"""Aggregated chart data in long format, readable by any plotting tool."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.operators.joins import with_group_aggregates
from tillsift.operators.staging import stage
from tillsift.schema import GROUP_COLUMNS


def _to_chart_data(chart_name: str, points: DataFrame) -> DataFrame:
    """Add the chart name and each point's value relative to the mean of its series.

    On separate auto-scaled axes, a line that moves by 1% looks as volatile as one that moves by
    10%. Normalizing by the mean puts all series on one scale.
    """
    with_means = with_group_aggregates(
        stage(points), ["series"], usual=F.avg("y")
    ).frame
    return with_means.selectExpr(
        f"'{chart_name}' AS chart",
        "series",
        "x",
        "y",
        "try_divide(y, usual) AS relative",
    )


def build_group_bars(totals: DataFrame) -> DataFrame:
    """Build bar chart data for revenue by region, with one series per category."""
    return _to_chart_data(
        "groups", totals.selectExpr("category AS series", "region AS x", "total AS y")
    )


def _build_monthly_points(monthly_totals: DataFrame) -> DataFrame:
    points = monthly_totals.unpivot("month", ["total", "daily_avg"], "series", "y")
    return points.withColumnRenamed("month", "x")


def build_monthly_lines(monthly_totals: DataFrame) -> DataFrame:
    """Build line chart data for the monthly total and the daily average."""
    return _to_chart_data("monthly", _build_monthly_points(monthly_totals))


def build_overview_panels(
    bins: DataFrame,
    density_curve: DataFrame,
    monthly_totals: DataFrame,
    regions: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Build the data for a four-panel overview: panel, series, x_label or x_value, and y.

    The panels are the amount histogram with its density curve, the monthly trend, a box plot per
    region from its amount summary statistics, and revenue by category.
    """
    region_col, category_col = GROUP_COLUMNS
    box_stats = regions.unpivot(
        region_col, ["min", "q1", "median", "q3", "max"], "series", "y"
    )
    panels = [
        bins.selectExpr(
            "'amounts'", "'histogram'", "NULL", "(bin_start + bin_end) / 2", "density"
        ),
        density_curve.selectExpr("'amounts'", "'density'", "NULL", "x", "density"),
        _build_monthly_points(monthly_totals).selectExpr(
            "'months'", "series", "x", "NULL", "y"
        ),
        box_stats.selectExpr("'regions'", "series", region_col, "NULL", "y"),
        categories.selectExpr("'categories'", "'total'", category_col, "NULL", "total"),
    ]
    return reduce(DataFrame.union, panels).toDF(
        "panel", "series", "x_label", "x_value", "y"
    )
