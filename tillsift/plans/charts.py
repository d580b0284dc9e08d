"""Chart data aggregated from the cleaned orders."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.jobs.runs import only_warning
from tillsift.operators import charts, density, monthly, profiling
from tillsift.operators.totals import group_totals
from tillsift.plans.inputs import load_cleaned_orders, published
from tillsift.session import run_concurrently
from tillsift.sources.storage import make_work_dir_path
from tillsift.sources.versions import VersionedTable


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of cleaned amounts with equal-width bins."""
    cleaned = load_cleaned_orders(spark, data_dir)
    return density.histogram(cleaned, density.compute_extent(cleaned))


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve of cleaned amounts."""
    cleaned = load_cleaned_orders(spark, data_dir)
    return density.density_curve(cleaned, density.compute_extent(cleaned))


def chart_data_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish data for the `groups` bar chart and, best effort, the `monthly` line chart."""
    output_dir = output or make_work_dir_path(spark, "chart-data")
    cleaned = load_cleaned_orders(spark, data_dir)

    def write_bars() -> DataFrame:
        return VersionedTable(spark, f"{output_dir}/groups").write(
            charts.build_group_bars(group_totals(cleaned))
        )

    def write_lines() -> DataFrame | None:
        points = charts.build_monthly_lines(monthly.trend(cleaned))
        with only_warning("the monthly chart"):
            return VersionedTable(spark, f"{output_dir}/monthly").write(points)
        return None

    bars, lines = run_concurrently(spark, write_bars, write_lines)
    return bars if lines is None else bars.union(lines)


def overview_panel_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish overview data: amount distribution, monthly trend, region box plots, category bars."""
    cleaned = load_cleaned_orders(spark, data_dir)
    extent, region_stats = run_concurrently(
        spark,
        lambda: density.compute_extent(cleaned),
        lambda: profiling.describe_by(cleaned, ["region"]),
    )
    panels = charts.build_overview_panels(
        density.histogram(cleaned, extent),
        density.density_curve(cleaned, extent),
        monthly.trend(cleaned),
        region_stats,
        group_totals(cleaned, ["category"]),
    )
    return published(panels, output, "overview")
