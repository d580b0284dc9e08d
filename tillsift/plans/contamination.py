"""Audit and repair inflated amounts, which are many times larger than quantity * unit_price."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.jobs.repair import repair_orders
from tillsift.operators import contamination
from tillsift.plans.inputs import load_orders_and_fence
from tillsift.sources.storage import make_work_dir_path
from tillsift.sources.tables import read_orders


def contamination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many amounts are inflated, and by how much."""
    return contamination.audit_inflated_amounts(read_orders(spark, data_dir))


def contamination_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down inflated amounts by region, category, payment method, product and month."""
    return contamination.audit_by_segment(read_orders(spark, data_dir))


def contamination_vs_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inflated orders that the IQR fence misses and the valid orders that it removes."""
    return contamination.compare_with_fence(*load_orders_and_fence(spark, data_dir))


def fence_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 1.5 IQR multiplier with alternatives by inflated and other rows removed."""
    return contamination.sweep_fence_factors(*load_orders_and_fence(spark, data_dir))


def amount_repair_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair missing and inflated amounts, and compare repaired with IQR-filtered revenue."""
    return repair_orders(
        read_orders(spark, data_dir), output or make_work_dir_path(spark, "repair")
    )
