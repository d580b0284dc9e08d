"""Enrich sales lines from a star schema with customer region and part category."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import Sized, measure
from tillsift.session import run_concurrently

# The join key and lookup column of each dimension table.
DIMENSIONS = {
    "part": ("p_partkey AS part_key", "p_type AS category"),
    "orders": ("o_orderkey AS orders_key", "o_custkey AS customer_key"),
    "customer": ("c_custkey AS customer_key", "c_nationkey AS nation_key"),
    "nation": ("n_nationkey AS nation_key", "n_regionkey AS region_key"),
    "region": ("r_regionkey AS region_key", "r_name AS region"),
}


def select_sales_lines(lineitem: DataFrame) -> DataFrame:
    """Select each line item's amount and dimension join keys."""
    return lineitem.selectExpr(
        "l_orderkey AS orders_key", "l_partkey AS part_key", "l_extendedprice AS amount"
    )


def measure_dimensions(tables: Mapping[str, DataFrame]) -> dict[str, Sized]:
    """Project and measure each dimension to choose between a broadcast and a shuffle join."""
    projected = [
        tables[name].selectExpr(*columns) for name, columns in DIMENSIONS.items()
    ]
    sizes = run_concurrently(
        projected[0].sparkSession, *(partial(measure, table) for table in projected)
    )
    return dict(zip(DIMENSIONS, sizes))


def with_dimensions(
    sales_lines: DataFrame, dimensions: Mapping[str, Sized]
) -> DataFrame:
    """Return each sales line's region, category and amount, with nulls for unmatched keys.

    Customers are joined to orders first, because there are fewer orders than sales lines.
    """
    part, orders, customer, nation, region = (dimensions[name] for name in DIMENSIONS)
    order_nations = lookup_join(orders.frame, customer, ["customer_key"], "left").drop(
        "customer_key"
    )
    lookups = {
        "orders_key": orders.bounding(order_nations),
        "part_key": part,
        "nation_key": nation,
        "region_key": region,
    }
    joined = sales_lines
    for join_key, table in lookups.items():
        key_source = sales_lines if join_key in sales_lines.columns else None
        joined = lookup_join(joined, table, [join_key], "left", key_source)
    return joined.select("region", "category", "amount")
