"""DuckDB reference queries for the exact results in `modelling`."""

from tillsift.plans.inputs_sql import CLEANING_CTES

_PRICED_CTES = f"""{CLEANING_CTES},
priced AS (
    SELECT * REPLACE (coalesce(payment_method, '') AS payment_method)
    FROM kept WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
)"""

FEATURE_LEAKAGE_CHECK = f"""
WITH {CLEANING_CTES},
features AS (
    SELECT amount,
           unnest(['quantity', 'unit_price', 'customer_age', 'quantity_times_price']) AS feature,
           unnest([quantity, unit_price, customer_age, quantity::DOUBLE * unit_price]) AS x
    FROM kept
)
SELECT feature, count(x) AS n, nullif(corr(x, amount), 'NaN'::DOUBLE) AS correlation,
       correlation ^ 2 AS r2
FROM features GROUP BY feature
"""

INTERACTION_SHARE = f"""
WITH {_PRICED_CTES},
centred AS (
    SELECT *, (quantity - avg(quantity) OVER ()) * (unit_price - avg(unit_price) OVER ()) AS term
    FROM priced
)
SELECT count(*) AS n, avg(quantity) AS mean_quantity, avg(unit_price) AS mean_price,
       var_pop(quantity::DOUBLE * unit_price) AS product_variance,
       var_pop(term) AS interaction_variance,
       interaction_variance / nullif(product_variance, 0) AS share, 1 - share AS linear_ceiling
FROM centred
"""


def _standardize_sql(column: str) -> str:
    mean, std = (
        f"(SELECT {agg_func}({column}) FROM train)"
        for agg_func in ("avg", "stddev_samp")
    )
    return f"coalesce(({column} - {mean}) / nullif({std}, 0), 0)"


def _slot(column: str) -> str:
    levels = f"(SELECT list(DISTINCT {column} ORDER BY {column}) FROM train)"
    return f"(list_position({levels}, {column}) - 1)::INT"


PREPARED_FEATURES = f"""
WITH {_PRICED_CTES},
train AS (SELECT * FROM priced WHERE order_id % 5 != 0)
SELECT order_id, if(order_id % 5 = 0, 'test', 'train') AS split, amount,
       {_standardize_sql("quantity")} AS quantity_z, {_standardize_sql("unit_price")} AS unit_price_z,
       {_slot("region")} AS region_slot, {_slot("category")} AS category_slot,
       {_slot("payment_method")} AS payment_slot
FROM priced
"""
