"""DuckDB SQL equivalents of the `profiles` plans that return exact results."""

from tillsift.plans.inputs_sql import CLEANING_CTES

_MISSING_VALUE_RULES = {
    "order_id": ("bigint", "false"),
    "order_date": ("date", "false"),
    "region": ("string", "region = ''"),
    "category": ("string", "category = ''"),
    "product_name": ("string", "product_name = ''"),
    "quantity": ("bigint", "false"),
    "unit_price": ("bigint", "false"),
    "payment_method": ("string", "payment_method = ''"),
    "customer_age": ("int", "false"),
    "customer_gender": ("string", "customer_gender = ''"),
    "amount": ("double", "isnan(amount)"),
}

_SUMMARY_AGGREGATES = """
    count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max"""

DATASET_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type, count(*) AS n_rows,
           count(*) FILTER ({name} IS NULL OR {missing_condition}) AS n_missing, n_rows - n_missing AS n_present
    FROM order_rows"""
    for ordinal, (name, (data_type, missing_condition)) in enumerate(
        _MISSING_VALUE_RULES.items(), start=1
    )
)

NUMERIC_DESCRIBE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {_SUMMARY_AGGREGATES}
    FROM (SELECT {name}::DOUBLE AS x FROM order_rows) WHERE isfinite(x)"""
    for name in ("order_id", "quantity", "unit_price", "customer_age", "amount")
)

GROUP_AMOUNT_DESCRIBE = f"""
WITH {CLEANING_CTES}
SELECT region, category, {_SUMMARY_AGGREGATES} FROM (SELECT *, amount AS x FROM kept) GROUP BY ALL
"""
