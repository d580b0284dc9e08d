"""DuckDB reference queries for the exact results in `fences`."""

from tillsift.plans.inputs_sql import CLEANING_CTES, fence_aggregates_sql

AMOUNT_IQR_BOUNDS = f"WITH {CLEANING_CTES} SELECT * FROM fence"

EXACT_AMOUNT_PERCENTILES = f"""
WITH found AS (
    SELECT quantile_cont(amount, {[pct / 100 for pct in range(101)]}) AS percentiles
    FROM order_rows WHERE isfinite(amount)
)
SELECT (generate_subscripts(percentiles, 1) - 1)::INT AS pct, unnest(percentiles) AS value
FROM found
"""

ITERATED_IQR_FENCE = """
WITH RECURSIVE remaining(round_no, amounts) AS (
    SELECT 1, list(amount) FROM order_rows WHERE isfinite(amount) HAVING count(*) > 0
    UNION ALL
    SELECT round_no + 1, inside
    FROM (
        SELECT *, [x FOR x IN amounts IF x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)]
            AS inside
        FROM (
            SELECT *, list_aggregate(amounts, 'quantile_cont', 0.25) AS q1,
                      list_aggregate(amounts, 'quantile_cont', 0.75) AS q3
            FROM remaining
        )
    )
    WHERE len(inside) < len(amounts)
),
flat AS (SELECT round_no, unnest(amounts) AS amount FROM remaining),
fences AS (
    SELECT round_no, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM flat GROUP BY round_no
)
SELECT round_no, count(*) AS rows_before, q1, q3, lower, upper,
       count(*) FILTER (amount NOT BETWEEN lower AND upper) AS rows_removed
FROM flat JOIN fences USING (round_no) GROUP BY ALL
"""

PRODUCT_IQR_BOUNDS = f"""
WITH amounts AS (SELECT * FROM order_rows WHERE isfinite(amount) AND product_name != ''),
fences AS (SELECT product_name, {fence_aggregates_sql("amount")} FROM amounts GROUP BY product_name)
SELECT product_name, n, q1, q3, lower, upper,
       count(*) FILTER (amount NOT BETWEEN lower AND upper) AS n_outliers,
       sum(amount) FILTER (amount BETWEEN lower AND upper) AS kept_total
FROM amounts JOIN fences USING (product_name) GROUP BY ALL
"""

TRAILING_FENCE_BY_MONTH = f"""
WITH amounts AS (
    SELECT date_trunc('month', order_date) AS first_day, amount
    FROM order_rows WHERE isfinite(amount) AND order_date IS NOT NULL
),
fences AS (
    SELECT months.first_day, {fence_aggregates_sql("amount")}
    FROM (SELECT DISTINCT first_day FROM amounts) AS months
    LEFT JOIN amounts ON date_diff('month', amounts.first_day, months.first_day) BETWEEN 1 AND 3
    GROUP BY months.first_day
)
SELECT strftime(first_day, '%Y-%m') AS month, count(*) AS n, fences.n AS n_history, lower, upper,
       sum((amount NOT BETWEEN lower AND upper)::INT)::BIGINT AS n_outliers
FROM amounts JOIN fences USING (first_day) GROUP BY ALL
"""

EVENT_VALUE_FENCES = f"""
WITH typed AS (
    SELECT coalesce(nullif(event_type, ''), '미분류') AS event_type,
           CASE WHEN isfinite(value) THEN value END AS value
    FROM events
),
fences AS (SELECT event_type, {fence_aggregates_sql("value")} FROM typed GROUP BY event_type)
SELECT event_type, count(*) AS rows_before, count(*) - count(value) AS missing_removed,
       count(*) FILTER (value NOT BETWEEN lower AND upper) AS outlier_removed, lower, upper,
       count(*) FILTER (value BETWEEN lower AND upper) AS count,
       sum(value) FILTER (value BETWEEN lower AND upper) AS total,
       avg(value) FILTER (value BETWEEN lower AND upper) AS mean
FROM typed JOIN fences USING (event_type) GROUP BY ALL
"""
