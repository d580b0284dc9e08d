"""DuckDB SQL equivalents of the `revenue` plans."""

from tillsift.plans.inputs_sql import (
    CLEANING_CTES,
    FILLED_LABEL_COLUMNS,
    RANK_BY_TOTAL,
    AMOUNT_AGGREGATES,
    fence_aggregates_sql,
)


def _format_won_sql(value: str) -> str:
    return f"""
    CASE WHEN abs({value}) >= 1e12 THEN format('{{:,.2f}}조원', {value} / 1e12)
         WHEN abs({value}) >= 1e8 THEN format('{{:,.1f}}억원', {value} / 1e8)
         WHEN abs({value}) >= 1e4 THEN format('{{:,.1f}}만원', {value} / 1e4)
         ELSE format('{{:,.0f}}원', {value}) END"""


REGION_CATEGORY_TOTALS = (
    f"WITH {CLEANING_CTES} SELECT {RANK_BY_TOTAL} AS rank, * FROM totals"
)

TOP_GROUPS = f"""
SELECT *, {_format_won_sql("total")} AS total_label, {_format_won_sql("mean")} AS mean_label
FROM ({REGION_CATEGORY_TOTALS}) WHERE rank <= 10
"""

TOTALS_FOR_GIVEN_BOUNDS = f"""
SELECT *, {RANK_BY_TOTAL} AS rank
FROM (SELECT {FILLED_LABEL_COLUMNS}, {AMOUNT_AGGREGATES} FROM order_rows WHERE amount BETWEEN 0 AND 3780000 GROUP BY ALL)
"""

TOTALS_FOR_GIVEN_BOUNDS_SQL = TOTALS_FOR_GIVEN_BOUNDS

PRODUCT_TOTALS_RANKED = f"""
WITH {CLEANING_CTES},
products AS (SELECT product_name, {AMOUNT_AGGREGATES} FROM kept WHERE product_name != '' GROUP BY ALL)
SELECT product_name, row_number() OVER by_revenue AS rank, total, mean, count,
       sum(total) OVER by_revenue / nullif(sum(total) OVER (), 0) AS running_share
FROM products WINDOW by_revenue AS (ORDER BY total DESC, product_name)
"""

TOP_PRODUCTS_PER_GROUP = f"""
WITH {CLEANING_CTES},
products AS (
    SELECT region, category, product_name, {AMOUNT_AGGREGATES} FROM kept WHERE product_name != '' GROUP BY ALL
)
SELECT region, category,
       (row_number() OVER (PARTITION BY region, category ORDER BY total DESC, product_name))::INT
           AS rank,
       product_name, total, mean, count
FROM products QUALIFY rank <= 10
"""

VOLUME_VERSUS_TICKET = f"""
WITH {CLEANING_CTES}
SELECT *, count / avg(count) OVER () AS volume_index,
       mean / nullif((SELECT avg(amount) FROM kept), 0) AS ticket_index, {RANK_BY_TOTAL} AS total_rank,
       (row_number() OVER (ORDER BY count DESC, region, category))::INT AS count_rank,
       (row_number() OVER (ORDER BY mean DESC, region, category))::INT AS mean_rank
FROM totals
"""

GROUP_MEAN_SPREAD = f"""
WITH {CLEANING_CTES},
means AS (
    SELECT 'region' AS scope, avg(amount) AS mean FROM kept GROUP BY region
    UNION ALL SELECT 'category', avg(amount) FROM kept GROUP BY category
    UNION ALL (SELECT 'top_groups', mean FROM totals ORDER BY total DESC, region, category LIMIT 10)
)
SELECT scope, count(*) AS n_groups, min(mean) AS min_mean, max(mean) AS max_mean,
       CASE WHEN min_mean > 0 THEN (max_mean - min_mean) / min_mean END AS spread
FROM means GROUP BY scope
"""

OUTLIER_EFFECT_ON_TOTALS = f"""
WITH {CLEANING_CTES}
SELECT region, category, count(*) AS raw_count, sum(amount) AS raw_total, avg(amount) AS raw_mean,
       (row_number() OVER (ORDER BY raw_total DESC, region, category))::INT AS raw_rank,
       count(*) FILTER (reason IS NULL) AS kept_count,
       coalesce(sum(amount) FILTER (reason IS NULL), 0) AS kept_total,
       avg(amount) FILTER (reason IS NULL) AS kept_mean,
       (row_number() OVER (ORDER BY kept_total DESC, region, category))::INT AS kept_rank
FROM labelled WHERE isfinite(amount) GROUP BY region, category
"""

MISSING_LABEL_REVENUE = f"""
WITH {CLEANING_CTES},
inside AS (
    SELECT coalesce(region, '') = '' AS region_missing,
           coalesce(category, '') = '' AS category_missing, amount
    FROM judged WHERE reason IS NULL
),
cases(region_missing, category_missing) AS (
    VALUES (false, false), (false, true), (true, false), (true, true)
)
SELECT region_missing, category_missing, count(amount) AS count, coalesce(sum(amount), 0) AS total,
       coalesce(sum(amount), 0) / nullif((SELECT sum(amount) FROM inside), 0) AS share
FROM cases LEFT JOIN inside USING (region_missing, category_missing) GROUP BY 1, 2
"""

WAREHOUSE_REGION_TYPE_TOTALS = f"""
WITH fence AS (
    SELECT {fence_aggregates_sql("l_extendedprice")} FROM lineitem WHERE NOT isnan(l_extendedprice)
),
sales AS (
    SELECT r_name AS region, p_type AS category, l_extendedprice AS amount
    FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
    LEFT JOIN part ON l_partkey = p_partkey
    WHERE l_extendedprice BETWEEN (SELECT lower FROM fence) AND (SELECT upper FROM fence)
)
SELECT {RANK_BY_TOTAL} AS rank, * FROM (SELECT {FILLED_LABEL_COLUMNS}, {AMOUNT_AGGREGATES} FROM sales GROUP BY ALL)
"""

MONEY_LABELS = f"""
SELECT order_id, amount, {_format_won_sql("amount")} AS won_label, format('{{:,.2f}}', amount) AS plain_label
FROM order_rows WHERE isfinite(amount)
"""
