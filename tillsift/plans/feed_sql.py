"""DuckDB reference queries for the final results of `feed`, treating all messages as one batch."""

from tillsift.plans.inputs_sql import (
    CLEANING_CTES,
    IS_INFLATED,
    FILLED_LABEL_COLUMNS,
    AMOUNT_AGGREGATES,
    fence_aggregates_sql,
)
from tillsift.plans.months_sql import MONTHLY_AGGREGATES

_INSIDE = "amount BETWEEN (SELECT lower FROM fence) AND (SELECT upper FROM fence)"

_FEED = f"""{CLEANING_CTES},
messages AS (SELECT DISTINCT ON (feed_id) * FROM order_feed),
latest AS (
    SELECT * EXCLUDE (feed_id, sent_at), feed_id, sent_at,
           count(*) OVER (PARTITION BY order_id) AS n_versions
    FROM messages
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, feed_id DESC) = 1
),
merged AS (
    SELECT *, 'unchanged' AS origin FROM order_rows ANTI JOIN latest USING (order_id)
    UNION ALL
    SELECT * EXCLUDE (feed_id, sent_at, n_versions),
           if(order_id IN (SELECT order_id FROM order_rows), 'updated', 'inserted')
    FROM latest
)"""

STREAM_GROUP_TOTALS = f"""
WITH {_FEED} SELECT {FILLED_LABEL_COLUMNS}, {AMOUNT_AGGREGATES} FROM messages WHERE {_INSIDE} GROUP BY ALL
"""

STREAM_DAILY_TOTALS = f"""
WITH {_FEED},
dated AS (
    SELECT *, make_timestamp(epoch_us(sent_at))::DATE - order_date > 7 AS late
    FROM messages WHERE {_INSIDE} AND order_date IS NOT NULL
)
SELECT order_date, count(*) FILTER (NOT late) AS on_time_count,
       coalesce(sum(amount) FILTER (NOT late), 0) AS on_time_total,
       count(*) FILTER (late) AS late_count, coalesce(sum(amount) FILTER (late), 0) AS late_total
FROM dated GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
WITH {_FEED},
windows AS (
    SELECT *, amount IS NULL OR isnan(amount) AS no_amount, {_INSIDE} AS inside,
           (floor(epoch(sent_at) / 21600)::BIGINT - unnest(range(4))) * 21600 AS start_second
    FROM messages
)
SELECT make_timestamp(start_second * 1000000) AS window_start, count(*) AS n_messages,
       count(*) FILTER (coalesce(region, '') = '') AS n_no_region,
       count(*) FILTER (coalesce(category, '') = '') AS n_no_category,
       count(*) FILTER (no_amount) AS n_no_amount,
       count(*) FILTER (NOT no_amount AND NOT inside) AS n_outliers,
       count(*) FILTER ({IS_INFLATED}) AS n_inflated
FROM windows GROUP BY ALL
"""

STREAM_LATEST_ORDERS = f"WITH {_FEED} SELECT * FROM latest"

MERGE_FEED_INTO_ORDERS = f"WITH {_FEED} SELECT * FROM merged"

STREAM_CORRECTED_MONTHLY_TREND = f"""
WITH {_FEED}
SELECT {MONTHLY_AGGREGATES} FROM merged WHERE {_INSIDE} AND order_date IS NOT NULL GROUP BY 1
"""

SUMMARY_RESTATEMENT_JOB = f"""
WITH {_FEED},
sides AS (
    SELECT -1 AS sign, order_id, {FILLED_LABEL_COLUMNS}, amount FROM order_rows WHERE NOT isnan(amount)
    UNION ALL
    SELECT 1, order_id, {FILLED_LABEL_COLUMNS}, amount FROM merged WHERE NOT isnan(amount)
),
fences AS (SELECT sign, {fence_aggregates_sql("amount")} FROM sides GROUP BY sign),
inside AS (
    SELECT *, order_id IN (SELECT order_id FROM order_rows) AS is_stored,
           order_id IN (SELECT order_id FROM order_feed) AS is_sent
    FROM sides JOIN fences USING (sign) WHERE amount BETWEEN lower AND upper
),
sums AS (
    SELECT sign, region, category, {AMOUNT_AGGREGATES},
           (row_number() OVER (PARTITION BY sign ORDER BY total DESC, region, category))::INT
               AS rank,
           sum(if(is_stored, 0, amount)) AS added,
           sum(if(is_stored AND is_sent, amount, 0)) AS corrected,
           sum(if(is_sent, 0, amount)) AS untouched
    FROM inside GROUP BY sign, region, category
)
SELECT region, category,
       sum(if(sign < 0, total, 0)) AS old_total, sum(if(sign > 0, total, 0)) AS new_total,
       max(if(sign < 0, count, 0)) AS old_count, max(if(sign > 0, count, 0)) AS new_count,
       max(rank) FILTER (sign < 0) AS old_rank, max(rank) FILTER (sign > 0) AS new_rank,
       sum(sign * added) AS added_change, sum(sign * corrected) AS corrected_change,
       sum(sign * untouched) AS fence_change
FROM sums GROUP BY ALL
"""
