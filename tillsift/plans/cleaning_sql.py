"""DuckDB reference queries for `cleaning`."""

from tillsift.plans.inputs_sql import CLEANING_CTES

CLEAN_ORDERS_TABLE = f"WITH {CLEANING_CTES} SELECT * FROM kept"

CLEANING_ACCOUNT = f"""
WITH {CLEANING_CTES},
counts AS (
    SELECT count(*) AS rows_before,
           count(*) FILTER (reason = 'missing') AS missing_removed,
           count(*) FILTER (reason IN ('below', 'above')) AS outlier_removed,
           count(reason) AS rows_removed,
           count(*) FILTER (reason IS NULL) AS rows_after,
           count(reason) / count(*) AS removed_share
    FROM judged
)
SELECT * EXCLUDE (n) FROM counts POSITIONAL JOIN fence
"""

REMOVED_ROWS_QUARANTINE = f"""
WITH {CLEANING_CTES}
SELECT * REPLACE (CASE WHEN reason != 'missing' THEN amount END AS amount)
FROM judged WHERE reason IS NOT NULL
"""

MONTHLY_CLEANING_ACCOUNT = f"""
WITH {CLEANING_CTES}
SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS month, region,
       count(*) AS rows_before,
       count(*) FILTER (reason = 'missing') AS missing_removed,
       count(*) FILTER (reason = 'below') AS below_removed,
       count(*) FILTER (reason = 'above') AS above_removed,
       count(*) FILTER (reason IS NULL) AS rows_after,
       coalesce(sum(amount) FILTER (reason IN ('below', 'above')), 0) AS outlier_total
FROM labelled GROUP BY ALL
"""
