"""DuckDB SQL for the expected results of successful `whole_jobs` runs."""

from tillsift.plans.inputs_sql import CLEANING_CTES
from tillsift.plans.revenue_sql import REGION_CATEGORY_TOTALS

SALES_SUMMARY_JOB = REGION_CATEGORY_TOTALS

AGGREGATE_ROUTE_AGREEMENT = f"""
WITH {CLEANING_CTES}
SELECT unnest(['eager', 'lazy', 'sql']) AS route, count(*) AS n_groups,
       sum(count)::BIGINT AS kept_rows, sum(total) AS grand_total,
       0::BIGINT AS differing_groups, true AS matches
FROM totals
"""

RUN_ALL_JOBS = f"""
WITH {CLEANING_CTES}
SELECT unnest(['report', 'group_totals', 'monthly_trend', 'chart_data', 'model']) AS deliverable,
       unnest(['summary', 'summary', 'study', 'study', 'study']) AS job, true AS present,
       count(*) AS kept_rows,
       unnest([NULL, count(DISTINCT [region, category]),
               count(DISTINCT strftime(order_date, '%Y-%m')), NULL, NULL]) AS n_rows
FROM kept
"""
