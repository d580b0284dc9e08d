"""DuckDB SQL equivalent of `reports.summary_report_lines`."""

from tillsift.plans.cleaning_sql import CLEANING_ACCOUNT
from tillsift.plans.revenue_sql import REGION_CATEGORY_TOTALS

SUMMARY_REPORT_LINES = f"""
WITH account AS ({CLEANING_ACCOUNT})
SELECT unnest(['q1', 'q3', 'iqr', 'lower', 'upper']) AS item,
       format('{{:,.2f}}', unnest([q1, q3, iqr, lower, upper])) AS line
FROM account
UNION ALL
SELECT unnest(['rows_before', 'missing_removed', 'outlier_removed', 'rows_after']),
       format('{{:,}}', unnest([rows_before, missing_removed, outlier_removed, rows_after]))
FROM account
UNION ALL
SELECT 'top_' || rank,
       format('| {{}} | {{}} | {{}} | {{:,.2f}} | {{:,.2f}} | {{:,}} |',
              rank, region, category, total, mean, count)
FROM ({REGION_CATEGORY_TOTALS}) WHERE rank <= 10
"""
