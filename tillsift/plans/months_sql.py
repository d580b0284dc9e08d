"""DuckDB SQL equivalents of the `months` plans."""

from tillsift.plans.inputs_sql import CLEANING_CTES

MONTHLY_AGGREGATES = """
    strftime(order_date, '%Y-%m') AS month, sum(amount) AS total, count(*) AS count,
    max(day(last_day(order_date)))::INT AS n_days, total / n_days AS daily_avg"""

_VARIATION_AGGREGATES = """
    stddev_samp(total) / nullif(avg(total), 0) AS cv_total,
    stddev_samp(daily_avg) / nullif(avg(daily_avg), 0) AS cv_daily"""

MONTHLY_TREND = f"""
WITH {CLEANING_CTES} SELECT {MONTHLY_AGGREGATES} FROM kept WHERE order_date IS NOT NULL GROUP BY 1
"""

MONTHLY_VARIATION = f"""
SELECT count(*) AS n_months, avg(total) AS mean_total, avg(daily_avg) AS mean_daily, {_VARIATION_AGGREGATES}
FROM ({MONTHLY_TREND})
"""

LOWEST_MONTHS = f"""
SELECT (row_number() OVER (ORDER BY total, month))::INT AS rank, month, total, n_days, daily_avg,
       (row_number() OVER (ORDER BY daily_avg, month))::INT AS daily_rank
FROM ({MONTHLY_TREND}) QUALIFY rank <= 3
"""

GROUP_MONTHLY_VARIATION = f"""
WITH {CLEANING_CTES},
months AS (
    SELECT region, category, {MONTHLY_AGGREGATES} FROM kept WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT region, category, count(*) AS n_months, {_VARIATION_AGGREGATES},
       first(month ORDER BY total, month) AS lowest_total_month,
       first(month ORDER BY daily_avg, month) AS lowest_daily_month
FROM months GROUP BY region, category
"""
