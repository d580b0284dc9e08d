"""DuckDB reference queries for the exact results in `charts`."""

from tillsift.plans.inputs_sql import CLEANING_CTES
from tillsift.plans.months_sql import MONTHLY_TREND

AMOUNT_HISTOGRAM = f"""
WITH {CLEANING_CTES},
extent AS (
    SELECT count(*) AS n, if(min(amount) = max(amount), 0.5, 0) AS margin,
           min(amount) - margin AS low, max(amount) + margin AS high, (high - low) / 50 AS width
    FROM kept
),
counts AS (
    SELECT least(floor(50 * (amount - (SELECT low FROM extent)) / (SELECT high - low FROM extent)),
                 49) AS bin,
           count(*) AS size
    FROM kept GROUP BY 1
)
SELECT bin::INT AS bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end,
       coalesce(size, 0) AS count, coalesce(size, 0) / (n * width) AS density
FROM (SELECT *, unnest(range(50)) AS bin FROM extent) LEFT JOIN counts USING (bin)
"""

CHART_DATA_EXPORT = f"""
WITH {CLEANING_CTES},
months AS ({MONTHLY_TREND}),
points AS (
    SELECT 'groups' AS chart, category AS series, region AS x, total AS y FROM totals
    UNION ALL SELECT 'monthly', 'total', month, total FROM months
    UNION ALL SELECT 'monthly', 'daily_avg', month, daily_avg FROM months
)
SELECT *, y / nullif(avg(y) OVER (PARTITION BY chart, series), 0) AS relative FROM points
"""
