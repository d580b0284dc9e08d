"""DuckDB SQL equivalent of the `significance` contingency table. DuckDB cannot compute p-values."""

from tillsift.plans.inputs_sql import CLEANING_CTES

REGION_CATEGORY_CONTINGENCY = f"""
WITH {CLEANING_CTES},
regions AS (SELECT region, count(*) AS region_count FROM kept GROUP BY ALL),
categories AS (SELECT category, count(*) AS category_count FROM kept GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(category) FROM categories)) AS category FROM regions)
SELECT region, category, coalesce(totals.count, 0) AS observed, region_count, category_count,
       region_count::DOUBLE * category_count / sum(observed) OVER () AS expected,
       (observed - expected) ^ 2 / expected AS contribution
FROM grid JOIN categories USING (category) LEFT JOIN totals USING (region, category)
"""
