"""DuckDB reference queries for `contamination`."""

from tillsift.plans.inputs_sql import CLEANING_CTES, IS_INFLATED

_AMOUNT_CHECK_CTES = f"""{CLEANING_CTES},
checked AS (
    SELECT *, {IS_INFLATED} AS inflated, amount - quantity::DOUBLE * unit_price AS surplus,
           CASE WHEN isfinite(amount) THEN amount / nullif(quantity::DOUBLE * unit_price, 0) END
               AS ratio
    FROM labelled
)"""

CONTAMINATION_AUDIT = f"""
WITH {_AMOUNT_CHECK_CTES}
SELECT count(*) AS n_rows, count(ratio) AS n_checked, count(*) FILTER (inflated) AS n_inflated,
       n_inflated / nullif(n_rows, 0) AS share,
       min(ratio) FILTER (inflated) AS min_ratio, max(ratio) FILTER (inflated) AS max_ratio,
       coalesce(sum(surplus) FILTER (inflated), 0) AS excess
FROM checked
"""

CONTAMINATION_BY_SEGMENT = f"""
WITH {_AMOUNT_CHECK_CTES},
segments AS (
    SELECT inflated, surplus,
           unnest(['region', 'category', 'payment_method', 'product_name', 'month']) AS dimension,
           unnest([region, category, payment_method, product_name, strftime(order_date, '%Y-%m')])
               AS name
    FROM checked
)
SELECT dimension, coalesce(name, '') AS segment, count(*) AS n_rows,
       count(*) FILTER (inflated) AS n_inflated, avg(inflated::INT) AS share,
       coalesce(sum(surplus) FILTER (inflated), 0) AS excess
FROM segments GROUP BY ALL
"""

CONTAMINATION_VS_FENCE = f"""
WITH {_AMOUNT_CHECK_CTES}
SELECT CASE WHEN ratio IS NULL THEN 'unchecked' WHEN inflated THEN 'inflated'
            WHEN abs(ratio - 1) <= 0.001 THEN 'consistent' ELSE 'other' END AS verdict,
       CASE WHEN reason IS NULL THEN 'inside' WHEN reason = 'missing' THEN 'missing'
            ELSE 'outside' END AS fence,
       count(*) AS n_rows, sum(amount) FILTER (isfinite(amount)) AS total
FROM checked GROUP BY ALL
"""

FENCE_FACTOR_SWEEP = f"""
WITH {_AMOUNT_CHECK_CTES},
factors AS (SELECT unnest([0.5, 1, 1.5, 2, 3, 5])::DOUBLE AS factor, q1, q3, iqr FROM fence),
fences AS (SELECT factor, q1 - factor * iqr AS lower, q3 + factor * iqr AS upper FROM factors),
valid AS (SELECT amount, inflated FROM checked WHERE NOT isnan(amount))
SELECT *,
       (SELECT count(*) FROM valid WHERE inflated AND amount NOT BETWEEN lower AND upper)
           AS inflated_removed,
       (SELECT count(*) FROM valid WHERE NOT inflated AND amount NOT BETWEEN lower AND upper)
           AS other_removed,
       (SELECT count(*) FROM valid WHERE inflated AND amount BETWEEN lower AND upper)
           AS inflated_kept,
       (SELECT count(*) FROM valid WHERE amount BETWEEN lower AND upper) AS kept_rows,
       (SELECT sum(amount) FROM valid WHERE amount BETWEEN lower AND upper) AS kept_total
FROM fences
"""

AMOUNT_REPAIR_JOB = f"""
WITH {CLEANING_CTES},
marked AS (
    SELECT *, quantity::DOUBLE * unit_price AS expected, {IS_INFLATED} AS deflated,
           coalesce(reason = 'missing' AND expected IS NOT NULL, false) AS filled,
           if(filled OR deflated, expected, amount) AS mended
    FROM labelled
)
SELECT region, category, count(*) AS n_rows, count(*) FILTER (filled) AS n_filled,
       count(*) FILTER (deflated) AS n_deflated,
       count(*) FILTER (mended IS NULL OR isnan(mended)) AS n_missing,
       sum(if(isfinite(mended), mended, 0)) AS repaired_total,
       sum(if(reason IS NULL, amount, 0)) AS fenced_total
FROM marked GROUP BY ALL
"""
