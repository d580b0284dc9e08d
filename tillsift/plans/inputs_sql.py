"""CTEs and SQL fragments shared by the DuckDB reference queries."""

FILLED_LABEL_COLUMNS = """
    coalesce(nullif(region, ''), '미상') AS region,
    coalesce(nullif(category, ''), '미분류') AS category"""

IS_INFLATED = """
    coalesce(isfinite(amount) AND amount / nullif(quantity::DOUBLE * unit_price, 0) >= 7.999, false)
"""

AMOUNT_AGGREGATES = "sum(amount) AS total, avg(amount) AS mean, count(*) AS count"

RANK_BY_TOTAL = "(row_number() OVER (ORDER BY total DESC, region, category))::INT"


def fence_aggregates_sql(column: str) -> str:
    """Return SQL aggregate expressions for a column's n, q1, q3, iqr, lower and upper."""
    return f"""
        count({column}) AS n, quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3,
        q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower, q3 + 1.5 * iqr AS upper"""


CLEANING_CTES = f"""
fence AS (SELECT {fence_aggregates_sql("amount")} FROM order_rows WHERE NOT isnan(amount)),
judged AS (
    SELECT *, CASE WHEN amount IS NULL OR isnan(amount) THEN 'missing'
                   WHEN amount < (SELECT lower FROM fence) THEN 'below'
                   WHEN amount > (SELECT upper FROM fence) THEN 'above' END AS reason
    FROM order_rows
),
labelled AS (SELECT * REPLACE ({FILLED_LABEL_COLUMNS}) FROM judged),
kept AS (SELECT * EXCLUDE (reason) FROM labelled WHERE reason IS NULL),
totals AS (SELECT region, category, {AMOUNT_AGGREGATES} FROM kept GROUP BY ALL)"""
