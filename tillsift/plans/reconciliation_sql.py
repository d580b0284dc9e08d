"""DuckDB SQL equivalents of the `reconciliation` plans."""

from tillsift.plans.inputs_sql import (
    CLEANING_CTES,
    FILLED_LABEL_COLUMNS,
    AMOUNT_AGGREGATES,
)


def _values_differ_sql(left: str, right: str) -> str:
    return f"""
    CASE WHEN isfinite({left}) AND isfinite({right})
         THEN abs({left} - {right}) > 1e-9 * greatest(abs({left}), abs({right}))
         ELSE {left} IS DISTINCT FROM {right} END"""


_RESULT_ROWS_CTE = """
lines AS (
    SELECT * REPLACE (nullif(total, 'NaN'::DOUBLE) AS total, nullif(mean, 'NaN'::DOUBLE) AS mean)
    FROM submitted_totals
)"""

_CELL_DIFF_CTES = f"""{_RESULT_ROWS_CTE},
baselines AS (
    SELECT export_id, min(run_id) AS baseline_run_id
    FROM submitted_runs WHERE tool = 'eager' GROUP BY ALL
),
pairs AS (SELECT * FROM submitted_runs LEFT JOIN baselines USING (export_id) WHERE tool != 'eager'),
grouped AS (
    SELECT run_id, region, category, count(*) AS n, max(total) AS total, max(mean) AS mean,
           max(order_count) AS order_count
    FROM lines GROUP BY ALL
),
own AS (SELECT grouped.* FROM grouped JOIN pairs USING (run_id) WHERE baseline_run_id IS NOT NULL),
base AS (
    SELECT pairs.run_id, grouped.* EXCLUDE (run_id)
    FROM grouped JOIN pairs ON grouped.run_id = baseline_run_id
),
cells AS (
    SELECT coalesce(own.run_id, base.run_id) AS run_id, coalesce(own.region, base.region) AS region,
           coalesce(own.category, base.category) AS category,
           coalesce(own.n = 1 AND base.n = 1, false) AS paired,
           unnest(['rows', 'total', 'mean', 'order_count']) AS field,
           unnest([coalesce(base.n, 0), base.total, base.mean, base.order_count]) AS baseline_value,
           unnest([coalesce(own.n, 0), own.total, own.mean, own.order_count]) AS run_value,
           unnest([false, {_values_differ_sql("own.total", "base.total")}, {_values_differ_sql("own.mean", "base.mean")},
                   own.order_count IS DISTINCT FROM base.order_count]) AS apart
    FROM own FULL JOIN base
      ON own.run_id = base.run_id AND own.region IS NOT DISTINCT FROM base.region
     AND own.category IS NOT DISTINCT FROM base.category
),
differing AS (
    SELECT * EXCLUDE (paired, apart) FROM cells WHERE if(paired, apart, field = 'rows')
)"""

RESULT_CELL_DIFFERENCES = f"WITH {_CELL_DIFF_CTES} SELECT * FROM differing"

COMPARE_TOOL_RESULTS = f"""
WITH {_CELL_DIFF_CTES},
names AS (
    SELECT run_id, list(DISTINCT name ORDER BY name) AS name_set
    FROM (SELECT run_id, unnest(column_names) AS name FROM submitted_runs) GROUP BY run_id
),
verdicts AS (
    SELECT pairs.run_id, export_id, baseline_run_id,
           CASE WHEN baseline_run_id IS NULL THEN 'no_baseline'
                WHEN mine.name_set IS DISTINCT FROM theirs.name_set THEN 'columns'
                WHEN pairs.run_id IN (SELECT run_id FROM differing WHERE field = 'rows')
                    THEN 'groups'
                WHEN pairs.run_id IN (SELECT run_id FROM differing) THEN 'values'
                ELSE 'match' END AS reason
    FROM pairs
    LEFT JOIN names AS mine ON mine.run_id = pairs.run_id
    LEFT JOIN names AS theirs ON theirs.run_id = baseline_run_id
)
SELECT run_id, export_id, baseline_run_id, reason = 'match' AS matches, reason FROM verdicts
"""

# Returns every column of `verify_result_invariants` except the free-text message.
INVARIANT_VIOLATIONS = f"""
WITH {_RESULT_ROWS_CTE},
marked AS (
    SELECT *, total > min(total) OVER (PARTITION BY run_id ORDER BY row_no) AS unsorted,
           coalesce(abs(mean * order_count - total) > 1e-9 * abs(total), true) AS inconsistent
    FROM lines
),
sums AS (
    SELECT run_id, sum(order_count) AS counted, count(*) FILTER (unsorted) AS n_unsorted,
           count(*) FILTER (inconsistent) AS n_inconsistent
    FROM marked GROUP BY ALL
),
mentions AS (
    SELECT DISTINCT run_id, unnest(column_names) AS name FROM submitted_runs
    UNION ALL
    SELECT run_id, unnest(['region', 'category', 'total', 'mean', 'count']) FROM submitted_runs
),
odd_names AS (
    SELECT run_id, count(*) AS n_odd
    FROM (SELECT run_id, name FROM mentions GROUP BY ALL HAVING count(*) = 1) GROUP BY ALL
),
checks AS (
    SELECT run_id,
           unnest(['count_sum', 'fence', 'sorted', 'columns', 'mean_times_count']) AS check_name,
           unnest([coalesce(counted, 0)::DOUBLE, nullif(lower_fence, 'NaN'::DOUBLE),
                   coalesce(n_unsorted, 0), coalesce(n_odd, 0), coalesce(n_inconsistent, 0)])
               AS actual,
           unnest([kept_rows::DOUBLE, nullif(upper_fence, 'NaN'::DOUBLE), 0, 0, 0]) AS expected
    FROM submitted_runs LEFT JOIN sums USING (run_id) LEFT JOIN odd_names USING (run_id)
)
SELECT * FROM checks
WHERE NOT coalesce(if(check_name = 'fence', actual < expected, actual = expected), false)
"""


def _aggregate_by_order_sql(table: str) -> str:
    return f"""
    SELECT order_id, count(*) AS n, sum(amount) FILTER (isfinite(amount)) AS amount,
           list_sort(list(DISTINCT [coalesce(region, ''), coalesce(category, '')])) AS labels
    FROM {table} GROUP BY order_id"""


LEDGER_ROW_DIFFERENCES = f"""
SELECT * FROM (
    SELECT order_id,
           CASE WHEN l.n IS NULL THEN 'only_orders' WHEN o.n IS NULL THEN 'only_ledger'
                WHEN o.n != l.n THEN 'row_count' WHEN o.labels != l.labels THEN 'labels'
                WHEN {_values_differ_sql("o.amount", "l.amount")} THEN 'amount' END AS difference,
           coalesce(o.n, 0) AS orders_rows, coalesce(l.n, 0) AS ledger_rows,
           o.amount AS orders_amount, l.amount AS ledger_amount
    FROM ({_aggregate_by_order_sql("order_rows")}) AS o
    FULL JOIN ({_aggregate_by_order_sql("order_ledger")}) AS l USING (order_id)
)
WHERE difference IS NOT NULL
"""

LEDGER_TOTALS_RECONCILIATION = f"""
WITH {CLEANING_CTES},
booked AS (
    SELECT {FILLED_LABEL_COLUMNS}, {AMOUNT_AGGREGATES} FROM order_ledger
    WHERE amount BETWEEN (SELECT lower FROM fence) AND (SELECT upper FROM fence) GROUP BY ALL
)
SELECT region, category, coalesce(o.count, 0) AS orders_count, coalesce(l.count, 0) AS ledger_count,
       o.total AS orders_total, l.total AS ledger_total,
       CASE WHEN l.count IS NULL THEN 'only_orders' WHEN o.count IS NULL THEN 'only_ledger'
            WHEN o.count != l.count THEN 'count' WHEN {_values_differ_sql("o.total", "l.total")} THEN 'total'
            ELSE 'match' END AS status
FROM totals AS o FULL JOIN booked AS l USING (region, category)
"""
