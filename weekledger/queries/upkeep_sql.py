"""Expected results of the queries in :mod:`weekledger.queries.upkeep`, as DuckDB SQL."""

from weekledger.queries.common_sql import (
    BASE_CTE,
    COLUMNS,
    FINITE_SALES,
    INSTANT,
    RECORD_KEY,
    deduplicate_sql,
)

PUBLISHED_ROWS = f"{BASE_CTE} SELECT {COLUMNS}, {RECORD_KEY} AS record_key, commit_time FROM current_rows"

RETAINED_HISTORY = f"""
WITH latest AS (SELECT DISTINCT commit_time FROM week_history ORDER BY commit_time DESC LIMIT 10),
floored AS (SELECT {COLUMNS}, commit_time, op, (SELECT min(commit_time) FROM latest) AS floor_commit FROM week_history)
SELECT * FROM floored WHERE commit_time > floor_commit
UNION ALL
SELECT * FROM {deduplicate_sql("floored WHERE commit_time <= floor_commit", order="commit_time DESC")} WHERE op = 'U'"""

COMPACTED_ROWS = f"{BASE_CTE} SELECT {COLUMNS}, commit_time, commit_time <= {INSTANT} AS from_base FROM current_rows"

PARTITION_STATISTICS = f"""{BASE_CTE},
written AS (
    SELECT sale_month, count(*) AS history_rows, count(*) FILTER (op = 'D') AS delete_rows,
           count(DISTINCT commit_time) AS commit_count, max(commit_time) AS last_commit_time
    FROM week_history GROUP BY sale_month),
live AS (
    SELECT sale_month, count(*) AS live_rows, min(store) AS min_store, max(store) AS max_store,
           min(sale_date) AS min_date, max(sale_date) AS max_date
    FROM current_rows GROUP BY sale_month)
SELECT sale_month, history_rows, coalesce(live_rows, 0) AS current_rows, delete_rows,
       history_rows - delete_rows - coalesce(live_rows, 0) AS superseded_rows, commit_count, last_commit_time,
       min_store, max_store, min_date, max_date
FROM written LEFT JOIN live USING (sale_month)"""

REFRESHED_TOTALS = f"""{BASE_CTE},
changed AS (
    SELECT sale_month, store, max(commit_time) > {INSTANT} AS refreshed FROM week_history GROUP BY sale_month, store)
SELECT sale_month, store, count(*) AS row_count, sum({FINITE_SALES}) AS sales_total, refreshed
FROM current_rows JOIN changed USING (sale_month, store) GROUP BY sale_month, store, refreshed"""
