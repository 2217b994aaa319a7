"""Expected results of the queries in :mod:`weekledger.queries.pending`, as DuckDB SQL."""

from weekledger.queries.changes_sql import ROWS_AFTER_CHANGE_JOB
from weekledger.queries.common_sql import (
    BASE_CTE,
    COLUMNS,
    KEY,
    RECORD_KEY,
    month_of,
    measures_equal,
)

_AFFECTED_KEYS_CTE = f"""{BASE_CTE},
touched AS (
    SELECT batch_id, {KEY}, min(op) AS op
    FROM (SELECT batch_id, {KEY}, 'U' AS op FROM valid_upserts UNION ALL SELECT batch_id, {KEY}, 'D' FROM valid_deletes)
    GROUP BY batch_id, {KEY})"""


def _diff_against_table_sql(batch: str) -> str:
    return f"""(
        SELECT sale_month, w.store IS NOT NULL AS sent, c.store IS NOT NULL AS held,
               {measures_equal("w", "c")} AS same, w.sales_amount AS sent_sales, c.sales_amount AS held_sales
        FROM {batch} w FULL JOIN current_rows c USING ({KEY}))"""


BATCH_VALIDATION_SUMMARY = f"""{BASE_CTE},
judged AS (
    SELECT *, CASE WHEN store IS NULL THEN 'no_store' WHEN sale_date IS NULL THEN 'bad_date'
                   WHEN sale_month IS NULL THEN 'bad_month'
                   WHEN sale_month <> {month_of("sale_date")} THEN 'month_mismatch' ELSE 'ok' END AS verdict
    FROM (SELECT batch_id, 'upsert' AS kind, {KEY} FROM cast_upserts
          UNION ALL SELECT batch_id, 'delete', {KEY} FROM cast_deletes))
SELECT batch_id, kind, verdict, count(*) AS row_count,
       count(DISTINCT ({KEY})) FILTER (verdict IN ('ok', 'month_mismatch')) AS key_count
FROM judged GROUP BY batch_id, kind, verdict"""

CHANGES_WITH_COMMIT_TIMES = f"""{_AFFECTED_KEYS_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY batch_id) AS n FROM change_batches),
stamps AS (
    SELECT 0::BIGINT AS n, NULL::BIGINT AS batch_id, strptime(max(commit_time), '%Y%m%d%H%M%S%g') AS stamp
    FROM week_history
    UNION ALL
    SELECT b.n, b.batch_id, greatest(date_trunc('millisecond', submitted_at), stamp + INTERVAL 1 MILLISECOND)
    FROM stamps JOIN numbered b ON b.n = stamps.n + 1)
SELECT batch_id, {KEY}, {RECORD_KEY} AS record_key, op, strftime(stamp, '%Y%m%d%H%M%S%g') AS commit_time
FROM touched JOIN stamps USING (batch_id)"""

BATCH_OVERLAPS = f"""{_AFFECTED_KEYS_CTE}
SELECT a.batch_id AS first_batch, b.batch_id AS second_batch, count(*) AS shared_keys,
       count(DISTINCT sale_month) AS shared_months,
       count(*) FILTER (a.op = 'U' AND b.op = 'D') AS deleted_after_upsert,
       count(*) FILTER (a.op = 'D' AND b.op = 'U') AS upserted_after_delete
FROM touched a JOIN touched b USING ({KEY}) WHERE a.batch_id < b.batch_id GROUP BY a.batch_id, b.batch_id"""

UPSERT_IMPACT = f"""{BASE_CTE}
SELECT sale_month, count(*) FILTER (NOT held) AS insert_count,
       count(*) FILTER (sent AND held AND NOT same) AS change_count,
       count(*) FILTER (sent AND held AND same) AS same_count,
       count(*) FILTER (NOT sent) AS carried_count, NOT bool_or(held) AS new_month
FROM {_diff_against_table_sql("upsert_winners")} GROUP BY sale_month HAVING bool_or(sent)"""

DRY_RUN_ROWS = f"SELECT {COLUMNS} FROM ({ROWS_AFTER_CHANGE_JOB})"

LOCATED_DELETE_KEYS = f"""{BASE_CTE},
requests AS (SELECT {KEY}, count(*) AS request_count FROM valid_deletes GROUP BY {KEY}),
filed AS (
    SELECT store, sale_date, list(sale_month ORDER BY sale_month) AS months
    FROM current_rows GROUP BY store, sale_date),
known AS (
    SELECT {KEY}, bool_or(op = 'U') AS written, max(commit_time) AS last_commit_time FROM week_history GROUP BY {KEY})
SELECT {KEY}, request_count,
       CASE WHEN list_contains(months, sale_month) THEN 'current' WHEN months IS NOT NULL THEN 'other_month'
            WHEN written THEN 'deleted' ELSE 'unknown' END AS status,
       coalesce(months, []) AS stored_months, last_commit_time
FROM requests LEFT JOIN filed USING (store, sale_date) LEFT JOIN known USING ({KEY})"""

RECONCILIATION = f"""{BASE_CTE}
SELECT sale_month, count(*) FILTER (sent AND held AND same) AS equal_count,
       count(*) FILTER (sent AND held AND NOT same) AS differing_count,
       count(*) FILTER (NOT held) AS staged_only_count, count(*) FILTER (NOT sent) AS table_only_count,
       sum(sent_sales) FILTER (isfinite(sent_sales)) AS staged_total,
       sum(held_sales) FILTER (isfinite(held_sales)) AS table_total,
       bool_and(sent AND held AND same) AS in_step
FROM {_diff_against_table_sql("staged_winners")} GROUP BY sale_month HAVING bool_or(sent)"""
