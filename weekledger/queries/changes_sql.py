"""DuckDB reference queries for :mod:`weekledger.queries.changes`."""

from weekledger.queries.common_sql import (
    BASE_CTE,
    COLUMNS,
    MEASURES_DESC,
    INSTANT,
    KEY,
    MEASURE_NAMES,
    month_of,
    measures_equal,
    snapshot_as_of,
    deduplicate_sql,
)

_NEW_ROW = (
    f"store, sale_date, {', '.join(f'w.{name}' for name in MEASURE_NAMES)}, sale_month"
)

_AFTER_UPSERT_CTE = f"""{BASE_CTE},
after_upsert AS (
    SELECT {COLUMNS}, 'untouched' AS outcome, commit_time AS old_commit_time
    FROM current_rows ANTI JOIN upsert_winners USING ({KEY})
    UNION ALL
    SELECT {_NEW_ROW}, CASE WHEN c.commit_time IS NULL THEN 'inserted' ELSE 'updated' END, c.commit_time
    FROM upsert_winners w LEFT JOIN current_rows c USING ({KEY}))"""

ROWS_AFTER_UPSERT = f"{_AFTER_UPSERT_CTE} SELECT * FROM after_upsert"

ROWS_AFTER_DELETE = f"{BASE_CTE} SELECT {COLUMNS}, commit_time FROM current_rows ANTI JOIN valid_deletes USING ({KEY})"

ROWS_AFTER_CHANGE_JOB = f"""{_AFTER_UPSERT_CTE}
SELECT {COLUMNS}, outcome <> 'untouched' AS upserted,
       CASE WHEN outcome = 'untouched' THEN old_commit_time END AS kept_commit_time
FROM after_upsert ANTI JOIN valid_deletes USING ({KEY})"""

ROWS_AFTER_BACKLOG = f"""{BASE_CTE},
events AS (
    SELECT {COLUMNS}, false AS deletes FROM current_rows
    UNION ALL BY NAME SELECT *, false AS deletes FROM valid_upserts
    UNION ALL BY NAME SELECT *, true AS deletes FROM valid_deletes)
SELECT {COLUMNS}, batch_id
FROM {deduplicate_sql("events", order=f"batch_id DESC NULLS LAST, deletes DESC, {MEASURES_DESC}")} WHERE NOT deletes"""

ROWS_AFTER_SECOND_LOAD = f"""{BASE_CTE}
SELECT {COLUMNS}, 'untouched' AS outcome FROM current_rows ANTI JOIN staged_winners USING ({KEY})
UNION ALL
SELECT {_NEW_ROW},
       CASE WHEN c.commit_time IS NULL THEN 'inserted' WHEN {measures_equal("w", "c")} THEN 'rewritten'
            ELSE 'changed' END
FROM staged_winners w LEFT JOIN current_rows c USING ({KEY})"""

SYNC_CHANGES = f"""{BASE_CTE}
SELECT {_NEW_ROW},
       CASE WHEN c.commit_time IS NULL THEN 'insert' WHEN w.file_name IS NULL THEN 'delete' ELSE 'update' END AS action,
       c.sales_amount AS old_sales_amount
FROM export_winners w
FULL JOIN (SELECT * FROM current_rows SEMI JOIN export_winners USING (sale_month)) c USING ({KEY})
WHERE c.commit_time IS NULL OR w.file_name IS NULL OR NOT {measures_equal("w", "c")}"""

ROWS_AFTER_GLOBAL_UPSERT = f"""{BASE_CTE},
pair_winners AS {deduplicate_sql("valid_upserts", "store, sale_date", f"{MEASURES_DESC}, sale_month DESC")}
SELECT {COLUMNS}, 'untouched' AS outcome FROM current_rows ANTI JOIN pair_winners USING (store, sale_date)
UNION ALL
SELECT {COLUMNS},
       CASE (SELECT bool_or(c.sale_month = w.sale_month) FROM current_rows c
             WHERE c.store = w.store AND c.sale_date = w.sale_date)
            WHEN true THEN 'updated' WHEN false THEN 'moved' ELSE 'inserted' END
FROM pair_winners w"""

GLOBALLY_DELETED_ROWS = f"""{BASE_CTE}
SELECT {COLUMNS}, commit_time,
       EXISTS (SELECT 1 FROM cast_deletes d
               WHERE d.store = c.store AND d.sale_date = c.sale_date AND d.sale_month = c.sale_month) AS month_matched
FROM current_rows c SEMI JOIN cast_deletes USING (store, sale_date)"""

WRONG_PARTITION_ROWS = f"""{BASE_CTE},
placed AS (SELECT *, {month_of("sale_date")} AS right_month FROM current_rows)
SELECT {COLUMNS}, commit_time, right_month,
       CASE WHEN EXISTS (
           SELECT 1 FROM placed twin
           WHERE twin.store = p.store AND twin.sale_date = p.sale_date AND (
               twin.sale_month = twin.right_month
               OR (twin.commit_time, twin.sale_month) > (p.commit_time, p.sale_month)))
       THEN 'dropped' ELSE 'moved' END AS action
FROM placed p WHERE sale_month <> right_month"""

RESTORED_ROWS = f"""{BASE_CTE}
SELECT {_NEW_ROW},
       CASE WHEN c.commit_time IS NULL THEN 'revived' WHEN {measures_equal("w", "c")} THEN 'kept'
            ELSE 'reverted' END AS action,
       CASE WHEN {measures_equal("w", "c")} THEN c.commit_time END AS kept_commit_time
FROM {snapshot_as_of(INSTANT)} w LEFT JOIN current_rows c USING ({KEY})"""
