"""Expected results of the queries in :mod:`weekledger.queries.reads`, as DuckDB SQL."""

from weekledger.queries.common_sql import (
    BASE_CTE,
    COLUMNS,
    FINITE_SALES,
    INSTANT,
    KEY,
    MEASURE_NAMES,
    measures_equal,
    snapshot_as_of,
)

_OLD_INSTANT = "'20241231235959999'"
_NEW_INSTANT = "'20250515000000000'"

_VERSIONS_CTE = f"""{BASE_CTE},
versions AS (
    SELECT *, coalesce(lag(op) OVER of_key = 'U', false) AS was_live,
           {", ".join(f"lag({name}) OVER of_key AS last_{name}" for name in MEASURE_NAMES)},
           lead(commit_time) OVER of_key AS next_commit, lead(op) OVER of_key AS next_op
    FROM week_history WINDOW of_key AS (PARTITION BY {KEY} ORDER BY commit_time))"""

_CHANGED_COLUMN_NAMES = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in MEASURE_NAMES
)

CURRENT_ROWS = f"{BASE_CTE} SELECT {COLUMNS}, commit_time FROM current_rows"

TIME_TRAVEL_ROWS = f"SELECT {COLUMNS}, commit_time FROM {snapshot_as_of(INSTANT)}"

ROWS_WRITTEN_SINCE = f"{BASE_CTE} SELECT {COLUMNS}, commit_time FROM current_rows WHERE commit_time > {INSTANT}"

ROWS_WRITTEN_IN_RANGE = f"SELECT {COLUMNS}, commit_time FROM {snapshot_as_of(_NEW_INSTANT)} WHERE commit_time > {INSTANT}"

HOLIDAY_WEEKS_OF_MONTHS = f"""{BASE_CTE}
SELECT {COLUMNS}, commit_time FROM current_rows WHERE sale_month BETWEEN 202411 AND 202501 AND holiday_flag = 1"""

FIRST_ROWS = f"""{BASE_CTE}
SELECT CAST(row_number() OVER (ORDER BY store, sale_date, sale_month) AS INTEGER) AS row_no, {COLUMNS}, commit_time
FROM current_rows ORDER BY row_no LIMIT 20"""

LAST_COMMIT_ROWS = f"""{_VERSIONS_CTE}
SELECT {COLUMNS}, commit_time, NOT was_live AS inserted
FROM versions WHERE op = 'U' AND commit_time = (SELECT max(commit_time) FROM week_history)"""

NET_DIFFERENCES = f"""
SELECT {KEY},
       CASE WHEN o.commit_time IS NULL THEN 'added' WHEN n.commit_time IS NULL THEN 'removed'
            ELSE 'changed' END AS kind,
       CASE WHEN kind = 'changed' THEN [name FOR name IN [{_CHANGED_COLUMN_NAMES}] IF name IS NOT NULL]
            ELSE [] END AS changed_columns,
       o.sales_amount AS old_sales_amount, n.sales_amount AS new_sales_amount
FROM {snapshot_as_of(_OLD_INSTANT)} o FULL JOIN {snapshot_as_of(_NEW_INSTANT)} n USING ({KEY})
WHERE kind <> 'changed' OR NOT {measures_equal("o", "n")}"""

COMMIT_TIMELINE = f"""{_VERSIONS_CTE},
commits AS (
    SELECT commit_time, count(*) FILTER (op = 'U' AND NOT was_live) AS insert_count,
           count(*) FILTER (op = 'U' AND was_live) AS update_count,
           count(*) FILTER (op = 'D' AND was_live) AS delete_count,
           count(*) FILTER (op = 'D' AND NOT was_live) AS noop_count, count(DISTINCT sale_month) AS month_count
    FROM versions GROUP BY commit_time)
SELECT commit_time, CAST(row_number() OVER (ORDER BY commit_time) AS INTEGER) AS commit_no,
       insert_count, update_count, delete_count, noop_count, month_count,
       CAST(sum(insert_count - delete_count) OVER (ORDER BY commit_time) AS BIGINT) AS rows_after,
       commit_time = max(commit_time) OVER () AS is_latest
FROM commits"""

CHANGE_FEED = f"""{_VERSIONS_CTE}
SELECT {KEY}, commit_time, CASE WHEN op = 'D' THEN 'delete' WHEN was_live THEN 'update' ELSE 'insert' END AS kind,
       {", ".join(f"CASE WHEN was_live THEN last_{name} END AS old_{name}" for name in MEASURE_NAMES)},
       {", ".join(f"CASE WHEN op = 'U' THEN {name} END AS new_{name}" for name in MEASURE_NAMES)}
FROM versions WHERE commit_time > {INSTANT} AND (op = 'U' OR was_live)"""

VALIDITY_INTERVALS = f"""{_VERSIONS_CTE}
SELECT {COLUMNS}, commit_time AS valid_from, next_commit AS valid_to,
       CAST(row_number() OVER (PARTITION BY {KEY} ORDER BY commit_time) AS INTEGER) AS version_no,
       CASE next_op WHEN 'U' THEN 'update' WHEN 'D' THEN 'delete' END AS ended_by
FROM versions WHERE op = 'U'"""

POINT_IN_TIME_ROWS = f"""{_VERSIONS_CTE},
probes AS (SELECT message_id, {KEY}, strftime(sent_at, '%Y%m%d%H%M%S%g') AS sent FROM good_messages)
SELECT message_id, p.sale_month, p.store, p.sale_date,
       CASE op WHEN 'U' THEN 'live' WHEN 'D' THEN 'deleted' ELSE 'absent' END AS status, commit_time,
       CASE WHEN op = 'U' THEN sales_amount END AS stored_sales_amount
FROM probes p LEFT JOIN versions v
  ON v.sale_month = p.sale_month AND v.store = p.store AND v.sale_date = p.sale_date
 AND commit_time <= sent AND sent < coalesce(next_commit, 'never')"""

RESTATED_MONTH_TOTALS = f"""{_VERSIONS_CTE}
SELECT r.sale_month, r.commit_time,
       CAST(row_number() OVER (PARTITION BY r.sale_month ORDER BY r.commit_time) AS INTEGER) AS revision_no,
       count(v.store) AS row_count, sum({FINITE_SALES}) AS sales_total
FROM (SELECT DISTINCT sale_month, commit_time FROM week_history) r
LEFT JOIN (SELECT * FROM versions WHERE op = 'U') v
  ON v.sale_month = r.sale_month AND v.commit_time <= r.commit_time AND r.commit_time < coalesce(next_commit, 'never')
GROUP BY r.sale_month, r.commit_time"""
