"""Expected results of the queries in :mod:`weekledger.queries.operations`, as DuckDB SQL."""

from weekledger.queries.common_sql import (
    BASE_CTE,
    COLUMNS,
    MEASURES_DESC,
    HAS_KEY,
    INSTANT,
    KEY,
    MEASURE_NAMES,
    TYPED_COLUMNS,
    snapshot_as_of,
    deduplicate_sql,
)
from weekledger.queries.ingest_sql import ACCEPTED_DELIVERIES

ROWS_WITH_EXTRA_COLUMNS = f"""{ACCEPTED_DELIVERIES},
extra_names AS (
    SELECT list_sort(list_distinct(flatten(list([lower(header[n]) FOR n IN extras])))) AS names FROM accepted),
delivered AS (
    SELECT {TYPED_COLUMNS},
           [coalesce(fields[list_position([lower(h) FOR h IN header], n)], '') FOR n IN names] AS further
    FROM delivered_rows t JOIN accepted USING (file_id) JOIN split_lines USING (line_id), extra_names),
batch_rows AS (
    SELECT {COLUMNS}, ['' FOR n IN names] AS further FROM extra_names, staged_weeks ANTI JOIN accepted USING (src_month)
    UNION ALL SELECT * FROM delivered),
loaded AS {deduplicate_sql(f"batch_rows WHERE {HAS_KEY}", order=f"{MEASURES_DESC}, further DESC")}
SELECT {COLUMNS}, coalesce([p[1] || '=' || p[2] FOR p IN list_zip(names, further) IF p[2] <> ''], []) AS extra_fields,
       true AS loaded
FROM loaded, extra_names
UNION ALL SELECT {COLUMNS}, [], false FROM current_rows ANTI JOIN loaded USING ({KEY})"""


def _change_outcomes_sql(
    stage: str,
    batch: str,
    before: str,
    after: str,
    when_matched: str,
    when_not_matched: str,
) -> str:
    measure_columns = ", ".join(
        f"{side}.{name} AS {side}_{name}"
        for side in ("old", "new")
        for name in MEASURE_NAMES
    )
    return f"""
        SELECT '{stage}' AS stage, {KEY}, request_count,
               CASE WHEN NOT ({HAS_KEY}) THEN 'rejected'
                    WHEN old.store IS NULL THEN '{when_not_matched}' ELSE '{when_matched}' END AS outcome,
               {measure_columns}
        FROM (SELECT {KEY}, count(*) AS request_count FROM {batch} GROUP BY ALL)
        LEFT JOIN {before} old USING ({KEY}) LEFT JOIN {after} new USING ({KEY})"""


CHANGE_OUTCOMES = f"""{BASE_CTE},
upserted AS (
    SELECT {COLUMNS} FROM upsert_winners
    UNION ALL SELECT {COLUMNS} FROM current_rows ANTI JOIN upsert_winners USING ({KEY})),
remaining AS (SELECT * FROM upserted ANTI JOIN valid_deletes USING ({KEY}))
{_change_outcomes_sql("upsert", "cast_upserts", "current_rows", "upserted", "updated", "inserted")}
UNION ALL {_change_outcomes_sql("delete", "cast_deletes", "upserted", "remaining", "deleted", "missed")}"""

ROWS_AFTER_FEED_AND_BATCHES = f"""{BASE_CTE},
due AS (SELECT batch_id, max(submitted_at) OVER (ORDER BY batch_id) AS moment FROM change_batches),
corrections AS (
    SELECT *, 'U' AS op FROM valid_upserts JOIN due USING (batch_id)
    UNION ALL BY NAME SELECT *, 'D' AS op FROM valid_deletes JOIN due USING (batch_id)),
arrivals AS (SELECT DISTINCT message_id, arrived_at AS moment FROM feed_messages),
deciding AS {deduplicate_sql("good_messages JOIN arrivals USING (message_id)", order="sent_at DESC, message_id DESC")},
events AS (
    SELECT {COLUMNS}, 'U' AS op FROM current_rows
    UNION ALL BY NAME {deduplicate_sql("corrections", order=f"batch_id DESC, op, {MEASURES_DESC}")}
    UNION ALL BY NAME SELECT * FROM deciding)
SELECT {COLUMNS}, message_id, batch_id
FROM {deduplicate_sql("events", order="moment DESC NULLS LAST, batch_id NULLS LAST")} WHERE op = 'U'"""

ROWS_OF_BOTH_REPLICAS = f"""{BASE_CTE},
retained AS (SELECT DISTINCT commit_time FROM week_history ORDER BY commit_time DESC LIMIT 10),
verdict AS (
    SELECT coalesce(max(commit_time) < (SELECT min(commit_time) FROM retained), false) AS expired
    FROM week_history WHERE commit_time <= {INSTANT})
SELECT 'prompt' AS replica, 'current' AS status, {COLUMNS}, commit_time FROM current_rows
UNION ALL SELECT 'late', 'current', {COLUMNS}, commit_time FROM current_rows, verdict WHERE NOT expired
UNION ALL SELECT 'late', 'expired', {COLUMNS}, commit_time FROM {snapshot_as_of(INSTANT)}, verdict WHERE expired"""
