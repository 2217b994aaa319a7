"""Expected final results of the streams in :mod:`weekledger.queries.streams`, as DuckDB SQL."""

from weekledger.queries.common_sql import (
    BASE_CTE,
    COLUMNS,
    FINITE_SALES,
    MEASURES_DESC,
    KEY,
    deduplicate_sql,
)

_LATEST_MESSAGES_CTE = f"""{BASE_CTE},
deciding AS {deduplicate_sql("good_messages", order="sent_at DESC, message_id DESC")}"""

LANDED_MESSAGES = f"{BASE_CTE} SELECT * FROM decoded_messages"

ROWS_AFTER_FEED = f"""{_LATEST_MESSAGES_CTE}
SELECT {COLUMNS}, message_id FROM deciding WHERE op = 'U'
UNION ALL SELECT {COLUMNS}, NULL FROM current_rows ANTI JOIN deciding USING ({KEY})"""

ROWS_AFTER_ARRIVALS = f"""{BASE_CTE}
SELECT {COLUMNS}, file_name FROM {deduplicate_sql("keyed_exports", order=f"file_name DESC, {MEASURES_DESC}")}"""

REPLICA_ROWS = f"{BASE_CTE} SELECT {COLUMNS}, commit_time FROM current_rows"

LIVE_TOTALS = f"""{_LATEST_MESSAGES_CTE}
SELECT store, sale_month, count(*) AS day_count, sum({FINITE_SALES}) AS sales_total
FROM deciding WHERE op = 'U' GROUP BY store, sale_month"""

HOURLY_HEALTH = """
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS delivery_count,
       count(DISTINCT message_id) AS message_count, count(DISTINCT store) AS store_count,
       count(DISTINCT message_id) FILTER (arrived_at > sent_at + INTERVAL 1 HOUR) AS late_count,
       max(epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6 AS max_delay_seconds
FROM feed_messages WHERE sent_at IS NOT NULL GROUP BY hour_start"""

INACTIVITY_GAPS = """
WITH reports AS (SELECT DISTINCT store, sent_at FROM feed_messages WHERE store IS NOT NULL AND sent_at IS NOT NULL),
gaps AS (
    SELECT store, sent_at AS silent_from, lead(sent_at) OVER (PARTITION BY store ORDER BY sent_at) AS silent_until,
           max(sent_at) OVER () AS feed_end
    FROM reports)
SELECT store, silent_from, silent_until,
       (epoch_us(coalesce(silent_until, feed_end)) - epoch_us(silent_from)) / 3.6e9 AS silent_hours
FROM gaps WHERE coalesce(silent_until, feed_end) > silent_from + INTERVAL 240 HOUR"""

REVISION_ALERTS = f"""{BASE_CTE}
SELECT message_id, {KEY},
       CASE WHEN m.op = 'D' THEN 'deleted' WHEN NOT coalesce(isfinite(m.sales_amount), false) THEN 'blanked'
            WHEN abs(m.sales_amount - c.sales_amount) > 0.2 * abs(c.sales_amount) THEN 'moved' END AS reason,
       c.sales_amount AS stored_sales_amount, CASE WHEN reason = 'moved' THEN m.sales_amount END AS new_sales_amount
FROM good_messages m JOIN current_rows c USING ({KEY}) WHERE isfinite(c.sales_amount) AND reason IS NOT NULL"""
