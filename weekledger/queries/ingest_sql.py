"""DuckDB reference queries for :mod:`weekledger.queries.ingest`."""

from weekledger.queries.common_sql import (
    BASE_CTE,
    COLUMNS,
    FINITE_SALES,
    MEASURES_DESC,
    KEY,
    MEASURE_NAMES,
    MEASURES,
    RECORD_KEY,
    TYPED_COLUMNS,
    TYPED_VALUES,
    file_month,
    parse_date_lenient,
    trimmed,
    deduplicate_sql,
)

_TEXT_COLUMNS = ("store", "sale_date", *MEASURE_NAMES)
_CSV_HEADERS = "['Store', 'Date', 'Sales', 'Holiday_Flag', 'Temperature', 'Fuel_Price', 'CPI', 'Unemployment']"


def _split_csv_fields(line: str) -> str:
    raw_fields = f"""regexp_extract_all(',' || {line}, ',("[^"]*"?|[^,]*)', 1)"""
    return f"""[CASE WHEN starts_with(field, '"') THEN trim(field, '"') ELSE field END FOR field IN {raw_fields}]"""


def _is_blank(text: str) -> str:
    return f"(coalesce({trimmed(text)}, '') = '')"


def _classify_cast_error(name: str) -> str:
    return f"CASE WHEN {_is_blank(f't.{name}')} THEN 'missing' WHEN {TYPED_VALUES[name]} IS NULL THEN 'unreadable' END"


def _conversion_loss_sql(name: str) -> str:
    cast_expr = TYPED_VALUES[name]
    is_integer = name in ("store", "holiday_flag")
    truncated = (
        f"{cast_expr} IS NOT NULL AND regexp_matches(t.{name}, '[.][0-9]*[1-9]')"
        if is_integer
        else "false"
    )
    non_finite = (
        "false" if is_integer or name == "sale_date" else f"NOT isfinite({cast_expr})"
    )
    return f"""
        SELECT file_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({_classify_cast_error(name)} = 'missing') AS missing_count,
               count(*) FILTER ({_classify_cast_error(name)} = 'unreadable') AS unreadable_count,
               count(*) FILTER ({truncated}) AS truncated_count, count(*) FILTER ({non_finite}) AS non_finite_count
        FROM export_rows t GROUP BY file_name"""


_DELIVERIES_CTE = f"""{BASE_CTE},
split_headers AS (SELECT *, coalesce({_split_csv_fields("header_line")}, []) AS header FROM drop_files),
headers AS (
    SELECT *, [list_position([lower(name) FOR name IN header], lower(title)) FOR title IN {_CSV_HEADERS}] AS positions,
           [n FOR n IN range(1, len(header) + 1) IF NOT list_contains({_CSV_HEADERS.lower()}, lower(header[n]))] AS extras
    FROM split_headers),
split_lines AS (SELECT *, {_split_csv_fields("line_text")} AS fields FROM drop_lines WHERE trim(line_text, ' ') <> ''),
delivered_rows AS (
    SELECT line_id, file_id,
           {", ".join(f"nullif(fields[positions[{n}]], '') AS {name}" for n, name in enumerate(_TEXT_COLUMNS, 1))},
           [header[n] || '=' || fields[n] FOR n IN extras IF fields[n] <> ''] AS extra_fields,
           len(fields) <> len(header) AS malformed
    FROM split_lines JOIN headers USING (file_id))"""

CONVERTED_ROWS = f"{BASE_CTE} SELECT {file_month('file_name')} AS src_month, {COLUMNS} FROM typed_exports"

LOADED_STAGED_ROWS = (
    f"{BASE_CTE} SELECT {COLUMNS}, {RECORD_KEY} AS record_key FROM staged_winners"
)

LOADED_EXPORT_ROWS = f"{BASE_CTE} SELECT {COLUMNS} FROM export_winners"

MONTHLY_CONTROL_TOTALS = f"""{BASE_CTE},
after_upsert AS (
    SELECT {KEY}, sales_amount, true AS upserted FROM upsert_winners
    UNION ALL SELECT {KEY}, sales_amount, false FROM export_winners ANTI JOIN upsert_winners USING ({KEY})),
after_delete AS (SELECT * FROM after_upsert ANTI JOIN valid_deletes USING ({KEY}))
SELECT reading, sale_month, count(*) AS row_count, count(DISTINCT store) AS store_count,
       sum({FINITE_SALES}) AS sales_total
FROM (SELECT 'as_of_load' AS reading, {KEY}, sales_amount FROM export_winners
      UNION ALL SELECT 'as_of_upsert', {KEY}, sales_amount FROM after_upsert
      UNION ALL SELECT 'current', {KEY}, sales_amount FROM after_delete
      UNION ALL SELECT 'since_load', {KEY}, sales_amount FROM after_delete WHERE upserted)
GROUP BY reading, sale_month"""

DELIVERED_ROWS = f"{_DELIVERIES_CTE} SELECT * FROM delivered_rows"

DELIVERY_AUDIT = f"""{_DELIVERIES_CTE},
findings AS (
    SELECT *, [({_CSV_HEADERS})[n] FOR n IN range(1, 9) IF positions[n] IS NULL] AS missing_columns,
           [n FOR n IN positions IF n IS NOT NULL] AS present
    FROM headers)
SELECT file_id, file_name, missing_columns, [header[n] FOR n IN extras] AS extra_columns,
       present <> list_sort(present) AS reordered,
       (SELECT count(*) FROM delivered_rows r WHERE r.file_id = f.file_id) AS data_lines,
       (SELECT count(*) FROM delivered_rows r WHERE r.file_id = f.file_id AND malformed) AS malformed_lines,
       CASE WHEN len(missing_columns) > 0 THEN 'refused'
            WHEN EXISTS (SELECT 1 FROM findings other
                         WHERE other.file_name = f.file_name AND len(other.missing_columns) = 0
                           AND (other.delivered_at, other.file_id) > (f.delivered_at, f.file_id)) THEN 'superseded'
            ELSE 'accepted' END AS status
FROM findings f"""

ACCEPTED_DELIVERIES = f"""{_DELIVERIES_CTE},
acceptable AS (SELECT *, {file_month("file_name")} AS src_month FROM headers WHERE list_count(positions) = 8),
accepted AS {deduplicate_sql("acceptable WHERE src_month IS NOT NULL", "src_month", "delivered_at DESC, file_id DESC")}"""

RELOADED_BATCHES = f"""{ACCEPTED_DELIVERIES}
SELECT src_month, {COLUMNS} FROM staged_weeks ANTI JOIN accepted USING (src_month)
UNION ALL SELECT src_month, {TYPED_COLUMNS} FROM delivered_rows t JOIN accepted USING (file_id)"""

CONVERSION_LOSSES = " UNION ALL ".join(
    _conversion_loss_sql(name) for name in _TEXT_COLUMNS
)

KEYLESS_ROWS = f"""
SELECT *, {TYPED_VALUES["sale_month"]} AS sale_month,
       {_classify_cast_error("store")} AS store_problem, {_classify_cast_error("sale_date")} AS date_problem
FROM export_rows t WHERE store_problem IS NOT NULL OR date_problem IS NOT NULL"""

LATE_ROWS = f"""{BASE_CTE},
lone_keys AS (
    SELECT store, sale_date, count(DISTINCT file_name) = 1 AS only_here FROM keyed_exports GROUP BY store, sale_date)
SELECT file_name, sale_month,
       CAST(date_diff('month', min(sale_date), {parse_date_lenient(file_month("file_name"))}) AS INTEGER) AS months_late,
       count(*) AS row_count, count(DISTINCT (store, sale_date)) AS key_count,
       count(DISTINCT (store, sale_date)) FILTER (only_here) AS only_here_count
FROM keyed_exports JOIN lone_keys USING (store, sale_date) GROUP BY file_name, sale_month"""

KEY_CONFLICTS = f"""{BASE_CTE}
SELECT store, sale_date, count(*) AS row_count, count(DISTINCT ({MEASURES})) AS version_count,
       count(DISTINCT file_name) AS file_count, min({FINITE_SALES}) AS min_sales, max({FINITE_SALES}) AS max_sales
FROM keyed_exports GROUP BY store, sale_date HAVING count(*) > 1"""

PRECOMBINED_STAGED_ROWS = f"""{BASE_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY store, sale_date) - 1 AS discarded_count FROM keyed_staged)
SELECT src_month, {COLUMNS}, discarded_count
FROM {deduplicate_sql("counted", "store, sale_date", f"src_month DESC, {MEASURES_DESC}, sale_month DESC")}"""
