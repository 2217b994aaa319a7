"""Shared SQL fragments for the DuckDB reference queries used in tests.

``BASE_CTE`` opens a ``WITH`` clause that defines the typed exports, current rows, valid change rows and
decoded messages; DuckDB evaluates only the CTEs that a statement references.
"""

MEASURE_NAMES = (
    "sales_amount",
    "holiday_flag",
    "temperature",
    "fuel_price",
    "cpi",
    "unemployment",
)
MEASURES = ", ".join(MEASURE_NAMES)
KEY = "sale_month, store, sale_date"
COLUMNS = f"store, sale_date, {MEASURES}, sale_month"
MEASURES_DESC = ", ".join(f"{name} DESC NULLS LAST" for name in MEASURE_NAMES)
RECORD_KEY = "'Store:' || store || ',Date:' || strftime(sale_date, '%Y-%m-%d')"
FINITE_SALES = "CASE WHEN isfinite(sales_amount) THEN sales_amount END"
INSTANT = "'20250304104111539'"


def trimmed(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def month_of(date_expr: str) -> str:
    return f"CAST(year({date_expr}) * 100 + month({date_expr}) AS INTEGER)"


def file_month(file_name_expr: str) -> str:
    return f"nullif(regexp_extract({file_name_expr}, '[0-9]{{4}}-[0-9]{{2}}'), '')"


def _parse_integer(text: str) -> str:
    return f"TRY_CAST(regexp_extract({trimmed(text)}, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)"


def _parse_double(text: str) -> str:
    regex = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf(inity)?"
    return f"CASE WHEN regexp_full_match({trimmed(text)}, '{regex}', 'i') THEN TRY_CAST({trimmed(text)} AS DOUBLE) END"


def _parse_date(text: str, regex: str) -> str:
    """Build SQL that parses a date using a regex whose first three capture groups are year, month and day."""
    year, month, day = (
        f"coalesce(nullif(regexp_extract({text}, '{regex}', {n}), ''), '1')"
        for n in (1, 2, 3)
    )
    return (
        f"CASE WHEN regexp_matches({text}, '{regex}') AND NOT starts_with({text}, '0000') "
        f"THEN TRY_CAST({year} || '-' || {month} || '-' || {day} AS DATE) END"
    )


def parse_date_strict(text: str) -> str:
    return _parse_date(text, "^([0-9]{4})-([0-9]{2})-([0-9]{2})$")


def parse_date_lenient(text: str, suffix_regex: str = "(?s:.*)") -> str:
    return _parse_date(
        trimmed(text),
        f"^([0-9]{{4}})(?:-([0-9]{{1,2}})(?:-([0-9]{{1,2}})(?:[ T]{suffix_regex})?)?)?$",
    )


def snapshot_as_of(instant: str) -> str:
    return f"""(
        SELECT * EXCLUDE (op) FROM week_history h
        WHERE op = 'U' AND commit_time <= {instant} AND NOT EXISTS (
            SELECT 1 FROM week_history later
            WHERE later.sale_month = h.sale_month AND later.store = h.store AND later.sale_date = h.sale_date
              AND later.commit_time > h.commit_time AND later.commit_time <= {instant}))"""


def deduplicate_sql(relation: str, key: str = KEY, order: str = MEASURES_DESC) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


def measures_equal(left: str, right: str) -> str:
    return (
        "("
        + " AND ".join(
            f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
            for name in MEASURE_NAMES
        )
        + ")"
    )


def _extract_message_measure(name: str) -> str:
    data_type = "INTEGER" if name == "holiday_flag" else "DOUBLE"
    json_types = (
        "'BIGINT', 'UBIGINT'"
        if name == "holiday_flag"
        else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    return (
        f"CASE WHEN status = 'ok' AND sent_op = 'U' AND json_type(body, '$.{name}') IN ({json_types}) "
        f"THEN TRY_CAST(json_extract_string(body, '$.{name}') AS {data_type}) END AS {name}"
    )


_TIME_OF_DAY_PATTERN = (
    "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9](?::[0-5]?[0-9](?:[.][0-9]+)?)?"
)

# Cast expression for each column. Expects the raw string table to be aliased as ``t``.
TYPED_VALUES = {
    "store": _parse_integer("t.store"),
    "sale_date": parse_date_strict("t.sale_date"),
    **{
        name: (_parse_integer if name == "holiday_flag" else _parse_double)(f"t.{name}")
        for name in MEASURE_NAMES
    },
    "sale_month": month_of(parse_date_lenient("t.sale_date", _TIME_OF_DAY_PATTERN)),
}
TYPED_COLUMNS = ", ".join(
    f"{cast_expr} AS {name}" for name, cast_expr in TYPED_VALUES.items()
)
HAS_KEY = "store IS NOT NULL AND sale_date IS NOT NULL AND sale_month IS NOT NULL"

BASE_CTE = f"""
WITH RECURSIVE
typed_exports AS (SELECT file_name, {TYPED_COLUMNS} FROM export_rows t),
keyed_exports AS (SELECT * FROM typed_exports WHERE {HAS_KEY}),
export_winners AS {deduplicate_sql("keyed_exports")},
keyed_staged AS (SELECT * FROM staged_weeks WHERE {HAS_KEY}),
staged_winners AS {deduplicate_sql("keyed_staged")},
current_rows AS {snapshot_as_of("'99999999999999999'")},
cast_upserts AS (
    SELECT * REPLACE ({parse_date_strict("t.sale_date")} AS sale_date, TRY_CAST(holiday_flag AS INTEGER) AS holiday_flag,
                      TRY_CAST(sale_month AS INTEGER) AS sale_month)
    FROM upsert_rows t),
cast_deletes AS (
    SELECT * REPLACE ({parse_date_lenient("t.sale_date")} AS sale_date, TRY_CAST(sale_month AS INTEGER) AS sale_month)
    FROM delete_keys t),
valid_upserts AS (SELECT * FROM cast_upserts WHERE {HAS_KEY}),
valid_deletes AS (SELECT * FROM cast_deletes WHERE {HAS_KEY}),
upsert_winners AS {deduplicate_sql("valid_upserts")},
message_bodies AS (
    SELECT DISTINCT message_id, store, sent_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM feed_messages),
message_keys AS (
    SELECT *, json_extract_string(body, '$.op') AS sent_op,
           {parse_date_strict("json_extract_string(body, '$.sale_date')")} AS sent_day
    FROM message_bodies),
message_verdicts AS (
    SELECT *, CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                   WHEN coalesce(sent_op, '') NOT IN ('U', 'D') THEN 'bad_op'
                   WHEN sent_day IS NULL THEN 'bad_date'
                   WHEN store IS NULL THEN 'no_store'
                   WHEN sent_at IS NULL THEN 'no_time'
                   ELSE 'ok' END AS status
    FROM message_keys),
decoded_messages AS (
    SELECT message_id, status, sent_at, CASE WHEN status = 'ok' THEN sent_op END AS op, store,
           CASE WHEN status = 'ok' THEN sent_day END AS sale_date,
           {", ".join(_extract_message_measure(name) for name in MEASURE_NAMES)},
           CASE WHEN status = 'ok' THEN {month_of("sent_day")} END AS sale_month
    FROM message_verdicts),
good_messages AS (SELECT * FROM decoded_messages WHERE status = 'ok')"""
