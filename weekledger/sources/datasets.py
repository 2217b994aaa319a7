"""The retail chain's source tables, each stored as ``<name>.parquet`` in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekledger.sources.storage import escape_glob

_CONDITIONS_DDL = (
    "temperature double, fuel_price double, cpi double, unemployment double"
)
_TYPED_WEEK_DDL = f"store bigint, sale_date date, sales_amount double, holiday_flag int, {_CONDITIONS_DDL}, sale_month int"

SCHEMAS = {
    "export_rows": (
        "file_name string, store string, sale_date string, sales_amount string, holiday_flag string, "
        "temperature string, fuel_price string, cpi string, unemployment string"
    ),
    "drop_files": "file_id bigint, file_name string, delivered_at timestamp_ntz, header_line string",
    "drop_lines": "line_id bigint, file_id bigint, line_text string",
    "staged_weeks": f"src_month string, {_TYPED_WEEK_DDL}",
    "week_history": f"{_TYPED_WEEK_DDL}, commit_time string, op string",
    "change_batches": "batch_id bigint, submitted_at timestamp_ntz",
    "upsert_rows": (
        "batch_id bigint, store bigint, sale_date string, sales_amount double, holiday_flag bigint, "
        f"{_CONDITIONS_DDL}, sale_month bigint"
    ),
    "delete_keys": "batch_id bigint, store bigint, sale_date string, sale_month bigint",
    "feed_messages": (
        "message_id bigint, store bigint, sent_at timestamp_ntz, arrived_at timestamp_ntz, payload string"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )
