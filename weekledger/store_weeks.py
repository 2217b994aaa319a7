"""The library's core table: one row of measures per store and week, partitioned by month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, regexp_substr
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from weekledger.spec import TableSpec, schema_of

STORE_WEEKS = TableSpec(
    schema=schema_of(
        store=LongType(),
        sale_date=DateType(),
        sales_amount=DoubleType(),
        holiday_flag=IntegerType(),
        temperature=DoubleType(),
        fuel_price=DoubleType(),
        cpi=DoubleType(),
        unemployment=DoubleType(),
        sale_month=IntegerType(),
    ),
    record_key=("store", "sale_date"),
    partition="sale_month",
    ordering=("sale_date",),
)

# Store IDs are 32-bit when read from CSV, and 64-bit in change batches and feed messages.
CSV_WEEKS = STORE_WEEKS.with_columns(store=IntegerType())

MEASURES = tuple(STORE_WEEKS.values)

# Maps each column to its header name in the monthly CSV files, in the default order.
CSV_HEADER = {
    "store": "Store",
    "sale_date": "Date",
    "sales_amount": "Sales",
    "holiday_flag": "Holiday_Flag",
    "temperature": "Temperature",
    "fuel_price": "Fuel_Price",
    "cpi": "CPI",
    "unemployment": "Unemployment",
}

# Matches the month in a file name such as "store_weeks_2024-03.csv".
FILE_MONTH_PATTERN = "[0-9]{4}-[0-9]{2}"


def file_month(file_name: Column) -> Column:
    """Extract the first yyyy-MM from a file name, or null if there is none."""
    return regexp_substr(file_name, lit(FILE_MONTH_PATTERN))


def format_record_key() -> Column:
    """Format the record key for display, e.g. ``Store:17,Date:2025-03-07``. Joins use the underlying key columns."""
    key_parts = [
        concat(lit(f"{CSV_HEADER[name]}:"), col(name).cast("string"))
        for name in STORE_WEEKS.record_key
    ]
    return concat_ws(",", *key_parts)
