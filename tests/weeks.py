"""Test helpers for small store-week datasets where only the key and sales amount matter."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekledger import STORE_WEEKS

JANUARY = "2025-01-03"
FEBRUARY = "2025-02-07"
MARCH = "2025-03-07"
CSV_HEADER = "Store,Date,Sales,Holiday_Flag,Temperature,Fuel_Price,CPI,Unemployment"


def create_dataframe(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_week_row(
    store: int | None,
    sale_date: str,
    sales: float | None = None,
    sale_month: int | None = None,
) -> tuple:
    sale_month = sale_month or int(sale_date[:4] + sale_date[5:7])
    return (
        store,
        date.fromisoformat(sale_date),
        sales,
        None,
        None,
        None,
        None,
        None,
        sale_month,
    )


def make_weeks_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a store-week DataFrame from tuples of :func:`make_week_row` arguments."""
    return create_dataframe(
        spark, [make_week_row(*row) for row in rows], STORE_WEEKS.schema
    )


def make_instant(commit_number: int) -> str:
    return f"20250601000000{commit_number:03d}"


def history(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a history DataFrame from tuples of a :func:`make_instant` number, an op and :func:`make_week_row` arguments."""
    return create_dataframe(
        spark,
        [
            (*make_week_row(*row), make_instant(commit_number), op)
            for commit_number, op, *row in rows
        ],
        STORE_WEEKS.history_schema,
    )


def collect_sales(df: DataFrame) -> list[tuple]:
    """Collect ``(store, sale_date, sales_amount)`` tuples, sorted by key."""
    return [
        (row.store, str(row.sale_date), row.sales_amount)
        for row in df.orderBy(*STORE_WEEKS.key).collect()
    ]


def write_csv(path: Path, *lines: str, header: str = CSV_HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_flaky(func, times: int, error: type[BaseException] = OSError):
    """Return a wrapper that raises ``error`` on the first ``times`` calls, then delegates to ``func``."""
    failures = iter(range(times))

    def wrapper(*args, **kwargs):
        if next(failures, None) is not None:
            raise error("made to fail by the test")
        return func(*args, **kwargs)

    return wrapper
