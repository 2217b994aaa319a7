"""Load user-supplied change batches from inline values or from a Parquet or CSV file.

Values are loaded as supplied. They are cast, and rejected if invalid, when the batch is applied to a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from weekledger.sources.csv_batches import CSV_DIALECT
from weekledger.sources.storage import escape_glob
from weekledger.spec import build_string_schema
from weekledger.store_weeks import CSV_HEADER

_COLUMN_BY_HEADER = {
    **{header: column for column, header in CSV_HEADER.items()},
    "month": "sale_month",
}


def create_batch_from_values(
    spark: SparkSession, rows: Iterable[Sequence[object]], columns: Sequence[str]
) -> DataFrame:
    """Create a batch from Python values, converted to strings so a column can mix ``7``, ``7.0`` and ``'7'``."""
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    for row in string_rows:
        if len(row) != len(columns):
            raise ValueError(
                f"{row} does not have one value for each of {', '.join(columns)}"
            )
    return spark.createDataFrame(string_rows, build_string_schema(columns))


def read_change_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read a batch as CSV with a header if ``location`` ends in ``.csv``, otherwise as Parquet.

    Columns may use the table's column names or the monthly CSV headers, with ``month`` for the partition column.
    """
    if location.lower().endswith(".csv"):
        df = spark.read.options(**CSV_DIALECT).csv(
            escape_glob(location), enforceSchema=False
        )
    else:
        df = spark.read.parquet(escape_glob(location))
    return df.withColumnsRenamed(_COLUMN_BY_HEADER)
