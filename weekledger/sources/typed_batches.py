"""Typed Parquet batches, with one ``src_month=yyyy-MM`` partition per monthly source file.

Partitions use the file's month rather than the row's, so an out-of-month row can never overwrite another month.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StructType

from weekledger.operators.screening import rename_extra_columns, screen_upserts
from weekledger.session import create_empty_df, run_concurrently
from weekledger.sources.paths import with_partition_value
from weekledger.sources.storage import escape_glob
from weekledger.spec import TableSpec
from weekledger.store_weeks import FILE_MONTH_PATTERN


def write_typed_batches(df: DataFrame, location: str, rebalance: bool = True) -> None:
    """Overwrite only the ``src_month`` partitions present in ``df``.

    ``rebalance`` shuffles the rows into evenly sized files, splitting a large month across tasks. Rows read
    directly from monthly files are already grouped and can skip the shuffle.
    """
    output_df = df.hint("rebalance", "src_month") if rebalance else df
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("src_month").parquet(location)


def write_empty_batches(
    spark: SparkSession, location: str, months: Iterable[str], spec: TableSpec
) -> None:
    """Overwrite the given months with empty batches, which dynamic partition overwrite cannot do."""
    for month in months:
        if not re.fullmatch(FILE_MONTH_PATTERN, month):
            raise ValueError(f"{month!r} is not the name of a monthly batch")
        create_empty_df(spark, spec.schema).write.mode("overwrite").parquet(
            f"{location}/src_month={month}"
        )


def read_typed_batches(
    spark: SparkSession, location: str, spec: TableSpec
) -> DataFrame:
    """Recursively read ``src_month`` and the spec's columns from all Parquet files under a directory."""
    scan_df = (
        spark.read.schema(spec.schema)
        .option("recursiveFileLookup", True)
        .parquet(escape_glob(location))
    )
    return with_partition_value(scan_df, "src_month").withColumn(
        "src_month", nullif("src_month", lit(""))
    )


def read_batches_with_inferred_schema(
    spark: SparkSession, location: str, spec: TableSpec
) -> DataFrame:
    """Read every directory under a location, inferring each directory's schema from its files.

    Raises ``ValueError`` if a directory lacks a required column. Extra columns are renamed with ``spec.extra_name``
    and are null for directories that lack them. Directories with the same schema share a scan.
    """
    required_spec = spec.limited_to(())
    listing_df = (
        spark.read.schema(required_spec.schema)
        .option("recursiveFileLookup", True)
        .parquet(escape_glob(location))
    )
    files_by_folder = defaultdict(list)
    for path in sorted(map(unquote, listing_df.inputFiles())):
        files_by_folder[path.rpartition("/")[0]].append(escape_glob(path))

    def infer_schema(files: list[str]) -> StructType:
        return spark.read.option("mergeSchema", True).parquet(*files).schema

    files_by_schema = defaultdict(list)
    for folder, schema in zip(
        files_by_folder,
        run_concurrently(
            spark, *(partial(infer_schema, files) for files in files_by_folder.values())
        ),
    ):
        present_columns = {name.lower() for name in schema.fieldNames()}
        if missing_columns := [
            name
            for name in required_spec.columns
            if name.lower() not in present_columns
        ]:
            raise ValueError(f"{folder} lacks the columns {', '.join(missing_columns)}")
        files_by_schema[schema] += files_by_folder[folder]

    scan_dfs = [
        rename_extra_columns(spark.read.schema(schema).parquet(*files), spec)
        for schema, files in files_by_schema.items()
    ]
    if len({str(df.select(*required_spec.columns).dtypes) for df in scan_dfs}) > 1:
        # Cast first when column types differ across directories; a union would apply stricter casts or fail.
        scan_dfs = [
            df.withColumns(dict(screen_upserts(df, required_spec).casts))
            for df in scan_dfs
        ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        scan_dfs or [listing_df],
    )
