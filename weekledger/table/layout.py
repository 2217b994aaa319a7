"""File layouts that cluster rows for data skipping with Parquet min/max statistics.

Both layouts require an output location that does not exist yet, so the old layout stays readable during the rewrite.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from weekledger.functions.vectors import vector_literal
from weekledger.operators.history import (
    get_current_rows,
    is_upsert,
    get_latest_versions_sorted,
)
from weekledger.session import temp_scratch_dir, store
from weekledger.sources.storage import escape_glob
from weekledger.spec import OP, TableSpec

# With fewer slices per column, a filter that crosses a slice boundary could not skip most files.
_MIN_SLICES = 6
_MAX_SLICES = 500


def write_sorted_by_key(
    history: DataFrame, spec: TableSpec, location: str, rows_per_file: int
) -> None:
    """Write the current rows of ``history`` as files with sorted, disjoint key ranges within each partition."""
    current_df = get_latest_versions_sorted(history, spec).where(is_upsert()).drop(OP)
    current_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        spec.partition
    ).parquet(location)


def _get_slice_index(value: Column, boundaries: Sequence, offset: int = 0) -> Column:
    """Count the sorted boundaries below ``value`` using binary search. Nulls map to the first slice."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper_index = _get_slice_index(value, boundaries[mid + 1 :], offset + mid + 1)
    return when(value > boundaries[mid], upper_index).otherwise(
        _get_slice_index(value, boundaries[:mid], offset)
    )


def _cast_to_double(name: str, spec: TableSpec) -> Column:
    return (unix_date(name) if spec.types[name] == DateType() else col(name)).cast(
        "double"
    )


def write_tiled(
    history: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    location: str,
    rows_per_file: int,
) -> None:
    """Write the current rows of ``history`` clustered by several numeric or date columns.

    Uses sort-tile-recursive (STR) packing. All columns but the last are split at their quantiles into a grid of
    tiles, and each tile is sorted by the last column and split into files. With k slices per column, a filter on any
    one column reads about 1/k of the files. Unlike with a space-filling curve, no file crosses a tile boundary.
    The key is the sort tiebreaker, so skewed values are still distributed across many tasks.
    """
    with temp_scratch_dir(history.sparkSession, "layout") as temp_dir:
        _write_tiles(
            store(get_current_rows(history, spec), f"{temp_dir}/current"),
            spec,
            columns,
            location,
            rows_per_file,
        )


def _write_tiles(
    df: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    location: str,
    rows_per_file: int,
) -> None:
    grid_columns = [_cast_to_double(name, spec) for name in columns[:-1]]
    probabilities = vector_literal(i / _MAX_SLICES for i in range(_MAX_SLICES))
    quantile_exprs = [
        percentile_approx(column, probabilities, 4 * _MAX_SLICES)
        for column in grid_columns
    ]
    row_count, *quantiles = df.select(count("*"), *quantile_exprs).first()
    num_slices = min(
        max(math.ceil((row_count / rows_per_file) ** (1 / len(columns))), _MIN_SLICES),
        _MAX_SLICES,
    )

    tile_id = lit(0)
    for column, column_quantiles in zip(grid_columns, quantiles):
        boundaries = [
            column_quantiles[i * _MAX_SLICES // num_slices]
            for i in range(1, num_slices)
            if column_quantiles
        ]
        tile_id = tile_id * num_slices + _get_slice_index(column, boundaries)
    sort_columns = list(dict.fromkeys(["tile", columns[-1], *spec.key]))
    sorted_df = (
        df.withColumn("tile", tile_id)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    max_rows_per_file = min(rows_per_file, row_count // num_slices ** len(columns) + 1)
    sorted_df.write.option("maxRecordsPerFile", max_rows_per_file).partitionBy(
        "tile"
    ).parquet(location)


def read_with_file_ids(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a layout and add ``file_no``, a 64-bit hash of each row's file path."""
    df = spark.read.schema(schema).parquet(escape_glob(location))
    return df.select(
        *schema.fieldNames(), xxhash64("_metadata.file_path").alias("file_no")
    )
