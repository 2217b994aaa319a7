"""Extract file names and partition values from source file paths in recursive scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    try_url_decode,
    when,
)

# The directory name Spark uses for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _unescape(text: Column, times: int) -> Column:
    decoded = text
    for _ in range(times):
        decoded = try_url_decode(replace(decoded, lit("+"), lit("%2B")))
    return when(text.contains("%"), coalesce(decoded, text)).otherwise(text)


def source_file_name() -> Column:
    """Return the URL-decoded name of the row's source file."""
    return _unescape(col("_metadata.file_name"), times=1)


def with_partition_value(
    scan_df: DataFrame, name: str, otherwise: Column | None = None
) -> DataFrame:
    """Prepend a column with the value of the file's ``name=value`` parent directory, falling back to ``otherwise``.

    The value is escaped twice in the path: once as a directory name and once as part of a URI.
    """
    folder = col("_folder")
    value = col("_folder_value")
    with_folder_df = scan_df.withColumn(
        "_folder",
        substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1),
    ).withColumn(
        "_folder_value",
        when(folder.startswith(f"{name}="), substring_index(folder, "=", -1)),
    )
    decoded = (
        when(value.isNull(), otherwise)
        .when(value == HIVE_DEFAULT_PARTITION, "")
        .otherwise(_unescape(value, times=2))
    )
    return with_folder_df.select(decoded.alias(name), "*").drop(
        "_folder", "_folder_value"
    )
