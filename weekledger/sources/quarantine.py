"""Quarantine storage for rejected rows, so they can be fixed at the source."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekledger.session import create_empty_df
from weekledger.sources.storage import Folder, escape_glob

_FOLDER_NAME_PATTERN = r"[A-Za-z0-9-][\w.+-]*"
_STEP_NAME_PATTERN = re.compile(rf"{_FOLDER_NAME_PATTERN}(/{_FOLDER_NAME_PATTERN})*")


def validate_step_name(name: str) -> str:
    """Validate and return a run or step name, rejecting names that could allow path traversal."""
    if not _STEP_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} cannot be used as a folder name")
    return name


@dataclass(frozen=True)
class Quarantine:
    """Stores one step's rejected rows in the ``rejected`` subdirectory. Writes are idempotent across reruns.

    A job with multiple steps or runs uses :meth:`below` to give each its own quarantine.
    """

    location: str

    @property
    def _rows_location(self) -> str:
        return f"{self.location}/rejected"

    def below(self, step: str) -> Quarantine:
        return Quarantine(f"{self.location}/{validate_step_name(step)}")

    def write(
        self, df: DataFrame, by: str | None = None, keep_other_groups: bool = False
    ) -> None:
        """Write the step's rejected rows, optionally partitioned by the column ``by``.

        Rejected rows are sparse across input partitions, so they are rebalanced first to avoid writing one small
        file per task.
        """
        partition_columns = [by] if by else []
        writer = (
            df.hint("rebalance", *partition_columns)
            .write.mode("overwrite")
            .partitionBy(*partition_columns)
        )
        writer.option(
            "partitionOverwriteMode", "dynamic" if keep_other_groups else "static"
        )
        writer.parquet(self._rows_location)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read this step's rejected rows."""
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(escape_glob(self._rows_location))

    def read_all(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the rejected rows of all nested steps, such as a stream's micro-batches."""
        if not Folder(spark, self.location).exists():
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(escape_glob(self.location))
        )
