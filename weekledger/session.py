"""Helpers for managing shared scratch storage and running independent Spark jobs concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from weekledger.sources.storage import Folder, escape_glob

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_JOBS = 8


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weekledger-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a directory or catalog entry name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{generate_unique_name(prefix)}"


def temp_scratch_dir(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the shared scratch directory."""
    return Folder(spark, get_scratch_root(spark)).temporary(prefix)


def store(rows: DataFrame, location: str, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to an unused location and read them back, truncating their lineage."""
    writer = (
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else rows.write
    )
    writer.parquet(location)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(location)
    )
    return materialized.select(*rows.columns) if partition_by else materialized


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Compute ``rows`` once and write them to shared storage, so the result survives executor loss."""
    return store(rows, new_scratch_path(rows.sparkSession, prefix), partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .where("false")
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results. Wait for all to finish, even if one fails."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
