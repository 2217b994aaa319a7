"""Write and scan table segments, stored at ``data/write_id=<id>/write_part=<part>/<partition>=<value>``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.types import LongType, StringType, StructType

from weekledger.functions.values import all_not_null
from weekledger.session import create_empty_df, generate_unique_name
from weekledger.sources.storage import Folder, escape_glob
from weekledger.spec import (
    COMMIT_TIME,
    DELETE,
    OP,
    UPSERT,
    WRITE_ID,
    WRITE_PART,
    TableSpec,
)
from weekledger.table.manifest import Kind, Segment

DATA = "data"
_COMMIT_TIMES_PER_MAP = 4


def get_file_schema(spec: TableSpec) -> StructType:
    """Return the read schema for a table's files, including the partition columns derived from their paths."""
    return spec.history_schema.add(WRITE_ID, StringType()).add(WRITE_PART, LongType())


def get_segment_path(segment: Segment, spec: TableSpec) -> str:
    """Return the segment's path relative to the table root."""
    return f"{DATA}/{WRITE_ID}={segment.write_id}/{WRITE_PART}={segment.part}/{spec.partition}={segment.partition}"


def commit_time_sql(segments: Sequence[Segment]) -> str:
    """Build a SQL expression that looks up the commit time for rows in single-commit segments.

    Spark map lookups are linear, so entries are hashed into small maps to keep the per-row cost independent of the
    number of commits. Unlike a join, an expression on partition columns lets commit time filters prune partitions.
    """
    commit_times = {
        f"{segment.write_id}/{segment.part}": segment.last_commit
        for segment in segments
    }
    buckets = [[] for _ in range(len(commit_times) // _COMMIT_TIMES_PER_MAP + 1)]
    for write_key, commit_time in commit_times.items():
        buckets[crc32(write_key.encode()) % len(buckets)].append(
            f"{write_key}:{commit_time}"
        )
    maps = ", ".join(f"str_to_map('{','.join(entries)}')" for entries in buckets)
    write_key = f"concat({WRITE_ID}, '/', {WRITE_PART})"
    return f"try_element_at(get(array({maps}), int(crc32({write_key}) % {len(buckets)})), {write_key})"


def write_segments(
    df: DataFrame,
    folder: Folder,
    spec: TableSpec,
    kind: Kind,
    part: Column | None = None,
    max_rows_per_file: int | None = None,
) -> list[Segment]:
    """Write change rows to new folders, one per combination of partition and numeric ``part`` value.

    Rebalancing coalesces small partitions and splits large ones, so files are evenly sized despite skew. Base rows
    are already range-partitioned by key and are not rebalanced. Sorting enables data skipping by giving each row
    group a narrow range of keys or, for history segments, of commit times.
    """
    write_id = generate_unique_name("w")
    root = f"{DATA}/{WRITE_ID}={write_id}"
    partition_columns = (
        [spec.partition] if part is None else [WRITE_PART, spec.partition]
    )
    sort_columns = [COMMIT_TIME] if kind is Kind.HISTORY else spec.record_key

    is_valid = all_not_null(spec.key) & col(OP).isin(UPSERT, DELETE)
    validation_error = raise_error(
        f"a change row needs a whole key and the op '{UPSERT}' or '{DELETE}'"
    )
    null_bounds = {
        name: None for name in spec.version_columns if name not in df.columns
    }
    df = df.withColumns(
        {name: lit(None) for name in spec.optional if name not in df.columns}
    )
    columns = [
        col(name).cast(data_type).alias(name) for name, data_type in spec.types.items()
    ]
    columns.append(when(is_valid, col(OP)).otherwise(validation_error).alias(OP))
    if kind is not Kind.COMMIT:
        columns.append(col(COMMIT_TIME))
    if part is not None:
        columns.append(part.cast("bigint").alias(WRITE_PART))

    df = df.select(*columns)
    partitioned_df = (
        df if kind is Kind.BASE else df.hint("rebalance", *partition_columns)
    )
    writer = partitioned_df.sortWithinPartitions(
        *partition_columns, *sort_columns
    ).write
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    output_path = f"{root}/{WRITE_PART}=0" if part is None else root
    writer.partitionBy(*partition_columns).parquet(f"{folder.uri}/{output_path}")

    segments = []
    for path in folder.find(f"{root}/*=*/*=*"):
        part_number, partition = (
            component.partition("=")[2] for component in path.split("/")[-2:]
        )
        segments.append(
            Segment(
                write_id, int(part_number), partition, kind, *folder.measure(path)
            ).under(null_bounds)
        )
    return segments


def scan_segments(
    spark: SparkSession, folder: Folder, spec: TableSpec, segments: Sequence[Segment]
) -> DataFrame:
    """Read the history rows in the given segments using at most two scans, regardless of the number of commits."""

    def scan(selected: Sequence[Segment]) -> DataFrame:
        paths = [
            escape_glob(f"{folder.uri}/{get_segment_path(segment, spec)}")
            for segment in selected
        ]
        return (
            spark.read.schema(get_file_schema(spec))
            .option("basePath", f"{folder.uri}/{DATA}")
            .parquet(*paths)
        )

    with_commit_time = [
        segment for segment in segments if segment.kind is not Kind.COMMIT
    ]
    without_commit_time = [
        segment for segment in segments if segment.kind is Kind.COMMIT
    ]
    scans = [scan(with_commit_time)] if with_commit_time else []
    if without_commit_time:
        scans.append(
            scan(without_commit_time).withColumn(
                COMMIT_TIME, expr(commit_time_sql(without_commit_time))
            )
        )
    if not scans:
        return create_empty_df(spark, spec.history_schema)
    return reduce(DataFrame.unionByName, scans).select(
        *spec.history_schema.fieldNames()
    )
