"""Operators on keyed rows: deduplicate, upsert, delete and diff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from weekledger.spec import DELETE, OP, UPSERT, TableSpec

# Maximum number of partitions in an IN filter; a batch that touches more falls back to a join.
MAX_LISTED_PARTITIONS = 10_000
# Maximum number of keys to broadcast (tens of megabytes).
MAX_BROADCAST_KEYS = 500_000


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the full row that ranks highest by ``order`` for each key; null sorts lowest and NaN highest.

    Spark applies the rank filter both before and after the shuffle, so each task shuffles at most one row per key,
    regardless of the number of duplicates.
    """
    if not order:
        return rows.dropDuplicates(list(key))
    window = Window.partitionBy(*key).orderBy(*[desc(name) for name in order])
    return (
        rows.withColumn("_rank", row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def precombine(
    batch: DataFrame, spec: TableSpec, table_wide: bool = False
) -> DataFrame:
    """Deduplicate a batch to one row per key. With ``table_wide``, deduplicate by record key across partitions."""
    if table_wide:
        return deduplicate_by_key(
            batch, spec.record_key, [*spec.precedence, spec.partition]
        )
    return deduplicate_by_key(batch, spec.key, spec.precedence)


def precombine_and_count(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate by record key across partitions, adding the number of dropped duplicates as ``discarded_count``."""
    deduplicated = batch.groupBy(*spec.record_key).agg(
        F.max(struct(*spec.precedence, spec.partition)).alias("_winner"),
        (count("*") - 1).alias("discarded_count"),
    )
    return deduplicated.select("*", "_winner.*").select(
        *spec.columns, "discarded_count"
    )


def as_upserts(rows: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Convert ``rows`` to change rows that upsert them in full."""
    return rows.select(*keep, *spec.columns, lit(UPSERT).alias(OP))


def as_deletes(keys: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Convert ``keys`` to change rows that delete them."""
    columns = [
        col(name) if name in spec.key else lit(None).cast(data_type).alias(name)
        for name, data_type in spec.types.items()
    ]
    return keys.select(*keep, *columns, lit(DELETE).alias(OP))


def upsert(
    current: DataFrame, batch: DataFrame, spec: TableSpec, table_wide: bool = False
) -> DataFrame:
    """Return ``current`` with the deduplicated batch upserted. Matching rows are replaced in full."""
    deduplicated = precombine(batch.select(*spec.columns), spec, table_wide)
    return delete(current.select(*spec.columns), batch, spec, table_wide).unionByName(
        deduplicated
    )


def delete(
    current: DataFrame, keys: DataFrame, spec: TableSpec, table_wide: bool = False
) -> DataFrame:
    """Return ``current`` without the given keys. Duplicate and unmatched keys have no additional effect."""
    join_keys = list(spec.record_key) if table_wide else spec.key
    return current.join(
        keys.select(*join_keys).distinct(), join_keys, "left_anti"
    ).select(*current.columns)


def semi_join(rows: DataFrame, other: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows that have a match in ``other`` on ``join_keys``."""
    return rows.join(
        other.select(*join_keys).distinct(), list(join_keys), "left_semi"
    ).select(*rows.columns)


def count_rows_per_partition(
    batch: DataFrame, spec: TableSpec
) -> dict[object, int] | None:
    """Return the batch's row count per partition, or None if it has more than ``MAX_LISTED_PARTITIONS`` partitions."""
    counts = (
        batch.groupBy(spec.partition).count().limit(MAX_LISTED_PARTITIONS + 1).collect()
    )
    return dict(counts) if len(counts) <= MAX_LISTED_PARTITIONS else None


def prune_to_batch_partitions(
    rows: DataFrame, batch: DataFrame, spec: TableSpec
) -> DataFrame:
    """Filter rows to the partitions the batch touches. Unlike a join, an IN filter is pushed down to the scan."""
    counts = count_rows_per_partition(batch, spec)
    if counts is None:
        return semi_join(rows, batch, [spec.partition])
    return rows.where(col(spec.partition).isin(list(counts)))


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, spec: TableSpec, table_wide: bool = False
) -> DataFrame:
    """Return a superset of the rows matching ``keys``, filtering as much as possible without a shuffle.

    The keys are counted first. A small key set is broadcast; otherwise only partition pruning applies.
    With ``table_wide``, matching records are kept in all partitions.
    """
    counts = count_rows_per_partition(keys, spec)
    if counts is None:
        return rows
    if not table_wide:
        rows = rows.where(col(spec.partition).isin(list(counts)))
    if sum(counts.values()) > MAX_BROADCAST_KEYS:
        return rows
    join_keys = list(spec.record_key) if table_wide else spec.key
    return rows.join(broadcast(keys.select(*join_keys)), join_keys, "left_semi").select(
        *rows.columns
    )


def diff_by_key(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Diff two DataFrames with unique keys using a full outer join; see :func:`with_diff_status` for the output."""
    old_rows = old.select(*spec.key, struct(*spec.values).alias("old"))
    new_rows = new.select(*spec.key, struct(*spec.values).alias("new"))
    return with_diff_status(old_rows.join(new_rows, spec.key, "full"))


def with_diff_status(pairs: DataFrame) -> DataFrame:
    """Compare the ``old`` and ``new`` structs, each of which is null if the key is missing on that side.

    ``difference`` is 'added', 'removed', 'equal' or 'changed'. Null equals null and NaN equals NaN.
    """
    old, new = col("old"), col("new")
    diff_status = (
        when(old.eqNullSafe(new), "equal")
        .when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
    )
    return pairs.withColumn("difference", diff_status)


def diff_to_change_rows(diff: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the minimal set of change rows that turns the old side of a diff into the new side."""
    op = when(col("new").isNull(), DELETE).otherwise(UPSERT)
    return diff.where("difference != 'equal'").select(*spec.key, "new.*", op.alias(OP))
