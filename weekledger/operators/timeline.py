"""Summary statistics for a table's history, by commit and by partition.

Running totals are computed over aggregated rows (one per commit), never over individual table rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    lag,
    lead,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from weekledger.functions.values import finite_or_null
from weekledger.operators.history import is_upsert, key_version_window
from weekledger.spec import COMMIT_TIME, OP, TableSpec

# Revision numbers are 32-bit integers, so these block sizes can cover any revision range.
_BLOCK_SIZES = f"array({', '.join(f'{2**level}L' for level in range(31))})"


def compute_commit_statistics(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each commit's insert, update, delete and no-op delete counts, and the table's row count after it."""
    was_live = col("was_live")
    changes = history.withColumn(
        "was_live", lag(is_upsert(), 1, False).over(key_version_window(spec))
    )
    commits = changes.groupBy(COMMIT_TIME).agg(
        count_if(is_upsert() & ~was_live).alias("insert_count"),
        count_if(is_upsert() & was_live).alias("update_count"),
        count_if(~is_upsert() & was_live).alias("delete_count"),
        count_if(~is_upsert() & ~was_live).alias("noop_count"),
        count_distinct(spec.partition).alias("partition_count"),
    )
    commit_window = Window.orderBy(COMMIT_TIME)
    return commits.select(
        COMMIT_TIME,
        row_number().over(commit_window).alias("commit_no"),
        *commits.columns[1:],
        F.sum(col("insert_count") - col("delete_count"))
        .over(commit_window)
        .alias("rows_after"),
        lead(COMMIT_TIME).over(commit_window).isNull().alias("is_latest"),
    )


def compute_partition_statistics(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each partition's live rows, delete rows, superseded rows and commits.

    Also returns the min and max of each record key column over the live rows.
    """
    is_current = col("is_current")
    versions = history.withColumn(
        "is_current", is_upsert() & lead(OP).over(key_version_window(spec)).isNull()
    )
    key_ranges = [
        agg_func(when(is_current, col(name))).alias(f"{prefix}_{name}")
        for name in spec.record_key
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return versions.groupBy(spec.partition).agg(
        count("*").alias("history_rows"),
        count_if(is_current).alias("current_rows"),
        count_if(~is_upsert()).alias("delete_rows"),
        count_if(is_upsert() & ~is_current).alias("superseded_rows"),
        count_distinct(COMMIT_TIME).alias("commit_count"),
        F.max(COMMIT_TIME).alias("last_commit_time"),
        *key_ranges,
    )


def _blocks_covering_range(start_col: str, end_col: str) -> Column:
    """Return the minimal set of aligned power-of-two blocks that covers ``[start_col, end_col)``."""

    def get_blocks_of_size(size: Column) -> Column:
        low = ceil(col(start_col) / size)
        high = floor(col(end_col) / size)
        return array(
            when(
                (low < high) & (low % 2 == 1),
                struct(size.alias("size"), low.alias("index")),
            ),
            when(
                (low < high) & (high % 2 == 1),
                struct(size.alias("size"), (high - 1).alias("index")),
            ),
        )

    return array_compact(flatten(transform(expr(_BLOCK_SIZES), get_blocks_of_size)))


def _blocks_containing(col_name: str) -> Column:
    """Return the aligned blocks, one per size, that contain the value of ``col_name`` but do not contain zero."""
    sizes = F.filter(expr(_BLOCK_SIZES), lambda size: size <= col(col_name))
    return transform(
        sizes,
        lambda size: struct(
            size.alias("size"), floor(col(col_name) / size).alias("index")
        ),
    )


def compute_totals_by_commit(
    history: DataFrame, spec: TableSpec, measure: str
) -> DataFrame:
    """Compute each partition's ``row_count`` and the ``total`` of a measure after every commit that touched it.

    With a running sum that adds new values and subtracts replaced ones, one extreme outlier would destroy the
    floating-point precision of all later totals, even after being corrected. Instead, as in a segment tree, each
    version contributes to the few revision blocks that cover its validity interval, and each revision sums the blocks
    that contain it. Nothing is subtracted, and the work per version is logarithmic in the number of commits.
    """
    partition = spec.partition
    partition_window = Window.partitionBy(partition)
    revisions = (
        history.select(partition, COMMIT_TIME)
        .distinct()
        .select(
            "*",
            row_number()
            .over(partition_window.orderBy(COMMIT_TIME))
            .alias("revision_no"),
            count("*").over(partition_window).alias("revision_count"),
        )
    )
    interval_totals = (
        history.withColumn(
            "replaced_at", lead(COMMIT_TIME).over(key_version_window(spec))
        )
        .where(is_upsert())
        .groupBy(partition, COMMIT_TIME, "replaced_at")
        .agg(
            count("*").alias("row_count"),
            F.sum(finite_or_null(col(measure))).alias("total"),
        )
    )
    end_revisions = revisions.select(
        partition,
        col(COMMIT_TIME).alias("replaced_at"),
        col("revision_no").alias("end"),
    )
    block_totals = (
        interval_totals.join(revisions, [partition, COMMIT_TIME])
        .join(end_revisions, [partition, "replaced_at"], "left")
        .withColumn("end", coalesce("end", col("revision_count") + 1))
        .withColumn("block", explode(_blocks_covering_range("revision_no", "end")))
        .groupBy(partition, "block")
        .agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("total"))
    )
    return (
        revisions.withColumn("block", explode(_blocks_containing("revision_no")))
        .join(block_totals, [partition, "block"], "left")
        .groupBy(partition, COMMIT_TIME, "revision_no")
        .agg(
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            F.sum("total").alias("total"),
        )
    )
