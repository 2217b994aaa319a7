"""Operators for pending change batches: rows to upsert and keys to delete, each tagged with its ``batch_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from weekledger.functions.instants import from_instant, to_instant
from weekledger.functions.values import to_year_month
from weekledger.operators.keyed import as_deletes, as_upserts, deduplicate_by_key
from weekledger.operators.screening import ValidatedBatch
from weekledger.spec import COMMIT_TIME, DELETE, OP, UPSERT, TableSpec
from weekledger.store_weeks import STORE_WEEKS


def _build_change_rows(
    upserts: DataFrame, deletes: DataFrame, spec: TableSpec
) -> DataFrame:
    changes = as_upserts(upserts, spec, keep=["batch_id"]).unionByName(
        as_deletes(deletes, spec, keep=["batch_id"])
    )
    return changes.withColumn("_deletes", col(OP) == DELETE)


def compute_net_changes(
    upserts: DataFrame, deletes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Deduplicate valid rows to one change per batch and key. Within a batch, deletes take precedence over upserts."""
    changes = _build_change_rows(upserts, deletes, spec)
    return deduplicate_by_key(
        changes, [*spec.key, "batch_id"], ["_deletes", *spec.precedence]
    ).drop("_deletes")


def get_affected_keys(
    upserts: DataFrame, deletes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Like :func:`compute_net_changes`, but return only ``batch_id``, the key and ``op``, so no value columns are read."""
    op = when(bool_or("_deletes"), DELETE).otherwise(UPSERT)
    return (
        _build_change_rows(upserts, deletes, spec)
        .groupBy(*spec.key, "batch_id")
        .agg(op.alias(OP))
    )


def assign_commit_times(batches: DataFrame, last_commit: str | None) -> DataFrame:
    """Assign each batch a commit time: the later of its ``submitted_at`` and one millisecond after the previous commit.

    Subtracting n milliseconds from the n-th submission time turns this rule into a running maximum, so no loop is
    needed. The window covers one row per batch, not the batches' data rows.
    """
    window = Window.orderBy("batch_id")
    shift = row_number().over(window) * expr("INTERVAL '0.001' SECOND")
    with_shift = batches.withColumn("shift", shift)
    running_max = F.max(col("submitted_at") - col("shift")).over(window)
    commit_time = greatest(
        running_max, from_instant(lit(last_commit).cast("string"))
    ) + col("shift")
    return with_shift.select("batch_id", to_instant(commit_time).alias(COMMIT_TIME))


def find_batch_overlaps(affected_keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Count shared keys, shared partitions and upsert/delete conflicts for each pair of batches with a common key.

    Keys are first counted by the exact list of batch operations that affect them. Only those few distinct lists are
    exploded into batch pairs, which avoids a self-join on the keys.
    """
    per_key = affected_keys.groupBy(*spec.key).agg(
        sort_array(collect_list(struct("batch_id", OP))).alias("touches")
    )
    patterns = (
        per_key.where(size("touches") > 1).groupBy(spec.partition, "touches").count()
    )
    later_ops = F.slice("touches", col("position") + 2, size("touches"))
    pairs = patterns.select(
        "*", posexplode("touches").alias("position", "first")
    ).select(spec.partition, "count", "first", explode(later_ops).alias("second"))

    def count_keys_with_ops(first_op: str, second_op: str):
        ops_match = (col("first")[OP] == first_op) & (col("second")[OP] == second_op)
        return F.sum(when(ops_match, col("count")).otherwise(0))

    return pairs.groupBy(
        col("first.batch_id").alias("first_batch"),
        col("second.batch_id").alias("second_batch"),
    ).agg(
        F.sum("count").alias("shared_keys"),
        count_distinct(spec.partition).alias("shared_partitions"),
        count_keys_with_ops(UPSERT, DELETE).alias("deleted_after_upsert"),
        count_keys_with_ops(DELETE, UPSERT).alias("upserted_after_delete"),
    )


def summarize_batch_validation(
    upserts: ValidatedBatch, deletes: ValidatedBatch
) -> DataFrame:
    """Count rows and distinct keys in store-week batches, grouped by the first failed validation check, if any."""
    key_cols = STORE_WEEKS.key

    def select_keys(validated: ValidatedBatch, kind: str) -> DataFrame:
        cast_key_cols = [validated.casts[name].alias(name) for name in key_cols]
        return validated.batch.select(
            "batch_id", lit(kind).alias("kind"), *cast_key_cols
        )

    validation_status = (
        when(col("store").isNull(), "no_store")
        .when(col("sale_date").isNull(), "bad_date")
        .when(col("sale_month").isNull(), "bad_month")
        .when(col("sale_month") != to_year_month(col("sale_date")), "month_mismatch")
        .otherwise("ok")
    )
    keys = select_keys(upserts, "upsert").unionByName(select_keys(deletes, "delete"))
    return keys.groupBy("batch_id", "kind", validation_status.alias("verdict")).agg(
        count("*").alias("row_count"), count_distinct(*key_cols).alias("key_count")
    )
