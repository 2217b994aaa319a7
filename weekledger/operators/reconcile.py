"""Read-only, per-partition reconciliation of a batch against the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if

from weekledger.functions.values import finite_or_null
from weekledger.operators.history import get_current_rows
from weekledger.operators.keyed import (
    prune_to_batch_partitions,
    precombine,
    diff_by_key,
)
from weekledger.spec import TableSpec


def _diff_against_table(
    batch: DataFrame, history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Diff the batch against the table. Both sides are deduplicated on the join key, so each is shuffled once."""
    current_rows = get_current_rows(
        prune_to_batch_partitions(history, batch, spec), spec
    )
    return diff_by_key(current_rows, precombine(batch, spec), spec)


def _count_by_diff_status(diff_status: str) -> Column:
    return count_if(col("difference") == diff_status)


def compute_upsert_impact(
    batch: DataFrame, history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count, per affected partition, the rows an upsert would insert, update, rewrite unchanged or leave untouched."""
    return (
        _diff_against_table(batch, history, spec)
        .groupBy(spec.partition)
        .agg(
            _count_by_diff_status("added").alias("insert_count"),
            _count_by_diff_status("changed").alias("change_count"),
            _count_by_diff_status("equal").alias("same_count"),
            _count_by_diff_status("removed").alias("carried_count"),
            (count("old") == 0).alias("new_partition"),
        )
    )


def reconcile(
    batch: DataFrame, history: DataFrame, spec: TableSpec, control_measure: str
) -> DataFrame:
    """Count equal, differing, batch-only and table-only keys per batch partition, with control totals."""
    return (
        _diff_against_table(batch, history, spec)
        .groupBy(spec.partition)
        .agg(
            _count_by_diff_status("equal").alias("equal_count"),
            _count_by_diff_status("changed").alias("differing_count"),
            _count_by_diff_status("added").alias("staged_only_count"),
            _count_by_diff_status("removed").alias("table_only_count"),
            F.sum(finite_or_null(col("new")[control_measure])).alias("staged_total"),
            F.sum(finite_or_null(col("old")[control_measure])).alias("table_total"),
            bool_and(col("difference") == "equal").alias("in_step"),
        )
    )
