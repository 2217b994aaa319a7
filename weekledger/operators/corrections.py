"""Plan changes that depend on which partitions currently contain a record.

Each plan first filters the history to the affected records, so only their versions are sorted and merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    when,
)

from weekledger.operators.history import get_current_rows
from weekledger.operators.keyed import semi_join, prefilter_by_keys, precombine
from weekledger.spec import COMMIT_TIME, TableSpec


def _get_current_rows_for_records(
    records: DataFrame, history: DataFrame, spec: TableSpec
) -> DataFrame:
    return get_current_rows(semi_join(history, records, spec.record_key), spec)


def plan_global_upsert(
    batch: DataFrame, history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Precombine the batch to one row per record and add the ``stale_partitions`` it must be removed from.

    ``outcome`` is 'updated' if the record exists in the target partition, 'moved' if only in others, else 'inserted'.
    """
    record_locations = (
        _get_current_rows_for_records(batch, history, spec)
        .groupBy(*spec.record_key)
        .agg(collect_list(spec.partition).alias("_filed_in"))
    )
    current_partitions = col("_filed_in")
    partition = col(spec.partition)
    outcome = when(current_partitions.isNull(), "inserted").when(
        array_contains(current_partitions, partition), "updated"
    )
    return (
        precombine(batch, spec, table_wide=True)
        .join(record_locations, list(spec.record_key), "left")
        .select(
            *spec.columns,
            outcome.otherwise("moved").alias("outcome"),
            array_remove(current_partitions, partition).alias("stale_partitions"),
        )
    )


def plan_global_delete(
    keys: DataFrame, history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the current rows to delete. ``partition_matched`` is true if a request specified the row's partition."""
    requested_keys = (
        keys.select(*spec.key).distinct().withColumn("partition_matched", lit(True))
    )
    rows_to_delete = _get_current_rows_for_records(keys, history, spec).join(
        requested_keys, spec.key, "left"
    )
    return rows_to_delete.select(
        *spec.columns, COMMIT_TIME, "partition_matched"
    ).fillna({"partition_matched": False})


def plan_partition_repair(
    history: DataFrame, spec: TableSpec, expected_partition: Column
) -> DataFrame:
    """Return the current rows stored outside ``expected_partition``, which must be derived from the record key.

    ``action`` is 'moved' for a record's latest misplaced row if the expected partition lacks the record, else 'dropped'.
    """
    is_misplaced = col(spec.partition) != expected_partition
    window = Window.partitionBy(*spec.record_key).orderBy(
        is_misplaced, desc(COMMIT_TIME), desc(spec.partition)
    )
    action = when(row_number().over(window) == 1, "moved").otherwise("dropped")
    versions = prefilter_by_keys(
        history, history.where(is_misplaced), spec, table_wide=True
    )
    current_rows = get_current_rows(versions, spec)
    return current_rows.withColumns(
        {"right_partition": expected_partition, "action": action}
    ).where(is_misplaced)
