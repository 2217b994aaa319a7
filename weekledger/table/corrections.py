"""Read-modify-write operations on keyed tables, using optimistic concurrency control.

Each operation reads the table at a fixed commit and raises ``ConflictingCommit`` if another writer commits in the
meantime, which prevents lost updates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from weekledger.functions.instants import validate_instant
from weekledger.operators.corrections import (
    plan_partition_repair,
    plan_global_delete,
    plan_global_upsert,
)
from weekledger.operators.history import diff_snapshots
from weekledger.operators.keyed import (
    as_deletes,
    as_upserts,
    diff_to_change_rows,
    prune_to_batch_partitions,
    precombine,
    diff_by_key,
)
from weekledger.operators.screening import screen_deletes, screen_upserts
from weekledger.session import materialize, run_concurrently
from weekledger.sources.quarantine import Quarantine
from weekledger.table.keyed_table import KeyedTable
from weekledger.table.writes import get_write_quarantine


class CorrectionResult(NamedTuple):
    """The commit time of a correction (None if nothing changed) and a materialized report of its changes."""

    commit_time: str | None
    report: DataFrame


def _materialize_plan(
    plan: DataFrame, rejected: DataFrame, quarantine: Quarantine
) -> DataFrame:
    sink = get_write_quarantine(quarantine)
    materialized, _ = run_concurrently(
        plan.sparkSession,
        lambda: materialize(plan, "plan"),
        lambda: sink.write(rejected),
    )
    return materialized


def global_upsert(
    table: KeyedTable, batch: DataFrame, quarantine: Quarantine
) -> CorrectionResult:
    """Upsert by record key across all partitions. A record whose partition changes is moved, not duplicated."""
    spec = table.spec.limited_to(batch.columns)
    base_commit = table.last_commit()
    validated = screen_upserts(batch, spec)
    plan = plan_global_upsert(validated.valid, table.history(up_to=base_commit), spec)
    upsert_rows = _materialize_plan(plan, validated.rejected, quarantine)
    stale_rows = upsert_rows.withColumn(spec.partition, explode("stale_partitions"))
    changes = as_upserts(upsert_rows, spec).unionByName(as_deletes(stale_rows, spec))
    return CorrectionResult(table.commit(changes, based_on=base_commit), upsert_rows)


def global_delete(
    table: KeyedTable, keys: DataFrame, quarantine: Quarantine
) -> CorrectionResult:
    """Delete by record key across all partitions. The report contains the deleted rows."""
    spec = table.spec
    base_commit = table.last_commit()
    validated = screen_deletes(keys, spec, table_wide=True)
    plan = plan_global_delete(validated.valid, table.history(up_to=base_commit), spec)
    delete_rows = _materialize_plan(plan, validated.rejected, quarantine)
    return CorrectionResult(
        table.commit(as_deletes(delete_rows, spec.content), based_on=base_commit),
        delete_rows,
    )


def fix_misplaced_records(
    table: KeyedTable, expected_partition: Column
) -> CorrectionResult:
    """Keep exactly one copy of each record, in its expected partition. The report contains the misplaced rows."""
    spec = table.spec
    base_commit = table.last_commit()
    misplaced_rows = materialize(
        plan_partition_repair(
            table.history(up_to=base_commit), spec, expected_partition
        ),
        "plan",
    )
    moved_rows = misplaced_rows.where("action = 'moved'").withColumn(
        spec.partition, col("right_partition")
    )
    changes = as_deletes(misplaced_rows, spec).unionByName(as_upserts(moved_rows, spec))
    return CorrectionResult(table.commit(changes, based_on=base_commit), misplaced_rows)


def sync_partitions(table: KeyedTable, source: DataFrame) -> CorrectionResult:
    """Update the partitions present in ``source`` to match it. Unchanged rows keep their commit times.

    ``source`` must contain typed rows with complete keys; duplicate keys are allowed. Version columns, and extra
    columns missing from ``source``, are not compared. The report has ``old``, ``new`` and ``difference`` for each
    changed key.
    """
    spec = table.spec.content.limited_to(source.columns)
    base_commit = table.last_commit()
    source = screen_upserts(source, spec).valid.select(*spec.columns)
    compared = diff_by_key(
        prune_to_batch_partitions(table.snapshot(base_commit), source, spec),
        precombine(source, spec),
        spec,
    )
    differences = materialize(compared.where("difference != 'equal'"), "plan")
    return CorrectionResult(
        table.commit(diff_to_change_rows(differences, spec), based_on=base_commit),
        differences,
    )


def restore(table: KeyedTable, instant: str) -> str | None:
    """Restore the snapshot at an instant in one new commit, if it differs. Reverted commits remain readable."""
    spec = table.spec.content
    base_commit = table.last_commit()
    instant = min(validate_instant(instant), base_commit)
    history = table.history(
        up_to=base_commit, partitions=table.partitions_changed(instant, base_commit)
    )
    differences = diff_snapshots(history, spec, old=base_commit, new=instant)
    return table.commit(diff_to_change_rows(differences, spec), based_on=base_commit)
