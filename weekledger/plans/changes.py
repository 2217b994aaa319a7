"""Jobs that apply change batches to the keyed table exactly once."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from weekledger.functions.values import all_not_null
from weekledger.operators.change_batches import compute_net_changes
from weekledger.operators.screening import (
    ValidatedBatch,
    screen_deletes,
    screen_upserts,
)
from weekledger.plans.retry import with_retry
from weekledger.session import run_concurrently
from weekledger.sources.quarantine import Quarantine
from weekledger.table.keyed_table import KeyedTable
from weekledger.table.manifest import Mark
from weekledger.table.writes import delete_batch, upsert_batch

log = logging.getLogger(__name__)

BACKLOG = "backlog"


class ChangeCommits(NamedTuple):
    """The commit times of a change job."""

    upsert: str
    delete: str


def run_changes(
    table_location: str,
    upserts: DataFrame,
    deletes: DataFrame,
    quarantine_location: str,
    run_id: str,
) -> ChangeCommits:
    """Commit the upserts and, once that succeeds, the deletes. A failed step is retried once.

    The job is idempotent: a rerun with the same ``run_id`` skips completed commits.
    """
    table = KeyedTable(upserts.sparkSession, table_location)
    quarantine = Quarantine(quarantine_location)
    upsert_time = with_retry(
        "upsert",
        lambda: upsert_batch(table, upserts, quarantine, Mark(f"{run_id}/upsert")),
    )
    delete_time = with_retry(
        "delete",
        lambda: delete_batch(table, deletes, quarantine, Mark(f"{run_id}/delete")),
    )
    return ChangeCommits(upsert_time, delete_time)


def get_applied_batches(table: KeyedTable, name: str = BACKLOG) -> dict[int, str]:
    """Return the commit time of each applied batch. These records survive compaction."""
    return {
        commit.position: commit.commit_time
        for commit in table.manifest().commits_by(name)
    }


def apply_backlog(
    table: KeyedTable,
    upserts: DataFrame,
    deletes: DataFrame,
    quarantine: Quarantine,
    name: str = BACKLOG,
    max_batches: int | None = None,
) -> dict[int, str]:
    """Apply pending batches in ascending ``batch_id`` order, one commit each, and return their commit times.

    Each commit records its batch id under ``name`` atomically with being published, so the table itself is the
    checkpoint. ``max_batches`` limits the number of commits in the run. A single Spark job stages the rows of all
    batches; publishing them in order is then a metadata-only operation.

    A batch that arrives after a later one was applied could undo newer changes, so it is skipped with a warning.
    Its rows are quarantined under ``out_of_order``, to be resubmitted with a new id.
    """
    spec = table.spec.limited_to(upserts.columns)
    job_quarantine = quarantine.below(name)
    batch_id = col("batch_id")
    is_pending = lit(True)
    if applied := get_applied_batches(table, name):
        table.resume(Mark(name, max(applied)))
        is_pending = batch_id > max(applied)
        is_skipped = ~is_pending & ~batch_id.isin(list(applied))
        skipped = screen_upserts(upserts.where(is_skipped), spec), screen_deletes(
            deletes.where(is_skipped), spec
        )
        _quarantine_skipped_batches(*skipped, job_quarantine)
    if max_batches is not None:
        valid_dfs = (
            screen_upserts(upserts, spec).valid,
            screen_deletes(deletes, spec).valid,
        )
        pending_ids = (
            DataFrame.union(*(df.select(batch_id) for df in valid_dfs))
            .where(is_pending)
            .distinct()
        )
        first_excluded = pending_ids.orderBy(batch_id).offset(max_batches).first()
        if first_excluded is not None:
            is_pending &= batch_id < first_excluded.batch_id

    upsert_rows = screen_upserts(upserts.where(is_pending), spec)
    delete_keys = screen_deletes(deletes.where(is_pending), spec)
    staged, *_ = run_concurrently(
        table.spark,
        lambda: table.stage(
            compute_net_changes(upsert_rows.valid, delete_keys.valid, spec),
            part=batch_id,
        ),
        lambda: job_quarantine.below("upsert").write(
            upsert_rows.rejected, by="batch_id", keep_other_groups=True
        ),
        lambda: job_quarantine.below("delete").write(
            delete_keys.rejected, by="batch_id", keep_other_groups=True
        ),
    )
    return {
        batch: table.publish(
            [segment for segment in staged if segment.part == batch],
            Mark(name, batch, lasting=True),
        )
        for batch in sorted({segment.part for segment in staged})
    }


def _quarantine_skipped_batches(
    rows: ValidatedBatch, keys: ValidatedBatch, quarantine: Quarantine
) -> None:
    """Quarantine skipped batches. A batch with no valid rows would never be committed, so it does not count as late."""
    for op, validated in (("upsert", rows), ("delete", keys)):
        typed_rows = validated.batch.withColumns(dict(validated.casts))
        batch_validity = dict(
            typed_rows.groupBy("batch_id")
            .agg(bool_or(all_not_null(validated.required)))
            .collect()
        )
        if not all(batch_validity.values()):
            quarantine.below(op).write(
                validated.rejected, by="batch_id", keep_other_groups=True
            )
        if late_ids := sorted(
            batch_id
            for batch_id, has_valid_rows in batch_validity.items()
            if has_valid_rows
        ):
            sink = quarantine.below(f"out_of_order/{op}")
            sink.write(
                validated.batch.where(col("batch_id").isin(late_ids)),
                by="batch_id",
                keep_other_groups=True,
            )
            log.warning(
                "batches %s came out of order and were not applied; see %s",
                late_ids,
                sink.location,
            )
