"""Upserts, deletes and history imports for a keyed table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.functions.instants import instant_from_number
from weekledger.operators.history import commit_time_as_number
from weekledger.operators.keyed import as_deletes, as_upserts, precombine
from weekledger.operators.screening import screen_deletes, screen_upserts
from weekledger.session import run_concurrently, generate_unique_name
from weekledger.sources.quarantine import Quarantine
from weekledger.table.keyed_table import ConflictingCommit, KeyedTable
from weekledger.table.manifest import Kind, Manifest, Mark, Segment

log = logging.getLogger(__name__)


def upsert_batch(
    table: KeyedTable,
    batch: DataFrame,
    quarantine: Quarantine,
    mark: Mark | None = None,
    extras: Sequence[str] = (),
) -> str | None:
    """Upsert full rows in a single commit and return the commit time, or None if there was nothing to commit.

    The batch is cast to the table schema, and rows without a valid key are quarantined. The deduplicated row for
    each key always replaces the stored row, even if its values are equal, smaller or null. Batch columns listed in
    ``extras`` are added to the table schema in the same commit.
    """
    table_spec = table.spec
    new_columns = {
        name: batch.schema[name].dataType
        for name in extras
        if name not in table_spec.columns
    }
    spec = table_spec.with_extras(new_columns).limited_to(batch.columns)
    log.info(
        "upserting a batch of %s into a table of %s",
        batch.schema.simpleString(),
        table_spec.schema.simpleString(),
    )
    validated = screen_upserts(batch, spec)
    changes = as_upserts(precombine(validated.valid, spec), spec)
    return table.resume(mark) or _commit_with_rejects(
        table, changes, validated.rejected, quarantine, mark, new_columns
    )


def delete_batch(
    table: KeyedTable, keys: DataFrame, quarantine: Quarantine, mark: Mark | None = None
) -> str | None:
    """Delete rows by key in one commit and return its time. Unmatched keys are ignored; invalid keys are quarantined."""
    spec = table.spec.content
    validated = screen_deletes(keys, spec)
    changes = as_deletes(validated.valid.select(*spec.key).distinct(), spec)
    return table.resume(mark) or _commit_with_rejects(
        table, changes, validated.rejected, quarantine, mark, {}
    )


def get_write_quarantine(
    quarantine: Quarantine, mark: Mark | None = None
) -> Quarantine:
    """Return a dedicated quarantine for one write. Only retries with the same mark reuse its location."""
    return quarantine.below(
        f"{mark.writer}/{mark.position}" if mark else generate_unique_name("write")
    )


def _commit_with_rejects(
    table: KeyedTable,
    changes: DataFrame,
    rejected: DataFrame,
    quarantine: Quarantine,
    mark: Mark | None,
    extras: dict,
) -> str | None:
    """Write changes and rejected rows concurrently. The commit is published last, so it guarantees both are stored."""
    write_quarantine = get_write_quarantine(quarantine, mark)
    staged, _ = run_concurrently(
        table.spark,
        lambda: table.stage(changes, extras=extras),
        lambda: write_quarantine.write(rejected),
    )
    return table.publish(staged, mark, extras=extras)


def import_history(table: KeyedTable, history: DataFrame, packed: bool = True) -> None:
    """Import change rows with their original commit times, which must all be later than the table's last commit.

    With ``packed``, all versions in a partition are stored together in a few files. Otherwise each commit gets its
    own folders, as if it had been written directly to this table, which suits large commits.
    """
    segments = (
        _stage_by_partition(table, history)
        if packed
        else _stage_by_commit(table, history)
    )

    def add_segments(manifest: Manifest) -> Manifest:
        if any(segment.first_commit <= manifest.last_commit for segment in segments):
            raise ConflictingCommit(
                f"the table at {table.location} already has commits up to {manifest.last_commit}"
            )
        last_commit = max(
            (segment.last_commit for segment in segments), default=manifest.last_commit
        )
        return replace(
            manifest, segments=(*manifest.segments, *segments), last_commit=last_commit
        )

    table.update_manifest(add_segments)


def _stage_by_partition(table: KeyedTable, history: DataFrame) -> list[Segment]:
    commit_time = commit_time_as_number()
    bounds_df = history.groupBy(table.spec.partition).agg(
        F.min(commit_time), F.max(commit_time)
    )
    staged, bounds_rows = run_concurrently(
        table.spark, lambda: table.stage(history, Kind.HISTORY), bounds_df.collect
    )
    commit_ranges = {
        str(partition): [instant_from_number(bound) for bound in bounds]
        for partition, *bounds in bounds_rows
    }
    return [segment.spanning(*commit_ranges[segment.partition]) for segment in staged]


def _stage_by_commit(table: KeyedTable, history: DataFrame) -> list[Segment]:
    staged = sorted(table.stage(history, part=commit_time_as_number()))
    commit_times = {
        segment.part: instant_from_number(segment.part) for segment in staged
    }
    return [
        segment.spanning(commit_times[segment.part], commit_times[segment.part])
        for segment in staged
    ]
