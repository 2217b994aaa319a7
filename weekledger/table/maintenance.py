"""Compaction and retention. Both run only when called, never as a side effect of a write.

Both write new folders and then swap the manifest atomically, so a failure at any point leaves the table readable.
Neither deletes files, because running queries may still need them; :func:`find_unused_folders` lists cleanup candidates.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, Window
from pyspark.sql.functions import col, desc, lit, row_number

from weekledger.functions.instants import BEFORE_ALL_COMMITS, validate_instant
from weekledger.operators.history import (
    filter_by_commit_range,
    is_upsert,
    get_latest_commit_times,
    get_latest_versions_sorted,
)
from weekledger.session import run_concurrently
from weekledger.sources.storage import Folder
from weekledger.spec import COMMIT_TIME, DELETE, OP
from weekledger.table.keyed_table import ConflictingCommit, KeyedTable
from weekledger.table.manifest import Commit, Kind, Layers, Manifest, Segment
from weekledger.table.segments import DATA, get_segment_path

log = logging.getLogger(__name__)

RETAINED_COMMITS = 10
ROWS_PER_FILE = 10_000_000


class CompactionResult(NamedTuple):
    """The oldest readable instant and the table's data file counts before and after compaction."""

    floor: str
    files_before: int
    files_after: int


def _count_files(manifest: Manifest) -> int:
    return sum(segment.file_count for segment in manifest.segments)


def compact(
    table: KeyedTable,
    up_to: str | None = None,
    max_rows_per_file: int = ROWS_PER_FILE,
    prune_catalog: bool = True,
) -> CompactionResult:
    """Compact the history through ``up_to`` (by default, the latest commit) into one base row per key.

    Commit times and all snapshots from that instant onward are preserved. Partitions unchanged since their last
    compaction are not rewritten, and concurrent commits are allowed. If SQL queries analysed before the compaction
    may start running after it, disable ``prune_catalog`` and call ``table.prune_catalog()`` once they have started.
    Otherwise they would miss the replaced folders.
    """
    initial_manifest = table.manifest()
    floor = (
        min(validate_instant(up_to), initial_manifest.last_commit)
        if up_to is not None
        else initial_manifest.last_commit
    )
    files_before = _count_files(initial_manifest)
    if floor <= initial_manifest.floor:
        return CompactionResult(initial_manifest.floor, files_before, files_before)

    candidates = initial_manifest.select(up_to=floor)
    unchanged = {
        segment for segment in Layers.of(candidates).alone if segment.kind is Kind.BASE
    }
    to_compact = [segment for segment in candidates if segment not in unchanged]
    partitions = {segment.partition for segment in to_compact}
    old_tombstones = [
        segment
        for segment in initial_manifest.superseded
        if segment.partition in partitions
    ]
    written = run_concurrently(
        table.spark,
        lambda: _write_base(table, to_compact, floor, max_rows_per_file),
        lambda: _write_retained_rows(table, to_compact, floor, max_rows_per_file),
        lambda: _write_tombstones(table, to_compact + old_tombstones, floor),
    )
    base, retained, tombstones = (
        _inherit_upper_bounds(to_compact + old_tombstones, staged) for staged in written
    )

    def apply_compaction(manifest: Manifest) -> Manifest:
        if manifest.floor != initial_manifest.floor:
            raise ConflictingCommit(
                f"the table at {table.location} was compacted by another job"
            )
        replaced = {segment.folder for segment in to_compact + old_tombstones}
        return replace(
            manifest,
            segments=(
                *base,
                *retained,
                *(
                    segment
                    for segment in manifest.segments
                    if segment.folder not in replaced
                ),
            ),
            superseded=(
                *tombstones,
                *(
                    segment
                    for segment in manifest.superseded
                    if segment.folder not in replaced
                ),
            ),
            commits=_get_retained_commits(manifest.commits, floor),
            floor=floor,
        )

    result = CompactionResult(
        floor, files_before, _count_files(table.update_manifest(apply_compaction))
    )
    if prune_catalog:
        table.prune_catalog()
    log.info("folded %s up to %s: %d files before, %d after", table.location, *result)
    return result


def _get_retained_commits(commits: Sequence[Commit], floor: str) -> tuple[Commit, ...]:
    """Return readable commits, commits with permanent marks, and each writer's latest commit (needed to resume)."""
    latest = set(
        {commit.writer: commit for commit in commits if commit.writer}.values()
    )
    return tuple(
        commit
        for commit in commits
        if commit.commit_time >= floor or commit.lasting or commit in latest
    )


def _inherit_upper_bounds(
    sources: Sequence[Segment], staged: Sequence[Segment]
) -> list[Segment]:
    """Propagate upper bounds to each rewritten segment, for columns bounded in all sources in its partition."""

    def merge_upper_bounds(partition: str) -> dict:
        source_bounds = [
            dict(source.ceilings) for source in sources if source.partition == partition
        ]
        names = sorted(set.intersection(*map(set, source_bounds)))
        return {
            name: max(
                (bounds[name] for bounds in source_bounds if bounds[name] is not None),
                default=None,
            )
            for name in names
        }

    return [segment.under(merge_upper_bounds(segment.partition)) for segment in staged]


def _write_base(
    table: KeyedTable, segments: Sequence[Segment], floor: str, max_rows_per_file: int
) -> list[Segment]:
    base_df = get_latest_versions_sorted(
        filter_by_commit_range(table.scan(segments), up_to=floor), table.spec
    ).where(is_upsert())
    staged = table.stage(base_df, Kind.BASE, max_rows_per_file=max_rows_per_file)
    return [segment._replace(last_commit=floor) for segment in staged]


def _write_tombstones(
    table: KeyedTable, segments: Sequence[Segment], floor: str
) -> list[Segment]:
    """Write tombstones for each key's highest versions not in the base, so replayed or stale rows cannot reappear.

    They are stored as deletes so that the next compaction does not treat them as base rows.
    """
    spec = table.spec
    null_bounds = {(name, None) for name in spec.version_columns}
    partitions = {
        segment.partition
        for segment in segments
        if not null_bounds <= set(segment.ceilings)
    }
    if not partitions:
        return []
    df = filter_by_commit_range(
        table.scan(
            [segment for segment in segments if segment.partition in partitions]
        ),
        up_to=floor,
    )

    def is_latest_by(columns: Sequence[str]) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*spec.key).orderBy(
                    *map(desc, [*columns, COMMIT_TIME])
                )
            )
            == 1
        )

    is_max_version = lit(False)
    for index, name in enumerate(spec.version_columns):
        is_max_version |= col(name).isNotNull() & is_latest_by(spec.precedence[index:])
    tombstones_df = df.withColumn(
        "_needed", is_max_version & ~(is_upsert() & is_latest_by([]))
    ).where("_needed")
    return table.stage(tombstones_df.withColumn(OP, lit(DELETE)), Kind.HISTORY)


def _write_retained_rows(
    table: KeyedTable, segments: Sequence[Segment], floor: str, max_rows_per_file: int
) -> list[Segment]:
    """Copy rows committed after ``floor`` out of segments whose commit range spans it."""
    overlapping = [segment for segment in segments if segment.last_commit > floor]
    if not overlapping:
        return []
    last_commits = {segment.partition: segment.last_commit for segment in overlapping}
    retained_df = filter_by_commit_range(table.scan(overlapping), after=floor)
    staged = table.stage(retained_df, Kind.HISTORY, max_rows_per_file=max_rows_per_file)
    return [
        segment.spanning(floor, last_commits[segment.partition]) for segment in staged
    ]


def retain_commits(
    table: KeyedTable, count: int = RETAINED_COMMITS
) -> CompactionResult:
    """Expire snapshots older than the latest ``count`` commits. Commits that only store a mark are not counted."""
    if count < 1:
        raise ValueError("at least one commit must be kept")
    manifest = table.manifest()
    # The floor represents the compacted commits. Imported commit times must be read from the data.
    commit_times = {
        manifest.floor,
        *(segment.last_commit for segment in manifest.segments),
    } - {BEFORE_ALL_COMMITS}
    if history_segments := [
        segment for segment in manifest.segments if segment.kind is Kind.HISTORY
    ]:
        commit_times.update(
            get_latest_commit_times(table.scan(history_segments), count)
        )
    return compact(table, min(sorted(commit_times)[-count:], default=manifest.floor))


def find_unused_folders(table: KeyedTable) -> list[str]:
    """List data folders that are no longer referenced or were orphaned by an aborted write.

    The result also includes in-progress writes, so cleanup jobs should skip recent folders.
    """
    stored_paths = list(Folder(table.spark, table.location).find(f"{DATA}/*/*/*=*"))
    manifest = table.manifest()
    referenced_paths = {
        get_segment_path(segment, manifest.spec)
        for segment in (*manifest.segments, *manifest.superseded)
    }
    return [
        f"{table.location}/{path}"
        for path in stored_paths
        if path not in referenced_paths
    ]
