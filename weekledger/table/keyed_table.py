"""A keyed table with history, stored as an append-only log of change rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType

from weekledger.functions.instants import (
    validate_instant_range,
    validate_instant,
    next_commit_time,
)
from weekledger.operators.history import (
    filter_by_commit_range,
    is_upsert,
    get_latest_versions,
)
from weekledger.sources.storage import Folder
from weekledger.spec import OP, TableSpec
from weekledger.table import catalog
from weekledger.table.manifest import (
    Commit,
    Kind,
    Layers,
    Manifest,
    ManifestLog,
    Mark,
    Segment,
)
from weekledger.table.segments import DATA, scan_segments, write_segments

log = logging.getLogger(__name__)


class HistoryExpired(LookupError):
    """The requested instant is no longer readable because of retention or compaction."""


class ConflictingCommit(RuntimeError):
    """The table was modified after the snapshot that a write was based on. The write is safe to retry."""


class KeyedTable:
    """A handle to the merge-on-read table stored at a location.

    Commits are append-only and never read or rewrite existing data, so their cost depends on the batch size, not
    the table size. Reads select the latest version of each key, and compaction removes old versions. Returned
    DataFrames are pinned to the commits that had completed when they were created.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self._log = ManifestLog(self._folder)

    @classmethod
    def create(cls, spark: SparkSession, location: str, spec: TableSpec) -> KeyedTable:
        """Create an empty table, or open the existing one if its spec matches or extends ``spec``."""
        table = cls(spark, location)
        if not table._log.add(Manifest(spec)) and not table.spec.extends(spec):
            raise ValueError(f"the table at {location} has another spec: {table.spec}")
        return table

    @property
    def location(self) -> str:
        return self._folder.uri

    @property
    def spec(self) -> TableSpec:
        return self.manifest().spec

    def manifest(self) -> Manifest:
        return self._log.latest()

    def last_commit(self) -> str:
        """Return the latest commit time, or all zeros if there are no commits."""
        return self.manifest().last_commit

    def position(self, writer: str) -> int | str | None:
        """Return the checkpoint position stored with the writer's latest commit."""
        commits = self.manifest().commits_by(writer)
        return commits[-1].position if commits else None

    def history(
        self,
        after: str | None = None,
        up_to: str | None = None,
        partitions: Iterable | None = None,
    ) -> DataFrame:
        """Return the stored change rows, including deletes. Folders are pruned by commit range and partition."""
        return filter_by_commit_range(
            self.scan(self._readable(after, up_to, partitions)), after, up_to
        )

    def snapshot(
        self, as_of: str | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Return the latest snapshot, or the snapshot at ``as_of``, with each row's commit time."""
        return self._live_rows(None, as_of, partitions)

    def changes_since(self, after: str, up_to: str | None = None) -> DataFrame:
        """Return the rows written strictly after an instant that are still current, now or at ``up_to``."""
        return self._live_rows(validate_instant(after), up_to, None)

    def partitions_changed(
        self, after: str | None, up_to: str | None = None
    ) -> set[str]:
        """Return the partitions that may have changed in a commit range, using only metadata."""
        return {segment.partition for segment in self._readable(after, up_to, None)}

    def scan(self, segments: Sequence[Segment]) -> DataFrame:
        return scan_segments(self.spark, self._folder, self.spec, segments)

    def check_readable(self, instant: str | None) -> None:
        """Raise ``HistoryExpired`` if the changes since an instant can no longer be read."""
        self._readable(instant, None, ())

    def _readable(
        self, after: str | None, up_to: str | None, partitions: Iterable | None
    ) -> list[Segment]:
        validate_instant_range(after, up_to)
        manifest = self.manifest()
        earliest = after or up_to
        if earliest is not None and earliest < manifest.floor:
            raise HistoryExpired(
                f"{earliest} lies before {manifest.floor}, the oldest instant that is kept"
            )
        return manifest.select(after, up_to, partitions)

    def _live_rows(
        self, after: str | None, up_to: str | None, partitions: Iterable | None
    ) -> DataFrame:
        """Return the current rows, deduplicating only the changes made after a load or compaction.

        Base rows are anti-joined against the changed keys, which avoids shuffling them as long as the key set is
        small enough to broadcast. Unchanged partitions need only a scan.
        """
        spec = self.spec
        layers = Layers.of(self._readable(after, up_to, partitions))

        def read_segments(segments: Sequence[Segment]) -> DataFrame:
            return filter_by_commit_range(self.scan(segments), after, up_to)

        dfs = [read_segments(layers.alone)]
        if segments_to_deduplicate := layers.top + layers.mixed:
            dfs.append(
                get_latest_versions(read_segments(segments_to_deduplicate), spec)
            )
        if layers.bottom:
            dfs.append(
                read_segments(layers.bottom).join(
                    read_segments(layers.top), spec.key, "left_anti"
                )
            )
        return reduce(DataFrame.unionByName, dfs).where(is_upsert()).drop(OP)

    def commit(
        self, changes: DataFrame, mark: Mark | None = None, based_on: str | None = None
    ) -> str | None:
        """Atomically apply change rows, at most one per key, and return the commit time.

        If the checkpoint ``mark`` was already reached, write nothing and return the time of that earlier commit.
        For changes derived from the table itself, pass the commit that was read as ``based_on``; the write fails
        if there is a newer commit. With no rows and no mark, skip the commit and return None.
        """
        return self.resume(mark) or self.publish(self.stage(changes), mark, based_on)

    def resume(self, mark: Mark | None) -> str | None:
        """Return the commit time for ``mark``, if reached, and sync the catalog in case its writer failed to."""
        commit_time = self.manifest().commit_reaching(mark)
        if commit_time:
            self._sync_catalog()
        return commit_time

    def stage(
        self,
        changes: DataFrame,
        kind: Kind = Kind.COMMIT,
        part: Column | None = None,
        max_rows_per_file: int | None = None,
        extras: Mapping[str, DataType] | None = None,
    ) -> list[Segment]:
        """Write change rows without making them visible. ``part`` lets one job stage several commits."""
        return write_segments(
            changes,
            self._folder,
            self.spec.with_extras(extras or {}),
            kind,
            part,
            max_rows_per_file,
        )

    def publish(
        self,
        staged: Sequence[Segment],
        mark: Mark | None = None,
        based_on: str | None = None,
        extras: Mapping[str, DataType] | None = None,
    ) -> str | None:
        """Publish staged rows and their ``extras`` columns as a single commit, later than all existing commits."""
        if not (staged or mark):
            return None

        def add_commit(manifest: Manifest) -> Manifest:
            if manifest.commit_reaching(mark):
                return manifest
            if based_on is not None and manifest.last_commit != based_on:
                raise ConflictingCommit(
                    f"commit {manifest.last_commit} came after {based_on}"
                )
            new_commit_time = next_commit_time(manifest.last_commit)
            return replace(
                manifest,
                spec=self._widened(manifest.spec, extras or {}),
                segments=(
                    *manifest.segments,
                    *(
                        segment.spanning(new_commit_time, new_commit_time)
                        for segment in staged
                    ),
                ),
                commits=(*manifest.commits, Commit(new_commit_time, *(mark or ()))),
                last_commit=new_commit_time,
            )

        manifest = self.update_manifest(add_commit)
        commit_time = manifest.commit_reaching(mark) or manifest.last_commit
        log.info(
            "commit %s to %s touches %d partitions",
            commit_time,
            self.location,
            len(staged),
        )
        return commit_time

    def update_manifest(self, update_fn: Callable[[Manifest], Manifest]) -> Manifest:
        """Update the manifest and sync the catalog so that all readers see the new version."""
        manifest = self._log.update(update_fn)
        self._sync_catalog()
        return manifest

    def add_version_columns(self, **types: DataType) -> None:
        """Add any missing version columns, which define the source order of rows with the same key.

        No files are rewritten. The columns are null in existing rows and in later batches that omit them.
        """

        def add_columns(manifest: Manifest) -> Manifest:
            spec = manifest.spec.ordered_by(**types)
            if not spec.extends(manifest.spec):
                raise ValueError(
                    f"the table at {self.location} has other types for {', '.join(types)}"
                )
            null_bounds = {
                name: None for name in types if name not in manifest.spec.columns
            }
            return replace(
                manifest,
                spec=spec,
                segments=tuple(
                    segment.under(null_bounds) for segment in manifest.segments
                ),
            )

        self.update_manifest(add_columns)

    def add_extra_columns(self, types: Mapping[str, DataType]) -> None:
        """Add any missing columns. They are null in existing rows and in later batches that omit them."""
        if types:
            self.update_manifest(
                lambda manifest: replace(
                    manifest, spec=self._widened(manifest.spec, types)
                )
            )

    def _widened(self, spec: TableSpec, extras: Mapping[str, DataType]) -> TableSpec:
        evolved_spec = spec.with_extras(extras)
        if type_conflicts := [
            name for name in extras if evolved_spec.types[name] != extras[name]
        ]:
            raise ValueError(
                f"the table at {self.location} has other types for {', '.join(type_conflicts)}"
            )
        return evolved_spec

    def register(self, name: str) -> None:
        """Register the table in the SQL catalog as ``name``; see :mod:`weekledger.table.catalog`.

        The name is stored in the manifest, so later commits from any writer are synced to the catalog.
        """

        def set_catalog_name(manifest: Manifest) -> Manifest:
            if manifest.catalog_name not in (None, name):
                raise ValueError(
                    f"the table at {self.location} is registered as {manifest.catalog_name}"
                )
            return replace(manifest, catalog_name=name)

        catalog.check_name_available(self.spark, name, f"{self.location}/{DATA}")
        self.update_manifest(set_catalog_name)

    def prune_catalog(self) -> None:
        """Unregister folders replaced by compaction from the catalog, without deleting their files."""
        if name := self.manifest().catalog_name:
            # Folders are registered only after publishing, so any missing from a later manifest are safe to unregister.
            registered = catalog.get_registered_partitions(self.spark, f"{name}_files")
            manifest = self.manifest()
            self._sync_catalog()
            catalog.unregister_stale_folders(self.spark, manifest, registered)

    def _sync_catalog(self) -> None:
        """Sync until the catalog matches the latest manifest, since a slow writer may overwrite a newer update."""
        synced_version = None
        while (
            manifest := self.manifest()
        ).catalog_name and manifest.version != synced_version:
            catalog.sync_catalog(self.spark, manifest, f"{self.location}/{DATA}")
            synced_version = manifest.version
