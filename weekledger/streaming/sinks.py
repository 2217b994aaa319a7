"""Sinks that commit streaming micro-batches to keyed tables.

The target table can act as the stream's state: its contents identify duplicate and stale rows, however late they
arrive. Each batch is deduplicated by key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, struct, when
from pyspark.sql.types import TimestampNTZType

from weekledger.functions.instants import epoch_microseconds
from weekledger.operators.keyed import (
    MAX_BROADCAST_KEYS,
    as_upserts,
    deduplicate_by_key,
)
from weekledger.session import run_concurrently
from weekledger.table.keyed_table import KeyedTable
from weekledger.table.manifest import Mark, Segment


def commit_batch(table: KeyedTable, changes: DataFrame, mark: Mark) -> None:
    """Commit a batch's changes idempotently.

    A replayed batch is still computed, though not published, because the stream's stateful operators save their
    state as their output is consumed.
    """
    table.publish(table.stage(changes), mark)


class _BatchBounds:
    """A batch's per-partition min and max of a column that increases over the stream, used for data skipping.

    The max is stored with the segments that the batch writes. Later batches scan only segments whose max is at least
    their min, so the cost depends on how late the data is in each partition rather than on the table size.
    """

    def __init__(self, batch: DataFrame, table: KeyedTable, rising: str) -> None:
        self._batch = batch
        self._table = table
        self._rising = rising
        is_timestamp = table.spec.types[rising] == TimestampNTZType()
        value = self._value = (
            epoch_microseconds(rising) if is_timestamp else col(rising)
        )
        lower_bound = when(bool_and(value.isNotNull()), F.min(value))
        partition_stats = (
            batch.groupBy(table.spec.partition)
            .agg(lower_bound, F.max(value), F.count("*"))
            .collect()
        )
        self._lowest = {
            str(partition): min_value for partition, min_value, _, _ in partition_stats
        }
        self._highest = {
            str(partition): max_value for partition, _, max_value, _ in partition_stats
        }
        self._row_count = sum(count for *_, count in partition_stats)

    def _concerns(self, segment: Segment) -> bool:
        if segment.partition not in self._lowest:
            return False
        lower_bound = self._lowest[segment.partition]
        return lower_bound is None or segment.may_reach(self._rising, lower_bound)

    def stored_rivals(self) -> DataFrame:
        """Return a superset of the stored rows that match a batch key and are at or above the batch's lower bound.

        For small batches, the keys are broadcast to filter the result.
        """
        manifest = self._table.manifest()
        candidates = self._table.scan(
            list(filter(self._concerns, (*manifest.segments, *manifest.superseded)))
        )
        if self._lowest and None not in self._lowest.values():
            candidates = candidates.where(self._value >= min(self._lowest.values()))
        if self._row_count > MAX_BROADCAST_KEYS:
            return candidates
        return candidates.join(
            broadcast(self._batch.select(*manifest.spec.key)),
            manifest.spec.key,
            "left_semi",
        )

    def commit(
        self, changes: DataFrame, mark: Mark, *side_writes: Callable[[], object]
    ) -> None:
        """Stage a subset of the batch concurrently with ``side_writes``, and publish it once all have succeeded."""
        table = self._table
        staged, *_ = run_concurrently(
            table.spark, lambda: table.stage(changes), *side_writes
        )
        table.publish(
            [
                segment.under({self._rising: self._highest[segment.partition]})
                for segment in staged
            ],
            mark,
        )


def append_new_records(
    table: KeyedTable, rows: DataFrame, mark: Mark, rising: str
) -> None:
    """Deduplicate rows by key and insert those whose key is not already in the table.

    Duplicates must have the same value in the ``rising`` column. ``rows`` is read several times and should be cached.
    """
    spec = table.spec
    bounds = _BatchBounds(rows, table, rising)
    new_records = rows.dropDuplicates(spec.key).join(
        bounds.stored_rivals(), spec.key, "left_anti"
    )
    bounds.commit(as_upserts(new_records, spec), mark)


def upsert_if_newer(
    table: KeyedTable,
    changes: DataFrame,
    mark: Mark,
    *side_writes: Callable[[], object],
) -> None:
    """Commit the latest change per key, unless the table has a row or tombstone with an equal or higher version.

    Only the version columns present in ``changes`` are compared, so a row from another source never blocks an
    update. ``changes`` is read several times and should be cached if it is expensive to compute.
    """
    spec = table.spec
    ordering_columns = [name for name in spec.precedence if name in changes.columns]
    if ordering_columns[0] not in spec.version_columns:
        raise ValueError(
            f"the changes have none of the version columns of the table at {table.location}"
        )

    rank = struct(*ordering_columns)
    bounds = _BatchBounds(changes, table, ordering_columns[0])
    stored_key = [col(name).alias(f"_stored_{name}") for name in spec.key]
    existing = bounds.stored_rivals().select(*stored_key, rank.alias("_stored_rank"))
    keys_match = [col(name) == col(f"_stored_{name}") for name in spec.key]
    latest = deduplicate_by_key(changes, spec.key, ordering_columns)
    bounds.commit(
        latest.join(existing, [*keys_match, col("_stored_rank") >= rank], "left_anti"),
        mark,
        *side_writes,
    )
