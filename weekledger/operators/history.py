"""Snapshot, time travel and incremental queries over a table's history.

A history has the table's columns plus ``commit_time`` and ``op``, with at most one row per key and commit. An
upsert row holds the full new row and a delete row only its key. All operations group by the full key, so a large
partition is distributed across all tasks and group size is bounded by the number of commits. Filters on key columns
are pushed down to the scan; filters on value columns apply only after the latest version has been selected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    create_map,
    desc,
    lag,
    lead,
    lit,
    struct,
    try_element_at,
    when,
)

from weekledger.functions.instants import validate_instant_range, validate_instant
from weekledger.operators.keyed import (
    deduplicate_by_key,
    prefilter_by_keys,
    with_diff_status,
)
from weekledger.spec import COMMIT_TIME, OP, UPSERT, TableSpec


def is_upsert() -> Column:
    return col(OP) == UPSERT


def commit_time_as_number() -> Column:
    """Cast the commit time to bigint. Spark can hash-aggregate numbers, but needs a sort to aggregate strings."""
    return col(COMMIT_TIME).cast("bigint")


def lookup_commit_label(labels: Mapping[str | None, object]) -> Column:
    """Look up the row's commit time in ``labels``, returning null if it is missing."""
    entries = [
        lit(item)
        for commit_time, label in labels.items()
        if commit_time
        for item in (commit_time, label)
    ]
    return (
        try_element_at(create_map(*entries), col(COMMIT_TIME)) if entries else lit(None)
    )


def key_version_window(spec: TableSpec) -> WindowSpec:
    """Return a window over each key's versions, oldest first."""
    return Window.partitionBy(*spec.key).orderBy(COMMIT_TIME)


def filter_by_commit_range(
    history: DataFrame, after: str | None = None, up_to: str | None = None
) -> DataFrame:
    """Return the rows committed between ``after`` (exclusive) and ``up_to`` (inclusive)."""
    validate_instant_range(after, up_to)
    if after is not None:
        history = history.where(col(COMMIT_TIME) > after)
    if up_to is not None:
        history = history.where(col(COMMIT_TIME) <= up_to)
    return history


def get_latest_versions(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest version of each key, including deletes."""
    return deduplicate_by_key(history, spec.key, [COMMIT_TIME])


def get_latest_versions_sorted(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Like :func:`get_latest_versions`, but range-partitioned and sorted by partition and record key.

    A single shuffle serves both the deduplication and the write layout. A large partition spans many tasks.
    """
    key_cols = [spec.partition, *spec.record_key]
    return deduplicate_by_key(
        history.repartitionByRange(*key_cols), key_cols, [COMMIT_TIME]
    ).sortWithinPartitions(*key_cols)


def get_current_rows(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the current snapshot. Each row includes the time of the commit that last wrote it."""
    return get_latest_versions(history, spec).where(is_upsert()).drop(OP)


def get_rows_as_of(history: DataFrame, spec: TableSpec, instant: str) -> DataFrame:
    """Return the snapshot as of ``instant``, including a commit made at exactly that instant."""
    return get_current_rows(
        filter_by_commit_range(history, up_to=validate_instant(instant)), spec
    )


def get_rows_written_since(
    history: DataFrame, spec: TableSpec, after: str, up_to: str | None = None
) -> DataFrame:
    """Return the rows written after the given instant that are still current, now or as of ``up_to``.

    Equivalent to filtering the snapshot by commit time, but older rows are dropped at the scan, before the shuffle.
    """
    return get_current_rows(
        filter_by_commit_range(history, validate_instant(after), up_to), spec
    )


def get_latest_commit_times(history: DataFrame, limit: int) -> list[str]:
    """Return the times of the last ``limit`` commits, newest first."""
    commit_times = (
        history.select(COMMIT_TIME).distinct().orderBy(desc(COMMIT_TIME)).limit(limit)
    )
    return [row[0] for row in commit_times.collect()]


def get_last_commit_rows(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows upserted by the latest commit; ``inserted`` is true where the key was not live before."""
    in_last_commit = col(COMMIT_TIME).isin(get_latest_commit_times(history, 1))
    is_written = in_last_commit & is_upsert()
    is_insert = ~lag(is_upsert(), 1, False).over(key_version_window(spec))
    versions = prefilter_by_keys(history, history.where(is_written), spec).withColumn(
        "inserted", is_insert
    )
    return versions.where(is_written).select(*spec.columns, COMMIT_TIME, "inserted")


def with_previous_version(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``replaced`` struct with the previous version's values and commit time, null if the key was not live."""
    live_row = when(is_upsert(), struct(*spec.values, COMMIT_TIME))
    return history.withColumn("replaced", lag(live_row).over(key_version_window(spec)))


def get_rows_with_outcome(
    history: DataFrame, spec: TableSpec, commit_time: str | None
) -> DataFrame:
    """Return the snapshot after a commit, labeled with the commit's effect on each row.

    ``outcome`` is 'inserted', 'changed', 'rewritten' (written again with equal values) or 'untouched'.
    ``old_commit_time`` is the row's commit time before this commit, null for inserts.
    If ``commit_time`` is None, all rows are 'untouched'.
    """
    spec = spec.content
    versions = with_previous_version(
        filter_by_commit_range(history, up_to=commit_time), spec
    )
    flagged_versions = versions.withColumn(
        "_newest", lead(OP).over(key_version_window(spec)).isNull()
    )

    is_untouched = ~col(COMMIT_TIME).eqNullSafe(commit_time)
    previous = col("replaced")
    outcome = (
        when(is_untouched, "untouched")
        .when(previous.isNull(), "inserted")
        .when(
            previous == struct(*spec.values, previous[COMMIT_TIME].alias(COMMIT_TIME)),
            "rewritten",
        )
        .otherwise("changed")
    )
    old_commit_time = when(is_untouched, col(COMMIT_TIME)).otherwise(
        previous[COMMIT_TIME]
    )
    return flagged_versions.where(col("_newest") & is_upsert()).select(
        *spec.columns,
        COMMIT_TIME,
        outcome.alias("outcome"),
        old_commit_time.alias("old_commit_time"),
    )


def build_change_feed(history: DataFrame, spec: TableSpec, after: str) -> DataFrame:
    """Return every insert, update and delete after the given instant, with ``old_`` and ``new_`` values.

    Deletes of keys that were not live are no-ops and are excluded.
    """
    versions = prefilter_by_keys(
        history, filter_by_commit_range(history, validate_instant(after)), spec
    )
    changes = filter_by_commit_range(with_previous_version(versions, spec), after)
    previous = col("replaced")
    change_type = (
        when(~is_upsert(), "delete")
        .when(previous.isNull(), "insert")
        .otherwise("update")
    )
    return changes.where(is_upsert() | previous.isNotNull()).select(
        spec.partition,
        *spec.record_key,
        COMMIT_TIME,
        change_type.alias("kind"),
        *[previous[name].alias(f"old_{name}") for name in spec.values],
        *[when(is_upsert(), col(name)).alias(f"new_{name}") for name in spec.values],
    )


def build_validity_intervals(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each upserted version with its SCD Type 2 validity interval, ``[valid_from, valid_to)``."""
    window = key_version_window(spec)
    end_reason = when(is_upsert(), "update").otherwise("delete")
    intervals = history.select(
        *spec.columns,
        col(COMMIT_TIME).alias("valid_from"),
        lead(COMMIT_TIME).over(window).alias("valid_to"),
        count_if(is_upsert()).over(window).cast("int").alias("version_no"),
        lead(end_reason).over(window).alias("ended_by"),
        OP,
    )
    return intervals.where(is_upsert()).drop(OP)


def diff_snapshots(
    history: DataFrame, spec: TableSpec, old: str, new: str
) -> DataFrame:
    """Return the keys whose rows differ between two instants, with ``old``, ``new`` and ``difference`` columns.

    The instants may be in either order. Only keys with a commit between them can differ, and both sides are
    computed in a single aggregation. Version columns are not compared.
    """
    version = struct(
        COMMIT_TIME, when(is_upsert(), struct(*spec.content.values)).alias("row")
    )

    def get_row_as_of(instant: str) -> Column:
        return F.max(when(col(COMMIT_TIME) <= validate_instant(instant), version))[
            "row"
        ]

    agg_exprs = get_row_as_of(old).alias("old"), get_row_as_of(new).alias("new")
    start, end = sorted([old, new])
    versions = filter_by_commit_range(history, up_to=end)
    pairs = (
        prefilter_by_keys(versions, filter_by_commit_range(versions, start), spec)
        .groupBy(*spec.key)
        .agg(*agg_exprs)
    )
    return with_diff_status(pairs).where("difference != 'equal'")


def changed_columns(spec: TableSpec) -> Column:
    """Return the names of the value columns that changed in a diff row; empty unless the key is on both sides."""
    is_changed = col("difference") == "changed"
    changed_names = [
        when(is_changed & ~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in spec.content.values
    ]
    return array_compact(array(*changed_names))


def get_preview_rows(df: DataFrame, spec: TableSpec, limit: int = 20) -> DataFrame:
    """Return a deterministic preview of the first ``limit`` rows in key order, numbered by ``row_no``.

    Each task retains at most ``limit`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*spec.key))
    return df.orderBy(*spec.key).limit(limit).select(row_number.alias("row_no"), "*")
