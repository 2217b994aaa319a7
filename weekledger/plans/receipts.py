"""Apply a change batch with previews, row counts and a per-key outcome report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from weekledger.functions.values import all_not_null
from weekledger.operators.history import get_preview_rows, is_upsert
from weekledger.operators.keyed import prefilter_by_keys
from weekledger.operators.screening import (
    ValidatedBatch,
    screen_deletes,
    screen_upserts,
)
from weekledger.session import run_concurrently
from weekledger.sources.quarantine import Quarantine
from weekledger.spec import COMMIT_TIME
from weekledger.table.corrections import global_delete, global_upsert
from weekledger.table.keyed_table import KeyedTable
from weekledger.table.writes import delete_batch, upsert_batch

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

Stage = Literal["upsert", "delete"]


class Receipt(NamedTuple):
    """Commit time (None if no row was valid) and written and rejected row counts for a change batch."""

    stage: Stage
    commit_time: str | None
    written: int
    rejected: int
    screened: ValidatedBatch


def log_preview(title: str, df: DataFrame) -> None:
    """Log the first ``PREVIEW_ROWS`` rows."""
    log.info("%s\n%s", title, "\n".join(map(str, df.take(PREVIEW_ROWS))))


def apply_change(
    stage: Stage,
    table: KeyedTable,
    batch_df: DataFrame,
    quarantine: Quarantine,
    use_global_key: bool = False,
    preview: Callable[[str, DataFrame], object] | None = None,
) -> Receipt:
    """Upsert or delete a batch.

    ``preview`` is called with the first rows of the batch before the write and of the table after it.
    """
    spec = table.spec
    write_args = (table, batch_df, quarantine)
    if preview:
        preview(f"the batch to {stage}", batch_df.limit(PREVIEW_ROWS))
    if stage == "upsert":
        validated = screen_upserts(batch_df, spec)
        commit_time = (
            global_upsert(*write_args).commit_time
            if use_global_key
            else upsert_batch(*write_args)
        )
    else:
        validated = screen_deletes(batch_df, spec, use_global_key)
        commit_time = (
            global_delete(*write_args).commit_time
            if use_global_key
            else delete_batch(*write_args)
        )
    written_df = table.scan(
        [
            segment
            for segment in table.manifest().segments
            if segment.first_commit == commit_time
        ]
    )
    written_count, rejected_count = run_concurrently(
        table.spark, written_df.count, validated.rejected.count
    )
    log.info("%s: %d rows written, %d rejected", stage, written_count, rejected_count)
    if preview:
        preview(
            f"the table after the {stage}",
            get_preview_rows(table.snapshot(commit_time), spec, PREVIEW_ROWS),
        )
    return Receipt(stage, commit_time, written_count, rejected_count, validated)


def get_outcomes_by_key(table: KeyedTable, result: Receipt) -> DataFrame:
    """Return one row per key submitted in a full-key change, with its values just before and after the commit.

    ``outcome`` is 'rejected' if a key field is invalid. Otherwise it is 'updated' or 'inserted' for an upsert,
    and 'deleted' or 'missed' for a delete.
    """
    spec = table.spec.content
    validated = result.screened
    keys_df = validated.batch.select(
        *(validated.casts[name].alias(name) for name in spec.key)
    )
    request_counts_df = keys_df.groupBy(*spec.key).agg(
        count("*").alias("request_count")
    )

    version = struct(COMMIT_TIME, when(is_upsert(), struct(*spec.values)).alias("row"))
    prior = when(col(COMMIT_TIME) < result.commit_time, version)
    history_df = prefilter_by_keys(
        table.history(up_to=result.commit_time), validated.valid, spec
    )
    values_df = history_df.groupBy(*spec.key).agg(
        F.max(prior)["row"].alias("old"), F.max(version)["row"].alias("new")
    )

    matched, unmatched = (
        ("updated", "inserted") if result.stage == "upsert" else ("deleted", "missed")
    )
    outcome = (
        when(~all_not_null(spec.key), "rejected")
        .when(col("old").isNotNull(), matched)
        .otherwise(unmatched)
    )
    return request_counts_df.join(values_df, spec.key, "left").select(
        lit(result.stage).alias("stage"),
        spec.partition,
        *spec.record_key,
        "request_count",
        outcome.alias("outcome"),
        *(
            col(prefix)[name].alias(f"{prefix}_{name}")
            for prefix in ("old", "new")
            for name in spec.values
        ),
    )
