"""Streaming ingestion into keyed tables from feed messages, incoming CSV files, and other tables' commits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampNTZType

from weekledger.functions.instants import BEFORE_ALL_COMMITS
from weekledger.functions.values import to_year_month
from weekledger.operators.conversion import rejects_among, type_rows_keeping_keyless
from weekledger.operators.feed import decode_messages, is_valid_message
from weekledger.operators.history import get_latest_versions
from weekledger.operators.keyed import as_upserts
from weekledger.operators.screening import rename_extra_columns, screen_upserts
from weekledger.session import cached, run_concurrently
from weekledger.sources.csv_batches import (
    describe_files,
    read_csv_batches,
    stream_file_paths,
)
from weekledger.sources.quarantine import Quarantine
from weekledger.sources.storage import escape_glob
from weekledger.spec import COMMIT_TIME, OP, TableSpec, schema_of
from weekledger.store_weeks import STORE_WEEKS
from weekledger.streaming.runner import StreamOptions, start_stream
from weekledger.streaming.sinks import append_new_records, upsert_if_newer
from weekledger.table.keyed_table import KeyedTable
from weekledger.table.manifest import MANIFESTS, Mark
from weekledger.table.writes import get_write_quarantine

log = logging.getLogger(__name__)

SOURCE_COMMIT_TIME = "source_commit_time"

LANDED_MESSAGES = TableSpec(
    schema=schema_of(
        message_id=LongType(),
        sent_at=TimestampNTZType(),
        message_op=StringType(),
        **STORE_WEEKS.types,
    ),
    record_key=("message_id",),
    partition="sale_month",
)

BAD_MESSAGES = TableSpec(
    schema=schema_of(
        message_id=LongType(),
        status=StringType(),
        store=LongType(),
        sent_at=TimestampNTZType(),
        payload=StringType(),
        sent_month=IntegerType(),
    ),
    record_key=("message_id",),
    partition="sent_month",
)


def _get_bad_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid messages, with ``sent_month`` set to 0 where ``sent_at`` is null."""
    invalid_df = decoded_df.where(~is_valid_message()).withColumn(
        "sent_month", coalesce(to_year_month(col("sent_at")), lit(0))
    )
    return invalid_df.select(*BAD_MESSAGES.columns)


def _decode_for_caching(messages_df: DataFrame) -> DataFrame:
    """Decode messages, keeping the payload only for invalid ones because it is by far the widest column."""
    return decode_messages(messages_df).withColumn(
        "payload", when(~is_valid_message(), col("payload"))
    )


def land_feed(
    messages_df: DataFrame,
    landing_table: KeyedTable,
    quarantine_table: KeyedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Append each message once: typed to a ``LANDED_MESSAGES`` table, or raw to a ``BAD_MESSAGES`` table if invalid."""

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        with cached(batch_df):
            valid_df = batch_df.where(is_valid_message()).withColumnRenamed(
                OP, "message_op"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: append_new_records(
                    landing_table, valid_df, mark, rising="sent_at"
                ),
                lambda: append_new_records(
                    quarantine_table,
                    _get_bad_messages(batch_df),
                    mark,
                    rising="sent_at",
                ),
            )

    return start_stream(_decode_for_caching(messages_df), process_batch, options)


def apply_feed(
    messages_df: DataFrame,
    table: KeyedTable,
    quarantine: Quarantine,
    options: StreamOptions,
) -> StreamingQuery:
    """Apply streaming upserts and deletes to a store-weeks table, with one commit per micro-batch.

    The most recently sent message for each key wins, regardless of arrival order. To track this, ``sent_at`` and
    ``message_id`` are added to the table. Deletes populate them too, so a stale upsert cannot restore a deleted row.
    """
    table.add_version_columns(sent_at=TimestampNTZType(), message_id=LongType())

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        batch_quarantine = get_write_quarantine(quarantine, mark)
        with cached(batch_df):
            upsert_if_newer(
                table,
                batch_df.where(is_valid_message()),
                mark,
                lambda: batch_quarantine.write(_get_bad_messages(batch_df)),
            )

    return start_stream(_decode_for_caching(messages_df), process_batch, options)


def ingest_csv_stream(
    csv_location: str,
    table: KeyedTable,
    quarantine: Quarantine,
    options: StreamOptions,
    multiline: bool = False,
) -> StreamingQuery:
    """Cast and upsert new CSV files from a directory tree into a store-weeks table, with one commit per micro-batch.

    Each file is read using its own header, and extra columns are added to the table. Files missing a required column
    are skipped, logged as a warning, and listed under ``files`` in the batch's quarantine. A ``file_name`` version
    column is also added. The row with the greatest file name wins, so a late-arriving month cannot overwrite data
    from a later one.
    """
    spark = table.spark
    table.add_version_columns(file_name=StringType())

    def process_batch(paths_df: DataFrame, mark: Mark) -> None:
        files = describe_files(paths_df)
        batch_quarantine = get_write_quarantine(quarantine, mark)
        if rejected_files := [
            (file.location, file.missing_titles)
            for file in files
            if file.has_rows and file.missing_titles
        ]:
            log.warning("not loading files that lack columns: %s", rejected_files)
            batch_quarantine.below("files").write(
                spark.createDataFrame(
                    rejected_files, "path string, missing_columns array<string>"
                )
            )
        raw_df = read_csv_batches(
            spark, [file for file in files if not file.missing_titles], multiline
        )
        raw_df = rename_extra_columns(raw_df, table.spec, keep=["file_name"])
        existing_columns = table.spec.columns
        table.add_extra_columns(
            {
                name: StringType()
                for name in raw_df.columns
                if name not in existing_columns
            }
        )
        with cached(type_rows_keeping_keyless(raw_df)) as typed_df:
            spec = table.spec.limited_to(raw_df.columns)
            upserts_df = as_upserts(screen_upserts(typed_df, spec).valid, spec)
            upsert_if_newer(
                table,
                upserts_df,
                mark,
                lambda: batch_quarantine.write(rejects_among(typed_df)),
            )

    return start_stream(
        stream_file_paths(spark, csv_location, options.max_batch_bytes),
        process_batch,
        options,
    )


def _add_source_commit_column(replica: KeyedTable) -> None:
    replica.add_version_columns(**{SOURCE_COMMIT_TIME: StringType()})


def replicate(
    history_df: DataFrame, replica: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Sync a replica from a stream of history rows, even if commits span micro-batches or arrive out of order.

    Adds the ``source_commit_time`` column to the replica.
    """
    _add_source_commit_column(replica)
    changes_df = history_df.withColumnRenamed(COMMIT_TIME, SOURCE_COMMIT_TIME)
    return start_stream(
        changes_df,
        lambda batch_df, mark: upsert_if_newer(replica, batch_df, mark),
        options,
    )


def replicate_table(
    source: KeyedTable, replica: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Like :func:`replicate`, but read directly from a stored table, whose commits arrive complete and in order.

    Each new source manifest triggers a micro-batch that copies the net changes since the last replicated commit, so
    only the new commits' directories are read. If retention has expired that history, ``HistoryExpired`` is raised
    before anything is written, so deletes are never missed. The source's extra columns are added to the replica.
    """
    source.check_readable(replica.position(SOURCE_COMMIT_TIME))
    _add_source_commit_column(replica)

    def sync_replica(*_batch) -> None:
        since = replica.position(SOURCE_COMMIT_TIME)
        until = source.last_commit()
        if until != (since or BEFORE_ALL_COMMITS):
            spec = source.spec
            changes_df = get_latest_versions(source.history(since, until), spec)
            replica.add_extra_columns({name: spec.types[name] for name in spec.extras})
            replica.commit(
                changes_df.withColumn(SOURCE_COMMIT_TIME, col(COMMIT_TIME)),
                Mark(SOURCE_COMMIT_TIME, until),
            )

    manifests_df = source.spark.readStream.text(
        escape_glob(f"{source.location}/{MANIFESTS}")
    )
    return start_stream(manifests_df, sync_replica, options)
