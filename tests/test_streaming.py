"""Tests for streaming jobs with late data, replayed batches and restarts."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.source_tables import write_source_tables
from tests.weeks import FEBRUARY, JANUARY, collect_sales, make_weeks_df
from weekledger import (
    STORE_WEEKS,
    HistoryExpired,
    KeyedTable,
    compact,
    delete_batch,
    upsert_batch,
)
from weekledger.sources.datasets import read_dataset
from weekledger.streaming import ingest, monitors, replay
from weekledger.streaming.runner import StreamOptions


def test_late_message_does_not_undo_delete_after_compaction(
    spark, table, quarantine, tmp_path
):
    def make_message(message_id: int, sent_day: int, op: str) -> tuple:
        sent_at = datetime(2025, 1, sent_day)
        return (
            message_id,
            1,
            sent_at,
            sent_at,
            f'{{"op":"{op}","sale_date":"{JANUARY}"}}',
        )

    def compact_and_apply(messages_df, options):
        compact(table)
        return ingest.apply_feed(messages_df, table, quarantine, options)

    data_dir = write_source_tables(
        tmp_path, feed_messages=[make_message(1, 9, "D"), make_message(2, 8, "U")]
    )
    replay.replay_rows(
        read_dataset(spark, data_dir, "feed_messages"),
        col("message_id"),
        compact_and_apply,
        waves=2,
    )
    assert len(table.manifest().commits) == 2
    assert table.snapshot().isEmpty()


def test_small_stateful_micro_batch_writes_one_file_per_partition(
    spark, sample_dir, tmp_path
):
    totals_table = KeyedTable.create(spark, str(tmp_path), monitors.LIVE_TOTALS)
    messages_df = read_dataset(spark, sample_dir, "feed_messages")
    replay.replay_rows(
        messages_df,
        lit(0),
        lambda df, options: monitors.track_totals(df, totals_table, options),
        waves=1,
    )
    assert {segment.file_count for segment in totals_table.manifest().segments} == {1}


def test_replica_stays_in_sync_with_source_table(spark, table, quarantine, tmp_path):
    replica = KeyedTable.create(spark, str(tmp_path / "replica"), STORE_WEEKS)

    def sync_replica() -> None:
        ingest.replicate_table(
            table, replica, StreamOptions(str(tmp_path / "checkpoint"))
        ).awaitTermination()

    upsert_batch(
        table,
        make_weeks_df(spark, (1, JANUARY, 10), (1, FEBRUARY, 20), (2, FEBRUARY, 30)),
        quarantine,
    )
    sync_replica()
    upsert_batch(
        table, make_weeks_df(spark, (1, JANUARY, 11), (1, FEBRUARY, 21)), quarantine
    )
    delete_batch(table, make_weeks_df(spark, (1, JANUARY)), quarantine)
    sync_replica()
    assert collect_sales(replica.snapshot()) == [(1, FEBRUARY, 21), (2, FEBRUARY, 30)]
    replica_df = (
        replica.snapshot()
        .drop("commit_time")
        .withColumnRenamed("source_commit_time", "commit_time")
    )
    assert_same_rows(replica_df, table.snapshot())
    assert replica.history().count() == 5

    delete_batch(table, make_weeks_df(spark, (2, FEBRUARY)), quarantine)
    compact(table)
    with pytest.raises(HistoryExpired):
        sync_replica()


def test_stream_with_trigger_interval_keeps_running(spark, table, quarantine, tmp_path):
    replica = KeyedTable.create(spark, str(tmp_path / "replica"), STORE_WEEKS)
    query = ingest.replicate_table(
        table, replica, StreamOptions(str(tmp_path / "checkpoint"), "100 milliseconds")
    )
    try:
        for sales in (10, 20):
            upsert_batch(table, make_weeks_df(spark, (1, JANUARY, sales)), quarantine)
            query.processAllAvailable()
            assert collect_sales(replica.snapshot()) == [(1, JANUARY, sales)]
    finally:
        query.stop()
