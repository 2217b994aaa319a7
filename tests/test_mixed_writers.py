"""Tests for interleaved batch, streaming and maintenance jobs on the same table."""

from datetime import datetime, timedelta
from itertools import count
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.weeks import (
    FEBRUARY,
    CSV_HEADER,
    JANUARY,
    MARCH,
    create_dataframe,
    list_parquet_files,
    collect_sales,
    make_weeks_df,
    write_csv,
)
from weekledger import KeyedTable, compact, delete_batch, retain_commits, upsert_batch
from weekledger.plans.changes import get_applied_batches, apply_backlog
from weekledger.sources.datasets import SCHEMAS
from weekledger.sources.feed import stream_feed_files
from weekledger.streaming import ingest, sinks
from weekledger.streaming.runner import StreamOptions
from weekledger.table import corrections
from weekledger.table.maintenance import find_unused_folders


def make_message(
    message_id: int, store: int, sale_date: str, sales: float | None
) -> tuple:
    """Build a feed message sent at minute ``message_id``: a delete if ``sales`` is None, otherwise an upsert."""
    sent_at = datetime(2025, 4, 1) + timedelta(minutes=message_id)
    body = '"op":"D"' if sales is None else f'"op":"U","sales_amount":{sales}'
    return message_id, store, sent_at, sent_at, f'{{{body},"sale_date":"{sale_date}"}}'


class MessageStream:
    """Test helper that writes message files to a directory and streams them into a table."""

    def __init__(self, spark, folder, table, quarantine):
        self.spark = spark
        self.folder = folder
        self.files = count()
        self.job = lambda messages_df, options: ingest.apply_feed(
            messages_df, table, quarantine, options
        )

    def send(self, *messages: tuple) -> None:
        messages_df = create_dataframe(
            self.spark,
            [make_message(*args) for args in messages],
            SCHEMAS["feed_messages"],
        )
        messages_df.coalesce(1).write.parquet(f"{self.folder}/feed/{next(self.files)}")

    def deliver(self, *messages: tuple, **stream_kwargs) -> None:
        self.send(*messages)
        options = StreamOptions(f"{self.folder}/checkpoint", **stream_kwargs)
        stream_df = stream_feed_files(
            self.spark, f"{self.folder}/feed", options.max_batch_bytes
        )
        self.job(stream_df, options).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, table, quarantine) -> MessageStream:
    return MessageStream(spark, tmp_path, table, quarantine)


def corrupt_files(paths) -> None:
    for path in paths:
        # Corrupt the file so that any attempt to read it fails the test.
        path.write_bytes(b"no longer Parquet")


def test_random_messages_batches_and_compactions_match_reference_model(
    spark, table, quarantine, feed
):
    rng, expected_state, latest_ids = Random(5), {}, {}
    keys = [
        (store, sale_date) for store in range(3) for sale_date in (JANUARY, FEBRUARY)
    ]
    messages = [
        (message_id, *rng.choice(keys), rng.choice([None, message_id, message_id]))
        for message_id in range(24)
    ]
    for step in range(5):
        batch = rng.sample(messages[: 12 + 3 * step], 9)
        feed.deliver(*batch)
        for message_id, store, sale_date, sales in sorted(batch):
            if message_id > latest_ids.get((store, sale_date), -1):
                latest_ids[store, sale_date], expected_state[store, sale_date] = (
                    message_id,
                    sales,
                )
        assert collect_sales(table.snapshot()) == sorted(
            (*key, sales) for key, sales in expected_state.items() if sales is not None
        )

        batch_changes = dict.fromkeys(
            rng.sample(keys, 3), None if step % 2 else 100 + step
        )
        write_batch = delete_batch if step % 2 else upsert_batch
        write_batch(
            table,
            make_weeks_df(
                spark, *((*key, sales) for key, sales in batch_changes.items())
            ),
            quarantine,
        )
        expected_state |= batch_changes
        compact(table)


def test_duplicate_message_does_not_restore_deleted_row_after_multiple_compactions(
    spark, table, quarantine, feed, tmp_path
):
    feed.deliver((1, 7, JANUARY, 10))
    delete_batch(table, make_weeks_df(spark, (7, JANUARY)), quarantine)
    compact(table)
    upsert_batch(table, make_weeks_df(spark, (8, JANUARY, 20)), quarantine)
    compact(table)
    for folder in find_unused_folders(table):
        corrupt_files(
            list_parquet_files(tmp_path / folder.partition(f"{tmp_path}/")[2])
        )
    feed.deliver((1, 7, JANUARY, 10))
    assert collect_sales(table.snapshot()) == [(8, JANUARY, 20)]


def test_syncing_streamed_table_with_identical_rows_is_noop(spark, table, feed):
    feed.deliver((1, 7, JANUARY, 10))
    commit_time, report_df = corrections.sync_partitions(
        table, make_weeks_df(spark, (7, JANUARY, 10))
    )
    assert commit_time is None and report_df.isEmpty()


@pytest.mark.parametrize("broadcast_keys", [sinks.MAX_BROADCAST_KEYS, 0])
def test_feed_does_not_read_batch_loaded_files(
    spark, table, quarantine, feed, tmp_path, broadcast_keys, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_BROADCAST_KEYS", broadcast_keys)
    upsert_batch(table, make_weeks_df(spark, (1, JANUARY, 10)), quarantine)
    corrupt_files(list_parquet_files(tmp_path / "table"))
    feed.deliver((5, 1, JANUARY, 11))
    files_before_load = list_parquet_files(tmp_path / "table")
    load_commit = upsert_batch(
        table, make_weeks_df(spark, (2, JANUARY, 20)), quarantine
    )
    corrupt_files(list_parquet_files(tmp_path / "table") - files_before_load)
    feed.deliver((4, 1, JANUARY, 9), (6, 2, JANUARY, 21))
    assert collect_sales(table.changes_since(load_commit)) == [(2, JANUARY, 21)]


def test_late_message_reads_only_its_own_landing_partition(spark, feed, tmp_path):
    landing_table = KeyedTable.create(
        spark, str(tmp_path / "landing"), ingest.LANDED_MESSAGES
    )
    dead_letter_table = KeyedTable.create(
        spark, str(tmp_path / "bad"), ingest.BAD_MESSAGES
    )
    feed.job = lambda messages_df, options: ingest.land_feed(
        messages_df, landing_table, dead_letter_table, options
    )
    feed.deliver((1, 1, JANUARY, 10), (2, 1, FEBRUARY, 20))
    first_commit = landing_table.last_commit()
    corrupt_files(
        path
        for path in list_parquet_files(tmp_path / "landing")
        if path.parent.name == "sale_month=202502"
    )
    feed.deliver((1, 1, JANUARY, 10), (3, 2, FEBRUARY, 30))
    assert collect_sales(landing_table.changes_since(first_commit)) == [
        (2, FEBRUARY, 30)
    ]


def test_max_batch_bytes_defers_rows_without_dropping_them(table, feed):
    feed.send((1, 1, JANUARY, 10))
    feed.deliver((2, 2, JANUARY, 20), max_batch_bytes=1)
    assert len(table.manifest().commits) == 2
    assert collect_sales(table.snapshot()) == [(1, JANUARY, 10), (2, JANUARY, 20)]


def test_csv_stream_uses_per_file_headers_and_quarantines_invalid_files(
    spark, table, quarantine, tmp_path
):
    input_dir = tmp_path / "in box"
    options = StreamOptions(str(tmp_path / "checkpoint"))
    reordered_header = ",".join(["Region", *reversed(CSV_HEADER.split(","))])
    write_csv(input_dir / "w_2025-01.csv", f"1,{JANUARY},10")
    write_csv(input_dir / "w_2025-01.csv.bak", f"1,{JANUARY},999")
    write_csv(
        input_dir / "w_2025-02 100%.csv",
        f"north,,,,,,20,{FEBRUARY},2",
        header=reordered_header,
    )
    write_csv(input_dir / "w_2025-03.csv", f"3,{MARCH}", header="Store,Date")
    ingest.ingest_csv_stream(
        str(input_dir), table, quarantine, options
    ).awaitTermination()
    write_csv(input_dir / "w_2025-04.csv", f"4,{MARCH},40")
    ingest.ingest_csv_stream(
        str(input_dir), table, quarantine, options
    ).awaitTermination()

    assert collect_sales(table.snapshot()) == [
        (1, JANUARY, 10),
        (2, FEBRUARY, 20),
        (4, MARCH, 40),
    ]
    assert table.snapshot().where("store = 2").first().region == "north"
    (rejected_file,) = spark.read.parquet(
        f"{quarantine.location}/*/0/files/rejected"
    ).collect()
    assert (
        rejected_file.path.endswith("w_2025-03.csv")
        and "Sales" in rejected_file.missing_columns
    )


def test_out_of_order_backlog_batch_is_quarantined_after_compaction(
    spark, table, quarantine, caplog
):
    """Each row's sales amount is also used as its batch ID."""
    upserts_df = make_weeks_df(spark, (1, JANUARY, 1), (2, JANUARY, 2), (3, JANUARY, 3))
    upserts_df = upserts_df.withColumn("batch_id", col("sales_amount").cast("bigint"))
    apply_backlog(
        table, upserts_df.where("batch_id != 2"), upserts_df.limit(0), quarantine
    )
    compact(table)
    assert apply_backlog(table, upserts_df, upserts_df.limit(0), quarantine) == {}
    assert list(get_applied_batches(table)) == [1, 3]
    assert collect_sales(
        quarantine.below("backlog/out_of_order/upsert").read(spark)
    ) == [(2, JANUARY, 2)]
    assert "batches [2] came out of order" in caplog.text
