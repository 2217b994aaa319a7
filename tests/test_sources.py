"""Tests for reading CSV batches, change batches and Kafka records."""

import gzip
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest

from tests.weeks import CSV_HEADER, create_dataframe, write_csv
from weekledger.session import get_scratch_root
from weekledger.sources.change_rows import create_batch_from_values, read_change_rows
from weekledger.sources.csv_batches import (
    map_header_to_columns,
    list_csv_batches,
    read_csv_batches,
)
from weekledger.sources.feed import parse_kafka_records
from weekledger.sources.storage import Folder


def read_csv_folder(spark, folder):
    return read_csv_batches(spark, list_csv_batches(spark, str(folder)))


def test_csv_reader_uses_per_file_headers(spark, tmp_path):
    folder = tmp_path / "in [1] %20"
    reversed_header = ",".join(reversed(CSV_HEADER.upper().split(",")))
    write_csv(
        folder / "w_2025-01.csv", "1,2025-01-03,10,0,1,2,3,4", header="﻿" + CSV_HEADER
    )
    write_csv(
        folder / "w 2025-02+.csv",
        '4,3,2,1,0,20,2025-02-07,2,"a, b"',
        header=f"{reversed_header},Note",
    )
    (folder / "w_2025-03.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\r\n3,2025-03-07,30,0,1,2,3,4\r\n".encode())
    )
    (folder / "readme.txt").write_text("not a batch")

    df = read_csv_folder(spark, folder).select(
        "store", "sales_amount", "unemployment", "Note", "file_name"
    )
    assert sorted(map(tuple, df.collect())) == [
        ("1", "10", "4", None, "w_2025-01.csv"),
        ("2", "20", "4", "a, b", "w 2025-02+.csv"),
        ("3", "30", "4", None, "w_2025-03.csv.gz"),
    ]


def test_rejects_file_missing_required_column(spark, tmp_path):
    write_csv(
        tmp_path / "w_2025-01.csv", "1", header=CSV_HEADER.replace("CPI", "Index")
    )
    with pytest.raises(ValueError, match="lacks the columns CPI"):
        read_csv_folder(spark, tmp_path)


def test_read_fails_on_part_file_with_mismatched_header(spark, tmp_path):
    write_csv(tmp_path / "file_name=w_2025-01.csv" / "part-0.csv", "1,2025-01-03")
    swapped_header = CSV_HEADER.replace("Store,Date", "Date,Store")
    write_csv(
        tmp_path / "file_name=w_2025-01.csv" / "part-1.csv",
        "2025-01-03,1",
        header=swapped_header,
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_folder(spark, tmp_path).collect()


def test_extra_headers_do_not_shadow_known_columns():
    column_names = map_header_to_columns(
        ["sale_date", "DATE", "Date", "a.b", "a`b", "", "a b"]
    )
    assert column_names == [
        "sale_date_1",
        "sale_date",
        "Date",
        "a_b",
        "a_b_5",
        "column",
        "a b",
    ]


def test_change_files_accept_monthly_file_headers(spark, tmp_path):
    write_csv(tmp_path / "keys.csv", "1,2025-01-03,202501", header="STORE,Date,month")
    assert read_change_rows(spark, str(tmp_path / "keys.csv")).columns == [
        "store",
        "sale_date",
        "sale_month",
    ]


def test_batch_from_values_requires_one_value_per_column(spark):
    with pytest.raises(ValueError, match="one value for each"):
        create_batch_from_values(
            spark, [(1, "2025-01-03")], ["store", "sale_date", "sale_month"]
        )


def test_parses_kafka_records_into_messages(spark):
    arrived_at = datetime(2025, 3, 9, 2, 30, 0, 1, timezone.utc)
    headers = [
        {"key": "sent_at", "value": b"2025-03-09T02:29:00"},
        {"key": "message_id", "value": b"41"},
    ]
    records_df = create_dataframe(
        spark,
        [
            (b"7", b"{}", "feed", 0, 1, arrived_at, headers),
            (b"shop", None, "feed", 0, 2, arrived_at, None),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>",
    )
    complete_row, incomplete_row = parse_kafka_records(records_df).collect()
    assert complete_row == (
        41,
        7,
        datetime(2025, 3, 9, 2, 29),
        arrived_at.replace(tzinfo=None),
        "{}",
    )
    assert incomplete_row.message_id is not None
    assert (incomplete_row.store, incomplete_row.sent_at, incomplete_row.payload) == (
        None,
        None,
        None,
    )


def test_write_once_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path.as_uri())
    assert [folder.write_once("a/name", text) for text in ("first", "second")] == [
        True,
        False,
    ]
    assert folder.first_lines("a/name", 5) == ["first"]
    assert [path.name for path in (tmp_path / "a").iterdir()] == ["name"]


@pytest.mark.parametrize("step", ["..", "a/../..", "/a", "", "a*"])
def test_quarantine_rejects_unsafe_step_paths(quarantine, step):
    with pytest.raises(ValueError, match="folder name"):
        quarantine.below(step)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_scratch_root(mock_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=mock_context, conf={}))
