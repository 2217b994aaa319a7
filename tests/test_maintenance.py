"""Test compaction, retention, corrections and downstream totals."""

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.weeks import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_flaky,
    history,
    make_instant,
    collect_sales,
    make_weeks_df,
)
from weekledger import (
    HistoryExpired,
    KeyedTable,
    compact,
    import_history,
    retain_commits,
    upsert_batch,
)
from weekledger.functions.values import to_year_month
from weekledger.plans.summaries import (
    STORE_MONTH_TOTALS,
    refresh_totals,
    get_refresh_watermark,
)
from weekledger.table import corrections
from weekledger.table.maintenance import find_unused_folders

VERSIONS = [
    (1, "U", 1, JANUARY, 10),
    (1, "U", 2, JANUARY, 20),
    (1, "U", 1, FEBRUARY, 30),
    (2, "U", 1, JANUARY, 11),
    (2, "D", 1, FEBRUARY),
    (3, "U", 3, JANUARY, 40),
    (4, "D", 2, JANUARY),
    (5, "U", 1, JANUARY, 12, 202503),
    (5, "U", 4, JANUARY, 50, 202503),
]


@pytest.fixture(params=[True, False], ids=["packed", "by_commit"])
def either_layout(spark, table, request) -> KeyedTable:
    import_history(table, history(spark, *VERSIONS), packed=request.param)
    return table


@pytest.fixture
def stored(spark, table) -> KeyedTable:
    import_history(table, history(spark, *VERSIONS), packed=False)
    return table


def test_retention_keeps_latest_snapshots_and_rejects_expired_reads(either_layout):
    table = either_layout
    snapshots = {
        commit_number: table.snapshot(make_instant(commit_number))
        for commit_number in (3, 4, 5)
    }
    assert retain_commits(table, 3).floor == make_instant(3)
    for commit_number, expected_df in snapshots.items():
        assert_same_rows(table.snapshot(make_instant(commit_number)), expected_df)
    assert table.history().count() == 6
    for read in (table.snapshot, table.changes_since):
        with pytest.raises(HistoryExpired):
            read(make_instant(2))

    expected_manifest = table.manifest()
    retain_commits(table, 3)
    retain_commits(table, 10)
    assert table.manifest() == expected_manifest


def test_compaction_reduces_file_count_and_preserves_rows(stored):
    expected_df = stored.snapshot()
    assert compact(stored) == (make_instant(5), 7, 2)
    assert compact(stored) == (make_instant(5), 2, 2)
    assert_same_rows(stored.snapshot(), expected_df)
    assert len(find_unused_folders(stored)) == 7


def test_compaction_limits_rows_per_file_and_skips_unchanged_partitions(
    spark, stored, quarantine
):
    assert compact(stored, max_rows_per_file=1).files_after == 4
    january_entries = stored.manifest().select(partitions=[202501])
    upsert_batch(stored, make_weeks_df(spark, (5, MARCH)), quarantine)
    compact(stored)
    assert stored.manifest().select(partitions=[202501]) == january_entries


def test_failed_compaction_leaves_table_unchanged(stored, monkeypatch):
    monkeypatch.setattr(
        stored, "update_manifest", make_flaky(stored.update_manifest, times=1)
    )
    with pytest.raises(OSError):
        compact(stored)
    assert stored.history().count() == len(VERSIONS)


def test_compaction_preserves_concurrent_commit(spark, stored, quarantine, monkeypatch):
    original_update_manifest = stored.update_manifest

    def upsert_then_update_manifest(change):
        upsert_batch(
            KeyedTable(spark, stored.location),
            make_weeks_df(spark, (3, JANUARY, 41)),
            quarantine,
        )
        return original_update_manifest(change)

    monkeypatch.setattr(stored, "update_manifest", upsert_then_update_manifest)
    compact(stored)
    assert collect_sales(stored.snapshot().where("store = 3")) == [(3, JANUARY, 41)]


def test_restore_writes_only_changed_rows_and_preserves_history(stored):
    corrections.restore(stored, make_instant(3))
    assert collect_sales(stored.snapshot()) == collect_sales(
        stored.snapshot(make_instant(3))
    )
    assert stored.snapshot(make_instant(5)).count() == 4
    corrections.restore(stored, make_instant(3))
    written_rows = stored.history(after=make_instant(5)).collect()
    assert sorted((row.store, row.op) for row in written_rows) == [
        (1, "D"),
        (2, "U"),
        (4, "D"),
    ]


def test_misplaced_records_move_to_correct_partition_without_duplicates(stored):
    partition_expr = to_year_month(col("sale_date"))
    corrections.fix_misplaced_records(stored, partition_expr)
    assert collect_sales(stored.snapshot(partitions=[202501])) == [
        (1, JANUARY, 11),
        (3, JANUARY, 40),
        (4, JANUARY, 50),
    ]
    assert corrections.fix_misplaced_records(stored, partition_expr).report.isEmpty()


def test_global_delete_does_not_require_partition_column(spark, stored, quarantine):
    corrections.global_delete(
        stored,
        make_weeks_df(spark, (1, JANUARY)).select("store", "sale_date"),
        quarantine,
    )
    assert collect_sales(stored.snapshot()) == [(3, JANUARY, 40), (4, JANUARY, 50)]


def test_sync_skips_unchanged_rows_and_other_partitions(spark, stored):
    source_df = make_weeks_df(
        spark, (1, JANUARY, 11), (2, JANUARY, 21), (2, JANUARY, 22)
    )
    sync_commit = corrections.sync_partitions(stored, source_df).commit_time
    commit_times = {
        (row.store, row.sales_amount): row.commit_time
        for row in stored.snapshot().collect()
    }
    assert commit_times == {
        (1, 11): make_instant(2),
        (2, 22): sync_commit,
        (1, 12): make_instant(5),
        (4, 50): make_instant(5),
    }
    assert corrections.sync_partitions(stored, source_df).report.isEmpty()


def test_totals_and_watermark_update_atomically(spark, stored, tmp_path, monkeypatch):
    summary = KeyedTable.create(spark, str(tmp_path / "totals"), STORE_MONTH_TOTALS)
    refresh_totals(stored, summary, make_instant(1))
    monkeypatch.setattr(summary, "publish", make_flaky(summary.publish, times=1))
    with pytest.raises(OSError):
        refresh_totals(stored, summary, make_instant(4))
    assert get_refresh_watermark(summary) == make_instant(1)

    assert refresh_totals(stored, summary, make_instant(4)) == refresh_totals(
        stored, summary, make_instant(4)
    )
    assert sorted(row[:4] for row in summary.snapshot().collect()) == [
        (202501, 1, 1, 11),
        (202501, 3, 1, 40),
    ]
