"""Tests for table commits, snapshot reads and time travel."""

from datetime import date

import pytest
from pyspark.sql.types import DateType, IntegerType, StringType
from tests.weeks import (
    FEBRUARY,
    JANUARY,
    MARCH,
    create_dataframe,
    history,
    make_instant,
    list_parquet_files,
    collect_sales,
    make_weeks_df,
)
from weekledger import (
    STORE_WEEKS,
    ConflictingCommit,
    KeyedTable,
    TableSpec,
    compact,
    delete_batch,
    import_history,
    schema_of,
    upsert_batch,
)
from weekledger.operators import keyed
from weekledger.session import run_concurrently
from weekledger.sources.change_rows import create_batch_from_values
from weekledger.table.maintenance import find_unused_folders


def make_upserts(spark, *rows):
    return keyed.as_upserts(make_weeks_df(spark, *rows), STORE_WEEKS)


def test_all_snapshots_remain_readable_after_load_upsert_and_delete(
    spark, table, quarantine
):
    load_commit = upsert_batch(
        table,
        make_weeks_df(spark, (1, JANUARY, 10), (2, JANUARY, 20), (1, MARCH, 30)),
        quarantine,
    )
    upsert_rows = [
        (1, JANUARY, 11, 0, 35.5, 3.2, 220, 7.8, 202501),
        ("3.0", FEBRUARY, "5", 1, *[None] * 4, 202502),
    ]
    upsert_commit = upsert_batch(
        table,
        create_batch_from_values(spark, upsert_rows, STORE_WEEKS.columns),
        quarantine,
    )
    delete_keys = [(1, "2025-3-7", 202503), (2, JANUARY, 202502), (9, JANUARY, 202501)]
    delete_commit = delete_batch(
        table, create_batch_from_values(spark, delete_keys, STORE_WEEKS.key), quarantine
    )

    assert load_commit < upsert_commit < delete_commit == table.last_commit()
    assert collect_sales(table.snapshot()) == [
        (1, JANUARY, 11),
        (2, JANUARY, 20),
        (3, FEBRUARY, 5),
    ]
    assert collect_sales(table.snapshot(load_commit)) == [
        (1, JANUARY, 10),
        (1, MARCH, 30),
        (2, JANUARY, 20),
    ]
    assert collect_sales(table.changes_since(load_commit)) == [
        (1, JANUARY, 11),
        (3, FEBRUARY, 5),
    ]
    assert table.snapshot(upsert_commit).count() == 4
    assert table.snapshot().where("store = 2").first().commit_time == load_commit
    assert table.snapshot("19990101000000000").isEmpty()
    assert table.changes_since(delete_commit).isEmpty()
    with pytest.raises(ValueError, match="before its start"):
        table.changes_since(delete_commit, up_to=load_commit)


def test_commit_adds_files_only_to_affected_partitions(spark, table, tmp_path):
    table.commit(make_upserts(spark, (1, JANUARY), (1, FEBRUARY)))
    files_before = list_parquet_files(tmp_path)
    table.commit(make_upserts(spark, (1, FEBRUARY, 5)))
    files_after = list_parquet_files(tmp_path)
    assert files_before < files_after
    assert {path.parent.name for path in files_after - files_before} == {
        "sale_month=202502"
    }


def test_staged_rows_are_not_visible_until_published(spark, table, name):
    table.register(name)
    staged = table.stage(make_upserts(spark, (1, JANUARY, 10)))
    pre_publish_df = table.snapshot()
    assert KeyedTable(spark, table.location).history().isEmpty()
    assert spark.table(name).isEmpty()
    assert len(find_unused_folders(table)) == 1

    table.publish(staged)
    assert collect_sales(spark.table(name)) == [(1, JANUARY, 10)]
    assert pre_publish_df.isEmpty()
    assert find_unused_folders(table) == []


def test_null_key_fails_entire_commit(spark, table):
    with pytest.raises(Exception, match="needs a whole key"):
        table.commit(make_upserts(spark, (1, JANUARY), (None, JANUARY)))
    assert table.manifest().commits == ()


def test_concurrent_writers_all_commit_with_unique_commit_times(spark, table, name):
    table.register(name)
    staged_writes = [
        table.stage(
            make_upserts(spark, (0, JANUARY, writer), (writer, JANUARY, writer))
        )
        for writer in range(1, 7)
    ]
    writers = [
        lambda staged=staged: KeyedTable(spark, table.location).publish(staged)
        for staged in staged_writes
    ]
    commit_times = run_concurrently(spark, *writers)

    assert [commit.commit_time for commit in table.manifest().commits] == sorted(
        set(commit_times)
    )
    assert len(set(commit_times)) == 6
    last_writer = commit_times.index(max(commit_times)) + 1
    assert collect_sales(spark.table(name)) == [
        (0, JANUARY, last_writer),
        *((n, JANUARY, n) for n in range(1, 7)),
    ]


def test_commit_based_on_stale_snapshot_raises_conflict(spark, table):
    stale_commit = table.commit(make_upserts(spark, (1, JANUARY, 10)))
    table.commit(make_upserts(spark, (1, JANUARY, 20)))
    with pytest.raises(ConflictingCommit):
        table.commit(make_upserts(spark, (1, JANUARY, 11)), based_on=stale_commit)
    assert collect_sales(table.snapshot()) == [(1, JANUARY, 20)]


def test_quarantine_preserves_raw_rejected_rows_across_writes(spark, table, quarantine):
    for key in ((1, "soon", 202501), (None, JANUARY, 2**40)):
        delete_batch(
            table, create_batch_from_values(spark, [key], STORE_WEEKS.key), quarantine
        )
    rejected_df = quarantine.read_all(
        spark, schema_of(sale_date=StringType(), unusable_fields=StringType())
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        (JANUARY, "store,sale_month"),
        ("soon", "sale_date"),
    ]


def test_supports_custom_spec_with_key_and_ordering_column(
    spark, tmp_path, quarantine, name
):
    schema = schema_of(
        sku=StringType(), note=StringType(), revision=IntegerType(), day=DateType()
    )
    stock_table = KeyedTable.create(
        spark,
        str(tmp_path / "a [b] c"),
        TableSpec(schema, ("sku",), "day", ("revision",)),
    )
    stock_table.register(name)
    day = date(2025, 1, 3)
    upsert_batch(
        stock_table,
        create_dataframe(spark, [("a", "old", 1, day), ("a", "new", 2, day)], schema),
        quarantine,
    )
    assert [row.note for row in spark.table(name).collect()] == ["new"]
    upsert_batch(
        stock_table, create_dataframe(spark, [("a", None, 0, day)], schema), quarantine
    )
    assert [row.note for row in stock_table.snapshot(partitions=[day]).collect()] == [
        None
    ]


def test_opening_table_requires_compatible_spec(spark, table, tmp_path):
    table.add_version_columns(note=StringType())
    assert "note" in KeyedTable.create(spark, table.location, STORE_WEEKS).spec.columns
    with pytest.raises(ValueError, match="another spec"):
        KeyedTable.create(
            spark, table.location, STORE_WEEKS.with_columns(store=StringType())
        )
    with pytest.raises(ValueError, match="other types"):
        table.add_version_columns(note=IntegerType())
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path / "nothing")).snapshot()


def test_import_history_requires_empty_table(spark, table):
    history_df = history(spark, (1, "U", 1, JANUARY))
    import_history(table, history_df)
    assert table.last_commit() == make_instant(1)
    with pytest.raises(ConflictingCommit):
        import_history(table, history_df)


def test_upsert_to_different_partition_duplicates_record_unless_keys_are_table_wide(
    spark,
):
    current_df = make_weeks_df(spark, (1, JANUARY, 10))
    batch_df = make_weeks_df(spark, (1, JANUARY, 20, 202502))
    assert keyed.upsert(current_df, batch_df, STORE_WEEKS).count() == 2
    assert collect_sales(
        keyed.upsert(current_df, batch_df, STORE_WEEKS, table_wide=True)
    ) == [(1, JANUARY, 20)]


@pytest.mark.parametrize(
    ("limit", "kept"),
    [(None, 2), ("MAX_BROADCAST_KEYS", 3), ("MAX_LISTED_PARTITIONS", 4)],
)
def test_prefilter_retains_matching_rows_regardless_of_limits(
    spark, monkeypatch, limit, kept
):
    if limit:
        monkeypatch.setattr(keyed, limit, 1)
    keys_df = make_weeks_df(spark, (1, JANUARY), (1, MARCH))
    rows = collect_sales(
        keyed.prefilter_by_keys(
            keys_df.union(make_weeks_df(spark, (2, JANUARY), (2, FEBRUARY))),
            keys_df,
            STORE_WEEKS,
        )
    )
    assert (rows[:2], len(rows)) == (collect_sales(keys_df), kept)


def test_partition_pruning_falls_back_to_join_above_partition_limit(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LISTED_PARTITIONS", 1)
    df = make_weeks_df(spark, (1, JANUARY), (1, FEBRUARY), (1, MARCH))
    batch_df = make_weeks_df(spark, (2, JANUARY), (2, MARCH))
    assert collect_sales(
        keyed.prune_to_batch_partitions(df, batch_df, STORE_WEEKS)
    ) == [(1, JANUARY, None), (1, MARCH, None)]


def test_commit_warns_on_file_system_without_atomic_rename(
    spark, table, monkeypatch, caplog
):
    table.commit(make_upserts(spark, (1, JANUARY)))
    assert "atomic" not in caplog.text
    monkeypatch.setattr("weekledger.sources.storage._EXCLUSIVE_SCHEMES", ())
    table.commit(make_upserts(spark, (1, JANUARY)))
    assert "no atomic rename" in caplog.text
