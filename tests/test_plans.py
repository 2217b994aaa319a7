"""Tests for batch job failures, interruptions and reruns."""

import pytest
from pyspark.sql.functions import col

from tests.weeks import (
    FEBRUARY,
    JANUARY,
    make_flaky,
    collect_sales,
    make_weeks_df,
    write_csv,
)
from weekledger import STORE_WEEKS, KeyedTable
from weekledger.plans import changes
from weekledger.plans.full_flow import run_full_pipeline
from weekledger.plans.locations import Locations
from weekledger.sources.typed_batches import read_typed_batches


@pytest.fixture
def locations(tmp_path, name) -> Locations:
    write_csv(
        tmp_path / "csv" / "w_2025-01.csv", f"1,{JANUARY},10", f"TOTAL,{JANUARY},10"
    )
    write_csv(
        tmp_path / "csv" / "w_2025-02.csv", f"1,{FEBRUARY},20", f"001,{JANUARY},15"
    )
    return Locations.below(str(tmp_path), name)


def collect_batch_sales(spark, location: str) -> list[tuple]:
    rows = read_typed_batches(spark, location, STORE_WEEKS).collect()
    return sorted((row.src_month, row.sales_amount) for row in rows)


def test_full_pipeline_runs_on_non_default_hadoop_file_system(
    spark, locations, tmp_path
):
    session = spark.newSession()
    mount_table = locations.catalog_name.replace("_", "-")
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./lake", tmp_path.as_uri()
    )
    viewfs_locations = Locations.below(
        f"viewfs://{mount_table}/lake", locations.catalog_name
    )
    change_dfs = make_weeks_df(session, (2, JANUARY, 5)), make_weeks_df(
        session, (1, FEBRUARY)
    )
    totals_df = (
        run_full_pipeline(session, viewfs_locations, *change_dfs, "monday")
        .groupBy("reading")
        .sum("sales_total")
    )
    assert dict(totals_df.collect()) == {
        "as_of_load": 35,
        "as_of_upsert": 40,
        "current": 20,
        "since_load": 5,
    }


def test_change_job_rerun_skips_committed_upsert(spark, table, quarantine, monkeypatch):
    upserts_df = make_weeks_df(spark, (1, JANUARY, 10), (2, JANUARY, 20))
    deletes_df = make_weeks_df(spark, (2, JANUARY))
    monkeypatch.setattr(
        changes, "delete_batch", make_flaky(changes.delete_batch, times=2)
    )
    with pytest.raises(OSError):
        changes.run_changes(
            table.location, upserts_df, deletes_df, quarantine.location, "monday"
        )
    commits = changes.run_changes(
        table.location, upserts_df, deletes_df, quarantine.location, "monday"
    )

    assert [commit.commit_time for commit in table.manifest().commits] == list(commits)
    assert table.snapshot(commits.upsert).count() == 2
    assert collect_sales(table.snapshot()) == [(1, JANUARY, 10)]


def test_backlog_is_applied_in_order_exactly_once(
    spark, table, quarantine, monkeypatch
):
    """Each row's sales amount is also used as its batch ID."""
    batch_id = col("sales_amount").cast("bigint")
    upserts_df = make_weeks_df(
        spark,
        (1, JANUARY, 2),
        (None, JANUARY, 3),
        (1, JANUARY, 10),
        (2, JANUARY, 9),
        (None, JANUARY, 10),
    )
    deletes_df = make_weeks_df(spark, (1, JANUARY, 9), (2, JANUARY, 9))
    backlog_args = (
        upserts_df.withColumn("batch_id", batch_id),
        deletes_df.withColumn("batch_id", batch_id),
        quarantine,
    )

    assert list(changes.apply_backlog(table, *backlog_args, max_batches=1)) == [2]
    monkeypatch.setattr(
        table, "publish", make_flaky(table.publish, times=1, error=SystemExit)
    )
    with pytest.raises(SystemExit):
        changes.apply_backlog(table, *backlog_args)
    assert collect_sales(table.snapshot()) == [(1, JANUARY, 2)]

    reopened_table = KeyedTable(spark, table.location)
    assert list(
        changes.apply_backlog(reopened_table, *backlog_args, max_batches=1)
    ) == [9]
    assert list(changes.apply_backlog(reopened_table, *backlog_args)) == [10]
    assert changes.apply_backlog(reopened_table, *backlog_args) == {}
    assert list(changes.get_applied_batches(reopened_table)) == [2, 9, 10]
    assert collect_sales(reopened_table.snapshot()) == [(1, JANUARY, 10)]
    assert sorted(
        row.batch_id for row in quarantine.below("backlog/upsert").read(spark).collect()
    ) == [3, 10]
