"""Tests for the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id, sqrt

from tests.weeks import (
    FEBRUARY,
    JANUARY,
    MARCH,
    history,
    make_instant,
    list_parquet_files,
    get_physical_plan,
    collect_sales,
    make_weeks_df,
)
from weekledger import STORE_WEEKS, compact, upsert_batch
from weekledger.operators.keyed import precombine
from weekledger.operators.lookups import lookup_as_of
from weekledger.queries import analysis, reads
from weekledger.sources.datasets import read_dataset
from weekledger.streaming.monitors import find_large_revisions


@pytest.fixture
def changed(spark, table, quarantine, name) -> str:
    """Register the table, commit an initial load and one update, and return the load's commit time."""
    table.register(name)
    load_commit = upsert_batch(
        table,
        make_weeks_df(spark, (1, JANUARY, 10), (1, FEBRUARY, 20), (1, MARCH, 30)),
        quarantine,
    )
    upsert_batch(table, make_weeks_df(spark, (1, FEBRUARY, 21)), quarantine)
    return load_commit


def test_precombine_reduces_duplicate_keys_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        precombine(read_dataset(spark, sample_dir, "staged_weeks"), STORE_WEEKS)
    )
    _, map_side_plan = plan.split("Exchange")
    assert "WindowGroupLimit" in map_side_plan


def test_snapshot_shuffles_only_changes_after_large_load(
    spark, table, name, quarantine
):
    table.register(name)
    stores_df = make_weeks_df(spark, (1, JANUARY)).withColumn(
        "store", explode(sequence(lit(1), lit(100_000)))
    )
    upsert_batch(table, stores_df.withColumn("sales_amount", sqrt("store")), quarantine)
    upsert_batch(table, make_weeks_df(spark, (1, JANUARY, 21)), quarantine)
    for df in (table.snapshot(), spark.table(name)):
        assert get_physical_plan(df).count("Exchange hashpartitioning") == 1
        assert "BroadcastHashJoin" in get_physical_plan(df)


def test_compacted_table_is_read_without_shuffle(spark, table, name, changed):
    compact(table)
    assert "Exchange" not in get_physical_plan(table.snapshot()) + get_physical_plan(
        spark.table(name)
    )


def test_reads_prune_files_by_partition_and_commit_time(
    spark, table, name, changed, tmp_path
):
    for path in list_parquet_files(tmp_path / "table"):
        if path.parent.name != "sale_month=202502":
            # Corrupt the file so that any attempt to read it fails the test.
            path.write_bytes(b"no longer Parquet")
    for df in (
        spark.sql(f"SELECT * FROM {name} WHERE sale_month BETWEEN 202502 AND 202502"),
        spark.sql(f"SELECT * FROM {name}_since('{changed}')"),
        table.snapshot().where("sale_month = 202502"),
        table.changes_since(changed),
    ):
        assert collect_sales(df) == [(1, FEBRUARY, 21)]


def test_scan_uses_commit_time_pushdown_and_column_pruning(spark, sample_dir):
    assert "GreaterThan(commit_time," in get_physical_plan(
        reads.incremental_read(spark, sample_dir)
    )
    assert "temperature" not in get_physical_plan(
        analysis.sales_rollup(spark, sample_dir)
    )


def test_lookup_reads_only_requested_months(spark, sample_dir):
    assert "In(sale_month" in get_physical_plan(
        reads.point_in_time_lookup(spark, sample_dir)
    )


def test_skewed_key_is_balanced_across_partitions_without_broadcast_or_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history_df = history(
        session, *((1, "U", store, JANUARY, 10) for store in range(500))
    )
    messages_df = session.range(30_000).selectExpr(
        "id AS message_id",
        "if(id % 3 = 0, 0, id % 500) AS store",
        f"date('{JANUARY}') AS sale_date",
        "202501 AS sale_month",
        f"'{make_instant(2)}' AS sent",
    )
    revisions_df = messages_df.withColumns({"op": lit("U"), "sales_amount": lit(99.0)})
    for df in (
        lookup_as_of(messages_df, history_df, STORE_WEEKS, "message_id", "sent"),
        find_large_revisions(
            revisions_df,
            history_df.selectExpr(
                *STORE_WEEKS.key, "sales_amount AS stored_sales_amount"
            ),
            0.2,
        ),
    ):
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 30_000
        assert max(partition_sizes) < 1.7 * 30_000 / 8


def test_compaction_drops_superseded_partitions_from_catalog(
    spark, table, name, changed, tmp_path
):
    files_before = list_parquet_files(tmp_path)
    assert spark.sql(f"SHOW PARTITIONS {name}_files").count() == 4
    compact(table)
    assert spark.sql(f"SHOW PARTITIONS {name}_files").count() == 3
    assert collect_sales(spark.table(name)) == [
        (1, JANUARY, 10),
        (1, FEBRUARY, 21),
        (1, MARCH, 30),
    ]
    assert files_before < list_parquet_files(tmp_path)
